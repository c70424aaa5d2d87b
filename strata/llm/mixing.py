"""Mixing sources to target weights by drawing fixed-length blocks of words."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from strata.llm.batches import checkpointed

BLOCK_WORDS = 64
#: An output shard takes this many blocks, or more where there would be over so many shards.
SHARD_BLOCKS = MOST_SHARDS = 4096


def water_fill(sizes: list[int], weights: list[float], total: float, most: float = 2.0) -> list[float]:
    """Split ``total`` by weight, none above ``most`` times its size; the excess goes to the others by weight."""
    targets, open_, left = [0.0] * len(sizes), set(range(len(sizes))), float(total)
    while open_:
        unit = left / sum(weights[i] for i in open_)
        full = {i for i in open_ if unit * weights[i] >= most * sizes[i]}
        if not full:
            for i in open_:
                targets[i] = unit * weights[i]
            break
        for i in full:
            targets[i] = most * sizes[i]
            left -= targets[i]
        open_ -= full
    return targets


def permuted(index: np.ndarray, size: int, key: int) -> np.ndarray:
    """A pseudorandom permutation of 0 to ``size - 1``, worked out for the given places alone.

    Four Feistel rounds permute the next power of four; places that land outside are sent on."""
    half = max(1, (max(1, size - 1).bit_length() + 1) // 2)
    mask = np.uint64((1 << half) - 1)

    def once(x: np.ndarray) -> np.ndarray:
        left, right = x >> np.uint64(half), x & mask
        for r in range(4):
            mixed = (right + np.uint64((key * 4 + r + 1) * 0x9E3779B97F4A7C15 % (1 << 64))) * np.uint64(0xBF58476D1CE4E5B9)
            mixed = (mixed ^ mixed >> np.uint64(29)) * np.uint64(0x94D049BB133111EB)
            left, right = right, left ^ (mixed >> np.uint64(32) & mask)
        return left << np.uint64(half) | right

    out = once(index.astype(np.uint64))
    while (outside := out >= np.uint64(size)).any():
        out[outside] = once(out[outside])
    return out.astype(np.int64)


def shard_draws(slots: list[int], shard_blocks: int, seed: int = 5) -> Iterator[list[tuple[int, int]]]:
    """Per output shard, each source's (first slot, number of slots).

    A shard's counts are a multinomial draw over what every source still has to give, and what a
    source has no slots left for is drawn again, so that the sources' totals come out exactly."""
    rng = np.random.default_rng(seed)
    left, taken = np.array(slots, np.int64), np.zeros(len(slots), np.int64)
    while (rest := int(left.sum())) > 0:
        counts, need = np.zeros_like(left), min(rest, shard_blocks)
        while need:
            free = left - counts
            counts = np.minimum(left, counts + rng.multinomial(need, free / free.sum()))
            need = min(rest, shard_blocks) - int(counts.sum())
        yield list(zip(taken.tolist(), counts.tolist()))
        taken, left = taken + counts, left - counts


def _stream_places(docs: DataFrame, rows: int) -> DataFrame:
    """``docs`` with ``first``: the words before each document in its source's stream, null without words.

    A source's documents are dealt by hash into portions of a thousand at most or so; a running sum over the
    portions and one inside each portion give the place, so no task sorts a whole source."""
    portions = max(1, math.ceil(rows / 1024))
    dealt = docs.withColumn("portion", F.pmod(F.xxhash64("doc_id", "size"), F.lit(portions)))
    before = Window.partitionBy("source_no").orderBy("portion").rowsBetween(Window.unboundedPreceding, -1)
    totals = dealt.groupBy("source_no", "portion").agg(F.sum("size").alias("words")).withColumn(
        "ahead", F.coalesce(F.sum("words").over(before), F.lit(0))).drop("words")
    inside = Window.partitionBy("source_no", "portion").orderBy("doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    return dealt.withColumn("within", F.coalesce(F.sum("size").over(inside), F.lit(0))).join(
        totals, ["source_no", "portion"]).withColumn("first", F.when(F.col("size") > 0, F.col("ahead") + F.col("within"))).drop(
        "ahead", "within", "portion")


def _slots(spark: SparkSession, sources: list[dict]) -> DataFrame:
    """``source_no, block, words``: which block each slot of the mix takes, and how many of its words."""
    slots = [s["slots"] for s in sources]
    draws = shard_draws(slots, max(SHARD_BLOCKS, math.ceil(sum(slots) / MOST_SHARDS)))
    shards = [(k, [c for pair in draw for c in pair]) for k, draw in enumerate(draws)]
    frame = spark.createDataFrame(shards, "shard long, draw array<long>").repartition(max(1, len(shards) // 16))

    def chosen(no: int, slot: np.ndarray) -> pa.RecordBatch:
        source = sources[no]
        epoch, place = np.divmod(slot, source["blocks"])
        block = np.empty_like(slot)
        for e in np.unique(epoch).tolist():
            block[epoch == e] = permuted(place[epoch == e], source["blocks"], 4 * no + e)
        words = np.where(slot == source["slots"] - 1, source["last"], BLOCK_WORDS)
        return pa.RecordBatch.from_arrays([pa.array(x) for x in (np.full_like(slot, no), block, epoch, words)],
                                          ["source_no", "block", "epoch", "words"])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for draw in batch["draw"]:
                for no, (start, count) in enumerate(np.array(draw.as_py()).reshape(-1, 2).tolist()):
                    for first in range(start, start + count, 1 << 18):
                        yield chosen(no, np.arange(first, min(first + (1 << 18), start + count)))

    return frame.mapInArrow(run, "source_no long, block long, epoch long, words long")


def mix(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), growth: float = 1.5, most: float = 2.0) -> DataFrame:
    """Which words of each document a mix of the sources takes.

    ``docs`` holds ``doc_id, source, size`` (size in words; null counts as 0). Sources in code
    point order, null last, get ``weights`` in turn and share ``growth`` times all words; none is
    repeated more than ``most`` times, and what it can't give is shared out among the others.
    Each source's documents form one stream, cut into blocks of 64 words. Output shards draw how
    many blocks they take of each source, and a pseudorandom permutation says which; a source
    starts again only after its last block.

    Returns ``doc_id, source, size, source_size, target, taken, runs``: the source's words and
    target, the number of words taken (repeats count), and the runs of words taken as
    ``epoch, start, length``. Documents without words take part with nothing taken. Repeated rows
    are documents of their own. Only one row per source reaches the driver. Runs agree whenever the same rows are mixed.
    """
    spark = docs.sparkSession
    docs = checkpointed(docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"),
        F.coalesce(F.col("size").cast("long"), F.lit(0)).alias("size")))
    found = docs.groupBy("source").agg(F.sum("size").alias("words"), F.count(F.lit(1)).alias("rows")).collect()
    found = sorted(found, key=lambda r: (r["source"] is None, (r["source"] or "").encode()))
    sizes = [r["words"] for r in found]
    given = [float(weights[i % len(weights)]) for i in range(len(found))]
    sources = []
    for no, (row, target) in enumerate(zip(found, water_fill(sizes, given, growth * sum(sizes), most))):
        size, blocks = row["words"], max(1, math.ceil(row["words"] / BLOCK_WORDS))
        epochs, rest = divmod(round(target), size) if size else (0, 0)
        more = math.ceil(rest / BLOCK_WORDS)
        sources.append({"source": row["source"], "source_no": no, "source_size": size, "target": float(target),
                        "blocks": blocks, "slots": epochs * blocks + more,
                        "last": rest - (more - 1) * BLOCK_WORDS if more else BLOCK_WORDS})
    kinds = T.StructType([T.StructField("source", T.StringType()), T.StructField("source_no", T.LongType()),
                          T.StructField("source_size", T.LongType()), T.StructField("target", T.DoubleType())])
    known = spark.createDataFrame([tuple(s[k] for k in kinds.names) for s in sources], kinds)
    numbered = docs.join(known.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name"))).drop("name")
    placed = checkpointed(_stream_places(numbered, sum(r["rows"] for r in found)))
    pieces = placed.where("size > 0").select(
        "source_no", "first", "size",
        F.explode(F.sequence(F.floor(F.col("first") / BLOCK_WORDS), F.floor((F.col("first") + F.col("size") - 1) / BLOCK_WORDS))).alias("block"))
    begins = F.greatest(F.col("first"), F.col("block") * BLOCK_WORDS)
    ends = F.least(F.col("first") + F.col("size"), F.col("block") * BLOCK_WORDS + F.col("words"))
    # Spark can't tell how many slots the few draws become, and would send all of them to every executor.
    taken = pieces.join(_slots(spark, sources).hint("merge"), ["source_no", "block"]).select(
        "source_no", "first", F.struct("epoch", (begins - F.col("first")).alias("start"), (ends - begins).alias("length")).alias("run")).where(
        "run.length > 0")
    sums = taken.groupBy("source_no", "first").agg(
        F.sum("run.length").alias("taken"), F.sort_array(F.collect_list("run")).alias("runs"))
    return placed.join(sums, ["source_no", "first"], "left").select(
        "doc_id", "source", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"), "runs")
