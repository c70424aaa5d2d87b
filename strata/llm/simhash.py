"""Near-duplicate documents by SimHash fingerprints and multi-index hashing."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.batches import checkpointed, id_and_text, slices
from strata.llm.components import connected_components

BITS = 64
#: How often each of a byte's values sets each of its bits.
_BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)
_COLUMN = (np.arange(8, dtype=np.uint16) * 256)[None, :]


def fingerprint(text: str | None, shingle: int = 4) -> int:
    """The 64-bit SimHash of a text's word shingles; 0 for a text without words.

    A-Z are lower-cased, words are runs without ASCII white space, and repeated shingles count
    each time. A bit is set if over half of the shingles' XXH64 hashes (seed 42) have it set.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle:
        return xxhash.xxh64_intdigest(joined, 42)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = [0, *ends[:-shingle].tolist()]
    digest = xxhash.xxh64_digest
    hashes = b"".join([digest(joined[a:b], 42) for a, b in zip(starts, (ends[shingle - 1:] - 1).tolist())])
    table = np.frombuffer(hashes, np.uint8).reshape(-1, 8) + _COLUMN
    seen = np.bincount(table.ravel(), minlength=2048).reshape(8, 256)
    return int.from_bytes(np.packbits(2 * (seen @ _BITS_OF_BYTE).ravel() > len(starts)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """``doc_id, bits``: each document's fingerprint as a signed 64-bit integer."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = np.array([fingerprint(x.as_py(), shingle) for x in batch["text"]], np.uint64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found.view(np.int64))], ["doc_id", "bits"])

    return id_and_text(docs).mapInArrow(run, "doc_id long, bits long")


def _segments(distance: int) -> list[tuple[int, int, int]]:
    """(shift, width, radius) of the fingerprint's segments.

    Fingerprints within ``distance`` bits must, in one segment at least, differ by no more than
    that segment's radius, as the radii plus one each add up to ``distance + 1``."""
    parts = min(3, distance + 1)
    widths = [BITS // parts + (i < BITS % parts) for i in range(parts)]
    radii = [(distance + 1) // parts - 1 + (i < (distance + 1) % parts) for i in range(parts)]
    return [(sum(widths[:i]), widths[i], radii[i]) for i in range(parts)]


def _ball(width: int, radius: int) -> list[int]:
    """All masks that flip at most ``radius`` of ``width`` bits."""
    masks, last = {0}, {0}
    for _ in range(radius):
        last = {m | 1 << i for m in last for i in range(width)} - masks
        masks |= last
    return sorted(masks)


def near_fingerprints(prints: DataFrame, distance: int = 4) -> DataFrame:
    """``a, b``: every pair of different values of ``bits`` that differ in at most ``distance`` bits.

    Each fingerprint enters one table row per segment and asks each segment's table for all values
    in a small Hamming ball around its own; matches are verified over all 64 bits. Here and below,
    joins are merged, so that no table of fingerprints has to fit the driver.
    """
    bits = prints.select("bits").distinct()
    cuts = _segments(distance)
    part = [F.shiftrightunsigned("bits", s).bitwiseAND(F.lit((1 << w) - 1 if w < BITS else -1)) for s, w, _ in cuts]
    tables = bits.select(F.col("bits").alias("b"), F.posexplode(F.array(*part)).alias("segment", "value"))
    balls = F.array(*[F.array(*[F.lit(m).cast("long") for m in _ball(w, r)]) for _, w, r in cuts])
    asked = bits.select(F.col("bits").alias("a"), F.posexplode(F.array(*part)).alias("segment", "own")).select(
        "a", "segment", "own", F.explode(F.element_at(balls, F.col("segment") + 1)).alias("flip")).select(
        "a", "segment", F.col("own").bitwiseXOR(F.col("flip")).alias("value"))
    return asked.join(tables.hint("merge"), ["segment", "value"]).where(
        (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance)).select("a", "b")


def near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every document.

    Documents link if their fingerprints differ in at most ``distance`` bits; ``component_id`` is
    the smallest ``doc_id`` reachable over links, a document's own if it has none. Texts that are
    null, empty or without words share fingerprint zero and are linked like all others. Equal
    fingerprints are one node of the graph, so copies cost no links. Repeated ids give repeated
    rows; no documents give no rows; columns other than ``doc_id`` and ``text`` play no part.
    """
    prints = checkpointed(fingerprints(docs, shingle))
    nodes = prints.groupBy("bits").agg(F.min("doc_id").alias("first_id"))
    linked = connected_components(near_fingerprints(prints, distance))
    groups = nodes.join(linked.withColumnRenamed("node", "bits").hint("merge"), "bits", "left").select(
        "bits", "first_id", F.coalesce("component", "bits").alias("component"))
    smallest = groups.groupBy("component").agg(F.min("first_id").alias("component_id"))
    classes = groups.join(smallest.hint("merge"), "component").select("bits", "component_id")
    return prints.join(classes.hint("merge"), "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
