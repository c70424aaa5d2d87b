"""Exact top-k search by inner product over vectors sorted by length."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.batches import checkpointed

#: Vectors of one cell, and of one step inside it; queries of one cell.
CELL_VECTORS, STEP_VECTORS, CELL_QUERIES = 32768, 1024, 1024
_FOUND = "query long, query_id long, vec_id long, score long"
_LARGEST = (1 << 63) - 1


def whole_vectors(vectors: DataFrame, scale: int = 1024) -> DataFrame:
    """``vec_id, v``: each component times ``scale``, rounded down.

    Vectors that have no id, are null or empty, or hold a null, infinite or undefined component, are left out."""
    x = F.col("embedding").cast("array<double>")
    fine = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return vectors.where(F.col("vec_id").isNotNull() & F.coalesce(fine & (F.size(x) > 0), F.lit(False))).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.transform(x, lambda c: F.floor(c * scale)).alias("v"))


def _matrix(column: pd.Series, kind: type = np.float64) -> np.ndarray:
    return np.array(column.tolist(), kind)


def _length(v: str) -> Column:
    return F.sqrt(F.aggregate(v, F.lit(0.0), lambda s, c: s + c.cast("double") * c.cast("double")))


def principal_axes(vectors: DataFrame) -> np.ndarray:
    """The right singular vectors of all rows, those that carry most of their length first.

    Each task adds up one small matrix of products; only their sum is decomposed on the driver."""
    def products(frames):
        total = None
        for frame in frames:
            for start in range(0, len(frame), 8192):
                m = _matrix(frame["v"].iloc[start:start + 8192])
                total = m.T @ m + (0 if total is None else total)
        if total is not None:
            yield pd.DataFrame({"at": np.arange(total.size), "value": total.ravel()})

    rows = vectors.select("v").mapInPandas(products, "at long, value double").groupBy("at").agg(F.sum("value")).collect()
    gram = np.zeros(len(rows))
    for at, value in rows:
        gram[at] = value
    side = math.isqrt(len(rows))
    return np.linalg.svd(gram.reshape(side, side))[0] if side else np.zeros((0, 0))


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, ties to the smaller id."""
    return np.lexsort((ids, -scores))[:k]


def exact_products(v: np.ndarray, q: np.ndarray, bound: float) -> np.ndarray:
    """Inner products of whole numbers, none of them above ``bound``. Those that need more than 64
    bits become the nearest number that fits."""
    if bound < 2.0 ** 52:
        return (v.astype(np.float64) @ q.astype(np.float64)).astype(np.int64)
    if bound < 2.0 ** 62:
        return v @ q
    return np.array([max(-_LARGEST, min(_LARGEST, s)) for s in v.astype(object) @ q.astype(object)], np.int64)


def search_cell(queries: pd.DataFrame, vectors: pd.DataFrame, axes: np.ndarray, k: int) -> pd.DataFrame:
    """The ``k`` best of the cell's vectors for each query, none of which can be below its ``floor``.

    Vectors come by descending length, a step at a time. Three bounds leave vectors out for a
    query whose ``k``-th best score so far is higher: the step's longest length times the query's;
    each vector's own length; and the sum over the leading rotated components plus the product of
    what is left of both lengths. Whatever remains is scored exactly, on whole numbers."""
    vectors = vectors.sort_values(["length", "vec_id"], ascending=[False, True])
    v, ids, lengths = _matrix(vectors["v"], np.int64), vectors["vec_id"].to_numpy(), vectors["length"].to_numpy()
    q, query_ids = _matrix(queries["v"], np.int64), queries["query_id"].to_numpy()
    floors, q_lengths = queries["floor"].to_numpy(np.float64), queries["length"].to_numpy()
    head = max(1, v.shape[1] // 4)
    lead_v, lead_q = v @ axes[:, :head], q @ axes[:, :head]
    left_v = np.sqrt(np.maximum(0, lengths ** 2 - (lead_v ** 2).sum(1)))
    left_q = np.sqrt(np.maximum(0, q_lengths ** 2 - (lead_q ** 2).sum(1)))
    slack = 1e-6 * q_lengths * (lengths[0] if len(lengths) else 0) + 1e-6
    best = [(np.empty(0, np.int64), np.empty(0, np.int64)) for _ in query_ids]
    least = floors.copy()
    for start in range(0, len(ids), STEP_VECTORS):
        step = slice(start, start + STEP_VECTORS)
        live = np.flatnonzero(q_lengths * lengths[start] + slack >= least)
        if not len(live):
            break
        bound = lead_q[live] @ lead_v[step].T + left_q[live, None] * left_v[None, step]
        hopeful = (bound + slack[live, None] >= least[live, None]) & (query_ids[live, None] != ids[None, step])
        for row, n in zip(hopeful, live):
            found = np.flatnonzero(row) + start
            if not len(found):
                continue
            scores = np.concatenate([best[n][0], exact_products(v[found], q[n], q_lengths[n] * lengths[start])])
            names = np.concatenate([best[n][1], ids[found]])
            top = _best(scores, names, k)
            best[n] = scores[top], names[top]
            if len(top) == k:
                least[n] = max(least[n], best[n][0][-1])
    sizes = [len(b[0]) for b in best]
    return pd.DataFrame({"query": np.repeat(queries["query"].to_numpy(), sizes), "query_id": np.repeat(query_ids, sizes),
                         "vec_id": np.concatenate([b[1] for b in best]).astype(np.int64),
                         "score": np.concatenate([b[0] for b in best]).astype(np.int64)})


def deal(queries: DataFrame, vectors: DataFrame, cells: int) -> tuple[DataFrame, DataFrame]:
    """Both inputs by ``cell`` and ``block``: each block of queries meets each cell of vectors.

    A query's reach is the length below which no vector gets to its floor. Blocks hold queries of
    similar reach, and a vector is sent only to the blocks whose reach it has."""
    blocks = max(1, math.ceil(queries.count() / CELL_QUERIES))
    # A little less for each query parts those of equal reach, so that they fill several blocks.
    less = F.pmod(F.xxhash64("query"), F.lit(1 << 20)) / (1 << 20)
    reach = F.greatest(F.coalesce(F.try_divide("floor", "length"), F.lit(0.0)), F.lit(0.0))
    queries = queries.withColumn("reach", reach * (1 - 1e-6 * (1 + less)) - less * 1e-3)
    edges = queries.approxQuantile("reach", [n / blocks for n in range(1, blocks)], 0.1 / blocks) if blocks > 1 else []

    def blocks_below(x: str) -> Column:
        return F.size(F.filter(F.array(*map(F.lit, edges)).cast("array<double>"), lambda edge: edge <= F.col(x)))

    return (queries.withColumn("block", blocks_below("reach")).withColumn("cell", F.explode(F.sequence(F.lit(0), F.lit(cells - 1)))),
            vectors.withColumn("block", F.explode(F.sequence(F.lit(0), blocks_below("length")))))


def _search(queries: DataFrame, vectors: DataFrame, axes: np.ndarray, k: int, cells: int) -> DataFrame:
    """What every query finds, each block and cell in a task of its own."""
    def run(key: tuple, left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if not len(left) or not len(right):
            return pd.DataFrame({"query": [], "query_id": [], "vec_id": [], "score": []}, dtype="int64")
        return search_cell(left, right, axes, k)

    asked, offered = deal(queries, vectors, cells)
    return asked.groupBy("cell", "block").cogroup(offered.groupBy("cell", "block")).applyInPandas(run, _FOUND)


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """``query_id, rank, vec_id, score``: each query's ``k`` highest inner products with other vectors.

    Both inputs hold ``vec_id`` and ``v``, whole numbers; other columns play no part. Ties go to the
    smaller ``vec_id``; with fewer than ``k`` others all are returned. Vectors are dealt into cells by
    length. The longest vectors are searched first; the ``k``-th best score found there is the
    floor with which the search of all other cells begins.

    Vectors with a repeated id are rows of their own, except that a query never meets its own id.
    Queries equal in id and vector are asked once; an id with several vectors gets a ranking for
    each. Where vectors differ in size, the shorter ones count as if zeros followed. No vectors
    or no queries give no rows.
    """
    sizes = [df.agg(F.max(F.size("v"))).first()[0] or 0 for df in (vectors, queries)]
    whole = F.col("v").cast("array<long>")
    filled = F.concat(whole, F.array_repeat(F.lit(0).cast("long"), F.lit(max(sizes)) - F.size("v"))).alias("v")
    vectors = checkpointed(vectors.select("vec_id", filled).withColumn("length", _length("v")))
    queries = checkpointed(queries.select(F.col("vec_id").alias("query_id"), filled).distinct().withColumn("length", _length("v")).withColumn(
        "query", F.monotonically_increasing_id()))
    axes = principal_axes(vectors)
    cells = max(1, math.ceil(vectors.count() / CELL_VECTORS))
    dealt = vectors.withColumn("cell", F.lit(0))
    if cells > 1:
        # A little noise parts vectors of equal length, so that the first cell stays small however many there are.
        noisy = vectors.withColumn("noisy", F.col("length") * (1 + F.pmod(F.xxhash64("vec_id"), F.lit(1 << 20)) * 1e-12))
        cut = noisy.approxQuantile("noisy", [1 - 1 / cells], 0.1 / cells)[0]
        dealt = noisy.withColumn("cell", F.when(F.col("noisy") >= cut, 0).otherwise(
            1 + F.pmod(F.hash("vec_id"), F.lit(cells - 1))).cast("int")).drop("noisy")
    lowest = F.lit(float("-inf"))
    found = _search(queries.withColumn("floor", lowest), dealt.where("cell = 0"), axes, k, 1)
    if cells > 1:
        found = checkpointed(found)
        floors = found.groupBy("query").agg(F.when(F.count(F.lit(1)) >= k, F.min("score")).cast("double").alias("least"))
        rest = queries.join(floors, "query", "left").withColumn("floor", F.coalesce("least", lowest)).drop("least")
        found = found.union(_search(rest, dealt.where("cell > 0").withColumn("cell", F.col("cell") - 1), axes, k, cells - 1))
    ranked = found.groupBy("query", "query_id").agg(
        F.slice(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("low"), "vec_id"))), 1, k).alias("best"))
    return ranked.select("query_id", F.posexplode("best").alias("place", "hit")).select(
        "query_id", (F.col("place") + 1).cast("int").alias("rank"), "hit.vec_id", (-F.col("hit.low")).alias("score"))
