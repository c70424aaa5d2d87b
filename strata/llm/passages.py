"""Removing passages of many words that an earlier document has too, found by fixed blocks.

A passage of ``length`` words holds, wherever it begins, one whole *block*: half as many words that
start at a multiple of their number in its document. So only these blocks, which do not overlap, are
indexed, and every rolling run of as many words asks the index. What is hit is extended: the windows of
``length`` words around a hit are compared across documents, and windows that follow one another
make up the maximal repeat.

The documents are dealt into *portions* that a task can hold, runs of words into *ranges* of their
hashes. A portion names each different run once to its range, so a passage that very many documents
share comes from a portion only once, and no two documents are ever paired.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.batches import id_and_text, releasing

PORTION_BYTES = 8 << 20
_LAST = np.iinfo(np.int64).max
_MIX = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xD6E8FEB86659FD93)]
_SPANS = "array<struct<start: long, length: long>>"


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """A hash of two hashes in this order."""
    x = left * _MIX[0] + (right ^ right >> np.uint64(29)) * _MIX[1]
    x = (x ^ x >> np.uint64(32)) * _MIX[2]
    return x ^ x >> np.uint64(32)


def run_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """The hash of every run of ``width`` neighbouring words, put together from runs of 1, 2, 4 ... words."""
    count = len(words) - width + 1
    if count < 1:
        return words[:0]
    found, covered, span, runs = None, 0, 1, words
    while True:
        if width & span:
            part = runs[covered:covered + count]
            found = part if found is None else _joined(found, part)
            covered += span
        if covered == width:
            return found
        runs = _joined(runs[:-span], runs[span:])
        span *= 2


class Portion:
    """The hashed words of one portion's documents, one document after the other."""

    def __init__(self, docs: pa.Table):
        self.ids = docs["doc_id"].fill_null(_LAST).to_numpy()
        hashes = []
        for text in docs["text"]:
            hashes.append(b"".join(map(xxhash.xxh3_128_digest, (text.as_py() or b"").split())))
        self.sizes = np.fromiter(map(len, hashes), np.int64, len(hashes)) // 16
        self.ends = np.cumsum(self.sizes)
        both = np.frombuffer(b"".join(hashes), np.uint64).reshape(-1, 2)
        self.first, self.second = np.ascontiguousarray(both[:, 0]), np.ascontiguousarray(both[:, 1])
        document = np.repeat(np.arange(len(self.sizes)), self.sizes)
        self.doc, self.left = self.ids[document], self.ends[document] - np.arange(len(document))
        self.place = self.sizes[document] - self.left

    def runs(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """(where they start, their hashes) of all runs of ``width`` words inside a document."""
        found = run_hashes(self.first, width)
        start = np.flatnonzero(self.left[:len(found)] >= width)
        return start, found[start]


def _distinct(names: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of each different name: a place where it stands, its smallest and largest document; and each name's number."""
    order = np.lexsort((docs, names))
    new = np.append(True, names[order[1:]] != names[order[:-1]])[:len(order)]
    starts = np.flatnonzero(new)
    number = np.empty(len(order), np.int64)
    number[order] = np.cumsum(new) - 1
    return order[starts], docs[order[starts]], docs[order[np.append(starts[1:], len(order)) - 1]] if len(order) else docs, number


def _dealt(hashes: np.ndarray, ranges: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each range with the places of its hashes, in their order."""
    to = ((hashes >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)).astype(np.int64)
    order = np.argsort(to, kind="stable")
    if len(order):
        for places in np.split(order, np.flatnonzero(np.diff(to[order])) + 1):
            yield int(to[places[0]]), places


def _table(rows: list[tuple[int, int, bytes, bytes]], to: str, by: str) -> pa.Table:
    columns = list(zip(*rows)) or [()] * 4
    return pa.table({to: pa.array(columns[0], pa.int64()), by: pa.array(columns[1], pa.int64()),
                     "names": pa.array(columns[2], pa.binary()), "more": pa.array(columns[3], pa.binary())})


def _read(column: pa.ChunkedArray, kind: type) -> list[np.ndarray]:
    return [np.frombuffer(x.as_py(), kind) for x in column]


def remove_passages(docs: DataFrame, length: int = 50) -> DataFrame:
    """``doc_id, n_words, spans, kept``: each document without the passages that an earlier one has too.

    Words are runs without ASCII white space. A word goes if it is covered by a window of
    ``length`` words that also starts in a document with a smaller id, judged on the input.
    ``spans`` lists the removed runs of words as ``start, length``; ``kept`` has the remaining words
    as UTF-8, joined by one space. Repeats inside one document stay, and so do both of two rows with
    equal ids. A null text counts as empty, and a document without an id as the last. No documents
    give no rows; columns other than ``doc_id`` and ``text`` play no part, whatever their names.
    Memory per task follows the size of a portion, one very long text included.
    """
    if length < 2:
        raise ValueError("length must be at least 2")
    block = (length + 1) // 2
    spark = docs.sparkSession
    docs = id_and_text(docs).select("doc_id", F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text"))
    size = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    portions = max(int(spark.conf.get("spark.sql.shuffle.partitions")), math.ceil(size / PORTION_BYTES))
    dealt = docs.withColumn("portion", F.pmod(F.xxhash64("doc_id"), F.lit(portions)))

    def asked(docs: pa.Table) -> pa.Table:
        """A portion's different runs by range: the lower half of their hashes, and what is known of
        each: 1 if it is a block of the index, 2 if several documents have it."""
        portion, own = docs["portion"][0].as_py(), Portion(docs)
        start, names = own.runs(block)
        places, low, high, number = _distinct(names, own.doc[start])
        known = (low != high).astype(np.uint8) * np.uint8(2)
        known[number[own.place[start] % block == 0]] |= np.uint8(1)
        names = names[places]
        return _table([(r, portion, names[k].astype(np.uint32).tobytes(), known[k].tobytes())
                       for r, k in _dealt(names, portions)], "range", "portion")

    def hits(rows: pa.Table) -> pa.Table:
        """To each portion its runs that at least two documents have, one of them as a block."""
        r, names, known = rows["range"][0].as_py(), _read(rows["names"], np.uint32), _read(rows["more"], np.uint8)
        everything, flags = np.concatenate(names), np.concatenate(known)
        order = np.argsort(everything)
        starts = np.flatnonzero(np.append(True, everything[order[1:]] != everything[order[:-1]]))
        several = np.diff(np.append(starts, len(order))) > 1
        flags = np.bitwise_or.reduceat(flags[order], starts)
        shared = everything[order[starts]][(flags & 1 > 0) & (several | (flags & 2 > 0))]
        found = [(p, r, own[np.isin(own, shared)].tobytes(), b"") for p, own in zip(rows["portion"].to_pylist(), names)]
        return _table([row for row in found if row[2]], "portion", "range")

    def extended(docs: pa.Table, found: pa.Table) -> pa.Table:
        """The different windows around a portion's hits, each with the smallest document that has it."""
        if not len(docs) or not len(found):
            return _table([], "range", "portion")
        portion, own = docs["portion"][0].as_py(), Portion(docs)
        start, names = own.runs(block)
        # Range and lower half together tell what was hit.
        hit = np.zeros(len(own.first) + 1, np.int64)
        wanted = dict(zip(found["range"].to_pylist(), _read(found["names"], np.uint32)))
        for r, k in _dealt(names, portions):
            if r in wanted:
                hit[start[k[np.isin(names[k].astype(np.uint32), wanted[r])]] + 1] = 1
        before = np.cumsum(hit)
        start, names = own.runs(length)
        near = before[start + length - block + 1] > before[start]
        start, names = start[near], names[near]
        places, low, _, _ = _distinct(names, own.doc[start])
        # The range comes from a second hash, so that a name has more bits the more ranges there are.
        second = run_hashes(own.second, length)[start[places]]
        names = names[places]
        return _table([(r, portion, names[k].tobytes(), low[k].tobytes()) for r, k in _dealt(second, portions)], "range", "portion")

    def earlier(rows: pa.Table) -> pa.Table:
        """To each portion its windows that a document before all of its own has."""
        r, names, low = rows["range"][0].as_py(), _read(rows["names"], np.uint64), _read(rows["more"], np.int64)
        places, least, _, number = _distinct(np.concatenate(names), np.concatenate(low))
        out, at = [], 0
        for portion, own, docs in zip(rows["portion"].to_pylist(), names, low):
            held = own[least[number[at:at + len(own)]] < docs]
            at += len(own)
            if len(held):
                out.append((portion, r, held.tobytes(), b""))
        return _table(out, "portion", "range")

    def cleaned(docs: pa.Table, found: pa.Table) -> pa.Table:
        """The portion's documents without the windows that an earlier document has."""
        own = Portion(docs)
        start, names = own.runs(length)
        _, low, _, number = _distinct(names, own.doc[start])
        gone = own.doc[start] > low[number]
        if len(found):
            gone |= np.isin(names, np.concatenate(_read(found["names"], np.uint64)))
        edges = np.zeros(len(own.first) + 1, np.int32)
        np.add.at(edges, start[gone], 1)
        np.add.at(edges, start[gone] + length, -1)
        removed = np.cumsum(edges)[:-1] > 0
        spans, kept = [], []
        for text, size, end in zip(docs["text"], own.sizes.tolist(), own.ends.tolist()):
            words, mask = text.as_py().split(), removed[end - size:end]
            turns = np.flatnonzero(np.diff(np.concatenate([[False], mask, [False]]).astype(np.int8))).tolist()
            spans.append([{"start": a, "length": b - a} for a, b in zip(turns[::2], turns[1::2])])
            bounds = [0, *turns, size]
            kept.append(b" ".join([w for a, b in zip(bounds[::2], bounds[1::2]) for w in words[a:b]]))
        return pa.table({"doc_id": docs["doc_id"], "n_words": pa.array(own.sizes), "spans": pa.array(
            spans, pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())]))), "kept": pa.array(kept, pa.binary())})

    to_range, to_portion = (f"{a} long, {b} long, names binary, more binary" for a, b in (("range", "portion"), ("portion", "range")))

    def in_portion(found: DataFrame, work: Callable, schema: str) -> DataFrame:
        return dealt.groupBy("portion").cogroup(found.groupBy("portion")).applyInArrow(releasing(work), schema)

    asking = dealt.groupBy("portion").applyInArrow(releasing(asked), to_range)
    hit = asking.groupBy("range").applyInArrow(hits, to_portion)
    windows = in_portion(hit, extended, to_range).groupBy("range").applyInArrow(earlier, to_portion)
    return in_portion(windows, cleaned, f"doc_id long, n_words long, spans {_SPANS}, kept binary")
