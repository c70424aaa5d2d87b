"""Removing passages that an earlier document has too, by merging Burrows-Wheeler transforms.

The corpus is divided twice. Documents are dealt by id into *portions* that a task can hold. Equal
strings must meet whatever portion they lie in, so they are also divided by content: every string
of ``length`` bytes has an *anchor*, the 24 bytes in it with the smallest hash, and equal strings
have equal anchors at equal places. Neighbouring strings with one anchor form a *stretch*, which
goes to the *range* of its anchor's hash. Stretches whose anchor no other document holds can't
repeat and stay where they are. In each range the portions' stretches are sorted portion by
portion into Burrows-Wheeler transforms, and the transforms are merged by refining their
interleaving one symbol per round. What is not told apart after the length of a string is a
repeated interval, and each of its strings learns the smallest document that has it.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.batches import id_and_text, releasing

ANCHOR = 24
#: Bytes that UTF-8 never holds: the end of a stretch, and the mark before an anchor's number.
END, MARK = 0xFE, 0xFF
#: Base of the digits of an anchor's number; none of them is one of the two bytes above.
BASE = 250
PORTION_BYTES = 8 << 20
_PIECE = 1 << 18
_MIX = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xD6E8FEB86659FD93)]


def _loads(data: np.ndarray, first: int, count: int, kind: str = "<u8") -> np.ndarray:
    """The bytes at each of ``count`` neighbouring places, read as one number each."""
    return np.ndarray((count,), kind, data, first, (1,))


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(31)) * _MIX[2]
    return x ^ x >> np.uint64(29)


def _draws(data: np.ndarray, first: int, count: int) -> np.ndarray:
    """A small number for each place, drawn from the 24 bytes there; its last five bits are free."""
    four = _loads(data, first, count + 20, "<u4") * np.uint32(0x9E3779B1)
    four ^= four >> np.uint32(15)
    eight = four[:-4] * np.uint32(0x85EBCA77) + four[4:]
    eight ^= eight >> np.uint32(13)
    sixteen = eight[:-8] * np.uint32(0xC2B2AE3D) + eight[8:]
    found = (sixteen[:count] ^ sixteen[:count] >> np.uint32(16)) * np.uint32(0x27D4EB2F) + eight[16:16 + count]
    found *= np.uint32(0x165667B1)
    return (found ^ found >> np.uint32(15)) & np.uint32(0xFFFFFFE0)


def stretches(data: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(first string, number of strings, anchor's place) of every stretch in ``data``.

    ``data`` holds documents one after the other, which end before the places ``ends``; strings
    never cross them. The leftmost of equal anchors counts. A document's stretches are the same whatever
    stands before it, as a portion's documents may come in another order each time they are read."""
    width, found = length - ANCHOR + 1, []
    last = len(data) - length + 1
    for begin in range(0, max(0, last), _PIECE):
        n = min(_PIECE, last - begin)
        least, span = _draws(data, begin, n + width - 1), 1
        while span < width:
            # The free bits count how far behind the place the smallest number so far was drawn.
            step = min(span, width - span)
            least = np.minimum(least[:-step], least[step:] + np.uint32(step))
            span += step
        anchor = np.arange(n, dtype=np.int32) + (least & np.uint32(31)).astype(np.int32)
        new = np.empty(n + 1, bool)
        new[0] = new[n] = True
        np.not_equal(anchor[1:], anchor[:-1], out=new[1:n])
        low, high = np.searchsorted(ends, [begin, begin + n - 1], "right")
        whole = np.ones(n, bool)
        for end in ends[low:high + 1].tolist():
            from_, to = max(0, end - length + 1 - begin), max(0, end - begin)
            whole[from_:to] = False
            new[from_:to + 1] = True
        starts = np.flatnonzero(new)
        count = np.diff(starts)
        starts = starts[:-1]
        real = whole[starts]
        starts, count = starts[real], count[real]
        piece = starts + begin, count, anchor[starts].astype(np.int64) + begin
        if found and len(starts) and len(found[-1][0]):
            first, before, place = found[-1]
            if place[-1] == piece[2][0] and first[-1] + before[-1] == piece[0][0]:
                # A stretch that goes on from one piece to the next is one stretch.
                before[-1] += count[0]
                piece = tuple(x[1:] for x in piece)
        found.append(piece)
    if not found:
        return tuple(np.empty(0, np.int64) for _ in range(3))
    return tuple(np.concatenate(x) for x in zip(*found))


class Portion:
    """Documents of one portion as one run of bytes, with the stretches of all."""

    def __init__(self, docs: pa.Table, length: int):
        texts = docs["text"].combine_chunks()
        self.ids = docs["doc_id"].fill_null(np.iinfo(np.int64).max).to_numpy()
        chunks = [x.as_py() or b"" for x in texts]
        self.sizes = np.fromiter(map(len, chunks), np.int64, len(chunks))
        self.ends = np.cumsum(self.sizes)
        around = length - ANCHOR
        padded = np.frombuffer(b"".join([bytes(around), *chunks, bytes(around + 8)]), np.uint8)
        self.data = padded[around:-around - 8]
        self.near = np.ndarray((max(0, len(padded) - length - around + 1), length + around), np.uint8, padded, 0, (1, 1))
        self.first, self.count, self.anchor = stretches(self.data, self.ends, length)
        self.doc = self.ids[np.searchsorted(self.ends, self.first, "right")] if len(self.first) else self.first
        a, b, c = (_loads(padded, around + k, len(self.data) + 1 - ANCHOR if len(self.first) else 0)[self.anchor] for k in (0, 8, 16))
        self.hash = _mixed(a * _MIX[0] + _mixed(b * _MIX[1] + c * _MIX[3]))

    def sides(self, chosen: np.ndarray, length: int) -> np.ndarray:
        """What stands before and after the anchor of the chosen stretches, each a row of fixed width."""
        width = length - ANCHOR
        out, column = np.empty((len(chosen), 2 * width), np.uint8), np.arange(width, dtype=np.uint8)
        for begin in range(0, len(chosen), 1 << 14):
            rows = chosen[begin:begin + (1 << 14)]
            near, part = self.near[self.anchor[rows]], out[begin:begin + len(rows)]
            before = (self.anchor[rows] - self.first[rows]).astype(np.uint8)[:, None]
            after = (self.first[rows] + self.count[rows] - 1 + width - self.anchor[rows]).astype(np.uint8)[:, None]
            part[:, :width] = np.where(column < width - before, np.uint8(END), near[:, :width])
            part[:, width:] = np.where(column >= after, np.uint8(END), near[:, length:])
        return out

    def with_hash(self, wanted: np.ndarray) -> np.ndarray:
        """The stretches whose anchor's hash is wanted."""
        table, mask = np.zeros(1 << 22, bool), np.uint64((1 << 22) - 1)
        table[wanted & mask] = True
        likely = np.flatnonzero(table[self.hash & mask])
        return likely[np.isin(self.hash[likely], wanted)]


def _names(hashes: np.ndarray, sides: np.ndarray) -> np.ndarray:
    """A 64-bit name of each stretch's whole content."""
    padded = np.zeros((len(sides), -(-sides.shape[1] // 8) * 8), np.uint8)
    padded[:, :sides.shape[1]] = sides
    name = hashes.copy()
    for column in padded.view(np.uint64).T:
        name = _mixed((name ^ column) * _MIX[0] + _MIX[1])
    return name


def _ranges(hashes: np.ndarray, ranges: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)).astype(np.int64)


def _dealt(range_of: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(range_of, kind="stable")
    if len(order):
        for rows in np.split(order, np.flatnonzero(np.diff(range_of[order])) + 1):
            yield int(range_of[rows[0]]), rows


def _packed(*arrays: np.ndarray) -> bytes:
    return zstandard.compress(b"".join(np.ascontiguousarray(a).tobytes() for a in arrays), 1)


def _unpacked(data: bytes, count: int, *kinds) -> list[np.ndarray]:
    raw, at, out = zstandard.decompress(data), 0, []
    for kind in map(np.dtype, kinds):
        out.append(np.frombuffer(raw, kind, count, at))
        at += kind.itemsize * count
    return out


def _table(rows: list[tuple[int, int, int, bytes]], to: str, by: str) -> pa.Table:
    columns = list(zip(*rows)) or [()] * 4
    return pa.table({to: pa.array(columns[0], pa.int64()), by: pa.array(columns[1], pa.int64()),
                     "items": pa.array(columns[2], pa.int64()), "data": pa.array(columns[3], pa.binary())})


def suffix_order(text: np.ndarray, depth: int) -> np.ndarray:
    """Places of ``text``, read in a circle, by their next ``depth`` symbols at least."""
    n = len(text)
    circle = np.concatenate([text, np.resize(text, 8)])
    key, known = _loads(circle, 0, n, ">u8").astype(np.uint64), 8
    while True:
        order = np.argsort(key)
        if known >= depth:
            return order
        rank = np.empty(n, np.uint64)
        rank[order] = np.concatenate([[0], np.cumsum(key[order[1:]] != key[order[:-1]])])
        key = rank << np.uint64(32) | np.roll(rank, -(known % n))
        known *= 2


def transform(text: np.ndarray, order: np.ndarray) -> np.ndarray:
    """The Burrows-Wheeler transform for suffixes in ``order``: the four symbols before each, as one number."""
    circle = np.concatenate([np.resize(text[::-1], 4)[::-1], text])
    return _loads(circle, 0, len(text), ">u4")[order].astype(np.uint64)


def merge_transforms(transforms: list[np.ndarray], depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Interleave the rows of several Burrows-Wheeler transforms by their first ``depth`` symbols.

    Returns, for each merged row, its row among the transforms put one after the other, and the
    number of its interval of rows with equal first ``depth`` symbols. A round sorts the merged
    rows stably by the four symbols before each of them: from an order by ``h`` symbols this makes
    one by ``h + 4``. Every transform keeps its own order, so no suffix is compared again; only
    which transform comes next is refined, and where an interval falls apart the common prefix ends.
    """
    symbols = np.concatenate(transforms) << np.uint64(32)
    kind = np.uint8 if len(transforms) <= 256 else np.uint16 if len(transforms) <= 65536 else np.int64
    source = np.repeat(np.arange(len(transforms), dtype=kind), [len(t) for t in transforms])
    interval, place = np.zeros(len(symbols), np.int32), np.arange(len(symbols), dtype=np.uint64)
    for step in [depth % 4] * (depth % 4 > 0) + [4] * (depth // 4):
        key = np.empty_like(symbols)
        key[np.argsort(source, kind="stable")] = symbols & np.uint64((1 << 32 + 8 * step) - (1 << 32))
        key |= place
        key.sort()
        order = (key & np.uint64(0xFFFFFFFF)).astype(np.int64)
        key >>= np.uint64(32)
        inner, source = interval[order], source[order]
        interval[0] = 0
        np.cumsum((key[1:] != key[:-1]) | (inner[1:] != inner[:-1]), dtype=np.int32, out=interval[1:])
    rows = np.empty(len(symbols), np.int64)
    rows[np.argsort(source, kind="stable")] = np.arange(len(symbols))
    return rows, interval


def first_holders(hashes: np.ndarray, sides: np.ndarray, docs: np.ndarray, length: int,
                  transform_rows: int = 4096) -> np.ndarray:
    """For every string of every stretch the smallest document that holds it.

    A stretch is its anchor's hash, its sides, and its smallest document. The result has a row per
    stretch and a column for each place where a string may start, from ``length - 24`` bytes before
    the anchor up to the anchor itself; places without a string hold the largest integer."""
    width = length - ANCHOR
    known, number = np.unique(hashes, return_inverse=True)
    digits = max(1, math.ceil(math.log(max(2, len(known)), BASE) + 1e-9))
    code = np.full((len(hashes), digits + 1), MARK, np.uint8)
    for d in range(digits):
        code[:, d + 1] = number // BASE ** d % BASE
    full = np.concatenate([sides[:, :width], code, sides[:, width:], np.full((len(sides), 1), END, np.uint8)], 1)
    used = full != END
    used[:, -1] = True
    # A string that starts ``k`` places behind the first possible one has ``k`` bytes after the anchor.
    column = np.arange(width + 1)
    starts = used[:, :width + 1] & (column <= (sides[:, width:] != END).sum(1)[:, None])
    slots = np.full(full.shape, -1, np.int32)
    slots[:, :width + 1] = np.where(starts, np.arange(len(sides))[:, None] * (width + 1) + column, -1)
    depth = width + digits + 1
    transforms, owners = [], []
    for begin in range(0, len(sides), transform_rows):
        part = slice(begin, begin + transform_rows)
        text = full[part][used[part]]
        order = suffix_order(text, depth)
        transforms.append(transform(text, order))
        owners.append(slots[part][used[part]][order])
    rows, interval = merge_transforms(transforms, depth)
    slot = np.concatenate(owners)[rows]
    real = slot >= 0
    slot, interval = slot[real], interval[real]
    edges = np.flatnonzero(np.append(True, interval[1:] != interval[:-1]))
    least = np.minimum.reduceat(docs[slot // (width + 1)], edges)
    out = np.full(len(sides) * (width + 1), np.iinfo(np.int64).max)
    out[slot] = np.repeat(least, np.diff(np.append(edges, len(slot))))
    return out.reshape(-1, width + 1)


def remove_repeats(docs: DataFrame, length: int = 50) -> DataFrame:
    """``doc_id, n_bytes, spans, kept``: each document without what an earlier one has too.

    A byte goes if it is covered by a string of ``length`` bytes that also starts in a document
    with a smaller id. Texts count as UTF-8 bytes, a null text as empty; what is removed is judged
    on the input. ``spans`` lists the removed runs as ``start, length`` and ``kept`` holds the
    remaining bytes. Repeats inside one document stay, and so do both of two rows with equal ids. A document
    without an id counts as the last. No documents give no rows.
    Memory per task follows the size of a portion, one very long text included; a passage that a
    third of all documents share enters its range once per portion.
    """
    if length < ANCHOR + 8:
        raise ValueError(f"length must be at least {ANCHOR + 8}")
    width = length - ANCHOR
    spark = docs.sparkSession
    docs = id_and_text(docs).select("doc_id", F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text"))
    size = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    portions = max(int(spark.conf.get("spark.sql.shuffle.partitions")), math.ceil(size / PORTION_BYTES))
    dealt = docs.withColumn("portion", F.pmod(F.xxhash64("doc_id"), F.lit(portions)))

    def anchors(docs: pa.Table) -> pa.Table:
        """The hashes of a portion's anchors by range; whether two of its documents share one."""
        portion, own = docs["portion"][0].as_py(), Portion(docs, length)
        order = np.lexsort((own.doc, own.hash))
        hashes, ids = own.hash[order], own.doc[order]
        new = np.append(True, hashes[1:] != hashes[:-1])[:len(hashes)]
        starts = np.flatnonzero(new)
        again = ids[np.append(starts[1:], len(ids)) - 1] != ids[starts] if len(starts) else starts.astype(bool)
        hashes = hashes[starts]
        return _table([(r, portion, len(k), _packed(hashes[k], again[k])) for r, k in _dealt(_ranges(hashes, portions))],
                      "range", "portion")

    def shared(rows: pa.Table) -> pa.Table:
        """The anchors of a range that at least two documents hold, for each portion that has them."""
        r, found = rows["range"][0].as_py(), [
            _unpacked(d, n, np.uint64, bool) for n, d in zip(rows["items"].to_pylist(), rows["data"].to_pylist())]
        hashes = np.sort(np.concatenate([*(f[0] for f in found), *(f[0][f[1]] for f in found)]))
        common = np.unique(hashes[1:][hashes[1:] == hashes[:-1]])
        out = []
        for portion, (own, _) in zip(rows["portion"].to_pylist(), found):
            kept = own[np.isin(own, common, assume_unique=True)]
            if len(kept):
                out.append((portion, r, len(kept), _packed(kept)))
        return _table(out, "portion", "range")

    def candidates(docs: pa.Table, hits: pa.Table) -> pa.Table:
        """A portion's different stretches with shared anchors, with their smallest and largest document."""
        if not len(docs) or not len(hits):
            return _table([], "range", "portion")
        portion, own = docs["portion"][0].as_py(), Portion(docs, length)
        common = np.concatenate([_unpacked(d, n, np.uint64)[0] for n, d in zip(hits["items"].to_pylist(), hits["data"].to_pylist())])
        chosen = own.with_hash(common)
        sides = own.sides(chosen, length)
        hashes, ids = own.hash[chosen], own.doc[chosen]
        names = _names(hashes, sides)
        order = np.lexsort((ids, names))
        starts = np.flatnonzero(np.append(True, names[order[1:]] != names[order[:-1]]))
        first, last = order[starts], order[np.append(starts[1:], len(order)) - 1]
        hashes, sides, low, high = hashes[first], sides[first], ids[first], ids[last]
        return _table([(r, portion, len(k), _packed(hashes[k], low[k], high[k], sides[k])) for r, k in _dealt(_ranges(hashes, portions))],
                      "range", "portion")

    def judged(rows: pa.Table) -> pa.Table:
        """Merge a range's transforms; to each portion, its strings that some earlier document holds.

        Equal stretches of several portions enter once. The range is merged in parts of some
        thousand stretches, again by their anchors."""
        r, portion = rows["range"][0].as_py(), np.repeat(rows["portion"].to_numpy(), rows["items"].to_numpy())
        hashes, low, high, sides = (np.concatenate(x) for x in zip(*[
            _unpacked(d, n, np.uint64, np.int64, np.int64, f"V{2 * width}") for n, d in zip(rows["items"].to_pylist(), rows["data"].to_pylist())]))
        sides = sides.view(np.uint8).reshape(-1, 2 * width)
        names, out = _names(hashes, sides), []
        parts = max(1, len(names) >> 15)
        for _, part in _dealt(_ranges(_mixed(hashes * _MIX[1]), parts)):
            _, first, same = np.unique(names[part], return_index=True, return_inverse=True)
            least = np.full(len(first), np.iinfo(np.int64).max)
            np.minimum.at(least, same, low[part])
            holders = first_holders(hashes[part[first]], sides[part[first]], least, length)[same]
            stretch, place = np.nonzero(holders < high[part, None])
            held, stretch = holders[stretch, place], part[stretch]
            new = (stretch[1:] != stretch[:-1]) | (place[1:] != place[:-1] + 1) | (held[1:] != held[:-1])
            starts = np.flatnonzero(np.append(True, new)[:len(stretch)])
            runs = np.diff(np.append(starts, len(stretch))).astype(np.uint8)
            out.append((portion[stretch[starts]], names[stretch[starts]], held[starts], place[starts].astype(np.uint8), runs))
        to, *found = (np.concatenate(x) for x in zip(*out))
        return _table([(p, r, len(k), _packed(*(x[k] for x in found))) for p, k in _dealt(to)], "portion", "range")

    def cleaned(docs: pa.Table, hits: pa.Table) -> pa.Table:
        """The portion's documents without the strings that an earlier document holds."""
        own = Portion(docs, length)
        gone = np.zeros(len(own.data) + 1, np.int32)
        if len(hits):
            name, held, place, run = (np.concatenate(x) for x in zip(*[
                _unpacked(d, n, np.uint64, np.int64, np.uint8, np.uint8) for n, d in zip(hits["items"].to_pylist(), hits["data"].to_pylist())]))
            order = np.argsort(name, kind="stable")
            name, held, place, run = name[order], held[order], place[order].astype(np.int64), run[order].astype(np.int64)
            parts = np.array_split(np.arange(len(own.hash)), max(1, len(own.hash) // 65536))
            for part in parts:
                names = _names(own.hash[part], own.sides(part, length))
                low, high = np.searchsorted(name, names, "left"), np.searchsorted(name, names, "right")
                count = high - low
                stretch = np.repeat(part, count)
                hit = np.repeat(low - np.cumsum(count) + count, count) + np.arange(len(stretch))
                right = held[hit] < own.doc[stretch]
                stretch, hit = stretch[right], hit[right]
                start = own.anchor[stretch] - width + place[hit]
                np.add.at(gone, start, 1)
                np.add.at(gone, start + run[hit] - 1 + length, -1)
        removed = np.cumsum(gone, out=gone)[:len(own.data)] > 0
        spans, kept = [], []
        for size, end in zip(own.sizes.tolist(), own.ends.tolist()):
            text, mask = own.data[end - size:end], removed[end - size:end]
            turns = np.flatnonzero(np.diff(np.concatenate([[False], mask, [False]]).astype(np.int8)))
            spans.append([{"start": int(a), "length": int(b - a)} for a, b in zip(turns[::2], turns[1::2])])
            kept.append(text[~mask].tobytes() if len(turns) else text.tobytes())
        return pa.table({"doc_id": docs["doc_id"], "n_bytes": pa.array(own.sizes), "spans": pa.array(
            spans, pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())]))), "kept": pa.array(kept, pa.binary())})

    to_range, to_portion = (f"{a} long, {b} long, items long, data binary" for a, b in (("range", "portion"), ("portion", "range")))

    def in_portion(hits: DataFrame, work: Callable, schema: str) -> DataFrame:
        return dealt.groupBy("portion").cogroup(hits.groupBy("portion")).applyInArrow(releasing(work), schema)

    common = dealt.groupBy("portion").applyInArrow(releasing(anchors), to_range).groupBy("range").applyInArrow(shared, to_portion)
    hits = in_portion(common, candidates, to_range).groupBy("range").applyInArrow(releasing(judged), to_portion)
    return in_portion(hits, cleaned, "doc_id long, n_bytes long, spans array<struct<start: long, length: long>>, kept binary")
