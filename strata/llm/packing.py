"""Packing tokenized documents into training sequences by Karmarkar-Karp differencing."""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from strata.llm.batches import id_and_text, release_memory, slices

#: Sequences are balanced among so many at a time.
GROUP_WINDOWS = 16
_OPEN: dict[str, "WordTokenizer"] = {}


class WordTokenizer:
    """A tokenizer whose tokens never span white space, asked for each distinct word only once.

    For such a tokenizer a text's ids are those of its words, one after the other."""

    #: Beyond so many known words the rarer half is forgotten.
    most_words = 500_000
    #: At most so many are remembered from one task to the next.
    lasting_words = 250_000

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.mark = ";"
        self.mark_id, = self._ids(self.mark)
        vocabulary = self.tokenizer.get_vocab()
        self.closing = np.zeros(max(vocabulary.values()) + 1, bool)
        self.closing[[n for token, n in vocabulary.items() if token.endswith("</w>")]] = True
        self._start()

    def _start(self) -> None:
        self.number: dict[bytes, int] = {}
        self.ids, self.used = np.empty(1 << 20, np.uint32), 0
        self.first, self.count, self.seen = (np.zeros(1 << 18, np.int32) for _ in range(3))

    @classmethod
    def shared(cls, path: str) -> "WordTokenizer":
        """The Python worker's one instance, whose known words serve all tasks that it runs."""
        return _OPEN.setdefault(path, cls(path)) if path not in _OPEN else _OPEN[path]

    def forget(self, most: int) -> None:
        """Keep the ``most`` words seen most often; all, if there are no more."""
        known = len(self.number)
        if known <= most:
            return
        kept = np.sort(np.argpartition(-self.seen[:known], most)[:most])
        words, ids, counts, seen = list(self.number), self._of(kept), self.count[kept], self.seen[kept]
        self._start()
        self._add([words[n] for n in kept.tolist()], ids, counts)
        self.seen[:most] = seen // 2

    def _add(self, words: list[bytes], ids: np.ndarray, counts: np.ndarray) -> None:
        """Remember new words, whose ids stand one after the other in ``ids``."""
        n, total = len(self.number), len(ids)
        while self.used + total > len(self.ids):
            self.ids = np.concatenate([self.ids, np.empty_like(self.ids)])
        while n + len(words) > len(self.first):
            self.first, self.count, self.seen = (
                np.concatenate([x, np.zeros_like(x)]) for x in (self.first, self.count, self.seen))
        self.ids[self.used:self.used + total] = ids
        self.first[n:n + len(words)] = self.used + np.cumsum(counts) - counts
        self.count[n:n + len(words)] = counts
        self.used += total
        self.number.update(zip(words, range(n, n + len(words))))

    def _of(self, index: np.ndarray) -> np.ndarray:
        """The ids of the words with these numbers, one after the other."""
        count = self.count[index]
        ends = np.cumsum(count)
        return self.ids[np.repeat(self.first[index] - ends + count, count) + np.arange(ends[-1] if len(ends) else 0)]

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)

    def _learn(self, words: list[bytes]) -> None:
        """Ask for new words, very many in one text, and remember their ids."""
        # ASCII letters and a closing mark are tokens of their own, so such words are put together from the two.
        closed = [w for w in words if w[-1:] in (b".", b",") and w[:-1].isalpha()]
        new = {w for w in set(words).difference(closed).union([w[:-1] for w in closed], [b".", b","] if closed else []) if w not in self.number}
        special = [w for w in new if b"<|" in w]
        letters = [w for w in new if w.decode().isalpha()]
        others = list(new.difference(special, letters))
        # A run of letters ends with a token that closes it. Other words are parted by a mark.
        waiting = [(letters[k:k + 8192], " ") for k in range(0, len(letters), 8192)]
        waiting += [(others[k:k + 8192], f" {self.mark} ") for k in range(0, len(others), 8192)] + [([w], "") for w in special]
        while waiting:
            part, between = waiting.pop()
            found = self._ids(between.join([w.decode() for w in part]))
            if len(part) == 1:
                ends, counts = np.empty(0, np.int64), np.array([len(found)])
            elif between == " ":
                ends = np.flatnonzero(self.closing[found])
                counts = np.diff(ends, prepend=-1)
            else:
                ends = np.flatnonzero(found == self.mark_id)
                counts = np.diff(ends, prepend=-1, append=len(found)) - 1
            if len(counts) == len(part):
                self._add(part, found if between == " " else np.delete(found, ends), counts)
            else:
                # A letter that becomes a letter and an accent, or a word with the mark: it is found by halving.
                waiting += [(part[::2], between), (part[1::2], between)]
        if closed:
            index = np.fromiter((self.number[x] for w in closed for x in (w[:-1], w[-1:])), np.int64, 2 * len(closed))
            self._add(closed, self._of(index), self.count[index].reshape(-1, 2).sum(1))

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each text. Words are split and told apart by Arrow, so only different ones reach Python."""
        if len(self.number) > self.most_words:
            self.forget(self.most_words // 2)
        # The tokenizer ignores case. Special tokens and combining accents are looked at before that.
        as_is = pc.match_substring_regex(texts, r"<\||[\x{0300}-\x{037F}]")
        split = pc.ascii_split_whitespace(pc.if_else(as_is, texts, pc.ascii_lower(texts)))
        words = split.flatten().dictionary_encode()
        known = words.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        numbers = np.fromiter(map(self.number.get, known, repeat(-1)), np.int64, len(known))
        new = np.flatnonzero(numbers < 0)
        if len(new):
            self._learn(known[new].tolist())
            numbers[new] = np.fromiter(map(self.number.__getitem__, known[new]), np.int64, len(new))
        self.seen[numbers] += 1
        index = numbers[words.indices.to_numpy()]
        ends = np.concatenate([[0], np.cumsum(self.count[index], dtype=np.int64)])
        bounds = split.offsets.to_numpy() - split.offsets[0].as_py()
        return np.split(self._of(index), ends[bounds[1:-1]]) if len(texts) else []


def balance(sizes: list[int], windows: int) -> list[list[int]]:
    """Deal items into windows of nearly equal sums: each window's item numbers.

    Every item starts as a partial partition of its own. The two with the largest imbalance are
    merged, the fullest window of one with the emptiest of the other, until one is left."""
    heap = [(-size, i, [size] + [0] * (windows - 1), [(i,)] + [()] * (windows - 1)) for i, size in enumerate(sizes)]
    heapq.heapify(heap)
    while len(heap) > 1:
        _, tie, sums, items = heapq.heappop(heap)
        _, _, others, more = heapq.heappop(heap)
        merged = sorted(zip(map(int.__add__, sums, reversed(others)), zip(items, reversed(more))), key=lambda x: -x[0])
        heapq.heappush(heap, (merged[-1][0] - merged[0][0], tie, [m[0] for m in merged], [m[1] for m in merged]))

    def flat(node: tuple) -> Iterator[int]:
        stack = [node]
        while stack:
            x = stack.pop()
            if isinstance(x, int):
                yield x
            else:
                stack.extend(x)

    return [sorted(flat(x)) for x in heap[0][3]] if heap else [[] for _ in range(windows)]


def windows_for(sizes: list[int], capacity: int) -> list[list[int]]:
    """Balanced windows of whole items; their count rises as long as one exceeds the capacity."""
    if any(s > capacity for s in sizes):
        raise ValueError("an item is larger than the capacity")
    count = max(1, -(-sum(sizes) // capacity))
    while True:
        found = balance(sizes, count)
        if all(sum(sizes[i] for i in w) <= capacity for w in found):
            return found
        count += 1


Piece = tuple[int, int, int]  # document number, start, length


def fill(pieces: list[Piece], windows: int, capacity: int) -> list[list[Piece]]:
    """Balanced windows of pieces whose lengths add up to all windows' capacity, each filled exactly.

    After balancing, what a window has too much is cut off and moved to those with room."""
    found = [[pieces[i] for i in w] for w in balance([p[2] for p in pieces], windows)]
    spare: list[Piece] = []
    for window in found:
        over = sum(p[2] for p in window) - capacity
        while over > 0:
            doc, start, length = window.pop()
            cut = min(over, length)
            spare.append((doc, start + length - cut, cut))
            if cut < length:
                window.append((doc, start, length - cut))
            over -= cut
    for window in found:
        room = capacity - sum(p[2] for p in window)
        while room > 0:
            doc, start, length = spare.pop()
            cut = min(room, length)
            window.append((doc, start, cut))
            if cut < length:
                spare.append((doc, start + cut, length - cut))
            room -= cut
    return found


def _split(pieces: list[Piece], amount: int) -> tuple[list[Piece], list[Piece]]:
    """The first ``amount`` tokens of the pieces, and the rest."""
    for i, (doc, start, length) in enumerate(pieces):
        if amount < length:
            head = [(doc, start, amount)] if amount else []
            return pieces[:i] + head, [(doc, start + amount, length - amount), *pieces[i + 1:]]
        amount -= length
    return pieces, []


def pack(docs: DataFrame, tokenizer_path: str, end_id: int = 2, capacity: int = 4096) -> DataFrame:
    """``doc_id, start, length, ids, doc_tokens, sequence_id, offset``: the pieces of all sequences.

    A document is its text's token ids (none for a null or empty text) and ``end_id``; ``ids`` are
    a piece's ids as unsigned 32-bit little-endian integers. ``capacity`` is a power of two. Each
    task fills sequences of exactly that many tokens, and deals its last tokens into shorter ones
    whose lengths are powers of two, which need no padding either. Documents are cut where a
    sequence is full, long ones also into quarters of a sequence. Nothing is shuffled; sequence
    ids hold the partition's number, so the input should be a stored table, whose partitions stay
    the same when a task is run again. Repeated rows are packed each time; no rows give none.
    """
    names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordTokenizer.shared(tokenizer_path)
        sequence = TaskContext.get().partitionId() << 33
        held: dict[int, tuple[int | None, np.ndarray]] = {}
        waiting: list[Piece] = []
        tokens = number = 0

        def rows(windows: list[list[Piece]]) -> pa.RecordBatch:
            nonlocal sequence
            out = []
            for window in windows:
                offset = 0
                for doc, start, length in window:
                    doc_id, ids = held[doc]
                    out.append((doc_id, start, length, ids[start:start + length].astype("<u4").tobytes(), len(ids), sequence, offset))
                    offset += length
                sequence += 1
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), kinds)], names)

        for batch in slices(batches, 512):
            found = words.encode(batch["text"].fill_null(""))
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), found):
                held[number] = doc_id, np.append(ids, np.uint32(end_id))
                size = len(ids) + 1
                waiting += [(number, s, min(capacity // 4, size - s)) for s in range(0, size, capacity // 4)]
                tokens, number = tokens + size, number + 1
                while tokens >= GROUP_WINDOWS * capacity:
                    group, waiting = _split(waiting, GROUP_WINDOWS * capacity)
                    tokens -= GROUP_WINDOWS * capacity
                    yield rows(fill(group, GROUP_WINDOWS, capacity))
                    held = {k: held[k] for k in {p[0] for p in waiting}}
        if tokens >= capacity:
            group, waiting = _split(waiting, tokens // capacity * capacity)
            yield rows(fill(group, tokens // capacity, capacity))
        last = []
        for bit in reversed(range(capacity.bit_length() - 1)):
            if tokens % capacity >> bit & 1:
                window, waiting = _split(waiting, 1 << bit)
                last.append(window)
        if last:
            yield rows(last)
        words.forget(words.lasting_words)
        release_memory()

    return id_and_text(docs).mapInArrow(
        run, "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")
