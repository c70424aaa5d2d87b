"""Counting greedy longest-match pieces with one pass of an automaton, without building the pieces."""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from strata.llm.batches import id_and_text, slices

_OPEN: dict[str, "PieceCounter"] = {}


class PieceCounter:
    """A trie over byte strings, closed by failure links into an automaton.

    A node stands for the bytes read since the last finished piece. Where no child fits the next
    byte, the longest piece at the start of those bytes is finished ("popped") and the remaining
    bytes are read again from the root; the failure link leads to where that ends and ``popped``
    says how many pieces it finished. So each byte costs one step, and the result is that of
    taking the longest piece each time. Every single byte must be in the vocabulary.
    """

    def __init__(self, pieces: Iterable[bytes]):
        children: list[dict[int, int]] = [{}]
        parent, byte, depth, final = [0], [0], [0], [False]
        for piece in pieces:
            node = 0
            for b in piece:
                if b not in children[node]:
                    children[node][b] = len(children)
                    children.append({})
                    parent.append(node)
                    byte.append(b)
                    depth.append(depth[node] + 1)
                    final.append(False)
                node = children[node][b]
            final[node] = node > 0
        if len(children[0]) < 256 or not all(final[n] for n in children[0].values()):
            raise ValueError("every single byte must be a piece")
        size = len(children)
        self.step = np.zeros((size, 256), np.int32)
        self.done = np.zeros((size, 256), np.uint8)
        fail, popped = np.zeros(size, np.int32), np.zeros(size, np.int64)
        for node in sorted(range(size), key=depth.__getitem__):
            if node:
                if final[node]:
                    fail[node], popped[node] = 0, 1
                else:
                    up = parent[node]
                    # A node's failure is its parent's, read on by the node's own byte.
                    fail[node] = self.step[fail[up], byte[node]]
                    popped[node] = popped[up] + self.done[fail[up], byte[node]]
                self.step[node] = self.step[fail[node]]
                self.done[node] = popped[node] + self.done[fail[node]]
            for b, child in children[node].items():
                self.step[node, b], self.done[node, b] = child, 0
        self.rest = np.zeros(size, np.int64)
        for node in sorted(range(1, size), key=depth.__getitem__):
            self.rest[node] = popped[node] + self.rest[fail[node]]

    def count(self, words: list[bytes]) -> np.ndarray:
        """The number of pieces of each word; all words advance by a byte at a time."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        order = np.argsort(-sizes, kind="stable")
        data = np.frombuffer(b"".join(words), np.uint8)
        begin, longest_first = (np.cumsum(sizes) - sizes)[order], sizes[order]
        state, total = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
        for k in range(int(sizes.max(initial=0))):
            live = int(np.searchsorted(-longest_first, -k, "left"))
            at, b = state[:live], data[begin[:live] + k]
            total[:live] += self.done[at, b]
            state[:live] = self.step[at, b]
        out = np.empty_like(total)
        out[order] = total + self.rest[state]
        return out


def vocabulary(path: str) -> list[bytes]:
    """The byte strings of a rank file: lines of a base64 string and a number."""
    with open(path, "rb") as lines:
        return [base64.b64decode(line.split()[0]) for line in lines if line.strip()]


def count_tokens(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """``doc_id, n_words, n_tokens`` for every document's whole text.

    Words are runs without ASCII white space. Each is read with one space before it and split
    greedily: from its start, always the longest string of the vocabulary. Null and empty texts
    have no words. Repeated rows give repeated results, no rows none.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if vocabulary_path not in _OPEN:
            _OPEN[vocabulary_path] = PieceCounter(vocabulary(vocabulary_path))
        counter = _OPEN[vocabulary_path]
        for batch in slices(batches):
            split = [(x or "").encode().split() for x in batch["text"].to_pylist()]
            number: dict[bytes, int] = {}
            index = [np.fromiter((number.setdefault(w, len(number)) for w in words), np.int64, len(words)) for words in split]
            pieces = counter.count([b" " + w for w in number])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([len(i) for i in index], pa.int64()),
                 pa.array([int(pieces[i].sum()) for i in index], pa.int64())], ["doc_id", "n_words", "n_tokens"])

    return id_and_text(docs).mapInArrow(run, "doc_id long, n_words long, n_tokens long")
