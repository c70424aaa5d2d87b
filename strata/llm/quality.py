"""Text quality rules: counts that every document gets, then a cascade that stops at the first rule broken."""

from __future__ import annotations

import re
import time
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.batches import id_and_text, slices

_NO_SYMBOL = bytes(b for b in range(256) if b not in b"#*$%&|<>")
_NO_LEAD = bytes(b for b in range(256) if 128 <= b < 192)
#: All but the first bytes of characters below U+0800. Scripts that write no spaces between words lie above.
_NO_SPACED = bytes(b for b in range(256) if 128 <= b < 192 or b >= 224)


class Text:
    """One text and what the rules need of it, each part worked out when first asked for."""

    def __init__(self, text: str | None):
        self.data = (text or "").encode()

    @cached_property
    def words(self) -> list[bytes]:
        return self.data.split()

    @cached_property
    def lines(self) -> list[bytes]:
        return [x for x in self.data.split(b"\n") if x.strip()]

    @cached_property
    def word_chars(self) -> int:
        return len(b"".join(self.words).translate(None, _NO_LEAD))

    @cached_property
    def spaced_chars(self) -> int:
        """Characters in words of scripts that part words with spaces."""
        return len(b"".join(self.words).translate(None, _NO_SPACED))

    @cached_property
    def symbols(self) -> int:
        return len(self.data.translate(None, _NO_SYMBOL))

    @cached_property
    def repeated_lines(self) -> int:
        return len(self.lines) - len(set(self.lines))

    def repeated_words(self, window: int = 5) -> int:
        """Words inside runs of ``window`` words that occur at least twice, the first run included."""
        n = len(self.words) - window + 1
        if n < 2:
            return 0
        number: dict[bytes, int] = {}
        ids = np.fromiter((number.setdefault(w, len(number)) for w in self.words), np.int64, len(self.words))
        codes, size = ids[:n], len(number)
        for k in range(1, window):
            if size * len(number) >= 1 << 62:
                distinct, codes = np.unique(codes, return_inverse=True)
                size = len(distinct)
            codes = codes * len(number) + ids[k:n + k]
            size *= len(number)
        order = np.argsort(codes, kind="stable")
        same = codes[order[1:]] == codes[order[:-1]]
        if not same.any():
            return 0
        starts = np.zeros(len(ids) + 1, np.int64)
        hit = np.union1d(order[1:][same], order[:-1][same])
        starts[hit] += 1
        starts[hit + window] -= 1
        return int((np.cumsum(starts[:-1]) > 0).sum())


@dataclass(frozen=True)
class Rule:
    """``rejects`` tells whether a text breaks the rule."""

    name: str
    rejects: Callable[[Text], bool]


def _share(part: int, whole: int) -> float:
    return part / whole if whole else 0.0


_URL = re.compile(rb"https?://|www\.")
_ENDS = tuple(b".!?:;\"')|" [i:i + 1] for i in range(9))

#: What running text does not do: the limits leave room for tables, lists and code.
RULES = (
    Rule("symbols", lambda t: t.symbols > 0.3 * len(t.words)),
    Rule("word length", lambda t: t.word_chars < 2 * len(t.words) or (t.word_chars > 20 * len(t.words) and t.spaced_chars > 20 * len(t.words))),
    Rule("repeated lines", lambda t: t.repeated_lines > 0.5 * len(t.lines)),
    Rule("links", lambda t: len(_URL.findall(t.data)) > 0.2 * len(t.words)),
    Rule("words with letters", lambda t: sum(map(bytes.isdigit, t.words)) > 0.5 * len(t.words)),
    Rule("cut lines", lambda t: _share(sum(x.rstrip().endswith((b"...", "…".encode())) for x in t.lines), len(t.lines)) > 0.3),
    Rule("few distinct words", lambda t: len(t.words) >= 50 and len(set(t.words)) < 0.05 * len(t.words) ** 0.9),
)


@dataclass(frozen=True)
class Base:
    """Counts that every text gets. One with fewer than ``least_words`` words, or more than ``most_repeated``
    percent of them in repeated five-word runs, meets no further rule."""

    least_words: int = 10
    most_repeated: int = 20

    def counts(self, text: Text) -> tuple[int, int, int, int, int, bool]:
        """Words, their characters, symbols, repeated lines, repeated words, and whether the text fails."""
        n, repeated = len(text.words), text.repeated_words()
        failed = n < self.least_words or 100 * repeated > self.most_repeated * n
        return n, text.word_chars, text.symbols, text.repeated_lines, repeated, failed


def order_rules(docs: DataFrame, rules: tuple[Rule, ...] = RULES, sample_rows: int = 2000, base: Base = Base()) -> list[Rule]:
    """The rules by rejections per second of work, as measured on about ``sample_rows`` documents.

    Each rule is timed as the cascade runs it: on texts that pass the base, whose counts are known by then.
    The order changes how long the cascade takes and which of several broken rules is named, never which
    documents pass."""
    share = min(1.0, sample_rows / max(1, docs.count()))

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spent, hits = [0.0] * len(rules), [0] * len(rules)
        for batch in slices(batches):
            for value in batch["text"]:
                text = Text(value.as_py())
                if base.counts(text)[-1]:
                    continue
                for k, rule in enumerate(rules):
                    began = time.perf_counter()
                    hits[k] += rule.rejects(text)
                    spent[k] += time.perf_counter() - began
        yield pa.RecordBatch.from_pydict({"rule": list(range(len(rules))), "seconds": spent, "hits": hits})

    found = id_and_text(docs).sample(share, seed=11).mapInArrow(measure, "rule long, seconds double, hits long").groupBy(
        "rule").agg(F.sum("seconds"), F.sum("hits")).collect()
    gain = {r[0]: r[2] / max(r[1], 1e-9) for r in found}
    return [rules[k] for k in sorted(range(len(rules)), key=lambda k: (-gain.get(k, 0.0), k))]


def judge(docs: DataFrame, rules: Iterable[Rule], base: Base = Base()) -> DataFrame:
    """Per document ``doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, kept, broken_rule``.

    Words are runs without ASCII white space, and all counts cover the whole text. Documents that
    pass ``base`` meet ``rules`` in the given order until one rejects them; ``broken_rule`` names it.
    A null text counts as empty. Repeated rows give repeated results, no rows none. Columns other
    than ``doc_id`` and ``text`` play no part, whatever their names.
    """
    rules = tuple(rules)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = []
            for value in batch["text"]:
                text = Text(value.as_py())
                counts = base.counts(text)
                broken = None if counts[-1] else next((r.name for r in rules if r.rejects(text)), None)
                rows.append((*counts, not counts[-1] and broken is None, broken))
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), [pa.int64()] * 5 + [pa.bool_()] * 2 + [pa.string()])]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *columns], names)

    names = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
             "broken_rule"]
    kinds = ["long"] * 6 + ["boolean"] * 2 + ["string"]
    return id_and_text(docs).mapInArrow(run, ", ".join(map(" ".join, zip(names, kinds))))
