import os
from collections import defaultdict

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from strata.llm import packing
from tests.llm.made_up import SCHEMA, documents

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_every_token_lies_in_one_place(spark):
    rows = documents() + [(500, "H̱ İ <|ENDOFTEXT|> a<|endoftext|>b ABC., x,y. É. \x1c\x85 z", None, None, 0, "", None)]
    pieces = packing.pack(spark.createDataFrame(rows, SCHEMA).coalesce(2), FILE, capacity=256).collect()
    whole = Tokenizer.from_file(FILE)
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append(p)
    for doc_id, text, *_ in rows:
        want = whole.encode(text or "", add_special_tokens=False).ids + [2]
        parts = sorted(by_doc[doc_id], key=lambda p: p.start)
        assert [p.start for p in parts] == np.cumsum([0] + [p.length for p in parts[:-1]]).tolist()
        assert {p.doc_tokens for p in parts} == {len(want)}
        assert np.frombuffer(b"".join(bytes(p.ids) for p in parts), "<u4").tolist() == want
    for parts in by_sequence.values():
        parts.sort(key=lambda p: p.offset)
        assert [p.offset for p in parts] == np.cumsum([0] + [p.length for p in parts[:-1]]).tolist()
        total = sum(p.length for p in parts)
        assert total <= 256 and total & (total - 1) == 0


def test_forgotten_words_are_learned_again(monkeypatch):
    monkeypatch.setattr(packing.WordTokenizer, "most_words", 40)
    words, whole = packing.WordTokenizer(FILE), Tokenizer.from_file(FILE)
    texts = [r[1] or "" for r in documents()] * 2
    for k in range(0, len(texts), 5):
        part = texts[k:k + 5]
        assert [x.tolist() for x in words.encode(pa.array(part))] == [whole.encode(x, add_special_tokens=False).ids for x in part]


def test_marks_after_every_character():
    words, whole = packing.WordTokenizer(FILE), Tokenizer.from_file(FILE)
    seen = [c for c in map(chr, range(33, 0x11000)) if c.isprintable()]
    texts = [" ".join(f"ab{c}{end} {c}{end} x{c}y{end}" for c in seen[k:k + 50]) for k in range(0, len(seen), 50) for end in ".,"]
    for text, found in zip(texts, words.encode(pa.array(texts))):
        assert found.tolist() == whole.encode(text, add_special_tokens=False).ids


def test_balanced_windows():
    sizes = [int(x) for x in np.random.default_rng(1).integers(1, 200, 120)]
    windows = packing.balance(sizes, 7)
    assert sorted(i for w in windows for i in w) == list(range(120))
    sums = [sum(sizes[i] for i in w) for w in windows]
    assert max(sums) - min(sums) <= 5


def test_window_count_rises_beyond_capacity():
    windows = packing.windows_for([6, 6, 6, 6, 1], 10)
    assert len(windows) == 4 and max(sum([6, 6, 6, 6, 1][i] for i in w) for w in windows) <= 10
    assert packing.windows_for([], 10) == [[]]


def test_no_documents(spark):
    assert packing.pack(spark.createDataFrame([], SCHEMA), FILE).count() == 0
