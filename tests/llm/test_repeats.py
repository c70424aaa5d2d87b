import hashlib

import numpy as np
import pytest

from strata.llm import repeats
from tests.llm.made_up import SCHEMA, documents


def expected(rows, length):
    """What stays of each document, from the definition: compare every string with all earlier ones."""
    seen, out = set(), {}
    for doc_id, text in sorted((r[0], (r[1] or "").encode()) for r in rows):
        strings = [text[i:i + length] for i in range(len(text) - length + 1)]
        gone = bytearray(len(text))
        for i, s in enumerate(strings):
            if s in seen:
                gone[i:i + length] = b"\1" * length
        seen.update(strings)
        runs = bytes(gone).replace(b"\0", b" ").split()
        out[doc_id] = (len(text), sum(gone), len(runs), bytes(b for b, g in zip(text, gone) if not g))
    return out


@pytest.mark.parametrize("length", [50, 33])
def test_equals_comparison_of_all_strings(spark, length):
    rows = documents()
    found = repeats.remove_repeats(spark.createDataFrame(rows, SCHEMA), length).collect()
    got = {r.doc_id: (r.n_bytes, sum(s.length for s in r.spans), len(r.spans), bytes(r.kept)) for r in found}
    assert len(found) == len(rows) and got == expected(rows, length)
    assert sum(v[1] for v in got.values()) > 1000


def test_no_documents(spark):
    assert repeats.remove_repeats(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("piece", [64, 101, 1000])
def test_stretches_do_not_depend_on_where_a_piece_ends(monkeypatch, piece):
    data = np.random.default_rng(5).integers(97, 101, 5000).astype(np.uint8)
    ends = np.array([700, 730, 731, 2400, 5000])
    whole = repeats.stretches(data, ends, 50)
    monkeypatch.setattr(repeats, "_PIECE", piece)
    assert [x.tolist() for x in repeats.stretches(data, ends, 50)] == [x.tolist() for x in whole]


def test_merged_transforms_are_sorted():
    rng = np.random.default_rng(3)
    texts = [rng.integers(1, 4, n).astype(np.uint8) for n in (200, 35, 90)]
    depth = 9
    orders = [repeats.suffix_order(t, depth) for t in texts]
    rows, interval = repeats.merge_transforms([repeats.transform(t, o) for t, o in zip(texts, orders)], depth)
    prefixes = [bytes(np.resize(np.roll(t, -i), depth)) for t, o in zip(texts, orders) for i in o]
    merged = [prefixes[r] for r in rows]
    assert merged == sorted(prefixes)
    assert [a == b for a, b in zip(merged, merged[1:])] == (interval[1:] == interval[:-1]).tolist()


def test_digest_columns(spark, tmp_path):
    from strata.llm import queries

    rows = documents(2)
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    want = {(i, n, g, s, hashlib.sha256(k).hexdigest()) for i, (n, g, s, k) in expected(rows, 50).items()}
    assert {tuple(r) for r in queries.remove_repeated_passages(spark, str(tmp_path)).collect()} == want
