import hashlib
import random

import numpy as np
import pytest

from strata.llm import passages
from tests.llm.made_up import SCHEMA, documents, words


def expected(rows, length):
    """What stays of each document, from the definition: compare every window with all earlier documents."""
    seen, out, waiting, last = set(), {}, [], None
    for doc_id, text in sorted(((r[0], (r[1] or "").encode().split()) for r in rows), key=lambda x: (x[0] is None, x[0])):
        if doc_id != last:
            seen.update(waiting)
            waiting, last = [], doc_id
        windows = [tuple(text[i:i + length]) for i in range(len(text) - length + 1)]
        gone = bytearray(len(text))
        for i, window in enumerate(windows):
            if window in seen:
                gone[i:i + length] = b"\1" * length
        waiting += windows
        runs = bytes(gone).replace(b"\0", b" ").split()
        kept = b" ".join(w for w, g in zip(text, gone) if not g)
        out.setdefault(doc_id, []).append((len(text), sum(gone), len(runs), kept))
    return {k: sorted(v) for k, v in out.items()}


def got(found):
    out = {}
    for r in found.collect():
        out.setdefault(r.doc_id, []).append((r.n_words, sum(s.length for s in r.spans), len(r.spans), bytes(r.kept)))
    return {k: sorted(v) for k, v in out.items()}


def shared_passages(seed=4):
    """Made-up documents in which one passage stands in most texts, each time in other surroundings."""
    rng = random.Random(seed)
    long, short = words(rng, 130), words(rng, 50)
    rows = [(i, f"{words(rng, rng.randint(0, 70))} {long} {words(rng, rng.randint(0, 70))}") for i in range(0, 120, 2)]
    rows += [(i, f"{words(rng, rng.randint(0, 70))}\t {short}\n{words(rng, 30)}") for i in range(1, 60, 2)]
    rows += [(200 + i, " ".join(long.split()[i:i + 49 + i % 3])) for i in range(0, 80, 7)]
    rows += [(300, "a " * 300), (301, "a " * 400), (302, "b " * 60), (5, rows[0][1]), (5, rows[0][1]), (None, rows[1][1]), (None, rows[1][1])]
    return [(i, t, "en", "web", 0, "clash", None) for i, t in rows]


@pytest.mark.parametrize("length", [50, 7])
def test_equals_comparison_of_all_windows(spark, length):
    rows = documents() + [(1000 + (r[0] or 0), *r[1:]) for r in shared_passages() if r[0] is not None]
    found = got(passages.remove_passages(spark.createDataFrame(rows, SCHEMA), length))
    assert found == expected(rows, length)
    assert sum(x[1] for v in found.values() for x in v) > 1000


def test_repeated_and_missing_ids(spark):
    rows = shared_passages()
    assert got(passages.remove_passages(spark.createDataFrame(rows, SCHEMA))) == expected(rows, 50)


def test_no_documents(spark):
    assert passages.remove_passages(spark.createDataFrame([], SCHEMA)).count() == 0


def test_a_run_has_one_hash_wherever_it_stands():
    rng = np.random.default_rng(2)
    data = rng.integers(0, 1 << 62, 60).astype(np.uint64)
    again = np.concatenate([data[20:], data[:45]])
    for width in (1, 2, 3, 25, 40):
        assert passages.run_hashes(again, width)[0] == passages.run_hashes(data, width)[20]
        assert len(np.unique(passages.run_hashes(data, width))) == len(data) - width + 1
    assert len(passages.run_hashes(data, 61)) == 0


def test_digest_columns(spark, tmp_path):
    from strata.llm import queries

    rows = documents(2)
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    want = {(i, n, g, hashlib.sha256(k).hexdigest()) for i, v in expected(rows, 50).items() for n, g, _, k in v}
    assert {tuple(r) for r in queries.remove_shared_passages(spark, str(tmp_path)).collect()} == want
