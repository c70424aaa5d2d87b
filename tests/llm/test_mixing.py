import numpy as np
import pytest

from strata.llm import mixing

SCHEMA = "doc_id long, source string, size long, target string, block long"


def test_water_fill():
    assert mixing.water_fill([100, 100, 100], [3, 1, 2], 450) == [200, 250 / 3, 500 / 3]
    assert mixing.water_fill([10, 1000], [3, 1], 1515) == [20, 1495]
    assert mixing.water_fill([0, 0], [1, 1], 0) == [0, 0]


def test_permutation_hits_every_place_once():
    for size in (1, 2, 3, 64, 1000):
        places = mixing.permuted(np.arange(size), size, 9)
        assert sorted(places.tolist()) == list(range(size))
    assert mixing.permuted(np.arange(1000), 1000, 9).tolist() != list(range(1000))


def test_draws_use_every_slot_once():
    slots = [1000, 0, 37, 5000]
    next_slot = [0] * 4
    for draw in mixing.shard_draws(slots, 512):
        assert [d[0] for d in draw] == next_slot
        next_slot = [n + d[1] for n, d in zip(next_slot, draw)]
    assert next_slot == slots


def test_sources_come_near_their_targets(spark):
    rng = np.random.default_rng(2)
    names = ["b", "a", None, "é", "Z", ""]
    rows = [(i, names[min(5, int(rng.exponential(1.5)))], int(rng.integers(0, 900)), "clash", 1) for i in range(600)]
    rows += [(600, "long", 200_000, "", 1), (601, "tiny", 3, "", 1), (602, "none", None, "", 1), (603, "none", 0, "", 1)]
    mixed = mixing.mix(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {(r.doc_id, r.source, r.size) for r in mixed} == {(r[0], r[1], r[2] or 0) for r in rows} and len(mixed) == len(rows)
    for source in {r.source for r in mixed}:
        own = [r for r in mixed if r.source == source]
        assert {r.source_size for r in own} == {sum(r.size for r in own)}
        assert sum(r.taken for r in own) == pytest.approx(own[0].target, abs=mixing.BLOCK_WORDS)
    assert all(r.taken <= 2 * r.size for r in mixed)
    assert all(r.taken == sum(x.length for x in r.runs or []) for r in mixed)
    assert sum({r.source: r.target for r in mixed}.values()) == pytest.approx(1.5 * sum(r.size for r in mixed))
    again = mixing.mix(spark.createDataFrame(rows[::-1], SCHEMA)).collect()
    assert {(r.doc_id, r.taken) for r in again} == {(r.doc_id, r.taken) for r in mixed}


def test_no_documents(spark):
    assert mixing.mix(spark.createDataFrame([], SCHEMA)).count() == 0
