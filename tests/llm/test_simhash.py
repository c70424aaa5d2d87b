import xxhash

from strata.llm import components, simhash
from strata.llm.components import connected_components
from tests.llm.made_up import SCHEMA, documents


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def reachable(ids, linked):
    """The smallest id reachable from each, by spreading it until nothing changes."""
    low = {i: i for i in ids}
    while True:
        new = {i: min(low[j] for j in ids if j == i or linked(i, j)) for i in ids}
        if new == low:
            return low
        low = new


def test_groups_equal_comparison_of_all_pairs(spark):
    rows = documents()
    prints = {r[0]: plain_fingerprint(r[1]) for r in rows}
    low = reachable(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 4)
    got = simhash.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {(r.doc_id, r.fingerprint, r.component_id) for r in got} == {(i, f"{p:016x}", low[i]) for i, p in prints.items()}
    assert len(got) == len(rows)


def test_every_close_pair_is_found(spark):
    import random

    rng = random.Random(5)
    centres = [rng.getrandbits(64) for _ in range(20)]
    values = {c for c in centres}
    for c in centres:
        for flips in range(1, 7):
            values.add(c ^ sum(1 << b for b in rng.sample(range(64), flips)))
    signed = {v: v - (1 << 64) if v >> 63 else v for v in values}
    frame = spark.createDataFrame([(s,) for s in signed.values()], "bits long")
    for distance in (0, 1, 4, 5):
        got = {frozenset(r) for r in simhash.near_fingerprints(frame, distance).collect()}
        want = {frozenset((signed[a], signed[b])) for a in values for b in values if a < b and (a ^ b).bit_count() <= distance}
        assert got == want


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 101), (101, 101), (101, 100)]
    got = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert got == {**{i: 0 for i in range(41)}, 100: 100, 101: 100}


def test_no_documents(spark):
    assert simhash.near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_no_table_of_links_passes_through_the_driver(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)], "node long, other long")
    prints = spark.createDataFrame([(0,), (1,), (255,)], "bits long")
    for frame in (components._smallest_neighbour(links), simhash.near_fingerprints(prints)):
        frame.collect()
        plan = frame._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Broadcast" not in plan
