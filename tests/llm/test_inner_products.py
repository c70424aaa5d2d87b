import numpy as np
import pytest

from strata.llm import inner_products


def best(vectors, query_ids, k):
    out = set()
    for q in query_ids:
        scores = sorted((-int(np.dot(vectors[q], v)), i) for i, v in vectors.items() if i != q)
        out |= {(q, rank + 1, i, -s) for rank, (s, i) in enumerate(scores[:k])}
    return out


@pytest.mark.parametrize("cell", [1 << 15, 64])
def test_equals_all_products(spark, monkeypatch, cell):
    monkeypatch.setattr(inner_products, "CELL_VECTORS", cell)
    monkeypatch.setattr(inner_products, "STEP_VECTORS", 16)
    monkeypatch.setattr(inner_products, "CELL_QUERIES", 8)
    rng = np.random.default_rng(1)
    rows = [(i, (rng.normal(size=12) * rng.exponential()).tolist(), "clash") for i in range(300)]
    rows += [(300 + i, rows[20][1], "") for i in range(15)] + [(400 + i, [0.0] * 12, "") for i in range(3)]
    rows += [(500, None, ""), (501, [None] + [1.0] * 11, ""), (502, [float("nan")] * 12, ""), (503, [float("inf")] * 12, ""), (504, [], "")]
    whole = inner_products.whole_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, length string"))
    vectors = {r.vec_id: np.array(r.v, dtype=np.int64) for r in whole.collect()}
    assert set(vectors) == {r[0] for r in rows if r[0] < 500}
    assert vectors[7].tolist() == np.floor(1024 * np.float32(rows[7][1]).astype(float)).tolist()
    got = inner_products.top_k(whole, whole.where("vec_id % 10 = 0"), 10).collect()
    assert {tuple(r) for r in got} == best(vectors, [i for i in vectors if i % 10 == 0], 10)


def test_fewer_vectors_than_asked_for(spark):
    whole = spark.createDataFrame([(0, [1, 2]), (1, [3, -4])], "vec_id long, v array<long>")
    assert [tuple(r) for r in inner_products.top_k(whole, whole.where("vec_id = 0")).collect()] == [(0, 1, 1, -5)]
    assert inner_products.top_k(whole, whole.where("vec_id > 5")).count() == 0
    assert inner_products.top_k(whole.where("vec_id > 5"), whole.where("vec_id > 5")).count() == 0


def test_repeated_ids(spark):
    rows = [(0, [1, 2]), (0, [1, 2]), (5, [9, 0]), (5, [0, 7]), *[(i, [i, 1]) for i in range(6, 20)], (19, [19, 1])]
    whole = spark.createDataFrame(rows, "vec_id long, v array<long>")
    got = [tuple(r) for r in inner_products.top_k(whole, whole.where("vec_id < 6"), 4).collect()]
    assert sorted(r for r in got if r[0] == 0) == [(0, 1, 19, 21), (0, 2, 19, 21), (0, 3, 18, 20), (0, 4, 17, 19)]
    first, second = [(5, 1, 19, 171), (5, 2, 19, 171), (5, 3, 18, 162), (5, 4, 17, 153)], [(5, 1, 0, 14), (5, 2, 0, 14), (5, 3, 6, 7), (5, 4, 7, 7)]
    assert sorted(r for r in got if r[0] == 5) == sorted(first + second)


def test_vectors_of_unequal_size(spark):
    whole = spark.createDataFrame([(0, [1, 2, 3]), (1, [4]), (2, [1, 1]), (3, [0, 0, 0, 9])], "vec_id long, v array<long>")
    got = inner_products.top_k(whole, whole.where("vec_id = 0")).collect()
    assert [tuple(r) for r in got] == [(0, 1, 1, 4), (0, 2, 2, 3), (0, 3, 3, 0)]


def test_large_scores_are_exact(spark):
    big, huge = (1 << 30) + 1, 1 << 32
    whole = spark.createDataFrame([(0, [big, 1]), (1, [big, 0]), (2, [big, 1]), (3, [huge, huge])], "vec_id long, v array<long>")
    got = inner_products.top_k(whole, whole.where("vec_id in (0, 3)")).collect()
    assert [r.score for r in got if r.query_id == 0] == [big * huge + huge, big * big + 1, big * big]
    top = inner_products.exact_products(np.array([[huge], [-huge]]), np.array([huge]), 2.0 ** 64)
    assert top.tolist() == [(1 << 63) - 1, 1 - (1 << 63)]


def test_short_vectors_are_not_sent_to_queries_they_cannot_reach(spark, monkeypatch):
    monkeypatch.setattr(inner_products, "CELL_QUERIES", 4)
    vectors = spark.createDataFrame([(i, [i, 0], float(i)) for i in range(100)], "vec_id long, v array<long>, length double")
    queries = spark.createDataFrame([(i, i, [1, 0], 1.0, 89.5 if i else 0.0) for i in range(40)],
                                    "query long, query_id long, v array<long>, length double, floor double")
    asked, offered = inner_products.deal(queries, vectors, 1)
    assert asked.groupBy("block").count().agg({"count": "max"}).first()[0] <= 8
    sent = {r.block: r["count"] for r in offered.groupBy("block").count().collect()}
    assert sent.pop(0) == 100 and set(sent.values()) == {10}
    found = inner_products._search(queries, vectors.selectExpr("*", "0 AS cell"), np.eye(2), 10, 1).collect()
    assert {r.vec_id for r in found if r["query"] == 7} == set(range(90, 100))
