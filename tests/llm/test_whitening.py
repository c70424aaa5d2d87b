from decimal import Decimal

import numpy as np
import pytest

from strata.llm import whitening

SCHEMA = "vec_id long, v array<long>, component string, n string"


def expected(x, components):
    """Whitened vectors (up to their sign) and explained shares from numpy's eigenvectors."""
    centred = x - x.mean(0)
    values, vectors = np.linalg.eigh(centred.T @ centred / len(x))
    order = np.argsort(-values)[:components]
    return np.abs(centred @ vectors[:, order] / np.sqrt(values[order])), values[order] / values.sum()


@pytest.mark.parametrize("dimensions, scale", [(6, 1), (20, 1), (5, 1 << 30)])
def test_equals_eigenvectors_of_the_covariance(spark, dimensions, scale):
    rng = np.random.default_rng(dimensions)
    x = np.floor(rng.normal(size=(700, dimensions)) * np.linspace(300, 900, dimensions)).astype(int) * scale + 100_000
    rows = [(i, v.tolist(), "clash", None) for i, v in enumerate(x)]
    found = whitening.whiten(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    kept = min(8, dimensions)
    want, share = expected(x.astype(float), kept)
    assert len(found) == len(x) * kept
    sums = [int(s) for s in x.astype(object).sum(0)]
    for r in found:
        assert abs(abs(r.whitened) - want[r.vec_id, r.component - 1]) < 1e-7
        assert abs(r.explained / share[r.component - 1] - 1) < 1e-9 and r.identity_error < 1e-9 and r.n == len(x)
    for r in found[::97]:
        assert r.deviation == Decimal(sum((len(x) * int(c) - s) ** 2 for c, s in zip(x[r.vec_id], sums)))


def test_odd_rows(spark):
    rng = np.random.default_rng(1)
    good = [(i % 9 or None, rng.integers(-50, 50, 4).tolist(), None, None) for i in range(60)]
    odd = [(100, None, None, None), (101, [], None, None), (102, [1, None, 2, 3], None, None), (103, [1, 2, 3], None, None),
           (104, [1 << 60, 0, 0, 0], None, None)]
    found = whitening.whiten(spark.createDataFrame(good + odd, SCHEMA)).collect()
    assert len(found) == 60 * 4 and {r.n for r in found} == {60} and not {r.vec_id for r in found} & set(range(100, 105))


def test_directions_without_difference_are_no_components(spark):
    rng = np.random.default_rng(2)
    a = rng.integers(-50, 50, 80).tolist()
    rows = [(i, [x, 2 * x, 7, y], None, None) for i, (x, y) in enumerate(zip(a, reversed(a)))]
    assert {r.component for r in whitening.whiten(spark.createDataFrame(rows, SCHEMA)).collect()} == {1, 2}
    for same in ([(1, [5, 5], None, None)] * 3, []):
        assert whitening.whiten(spark.createDataFrame(same, SCHEMA)).count() == 0


def test_repeated_singular_values():
    x = np.diag([5.0, 5.0, 5.0, 2.0, 0.0, 0.0])
    small, right = whitening.bidiagonalise(lambda v: x.T @ (x @ v), 6)
    assert np.allclose(np.linalg.svd(small)[1], [5, 5, 5, 2, 0, 0], atol=1e-9) and np.allclose(right.T @ right, np.eye(6))
    assert np.allclose(np.tril(small, -1), 0) and np.allclose(np.triu(small, 2), 0)


def test_embeddings_table(spark, data_dir):
    from strata.llm import queries

    found = queries.whiten_embeddings(spark, f"{data_dir}/odd").toPandas()
    table = spark.read.parquet(f"{data_dir}/odd/embeddings.parquet").toPandas()
    table = table[[v is not None and all(c is not None and np.isfinite(c) for c in v) for v in table.embedding]]
    x = np.floor(1024 * np.array(table.embedding.tolist(), float)) + 100_000
    want, share = expected(x, 8)
    got = found.sort_values(["vec_id", "component", "whitened"])
    assert len(got) == 8 * len(x) and got.identity_error.max() < 1e-9 and str(got.deviation.dtype) == "int64"
    assert np.allclose(np.sort(np.abs(got[got.component == 3].whitened)), np.sort(want[:, 2]), atol=1e-7)
    assert np.allclose(got.groupby("component").explained.first(), share)
