"""Whitened embeddings against a direct solution of the eigenproblem."""

import numpy as np
import pytest

from leadflow.llm import whitening


def _scatter(x):
    centred = x - x.mean(axis=0)
    return centred.T @ centred


@pytest.mark.parametrize(("width", "rows"), [(1, 4), (3, 2), (6, 50), (40, 300)])
def test_updates_follow_the_scatter(width, rows):
    x = np.random.default_rng(width).integers(-90, 90, (rows, width))
    x[:, -1] = x[:, 0] * 2  # no variance in one direction
    x[rows // 2:rows // 2 + 5] = x[0]
    parts = [whitening.Spectrum.empty(width) for _ in range(3)]
    for i, row in enumerate(x):
        parts[i % 2].add(row)
    for part in parts[1:]:
        parts[0].combine(part)
    found = parts[0]
    assert found.n == rows and (np.diff(found.values) >= 0).all()
    assert found.vectors.T @ found.vectors == pytest.approx(np.eye(width), abs=1e-12)
    assert (found.vectors * found.values) @ found.vectors.T == pytest.approx(_scatter(x), abs=1e-8 * np.trace(_scatter(x)))


def test_secular_roots():
    d, z = np.array([0.0, 1.0, 1.0 + 1e-9, 50.0]), np.array([1e-6, 3.0, 1e-3, 2.0])
    origin, offset = whitening.secular_roots(d, z)
    roots = d[origin] + offset
    assert (roots >= d).all() and (roots[:-1] <= d[1:]).all()
    assert np.sort(roots) == pytest.approx(np.linalg.eigvalsh(np.diag(d) + np.outer(z, z)), rel=1e-12, abs=1e-12)


def test_whitened_rows(spark):
    rng = np.random.default_rng(3)
    x = (rng.normal(size=(300, 6)) * [1, 9, 4, 2, 6, 3]).astype(int)
    rows = [(i, r.tolist()) for i, r in enumerate(x)] + [(900 + i, x[5].tolist()) for i in range(400)]  # one hot vector
    rows += [(None, x[1].tolist()), (2000, None), (2001, [1, 2])]
    found = whitening.whiten(spark.createDataFrame(rows, "vec_id long, x array<long>")).collect()
    used = np.unique(x, axis=0)
    n, sums = len(used), used.sum(axis=0)
    values, vectors = np.linalg.eigh(_scatter(used) / n)
    assert len(found) == 4 * 701 and {r.n for r in found} == {n}
    for c in range(1, 5):
        part = sorted((r for r in found if r.component == c and r.vec_id is not None), key=lambda r: r.vec_id)[:300]
        expected = (x - sums / n) @ vectors[:, -c] / np.sqrt(values[-c])
        got = np.array([r.whitened for r in part])
        assert np.minimum(abs(got - expected).max(), abs(got + expected).max()) < 1e-9
        assert part[0].explained == pytest.approx(values[-c] / values.sum(), rel=1e-12) and part[0].identity_error < 1e-9
        assert [r.deviation for r in part] == [int(((n * v - sums) ** 2).sum()) for v in x]


def test_tables_without_variance(spark):
    schema = "vec_id long, x array<long>"
    for rows in ([], [(1, None)], [(1, [3, 4]), (2, [3, 4])]):
        assert whitening.whiten(spark.createDataFrame(rows, schema)).count() == 0
    line = whitening.whiten(spark.createDataFrame([(1, [3, 4]), (2, [5, 4]), (3, [2 ** 40, 4])], schema)).collect()
    assert {r.component for r in line} == {1} and line[0].deviation is None


def test_unusable_vectors(spark):
    rows = [([1.0, None],), ([float("nan")],), ([float("inf")],), ([],), (None,), ([0.5, -0.001],)]
    found = spark.createDataFrame(rows, "v array<float>").select(whitening.whole_components("v").alias("x")).collect()
    assert [r.x for r in found] == [None] * 5 + [[128, -1]]
