import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from examflow.llm import whitening

KINDS = "vec_id long, embedding array<float>, label int, deviation string"


def whitened(spark, tmp_path, rows):
    spark.createDataFrame(rows, KINDS).write.mode("overwrite").parquet(str(tmp_path / "embeddings.parquet"))
    return whitening.whitened_embeddings(spark, str(tmp_path)).orderBy("vec_id", "component").collect()


@pytest.mark.parametrize("width", [5, 48])
def test_matches_the_eigenvectors_of_the_covariance(spark, tmp_path, width):
    draw = np.random.default_rng(width)
    rows = (draw.standard_normal((400, width)) * np.linspace(1, 3, width)).astype(np.float32)
    rows[50:90] = rows[0]  # copies count once in the fit, but each gets its result
    found = whitened(spark, tmp_path, [(i, x.tolist(), 1, "clash") for i, x in enumerate(rows)])
    x = np.floor(64 * rows.astype(np.float64))
    fit = np.unique(x, axis=0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    size = min(16, width)
    values, axes = values[::-1], axes[:, ::-1][:, :size]
    want = (x - fit.mean(axis=0)) @ axes / np.sqrt(values[:size])
    got = np.array([r.whitened for r in found]).reshape(len(rows), size)
    got = got * np.sign((got * want).sum(axis=0))
    assert np.abs(got - want).max() < 1e-8
    assert np.allclose([r.explained for r in found[:size]], values[:size] / values.sum(), rtol=1e-9)
    assert found[0].identity_error < 1e-9 and found[0].n == len(fit) == 360
    sums = [int(s) for s in (fit + whitening.OFFSET).sum(axis=0)]
    first = [int(c) + whitening.OFFSET for c in x[7]]
    assert found[7 * size].deviation == sum((len(fit) * a - s) ** 2 for a, s in zip(first, sums))


def test_unusable_rows_and_flat_directions(spark, tmp_path):
    rows = [(1, [1.0, 0.0, 2.0], 1, None), (2, [2.0, 0.0, 4.0], None, None), (None, [4.0, 0.0, 8.0], 1, None),
            (3, None, 1, None), (4, [1.0, None, 2.0], 1, None), (5, [math.nan, 0.0, 2.0], 1, None),
            (6, [math.inf, 0.0, 2.0], 1, None), (1, [1.0, 0.0, 2.0], 1, None)]
    found = whitened(spark, tmp_path, rows)
    assert [r.vec_id for r in found] == [None, 1, 1, 2]  # one direction of variance, so one component
    assert {r.component for r in found} == {1} and {r.n for r in found} == {3}
    assert found[0].explained == pytest.approx(1)


@pytest.mark.parametrize("rows", [[], [(1, None, 1, None)], [(1, [1.0, 2.0], 1, None)], [(1, [], 1, None)]])
def test_nothing_to_whiten(spark, tmp_path, rows):
    assert whitened(spark, tmp_path, rows) == []


def test_large_sums_stay_exact():
    centre = whitening.Centre(10**12, (10**18, 5), 0)
    from pyarrow import array
    assert centre.deviations(array([[10**6, 0]])) == [25]
    assert centre.deviations(array([[0, 0]])) == [None]
