"""Whitened vectors against a direct computation, on vectors made up for the test."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerflow.llm.whitening import whiten

SCHEMA = "vec_id long, embedding array<float>, x string, key int"


def rows_for(vectors):
    return [(i, None if v is None else [None if c is None else float(c) for c in v], "clash", 1) for i, v in enumerate(vectors)]


@pytest.mark.parametrize("weigh_copies", [True, False])
def test_whitening_equals_a_direct_computation(spark, weigh_copies):
    draw = np.random.default_rng(5)
    base = draw.normal(size=(150, 6)) * [5, 4, 3, 2, 1, 0.5]
    vectors = [*base, *[base[0]] * 80, *base[:20]]
    odd = [None, [1, None, 1, 1, 1, 1], [math.nan] * 6, [math.inf] + [0] * 5, [], [1, 2]]
    got = whiten(spark.createDataFrame(rows_for([*vectors, *odd]), SCHEMA).repartition(7), "vec_id", "embedding", 4, weigh_copies).toPandas()
    x = np.floor(np.array(vectors, dtype=np.float32).astype(float) * 64).astype(int) + 1_000_000
    fit = x if weigh_copies else np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    assert len(got) == 4 * len(vectors) and set(got.n) == {n} and got.identity_error.max() < 1e-6
    for component in range(1, 5):
        rows = got[got.component == component].sort_values("vec_id")
        expected = (x - sums / n) @ axes[:, -component] / math.sqrt(values[-component])
        sign = np.sign(expected[0]) * np.sign(rows.whitened.iloc[0])
        assert np.allclose(rows.whitened * sign, expected, atol=1e-8)
        assert np.allclose(rows.explained, values[-component] / values.sum())
        assert rows.deviation.tolist() == ((n * x - sums) ** 2).sum(axis=1).tolist()


def test_equal_vectors_and_empty_tables_have_no_components(spark):
    same = spark.createDataFrame(rows_for([[1, 2]] * 5), SCHEMA)
    assert whiten(same, "vec_id", "embedding").count() == 0
    assert whiten(same.where(F.lit(False)), "vec_id", "embedding").count() == 0
    assert whiten(spark.createDataFrame(rows_for([None]), SCHEMA), "vec_id", "embedding").count() == 0


def test_deviations_beyond_a_long_are_null(spark):
    rows = whiten(spark.createDataFrame(rows_for([[0, 0], [1e9, 3], [5, 1]]), SCHEMA), "vec_id", "embedding").collect()
    assert rows and all(r.deviation is None for r in rows if r.vec_id == 1)
