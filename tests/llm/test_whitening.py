"""Whitening against the eigenvectors of the full covariance matrix."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from rowvec.llm.whitening import fit_whitening, identity_error


def table(spark, rows, kind="double"):
    return spark.createDataFrame([(i, r.tolist(), "x") for i, r in enumerate(rows)], f"id int, vector array<{kind}>, total string").repartition(3)


@pytest.mark.parametrize("kind", ["double", "bigint"])
def test_components(spark, kind):
    """A mean far from zero, one constant dimension and one that repeats another."""
    rng = np.random.default_rng(5)
    rows = np.round(rng.standard_normal((300, 12)) * np.arange(1, 13) * 10 + 1e6)
    rows[:, 3], rows[:, 4] = 7, rows[:, 5]
    rows = rows.astype("int64" if kind == "bigint" else float)
    df = table(spark, rows, kind)
    model = fit_whitening(df, components=12)
    centred = rows - rows.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / len(rows))
    assert (model.n, [float(s) for s in model.sums]) == (300, rows.sum(axis=0).tolist())
    assert len(model.components) == 10  # two dimensions add nothing
    np.testing.assert_allclose(model.deviations**2, values[::-1][:10], rtol=1e-10)
    np.testing.assert_allclose(np.abs(np.sum(model.components * vectors.T[::-1][:10], axis=1)), 1, rtol=1e-12)
    np.testing.assert_allclose(model.variance, values.sum(), rtol=1e-12)
    assert identity_error(df, model) < 1e-9
    got = {r.id: r.w for r in df.union(df.select("id", F.lit(None), "total").limit(1).withColumn("id", F.lit(-1)))
           .select("id", model.transform(F.col("vector")).alias("w")).collect()}
    assert got.pop(-1) is None
    want = centred @ model.components.T / model.deviations
    np.testing.assert_allclose([got[i] for i in range(300)], want, atol=1e-9)


def test_equal_deviations_are_all_found(spark):
    """Directions of equal deviation: products from one start see only one of them."""
    rows = np.concatenate([np.eye(6), -np.eye(6)]) * 3
    model = fit_whitening(table(spark, rows), components=6)
    np.testing.assert_allclose(model.deviations**2, np.full(6, 18 / 12), rtol=1e-12)
    assert identity_error(table(spark, rows), model) < 1e-12


def test_small_tables(spark):
    one = table(spark, np.ones((2, 4)))
    assert fit_whitening(one.limit(0)) is None
    model = fit_whitening(one)
    assert (model.n, len(model.components), identity_error(one, model)) == (2, 0, 0.0)
    assert [r.w for r in one.select(model.transform(F.col("vector")).alias("w")).collect()] == [[], []]
