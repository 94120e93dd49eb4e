"""Correlation and least-squares statistics on known values."""

import math

import pytest

from ecopanel.operators.compare import fitted_line, regression_table


def _table(spark, pairs):
    df = spark.createDataFrame([("a", float(x), float(y)) for x, y in pairs], "g string, x double, y double")
    return regression_table(df, ["g"]).collect()[0]


def test_known_fit(spark):
    r = _table(spark, zip([1, 2, 3, 4, 5], [2, 4, 5, 4, 5]))
    assert r.n == 5
    assert r.slope == pytest.approx(0.6)
    assert r.intercept == pytest.approx(2.2)
    assert r.r == pytest.approx(0.774597, abs=1e-6)
    assert r.stderr == pytest.approx(0.282843, abs=1e-6)
    assert r.p_value == pytest.approx(0.124027, abs=1e-6)
    assert r.equation == "y = 0.60000000x + 2.20"
    assert r.r_rounded == 0.77


def test_constant_x_gives_null(spark):
    r = _table(spark, [(1, 2), (1, 3), (1, 5)])
    assert r.r is None and r.slope is None and r.p_value is None and r.equation is None


def test_one_pair_gives_null(spark):
    r = _table(spark, [(1, 2)])
    assert r.r is None and r.stderr is None and r.p_value is None


def test_two_pairs_have_no_p_value(spark):
    r = _table(spark, [(1, 2), (2, 3)])
    assert r.r == pytest.approx(1.0) and r.p_value is None and r.stderr is None


def test_fitted_line(spark):
    pairs = spark.createDataFrame([("a", 1.0, 2.0), ("a", 2.0, 4.0), ("a", 3.0, 6.5)], "g string, x double, y double")
    fits = regression_table(pairs, ["g"])
    rows = fitted_line(pairs, fits, ["g"]).orderBy("x").collect()
    for row in rows:
        assert math.isclose(row.fitted, row.slope * row.x + row.intercept)
