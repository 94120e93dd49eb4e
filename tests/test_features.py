"""Splits and standardisation of the regressors' design."""

import pytest
from pyspark.sql import functions as F

from ecopanel.operators.features import mean_baseline_metrics, scaler_apply, scaler_fit, split_rows


def _design(spark, rows):
    # Made-up design rows: (target, country, year, label, features, split).
    return spark.createDataFrame(rows, "target string, country string, year int, label double, features array<double>, split string")


def test_scaler_uses_train_rows_only(spark):
    rows = [("gdp", "c", y, 0.0, [float(v)] + [1.0] * 6, "train") for y, v in zip([1, 2, 3], [1, 2, 3])]
    rows.append(("gdp", "c", 4, 0.0, [4.0] + [1.0] * 6, "test"))
    design = _design(spark, rows)
    sc = {r.pos: r for r in scaler_fit(design).collect()}
    assert sc[0].mean == pytest.approx(2.0)
    assert sc[0].scale == pytest.approx(0.816497, abs=1e-6)
    assert sc[1].scale == 1.0 and sc[0].feature == "annual_co2_emissions_tonnes_log"
    applied = {r.year: r.scaled for r in scaler_apply(design, scaler_fit(design)).collect()}
    assert applied[4][0] == pytest.approx(2.449490, abs=1e-6)
    assert applied[1][1] == 0.0


def test_split_shares_and_partition_independence(spark):
    keys = spark.range(100_000).select(
        F.lit("gdp").alias("target"), F.concat(F.lit("c"), (F.col("id") % 997).cast("string")).alias("country"),
        (F.col("id") / 997).cast("int").alias("year"), F.lit(1.0).alias("label"),
        F.array(*[F.lit(0.0)] * 7).alias("features"),
    )
    a = split_rows(keys)
    shares = {r.split: r["count"] / 100_000 for r in a.groupBy("split").count().collect()}
    assert abs(shares["train"] - 0.80) < 0.01 and abs(shares["test"] - 0.16) < 0.01 and abs(shares["val"] - 0.04) < 0.01
    b = split_rows(keys.repartition(13))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_mean_baseline(spark):
    rows = [("gdp", "c", y, float(v), [0.0] * 7, s) for y, v, s in [(1, 1, "train"), (2, 3, "train"), (3, 6, "test")]]
    m = {r.split: r for r in mean_baseline_metrics(_design(spark, rows)).collect()}
    assert m["train"].mae == pytest.approx(1.0) and m["test"].mse == pytest.approx(16.0)
