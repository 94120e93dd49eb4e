"""Reports without reference SQL, checked against pandas or by their laws."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from ecopanel.operators.quality import duplicate_trade_rows
from ecopanel.plans import quality, reports
from ecopanel.plans.models import ModelChain
from ecopanel.sources.tables import TRADE_SCHEMA


def test_source_null_profile_matches_arrow(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    got = {(r.table_name, r.column_name): (r.n_rows, r.n_null) for r in quality.source_null_profile(spark, folder).collect()}
    for table in ("gdp_data", "global_emissions", "global_trade"):
        t = pq.read_table(f"{folder}/{table}.parquet")
        for name in t.column_names:
            assert got[(table, name)] == (t.num_rows, t.column(name).null_count)


def test_quantile_ranks_within_one_percent(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    t = pq.read_table(f"{folder}/global_trade.parquet", columns=["flow", "trade_usd"]).to_pandas()
    t = t[t.trade_usd.notna()]
    rows = reports.approx_trade_value_quantiles(spark, folder).collect()
    by_flow = {}
    for r in rows:
        vals = np.sort(t[t.flow == r.flow].trade_usd.to_numpy())
        n = len(vals)
        assert r.n == n
        lo = np.searchsorted(vals, r.value, side="left")
        hi = np.searchsorted(vals, r.value, side="right")
        target = r.q * n
        assert lo - 0.01 * n <= target <= hi + 0.01 * n
        by_flow.setdefault(r.flow, []).append((r.q, r.value))
    for vals in by_flow.values():
        vals.sort()
        assert all(a[1] <= b[1] for a, b in zip(vals, vals[1:]))


def test_clustering_assigns_each_country_once(spark, data_dir):
    rows = reports.country_clustering(spark, f"{data_dir}/sf0.01").collect()
    countries = [r.country for r in rows]
    assert len(countries) == len(set(countries)) > 0
    assert {r.cluster for r in rows} <= set(range(4))
    assert all(r.distance >= 0 for r in rows)


@pytest.fixture(scope="module")
def chain(spark, data_dir):
    return ModelChain(spark, f"{data_dir}/sf0.001", epochs=2)


def test_chain_gives_24_comparisons_per_country(chain):
    per_country = {r.country: r["count"] for r in chain.comparison.groupBy("country").count().collect()}
    assert per_country and set(per_country.values()) == {24}


def test_scored_rows_cover_every_future_date(chain):
    scored = chain.scored
    n_wide_future = chain.forecast_wide.where("step > 0").count()
    assert scored.count() == 8 * n_wide_future


def test_bands_differ_between_band_inputs(chain):
    wide = chain.forecast_wide.where("step > 0")
    per_date = wide.groupBy("country", "ds").agg({"gdp": "count"}).collect()
    assert per_date and all(r["count(gdp)"] <= 3 for r in per_date)
    lower = {(r.country, r.ds): r.gdp for r in wide.where("band = 'yhat_lower'").collect()}
    upper = {(r.country, r.ds): r.gdp for r in wide.where("band = 'yhat_upper'").collect()}
    assert any(lower[k] is not None and upper[k] is not None and upper[k] > lower[k] for k in lower)


def test_training_report_columns(chain):
    from ecopanel.operators.regressor import training_report

    report = training_report(chain.design_scored)
    assert report.columns == [
        "target", "n_train", "n_test", "n_val", "train_mse", "test_mse", "test_mae", "test_label_variance",
    ]
    assert report.count() == 8


def test_point_inputs_give_equal_band_predictions(chain):
    from ecopanel.plans.models import score_wide

    scored = score_wide(chain.forecast_wide, chain.scalers, chain.weights, band_inputs="point")
    spread = scored.groupBy("country", "ds", "target").agg({"prediction": "max"}).withColumnRenamed(
        "max(prediction)", "hi"
    ).join(
        scored.groupBy("country", "ds", "target").agg({"prediction": "min"}).withColumnRenamed("min(prediction)", "lo"),
        ["country", "ds", "target"],
    )
    # Rows scored in different Arrow batches may differ in the last bits of the matrix products.
    assert spread.where("hi IS NOT NULL AND abs(hi - lo) > 1e-9 * (1 + abs(hi))").count() == 0
    distinct = score_wide(chain.forecast_wide, chain.scalers, chain.weights, band_inputs="bands")
    assert distinct.groupBy("country", "ds", "target").agg({"prediction": "max"}).count() == spread.count()


def test_permutation_importance_shape(chain):
    from ecopanel.operators.regressor import permutation_importance

    rows = permutation_importance(chain.split_design, chain.scalers, chain.weights).collect()
    n_test = {r.target: r["count"] for r in chain.split_design.where("split = 'test'").groupBy("target").count().collect()}
    assert len(rows) == 7 * len(n_test)
    for r in rows:
        assert r.n == n_test[r.target]
        assert r.feature != r.target
        assert abs(r.mse_increase - (r.permuted_mse - r.base_mse)) < 1e-9


def test_repeated_trade_rows_are_counted_by_a_short_key(spark):
    # Made-up trade rows: two equal but for the sign of zero, and two that differ by a NULL alone.
    row = ("A", "2001", "010101", "Wool", "Export", 0.0, None, "kg", 1.0, "01_wool")
    rows = [row, (*row[:5], -0.0, *row[6:]), ("B", *row[1:]), ("B", None, *row[2:])]
    counts = duplicate_trade_rows(spark.createDataFrame(rows, TRADE_SCHEMA))
    assert [tuple(r) for r in counts.collect()] == [("A", 2, 1, 1)]
    plan = counts._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(country_or_area" in plan
    assert not any("Exchange" in line and "category" in line for line in plan.splitlines())
    assert all(line.count("#") <= 3 for line in plan.splitlines() if "hashpartitioning(" in line)
