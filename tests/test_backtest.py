"""Backtest and revision steps on a few made-up rows with results worked out by hand."""

from datetime import date

import pytest

from ecopanel.functions.names import MEASURES, PANEL_COLUMNS
from ecopanel.operators import backtest as bt
from ecopanel.operators import revisions
from ecopanel.operators.forecast import panel_to_series
from ecopanel.operators.panel import order_by_year, union_panels
from ecopanel.sources.tables import FEED_SCHEMA

PANEL = "country string, year int, " + ", ".join(f"{m} double" for m in MEASURES)


def panel_of(spark, *rows):
    """Rows of (country, year, value of all measures or a dict of some)."""
    full = [
        (c, y, *[v.get(m) if isinstance(v, dict) else v for m in MEASURES]) for c, y, v in rows
    ]
    return spark.createDataFrame(full, PANEL)


def test_last_distinct_years_are_held_out(spark):
    rows = [("A", y, 1.0) for y in (2001, 2002, 2005, 2005, 2007, 2009)] + [("B", 2001, 1.0), ("B", 2002, 1.0)]
    earlier, held = bt.hold_out_last_years(panel_of(spark, *rows))
    assert sorted((r.country, r.year) for r in earlier.collect()) == [("A", 2001), ("A", 2002)]
    assert sorted((r.country, r.year, r.horizon) for r in held.collect()) == [
        ("A", 2005, 1), ("A", 2005, 1), ("A", 2007, 2), ("A", 2009, 3), ("B", 2001, 2), ("B", 2002, 3)
    ]
    dates = bt.held_out_calendar(held).where("country = 'A' and metric = 'gdp'").collect()
    assert {(r.ds, r.year, r.step) for r in dates} == {
        (date(2004, 12, 31), 2005, 1), (date(2006, 12, 31), 2007, 2), (date(2008, 12, 31), 2009, 3)
    }


def test_last_value_is_the_mean_of_the_latest_year_with_one(spark):
    no_gdp = {m: 5.0 for m in MEASURES if m != "gdp"}
    panel = panel_of(
        spark,
        ("A", 2001, 1.0), ("A", 2002, 2.0), ("A", 2002, 4.0), ("A", 2003, no_gdp),
        ("B", 2001, 1.0), ("B", 2002, no_gdp),  # one year of gdp is too few for the country
    )
    got = {(r.country, r.metric): r.last_value for r in bt.last_values(panel_to_series(panel)).collect()}
    assert got == {("A", m): 3.0 if m == "gdp" else 5.0 for m in MEASURES}


def test_errors_are_averaged_over_points_with_a_value(spark):
    held = panel_of(spark, ("A", 2005, {"gdp": 10.0}), ("A", 2005, {"gdp": 12.0}), ("B", 2005, {"gdp": 1.0}))
    held = held.selectExpr("*", "1 as horizon")
    forecast = spark.createDataFrame([("A", "gdp", 1, 11.5)], "country string, metric string, step int, yhat double")
    scored = spark.createDataFrame([("A", "gdp", 1, 8.0)], "country string, target string, step int, prediction double")
    last = spark.createDataFrame([("A", "gdp", 10.0)], "country string, metric string, last_value double")
    (row,) = bt.backtest_errors(bt.backtest_points(held, forecast, scored, last)).collect()
    assert (row.metric, row.horizon, row.n) == ("gdp", 1, 2)
    assert (row.trend_mae, row.network_mae, row.last_value_mae) == pytest.approx((1.0, 3.0, 1.0))


def test_revisions_of_new_and_changed_years(spark):
    before = panel_of(spark, ("A", 2001, 1.0), ("A", 2002, 2.0), ("C", 2001, 9.0))
    after = panel_of(spark, ("A", 2001, 1.5), ("A", 2001, 1.5), ("A", 2002, 2.0), ("A", 2003, 3.0))
    sent = dict(comm_code="1", trade_usd=5.0, weight_kg=None, quantity=None, received_at=None)
    feed = [
        dict(sent, feed_id=1, country_or_area="XA", year="2001", flow="Import"),
        dict(sent, feed_id=2, country_or_area="XA", year="2001", flow="Import"),  # sent again
        dict(sent, feed_id=3, country_or_area="A", year=" 2001", flow="Import"),
        dict(sent, feed_id=4, country_or_area="A", year="2002.0", flow="Export"),  # no usable year
        dict(sent, feed_id=5, country_or_area="A", year="2002", flow="Re-Export"),
    ]
    feed = spark.createDataFrame([[r[f.name] for f in FEED_SCHEMA] for r in feed], FEED_SCHEMA)
    aliases = spark.createDataFrame([("XA", "A")], "trade_name string, country string")
    got = revisions.panel_revisions(before, after, revisions.feed_rows_by_year(feed, aliases)).collect()
    assert len(got) == 2 * 6
    seen = {(r.year, r.metric): (r.is_new, r.n_feed_rows, r.value_before, r.value_after) for r in got}
    assert seen[2001, "import_trade_sum_usd_log"] == (False, 2, 1.0, 1.5)
    assert seen[2001, "export_trade_sum_usd_log"] == (False, 0, 1.0, 1.5)
    assert seen[2003, "import_quantity_sum_log"] == (True, 0, None, 3.0)


def test_stacked_panels_in_order(spark):
    first, second = panel_of(spark, ("B", 2002, 1.0), ("A", 2003, 1.0)), panel_of(spark, ("B", 2001, 2.0), ("A", 2003, 0.5))
    rows = order_by_year(union_panels(first, second.select(*reversed(PANEL_COLUMNS)))).collect()
    assert [(r.country, r.year, r.gdp) for r in rows] == [("A", 2003, 0.5), ("A", 2003, 1.0), ("B", 2001, 2.0), ("B", 2002, 1.0)]


def test_direction_quality_counts_every_pair(spark):
    # Last value 10; changes predicted by the trend for rises: 2, 0, -1; for falls: 0, -3.
    rows = [(12.0, 12.0, None), (11.0, 10.0, None), (10.5, 9.0, None), (10.0, 10.0, None), (4.0, 7.0, None)]
    points = spark.createDataFrame(
        [("gdp", 10.0, *r) for r in rows] + [("co2", 1.0, 2.0, 2.0, 0.5)],
        "metric string, last_value double, y double, yhat double, prediction double",
    )
    got = {(r.metric, r.model): tuple(r)[2:] for r in bt.direction_quality(points).collect()}
    # Of 6 pairs the rise has the larger change in 4 and the same in 1.
    assert got == {
        ("gdp", "trend"): (3, 2, 1, 2, 4.5 / 6),
        ("co2", "trend"): (1, 0, 1, 0, None),
        ("co2", "network"): (1, 0, 0, 0, None),
    }
