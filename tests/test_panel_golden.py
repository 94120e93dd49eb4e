"""The panel on a small hand-worked example, and its documented edge cases."""

import math

from pyspark.sql import types as T

from ecopanel.functions.names import PANEL_COLUMNS
from ecopanel.operators.panel import PanelBuild

# All rows below are made up for the test.
GDP = [
    ("India", "IND", 4.0, 5.0, None, 8.0),
    ("United States", "USA", 4.1, -1.0, 1.7, 2.0),
    ("Atlantis", "ATL", 1.0, 1.0, 1.0, 1.0),
]
EMISSIONS = [
    ("India", "IND", 1999, 10.0),
    ("India", "IND", 2000, 100.0),
    ("India", "IND", 2001, 1000.0),
    ("India", "IND", 2001, 1000.0),
    ("India", "IND", 2002, None),
    ("India", "IND", 2003, 10000.0),
    ("United States", "USA", 2000, 1000.0),
    ("United States", "USA", 2002, 100000.0),
    ("United States", "USA", 2003, 1000000.0),
    ("Atlantis", "ATL", 2000, 10.0),
]
TRADE = [
    ("India", "2001", "Import", 40.0, 4.0, 1.0),
    ("India", "2001", "Import", 60.0, 6.0, None),
    ("India", "2003", "Import", 1000.0, 100.0, 10.0),
    ("India", "2000", "Export", 10.0, 10.0, 10.0),
    ("India", "2001", "Export", 1000.0, None, 100.0),
    ("India", "2002", "Export", 100.0, 10.0, 1.0),
    ("India", "2003", "Export", 10000.0, 1000.0, 100.0),
    ("India", "2001", "Re-Export", 999.0, 999.0, 999.0),
    ("USA", "2000", "Import", 100.0, 100.0, 100.0),
    ("USA", "2002", "Import", 1000.0, 10.0, 10.0),
    ("USA", "2000", "Export", 10.0, 10.0, 10.0),
    ("USA", "2003", "Export", 100.0, 100.0, 100.0),
]
EXPECTED = [
    ("India", 2001, 5.0, 3, 2, 1, 0, 3, None, 2),
    ("India", 2002, 0.0, None, None, None, None, 2, 1, 0),
    ("India", 2003, 8.0, 4, 3, 2, 1, 4, 3, 2),
    ("United States", 2000, 4.1, 3, 2, 2, 2, 1, 1, 1),
    ("United States", 2001, -1.0, None, None, None, None, None, None, None),
    ("United States", 2002, 1.7, 5, 3, 1, 1, None, None, None),
]

YEARS = [2000, 2001, 2002, 2003]


def _build(spark, gdp_years=YEARS, emissions=EMISSIONS):
    gdp_schema = T.StructType(
        [T.StructField("Country", T.StringType()), T.StructField("Code", T.StringType())]
        + [T.StructField(f"gdp_{y}", T.DoubleType()) for y in gdp_years]
    )
    keep = [YEARS.index(y) for y in gdp_years]
    gdp = spark.createDataFrame([r[:2] + tuple(r[2 + i] for i in keep) for r in GDP], gdp_schema)
    em = spark.createDataFrame(emissions, "Entity string, Code string, Year int, annual_co2_emissions_tonnes double")
    trade = spark.createDataFrame(
        [(c, y, "000000", "x", f, u, w, "kg", q, "01_x") for c, y, f, u, w, q in TRADE],
        "country_or_area string, year string, comm_code string, commodity string, flow string, "
        "trade_usd double, weight_kg double, quantity_name string, quantity double, category string",
    )
    aliases = spark.createDataFrame([("USA", "United States")], "trade_name string, country string")
    return PanelBuild(gdp, em, trade, aliases)


def _rows(df):
    return sorted(
        (tuple(None if v is None else (round(v, 9) if isinstance(v, float) else v) for v in r) for r in df.collect()),
        key=lambda r: (r[0], r[1], -1 if r[3] is None else r[3]),
    )


def test_golden_panel(spark):
    got = _rows(_build(spark).panel)
    assert [tuple(r[:2]) for r in got] == [tuple(r[:2]) for r in EXPECTED]
    for g, e in zip(got, EXPECTED):
        assert g[:2] == e[:2]
        for gv, ev in zip(g[2:], e[2:]):
            assert (gv is None) == (ev is None), (g, e)
            assert gv is None or math.isclose(gv, ev, abs_tol=1e-9), (g, e)


def test_panel_columns_in_order(spark):
    assert _build(spark).panel.columns == PANEL_COLUMNS


def test_country_without_trade_is_left_out(spark):
    countries = {r.country for r in _build(spark).panel.select("country").distinct().collect()}
    assert "Atlantis" not in countries


def test_missing_gdp_year_keeps_country_and_year(spark):
    rows = _rows(_build(spark, gdp_years=[2000, 2001, 2003]).panel)
    by_key = {(r[0], r[1]): r for r in rows}
    assert ("India", 2002) in by_key and by_key[("India", 2002)][2] is None


def test_conflicting_emissions_give_two_rows(spark):
    rows = _rows(_build(spark, emissions=EMISSIONS + [("India", "IND", 2001, 10.0)]).panel)
    assert len([r for r in rows if r[:2] == ("India", 2001)]) == 2


def test_windows(spark):
    window = {r.country: (r.lo, r.hi) for r in _build(spark).window.collect()}
    assert window == {"India": (2001, 2003), "United States": (2000, 2002)}
