"""Every job with reference SQL gives the same rows as DuckDB over the same tables."""

import os

import pytest

from ecopanel.operators import commodities, emissions, forecast, panel
from ecopanel.plans import  reports
from oracle import duckdb_rows


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_estimated_span_counts_are_close(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    _, exact = duckdb_rows(folder, commodities.COMMODITY_SPAN_COUNTS_SQL)
    found = {tuple(r[:3]): r[3] for r in reports.commodity_span_counts(spark, folder).collect()}
    assert found.keys() == {r[:3] for r in exact} and exact
    assert all(abs(found[r[:3]] - r[3]) <= 0.05 * r[3] for r in exact)
