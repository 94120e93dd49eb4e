"""Jobs over one folder of source tables: the panel, its stages and the name checks.

Each job takes a session and the folder holding the ``<table>.parquet`` datasets and returns
a DataFrame.  Jobs whose result is a stored table write it below the session's checkpoint
folder and return the written table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ecopanel.operators import catalog as cat
from ecopanel.operators import freshness
from ecopanel.operators.ingest import ingest_trade as _ingest_trade
from ecopanel.operators.ingest import load_emissions as _load_emissions
from ecopanel.operators.ingest import load_gdp as _load_gdp
from ecopanel.operators.ingest import trade_quarantine
from ecopanel.operators.panel import PanelBuild, order_by_year, write_panel
from ecopanel.session import fresh_dir
from ecopanel.sources.tables import Sources


def country_panel(spark: SparkSession, folder: str) -> DataFrame:
    """The aligned country-year panel, written as a table sorted by country and year."""
    panel = PanelBuild.from_folder(spark, folder).panel
    return order_by_year(write_panel(panel, fresh_dir(spark, "country_panel")))


def ingest_trade(spark: SparkSession, folder: str) -> DataFrame:
    """Typed, alias-resolved trade rows, written as a table.

    Rows with an unusable year are written unchanged to a quarantine table beside it.
    """
    src = Sources(spark, folder)
    out = fresh_dir(spark, "ingest_trade")
    trade_quarantine(src.trade).write.parquet(f"{out}/quarantine")
    _ingest_trade(src.trade, src.aliases).write.parquet(f"{out}/trade")
    return spark.read.parquet(f"{out}/trade")


def trade_quarantine_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per reporter name and raw year text: trade rows set aside for an unusable year."""
    rows = trade_quarantine(Sources(spark, folder).trade)
    return rows.groupBy("country_or_area", F.col("year").alias("year_text")).agg(
        F.count("*").alias("n_rows"), F.sum(F.coalesce("trade_usd", F.lit(0.0))).alias("trade_usd")
    )


def load_gdp(spark: SparkSession, folder: str) -> DataFrame:
    return _load_gdp(Sources(spark, folder).gdp)


def load_emissions(spark: SparkSession, folder: str) -> DataFrame:
    return _load_emissions(Sources(spark, folder).emissions).select(
        "country", "code", "year", "annual_co2_emissions_tonnes"
    )


def trade_totals(spark: SparkSession, folder: str) -> DataFrame:
    return PanelBuild.from_folder(spark, folder).totals


def year_extent(spark: SparkSession, folder: str) -> DataFrame:
    return PanelBuild.from_folder(spark, folder).extents


def common_window(spark: SparkSession, folder: str) -> DataFrame:
    return PanelBuild.from_folder(spark, folder).window


def country_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return cat.country_catalog(Sources(spark, folder).gdp)


def validate_countries(spark: SparkSession, folder: str) -> DataFrame:
    src = Sources(spark, folder)
    return cat.validate_countries(src.requests, cat.country_catalog(src.gdp))


def request_run_summary(spark: SparkSession, folder: str) -> DataFrame:
    src = Sources(spark, folder)
    return cat.request_run_summary(src.requests, cat.country_catalog(src.gdp))


def requested_country_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Per run, the panel rows of its valid countries, written as a table."""
    src = Sources(spark, folder)
    valid = cat.validate_countries(src.requests, cat.country_catalog(src.gdp))
    panel = PanelBuild.from_folder(spark, folder).panel
    out = fresh_dir(spark, "requested_country_panel")
    (
        cat.requested_country_panel(valid, panel)
        .repartition("run_id")
        .sortWithinPartitions("run_id", "country", "year")
        .write.parquet(out)
    )
    return spark.read.parquet(out)


def history_count(spark: SparkSession, folder: str) -> DataFrame:
    return cat.history_count(PanelBuild.from_folder(spark, folder).panel)


def request_data_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """For every country that a user typed: the newest feed row that had arrived by then."""
    src = Sources(spark, folder)
    return freshness.request_data_freshness(src.requests, cat.country_catalog(src.gdp), src.feed, src.aliases)
