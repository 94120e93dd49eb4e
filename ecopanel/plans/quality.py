"""Jobs reporting on the quality of the sources and on what the panel keeps or drops."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ecopanel.operators import quality as q
from ecopanel.operators.catalog import country_catalog
from ecopanel.operators.panel import PanelBuild
from ecopanel.sources.tables import Sources


def alias_resolution(spark: SparkSession, folder: str) -> DataFrame:
    src = Sources(spark, folder)
    return q.alias_resolution(src.trade, src.aliases, country_catalog(src.gdp))


def trade_name_near_matches(spark: SparkSession, folder: str) -> DataFrame:
    src = Sources(spark, folder)
    return q.trade_name_near_matches(src.trade, src.aliases, country_catalog(src.gdp))


def countries_dropped_from_panel(spark: SparkSession, folder: str) -> DataFrame:
    build = PanelBuild.from_folder(spark, folder)
    return q.countries_dropped_from_panel(build.extents, build.panel)


def panel_null_counts(spark: SparkSession, folder: str) -> DataFrame:
    return q.panel_null_counts(PanelBuild.from_folder(spark, folder).panel)


def conflicting_emissions(spark: SparkSession, folder: str) -> DataFrame:
    return q.conflicting_emissions(Sources(spark, folder).emissions)


def duplicate_trade_rows(spark: SparkSession, folder: str) -> DataFrame:
    return q.duplicate_trade_rows(Sources(spark, folder).trade)


def source_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    src = Sources(spark, folder)
    return q.source_null_profile(src.gdp, src.emissions, src.trade)


def trade_flow_mix(spark: SparkSession, folder: str) -> DataFrame:
    return q.trade_flow_mix(Sources(spark, folder).trade)
