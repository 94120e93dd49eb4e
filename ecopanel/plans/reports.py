"""Jobs for the trade, emission and panel-statistics reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ecopanel.operators import commodities as cm
from ecopanel.operators import emissions as em
from ecopanel.operators import panel_stats as ps
from ecopanel.operators import trade as tr
from ecopanel.operators.catalog import country_catalog, validate_countries
from ecopanel.operators.episodes import growth_episodes as _growth_episodes
from ecopanel.operators.ingest import ingest_trade
from ecopanel.operators.panel import PanelBuild
from ecopanel.session import fresh_dir
from ecopanel.sources.tables import Sources


def trade_balance(spark: SparkSession, folder: str) -> DataFrame:
    return tr.trade_balance(PanelBuild.from_folder(spark, folder).totals)


def top_exporters_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return tr.top_exporters_by_year(PanelBuild.from_folder(spark, folder).totals)


def commodity_trade_totals(spark: SparkSession, folder: str) -> DataFrame:
    return tr.commodity_trade_totals(Sources(spark, folder).trade)


def top_commodities_per_country(spark: SparkSession, folder: str) -> DataFrame:
    src = Sources(spark, folder)
    return tr.top_commodities_per_country(src.trade, src.aliases)


def category_export_share(spark: SparkSession, folder: str) -> DataFrame:
    src = Sources(spark, folder)
    return tr.category_export_share(src.trade, src.aliases)


def trade_unit_values(spark: SparkSession, folder: str) -> DataFrame:
    return tr.trade_unit_values(Sources(spark, folder).trade)


def trade_cube(spark: SparkSession, folder: str) -> DataFrame:
    return tr.trade_cube(Sources(spark, folder).trade)


def world_trade_by_year(spark: SparkSession, folder: str) -> DataFrame:
    src = Sources(spark, folder)
    return tr.world_trade_by_year(src.trade, src.aliases)


def approx_distinct_commodities(spark: SparkSession, folder: str) -> DataFrame:
    src = Sources(spark, folder)
    return tr.distinct_commodities(src.trade, src.aliases)


def approx_trade_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return tr.approx_trade_value_quantiles(Sources(spark, folder).trade)


def heavy_hitter_commodities(spark: SparkSession, folder: str) -> DataFrame:
    return tr.heavy_hitter_commodities(Sources(spark, folder).trade)


def emissions_rank_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return em.emissions_rank_by_year(Sources(spark, folder).emissions)


def emissions_rolling_mean(spark: SparkSession, folder: str) -> DataFrame:
    return em.emissions_rolling_mean(Sources(spark, folder).emissions)


def cumulative_emissions(spark: SparkSession, folder: str) -> DataFrame:
    return em.cumulative_emissions(Sources(spark, folder).emissions)


def emissions_yoy_change(spark: SparkSession, folder: str) -> DataFrame:
    return em.emissions_yoy_change(Sources(spark, folder).emissions)


def emissions_per_export_value(spark: SparkSession, folder: str) -> DataFrame:
    return em.emissions_per_export_value(PanelBuild.from_folder(spark, folder).panel)


def gdp_growth_summary(spark: SparkSession, folder: str) -> DataFrame:
    return ps.gdp_growth_summary(Sources(spark, folder).gdp)


def panel_correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return ps.panel_correlation_matrix(PanelBuild.from_folder(spark, folder).panel)


def country_gdp_emissions_correlation(spark: SparkSession, folder: str) -> DataFrame:
    return ps.country_gdp_emissions_correlation(PanelBuild.from_folder(spark, folder).panel)


def panel_decade_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return ps.panel_decade_rollup(PanelBuild.from_folder(spark, folder).panel)


def country_clustering(spark: SparkSession, folder: str) -> DataFrame:
    return ps.country_clustering(PanelBuild.from_folder(spark, folder).panel)


def growth_episodes(spark: SparkSession, folder: str) -> DataFrame:
    return _growth_episodes(PanelBuild.from_folder(spark, folder).panel)


def trade_total_overlap(spark: SparkSession, folder: str) -> DataFrame:
    src = Sources(spark, folder)
    return cm.trade_total_overlap(ingest_trade(src.trade, src.aliases))


def run_export_similarity(spark: SparkSession, folder: str) -> DataFrame:
    src = Sources(spark, folder)
    valid = validate_countries(src.requests, country_catalog(src.gdp))
    return cm.run_export_similarity(valid, cm.export_mix(ingest_trade(src.trade, src.aliases)))


def commodity_span_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated commodities per country and span of years, from summaries stored per year."""
    src = Sources(spark, folder)
    path = fresh_dir(spark, "commodity_summaries")
    cm.commodity_summaries(ingest_trade(src.trade, src.aliases)).write.parquet(path)
    return cm.commodity_span_counts(spark.read.parquet(path))
