"""Data-quality reports on the raw sources and on what the panel keeps or drops."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ecopanel.functions.names import MEASURES, SOURCES
from ecopanel.functions.text import name_normal_form
from ecopanel.operators.panel import PANEL_CTES_SQL
from ecopanel.session import ship_package


def _rows_per_reporter(trade: DataFrame) -> DataFrame:
    return trade.groupBy("country_or_area").agg(F.count("*").alias("n_rows"))


def alias_resolution(trade: DataFrame, aliases: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per reporter name: the country it resolves to, how (alias, name or none), its rows."""
    per_name = _rows_per_reporter(trade)
    lookup = aliases.select(
        F.col("trade_name").alias("_alias_name"), F.col("country").alias("_alias_country")
    )
    known = catalog.select(F.col("country").alias("_catalog_name"))
    joined = per_name.join(lookup, per_name["country_or_area"] == lookup["_alias_name"], "left").join(
        known, per_name["country_or_area"] == known["_catalog_name"], "left"
    )
    return joined.select(
        "country_or_area",
        F.when(F.col("_alias_name").isNotNull(), F.col("_alias_country"))
        .when(F.col("_catalog_name").isNotNull(), F.col("country_or_area"))
        .alias("country"),
        F.when(F.col("_alias_name").isNotNull(), F.lit("alias"))
        .when(F.col("_catalog_name").isNotNull(), F.lit("name"))
        .otherwise(F.lit("none"))
        .alias("via"),
        "n_rows",
    )


def trade_name_near_matches(trade: DataFrame, aliases: DataFrame, catalog: DataFrame) -> DataFrame:
    """Unmatched reporter names whose normal form equals that of a catalog country."""
    ship_package(trade.sparkSession)
    per_name = _rows_per_reporter(trade)
    unmatched = per_name.join(
        aliases.select(F.col("trade_name").alias("country_or_area")), "country_or_area", "left_anti"
    ).join(catalog.select(F.col("country").alias("country_or_area")), "country_or_area", "left_anti")
    cand = unmatched.withColumn("_norm", name_normal_form("country_or_area"))
    targets = catalog.withColumn("_norm", name_normal_form("country"))
    return cand.join(targets, "_norm").select("country_or_area", "country", "n_rows")


def countries_dropped_from_panel(extents: DataFrame, panel: DataFrame) -> DataFrame:
    """Countries with a row in some source but none in the panel, and why."""
    flags = extents.groupBy("country").agg(
        *[F.max(F.col("source") == s).alias(f"has_{s}") for s in SOURCES],
        F.max("min_year").alias("_lo"),
        F.min("max_year").alias("_hi"),
    )
    in_panel = panel.select("country").distinct()
    all_four = F.col("has_gdp") & F.col("has_emissions") & F.col("has_imports") & F.col("has_exports")
    return flags.join(in_panel, "country", "left_anti").select(
        "country",
        *[f"has_{s}" for s in SOURCES],
        (all_four & (F.col("_lo") > F.col("_hi"))).alias("empty_window"),
    )


def panel_null_counts(panel: DataFrame) -> DataFrame:
    """Per panel country and measure: its rows and how many hold NULL for that measure."""
    counts = panel.groupBy("country").agg(
        F.count("*").alias("n_rows"),
        *[F.count_if(F.col(m).isNull()).alias(m) for m in MEASURES],
    )
    return counts.unpivot(["country", "n_rows"], MEASURES, "metric", "n_null").select(
        "country", "metric", "n_rows", F.col("n_null").cast("bigint").alias("n_null")
    )


def conflicting_emissions(emissions_raw: DataFrame) -> DataFrame:
    """Entity-years whose rows carry more than one distinct value (NULL read as 0)."""
    value = F.coalesce(F.col("annual_co2_emissions_tonnes"), F.lit(0.0))
    per_value = emissions_raw.groupBy("Entity", "Year", value.alias("v")).agg(F.count("*").alias("n"))
    return (
        per_value.groupBy("Entity", "Year")
        .agg(
            F.sum("n").alias("n_rows"),
            F.count("*").alias("n_values"),
            F.min("v").alias("min_value"),
            F.max("v").alias("max_value"),
        )
        .where(F.col("n_values") > 1)
        .select(
            F.col("Entity").alias("entity"),
            F.col("Year").alias("year"),
            F.col("n_rows").cast("bigint").alias("n_rows"),
            "n_values",
            "min_value",
            "max_value",
        )
    )


def duplicate_trade_rows(trade: DataFrame) -> DataFrame:
    """Per reporter with repeated rows: its rows, distinct repeated rows, extra copies.

    Rows are told apart by the SHA-256 digest of their columns, NULL equal to NULL, so that
    memory and shuffle hold 32 bytes for each different row instead of its ten values, and even
    the busiest reporter spreads over many shuffle partitions.
    """
    # Adding zero makes -0.0 and 0.0 the same text.
    plain = [F.col(c) + F.lit(0.0) if kind == "double" else F.col(c) for c, kind in trade.dtypes]
    values = F.to_json(F.struct(*[value.alias(f"c{i}") for i, value in enumerate(plain)]))
    copies = trade.groupBy("country_or_area", F.unhex(F.sha2(values, 256)).alias("row")).agg(F.count("*").alias("c"))
    return (
        copies.groupBy("country_or_area")
        .agg(
            F.sum("c").alias("n_rows"),
            F.count_if(F.col("c") > 1).alias("n_groups"),
            F.sum(F.when(F.col("c") > 1, F.col("c") - 1).otherwise(0)).alias("n_extra"),
        )
        .where(F.col("n_groups") > 0)
        .select(
            "country_or_area",
            F.col("n_rows").cast("bigint").alias("n_rows"),
            "n_groups",
            F.col("n_extra").cast("bigint").alias("n_extra"),
        )
    )


def null_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Per column of ``df``: the table's row count and the column's NULL count, in one scan."""
    cols = df.columns
    agg = df.agg(
        F.count("*").alias("_n_rows"),
        *[F.count_if(F.col(f"`{c}`").isNull()).alias(f"_null_{i}") for i, c in enumerate(cols)],
    )
    stacked = F.inline(
        F.array(
            *[
                F.struct(F.lit(c).alias("column_name"), F.col(f"_null_{i}").alias("n_null"))
                for i, c in enumerate(cols)
            ]
        )
    )
    return agg.select(
        F.lit(table_name).alias("table_name"), F.col("_n_rows").alias("n_rows"), stacked
    ).select("table_name", "column_name", "n_rows", F.col("n_null").cast("bigint").alias("n_null"))


def source_null_profile(gdp_wide: DataFrame, emissions: DataFrame, trade: DataFrame) -> DataFrame:
    """NULL counts of every column of the three panel sources."""
    return (
        null_profile(gdp_wide, "gdp_data")
        .unionByName(null_profile(emissions, "global_emissions"))
        .unionByName(null_profile(trade, "global_trade"))
    )


def trade_flow_mix(trade: DataFrame) -> DataFrame:
    """Per reporter name and flow: rows, share of the reporter's rows, value (NULL as 0)."""
    per_flow = trade.groupBy("country_or_area", "flow").agg(
        F.count("*").alias("n_rows"),
        F.sum(F.coalesce(F.col("trade_usd"), F.lit(0.0))).alias("trade_usd"),
    )
    total = F.sum("n_rows").over(Window.partitionBy("country_or_area"))
    return per_flow.select(
        "country_or_area", "flow", "n_rows", (F.col("n_rows") / total).alias("share"), "trade_usd"
    )


# Reference SQL (DuckDB dialect) over the raw tables, used by the tests.
ALIAS_RESOLUTION_SQL = """
SELECT t.country_or_area,
       CASE WHEN a.trade_name IS NOT NULL THEN a.country
            WHEN t.country_or_area IN (SELECT Country FROM gdp_data) THEN t.country_or_area END AS country,
       CASE WHEN a.trade_name IS NOT NULL THEN 'alias'
            WHEN t.country_or_area IN (SELECT Country FROM gdp_data) THEN 'name'
            ELSE 'none' END AS via,
       t.n_rows
FROM (SELECT country_or_area, count(*) AS n_rows FROM global_trade GROUP BY 1) t
LEFT JOIN country_aliases a ON a.trade_name = t.country_or_area
"""

TRADE_NAME_NEAR_MATCHES_SQL = """
WITH cand AS (
    SELECT country_or_area, count(*) AS n_rows FROM global_trade
    WHERE country_or_area NOT IN (SELECT trade_name FROM country_aliases)
      AND country_or_area NOT IN (SELECT Country FROM gdp_data)
    GROUP BY 1
),
cat AS (SELECT DISTINCT Country AS country FROM gdp_data)
SELECT c.country_or_area, g.country, c.n_rows
FROM cand c JOIN cat g
  ON lower(trim(nfc_normalize(c.country_or_area))) = lower(trim(nfc_normalize(g.country)))
"""

COUNTRIES_DROPPED_FROM_PANEL_SQL = (
    PANEL_CTES_SQL
    + """
SELECT country,
       bool_or(source = 'gdp') AS has_gdp,
       bool_or(source = 'emissions') AS has_emissions,
       bool_or(source = 'imports') AS has_imports,
       bool_or(source = 'exports') AS has_exports,
       (count(*) = 4 AND max(min_year) > min(max_year)) AS empty_window
FROM extents
WHERE country NOT IN (SELECT country FROM panel)
GROUP BY country
"""
)

PANEL_NULL_COUNTS_SQL = (
    PANEL_CTES_SQL
    + """
SELECT country, metric, n_rows, n_null FROM (
  SELECT country, count(*) AS n_rows,
         count(*) FILTER (WHERE gdp IS NULL) AS gdp,
         count(*) FILTER (WHERE annual_co2_emissions_tonnes_log IS NULL) AS annual_co2_emissions_tonnes_log,
         count(*) FILTER (WHERE import_trade_sum_usd_log IS NULL) AS import_trade_sum_usd_log,
         count(*) FILTER (WHERE import_weight_sum_kg_log IS NULL) AS import_weight_sum_kg_log,
         count(*) FILTER (WHERE import_quantity_sum_log IS NULL) AS import_quantity_sum_log,
         count(*) FILTER (WHERE export_trade_sum_usd_log IS NULL) AS export_trade_sum_usd_log,
         count(*) FILTER (WHERE export_weight_sum_kg_log IS NULL) AS export_weight_sum_kg_log,
         count(*) FILTER (WHERE export_quantity_sum_log IS NULL) AS export_quantity_sum_log
  FROM panel GROUP BY country
) UNPIVOT (n_null FOR metric IN (gdp, annual_co2_emissions_tonnes_log, import_trade_sum_usd_log,
          import_weight_sum_kg_log, import_quantity_sum_log, export_trade_sum_usd_log,
          export_weight_sum_kg_log, export_quantity_sum_log))
"""
)

CONFLICTING_EMISSIONS_SQL = """
SELECT Entity AS entity, "Year" AS "year", count(*) AS n_rows,
       count(DISTINCT coalesce(annual_co2_emissions_tonnes, 0.0)) AS n_values,
       min(coalesce(annual_co2_emissions_tonnes, 0.0)) AS min_value,
       max(coalesce(annual_co2_emissions_tonnes, 0.0)) AS max_value
FROM global_emissions GROUP BY Entity, "Year"
HAVING count(DISTINCT coalesce(annual_co2_emissions_tonnes, 0.0)) > 1
"""

DUPLICATE_TRADE_ROWS_SQL = """
WITH copies AS (
    SELECT country_or_area, count(*) AS c FROM global_trade
    GROUP BY ALL_COLUMNS_PLACEHOLDER
)
SELECT country_or_area, sum(c)::BIGINT AS n_rows, count(*) FILTER (WHERE c > 1) AS n_groups,
       coalesce(sum(c - 1) FILTER (WHERE c > 1), 0)::BIGINT AS n_extra
FROM copies GROUP BY country_or_area HAVING count(*) FILTER (WHERE c > 1) > 0
""".replace(
    "ALL_COLUMNS_PLACEHOLDER",
    'country_or_area, "year", comm_code, commodity, flow, trade_usd, weight_kg, quantity_name, quantity, category',
)

TRADE_FLOW_MIX_SQL = """
SELECT country_or_area, flow, count(*) AS n_rows,
       count(*) / sum(count(*)) OVER (PARTITION BY country_or_area) AS share,
       sum(coalesce(trade_usd, 0.0)) AS trade_usd
FROM global_trade GROUP BY country_or_area, flow
"""
