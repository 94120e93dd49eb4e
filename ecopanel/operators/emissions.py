"""Emission series per entity: rankings, smoothing, running totals and changes.

An entity's yearly value is the largest non-NULL tonnage among its rows for that year, which
settles the source's conflicting repeats.  Windows are partitioned by entity (at most one
row per year) or by year (at most one row per entity), so no window partition grows with
the number of rows delivered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TONNES = "annual_co2_emissions_tonnes"


def yearly_emissions(emissions_raw: DataFrame, coded_only: bool = False) -> DataFrame:
    """One row per entity and year with ``tonnes``: the largest non-NULL value, else NULL."""
    rows = emissions_raw.where(F.col("Code").isNotNull()) if coded_only else emissions_raw
    return rows.groupBy(F.col("Entity").alias("entity"), F.col("Year").alias("year")).agg(
        F.max(TONNES).alias("tonnes")
    )


def emissions_rank_by_year(emissions_raw: DataFrame) -> DataFrame:
    """Coded entities ranked by yearly emissions, largest first; ties share a rank."""
    values = yearly_emissions(emissions_raw, coded_only=True).where(F.col("tonnes").isNotNull())
    rank = F.rank().over(Window.partitionBy("year").orderBy(F.desc("tonnes")))
    return values.select("year", "entity", "tonnes", rank.cast("int").alias("rank"))


def emissions_rolling_mean(emissions_raw: DataFrame, years: int = 5) -> DataFrame:
    """Trailing mean over the ``years`` calendar years ending at each year with a value."""
    values = yearly_emissions(emissions_raw).where(F.col("tonnes").isNotNull())
    trailing = Window.partitionBy("entity").orderBy("year").rangeBetween(-(years - 1), 0)
    return values.select(
        "entity",
        "year",
        F.count("tonnes").over(trailing).cast("int").alias("n_years"),
        F.avg("tonnes").over(trailing).alias("mean_5y"),
    )


def cumulative_emissions(emissions_raw: DataFrame) -> DataFrame:
    """Running total of yearly emissions per entity; an all-NULL year adds zero."""
    values = yearly_emissions(emissions_raw).withColumn("tonnes", F.coalesce("tonnes", F.lit(0.0)))
    running = Window.partitionBy("entity").orderBy("year").rowsBetween(Window.unboundedPreceding, 0)
    return values.select("entity", "year", F.sum("tonnes").over(running).alias("cumulative"))


def emissions_yoy_change(emissions_raw: DataFrame) -> DataFrame:
    """Change from the previous calendar year, where both years have a value."""
    values = yearly_emissions(emissions_raw).where(F.col("tonnes").isNotNull())
    w = Window.partitionBy("entity").orderBy("year")
    prev_year = F.lag("year").over(w)
    prev = F.lag("tonnes").over(w)
    return (
        values.select("entity", "year", "tonnes", prev_year.alias("_py"), prev.alias("_pv"))
        .where(F.col("_py") == F.col("year") - 1)
        .select(
            "entity",
            "year",
            (F.col("tonnes") - F.col("_pv")).alias("change"),
            F.when(F.col("_pv") != 0, (F.col("tonnes") - F.col("_pv")) / F.col("_pv")).alias("pct_change"),
        )
    )


def emissions_per_export_value(panel: DataFrame) -> DataFrame:
    """Tonnes of CO2 per exported dollar, from the panel's logged values."""
    return panel.where(
        F.col("annual_co2_emissions_tonnes_log").isNotNull() & F.col("export_trade_sum_usd_log").isNotNull()
    ).select(
        "country",
        "year",
        (
            F.pow(F.lit(10.0), F.col("annual_co2_emissions_tonnes_log"))
            / F.pow(F.lit(10.0), F.col("export_trade_sum_usd_log"))
        ).alias("intensity"),
    )


# Reference SQL (DuckDB dialect) over the raw tables, used by the tests.
YEARLY_EMISSIONS_CTE_SQL = """
yearly AS (
    SELECT Entity AS entity, "Year" AS "year", max(annual_co2_emissions_tonnes) AS tonnes,
           bool_or(Code IS NOT NULL) AS coded
    FROM global_emissions GROUP BY Entity, "Year"
)
"""

EMISSIONS_RANK_BY_YEAR_SQL = """
WITH v AS (
    SELECT Entity AS entity, "Year" AS "year", max(annual_co2_emissions_tonnes) AS tonnes
    FROM global_emissions WHERE Code IS NOT NULL GROUP BY Entity, "Year"
)
SELECT "year", entity, tonnes, CAST(rank() OVER (PARTITION BY "year" ORDER BY tonnes DESC) AS INTEGER) AS rank
FROM v WHERE tonnes IS NOT NULL
"""

EMISSIONS_ROLLING_MEAN_SQL = (
    "WITH "
    + YEARLY_EMISSIONS_CTE_SQL
    + """
SELECT entity, "year",
       CAST(count(tonnes) OVER w AS INTEGER) AS n_years, avg(tonnes) OVER w AS mean_5y
FROM yearly WHERE tonnes IS NOT NULL
WINDOW w AS (PARTITION BY entity ORDER BY "year" RANGE BETWEEN 4 PRECEDING AND CURRENT ROW)
"""
)

CUMULATIVE_EMISSIONS_SQL = (
    "WITH "
    + YEARLY_EMISSIONS_CTE_SQL
    + """
SELECT entity, "year",
       sum(coalesce(tonnes, 0.0)) OVER (PARTITION BY entity ORDER BY "year"
                                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative
FROM yearly
"""
)

EMISSIONS_YOY_CHANGE_SQL = (
    "WITH "
    + YEARLY_EMISSIONS_CTE_SQL
    + """
SELECT a.entity, a."year", a.tonnes - b.tonnes AS change,
       CASE WHEN b.tonnes <> 0 THEN (a.tonnes - b.tonnes) / b.tonnes END AS pct_change
FROM yearly a JOIN yearly b ON a.entity = b.entity AND b."year" = a."year" - 1
WHERE a.tonnes IS NOT NULL AND b.tonnes IS NOT NULL
"""
)
