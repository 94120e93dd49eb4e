"""Recessions and expansions, and what emissions and trade did meanwhile."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ecopanel.operators.panel import PANEL_CTES_SQL

# Logged measures whose change over an episode is reported, by the name of the change.
CHANGES = {
    "emissions_change_pct": "annual_co2_emissions_tonnes_log",
    "export_change_pct": "export_trade_sum_usd_log",
    "import_change_pct": "import_trade_sum_usd_log",
}


def growth_episodes(panel: DataFrame) -> DataFrame:
    """The longest runs of years in which a country's GDP fell, or grew, without a break.

    Growth is compounded over the run; the other changes compare its last year with the year
    before it, and are NULL if either has no value.  Several rows of a year count by their mean.
    """
    yearly = panel.groupBy("country", "year").agg(*[F.avg(c).alias(c) for c in ("gdp", *CHANGES.values())])
    years = Window.partitionBy("country").orderBy("year")
    before = {
        name: F.when(F.lag("year").over(years) == F.col("year") - 1, F.lag(c).over(years)).alias(f"_{name}")
        for name, c in CHANGES.items()
    }
    kind = F.when(F.col("gdp") < 0, "recession").when(F.col("gdp") > 0, "expansion")
    dated = yearly.select("*", *before.values(), kind.alias("kind")).where(F.col("kind").isNotNull())
    # Consecutive years of a kind have the same distance to their number among its years.
    run = F.col("year") - F.row_number().over(Window.partitionBy("country", "kind").orderBy("year"))

    def change(name: str):
        grown = F.max_by(CHANGES[name], "year") - F.min_by(f"_{name}", "year")
        return (100 * (F.pow(F.lit(10.0), grown) - 1)).alias(name)

    return (
        dated.withColumn("_run", run)
        .groupBy("country", "kind", "_run")
        .agg(
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            (100 * (F.product(1 + F.col("gdp") / 100) - 1)).alias("gdp_change_pct"),
            *map(change, CHANGES),
        )
        .drop("_run")
    )


# Reference SQL (DuckDB dialect) over the raw tables, used by the tests.
GROWTH_EPISODES_SQL = (
    PANEL_CTES_SQL
    + """,
yearly AS (
    SELECT country, "year", avg(gdp) AS gdp, avg(annual_co2_emissions_tonnes_log) AS c,
           avg(export_trade_sum_usd_log) AS e, avg(import_trade_sum_usd_log) AS i
    FROM panel GROUP BY country, "year"
),
starts AS (
    SELECT y.*, sign(y.gdp) AS s, CASE WHEN sign(p.gdp) = sign(y.gdp) THEN 0 ELSE 1 END AS starts
    FROM yearly y LEFT JOIN yearly p ON p.country = y.country AND p."year" = y."year" - 1
),
runs AS (
    SELECT country, s, min("year") AS a, max("year") AS b, product(1 + gdp / 100) AS g
    FROM (SELECT *, sum(starts) OVER (PARTITION BY country ORDER BY "year") AS run FROM starts)
    WHERE s <> 0 GROUP BY country, s, run
)
SELECT r.country, CASE WHEN s < 0 THEN 'recession' ELSE 'expansion' END AS kind,
       a AS first_year, b AS last_year, 100 * (g - 1) AS gdp_change_pct,
       100 * (pow(10, z.c - p.c) - 1) AS emissions_change_pct,
       100 * (pow(10, z.e - p.e) - 1) AS export_change_pct,
       100 * (pow(10, z.i - p.i) - 1) AS import_change_pct
FROM runs r JOIN yearly z ON z.country = r.country AND z."year" = r.b
LEFT JOIN yearly p ON p.country = r.country AND p."year" = r.a - 1
"""
)
