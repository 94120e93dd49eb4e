"""Turning the raw sources into typed long rows: GDP, emissions and trade."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ecopanel.functions.columns import usable_year, zero_if_null
from ecopanel.functions.names import EXPORT, IMPORT
from ecopanel.sources.tables import GDP_YEAR_COLUMN


def melt(
    df: DataFrame,
    id_vars: list[str],
    value_vars: list[str],
    var_name: str = "variable",
    value_name: str = "value",
) -> DataFrame:
    """Wide to long: one row per input row and value column, NULL values kept."""
    return df.unpivot(id_vars, value_vars, var_name, value_name)


def load_gdp(gdp_wide: DataFrame, distinct: bool = True) -> DataFrame:
    """Long GDP rows ``(country, year, gdp)``; NULL growth becomes 0.0.

    Exact repeated source rows collapse to one row per country and year.  Callers that
    reduce per (country, year) themselves pass ``distinct=False`` and skip that shuffle.
    """
    year_cols = [c for c in gdp_wide.columns if GDP_YEAR_COLUMN.match(c)]
    long = melt(gdp_wide.select("Country", *year_cols), ["Country"], year_cols, "column", "value")
    long = long.select(
        F.col("Country").alias("country"),
        F.regexp_extract("column", r"(\d{4})$", 1).cast("int").alias("year"),
        zero_if_null("value").alias("gdp"),
    )
    return long.distinct() if distinct else long


def filter_countries(df: DataFrame, key: str, names: list[str]) -> DataFrame:
    """Rows whose ``key`` is one of ``names`` (exact text); the filter reaches the scan."""
    return df.where(F.col(key).isin(list(names)))


def load_emissions(emissions: DataFrame) -> DataFrame:
    """Emission rows ``(country, code, year, annual_co2_emissions_tonnes)``, NULL as 0.0.

    Repeats and conflicting rows are kept, exactly as the source delivers them.
    """
    return emissions.select(
        F.col("Entity").alias("country"),
        F.col("Code").alias("code"),
        F.col("Year").alias("year"),
        zero_if_null("annual_co2_emissions_tonnes").alias("annual_co2_emissions_tonnes"),
    )


def resolve_alias(df: DataFrame, aliases: DataFrame, name_col: str = "country_or_area") -> DataFrame:
    """Add ``country``: the alias target when ``name_col`` is a trade name, else the name.

    The join strategy is Spark's choice: an alias table below its broadcast size in bytes is
    broadcast, so the trade rows, whose reporters are heavily skewed, are not shuffled.
    """
    lookup = aliases.select(
        F.col("trade_name").alias("_alias_name"), F.col("country").alias("_alias_country")
    )
    return (
        df.join(lookup, F.col(name_col) == F.col("_alias_name"), "left")
        .withColumn("country", F.coalesce(F.col("_alias_country"), F.col(name_col)))
        .drop("_alias_name", "_alias_country")
    )


def ingest_trade(trade: DataFrame, aliases: DataFrame) -> DataFrame:
    """Typed, alias-resolved trade rows; rows with an unusable year are left out.

    Columns: country, year, flow, comm_code, trade_usd, weight_kg, quantity.  Repeated
    rows stay repeated.  See :func:`trade_quarantine` for the rows set aside.
    """
    typed = trade.select(
        "country_or_area",
        usable_year("year").alias("year"),
        "flow",
        "comm_code",
        zero_if_null("trade_usd").alias("trade_usd"),
        zero_if_null("weight_kg").alias("weight_kg"),
        zero_if_null("quantity").alias("quantity"),
    ).where(F.col("year").isNotNull())
    return resolve_alias(typed, aliases).select(
        "country", "year", "flow", "comm_code", "trade_usd", "weight_kg", "quantity"
    )


def trade_quarantine(trade: DataFrame) -> DataFrame:
    """The original trade rows, unchanged, whose year text is NULL, empty or not digits."""
    return trade.where(usable_year("year").isNull())


def usable_trade(trade: DataFrame) -> DataFrame:
    """Raw trade rows with a usable year, the year as an integer, measures NULL as 0.0.

    Names are not alias-resolved; aggregations resolve aliases after reducing the rows.
    """
    return trade.select(
        "country_or_area",
        usable_year("year").alias("year"),
        "comm_code",
        "flow",
        "category",
        zero_if_null("trade_usd").alias("trade_usd"),
        zero_if_null("weight_kg").alias("weight_kg"),
        zero_if_null("quantity").alias("quantity"),
    ).where(F.col("year").isNotNull())


# Reference SQL (DuckDB dialect) over the raw tables, used by the tests.
LOAD_GDP_SQL = r"""
WITH gdp_wide AS (SELECT * EXCLUDE (Code) FROM gdp_data)
SELECT DISTINCT Country AS country, CAST(right(name, 4) AS INTEGER) AS "year",
       coalesce(value, 0.0) AS gdp
FROM gdp_wide UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS('^gdp_[0-9]{4}$')))
"""

LOAD_EMISSIONS_SQL = """
SELECT Entity AS country, Code AS code, "Year" AS "year",
       coalesce(annual_co2_emissions_tonnes, 0.0) AS annual_co2_emissions_tonnes
FROM global_emissions
"""

INGEST_TRADE_SQL = r"""
SELECT coalesce(a.country, t.country_or_area) AS country,
       TRY_CAST(regexp_extract(t."year", '^\s*([0-9]+)\s*$', 1) AS INTEGER) AS "year",
       t.flow, t.comm_code,
       coalesce(t.trade_usd, 0.0) AS trade_usd,
       coalesce(t.weight_kg, 0.0) AS weight_kg,
       coalesce(t.quantity, 0.0) AS quantity
FROM global_trade t LEFT JOIN country_aliases a ON t.country_or_area = a.trade_name
WHERE TRY_CAST(regexp_extract(t."year", '^\s*([0-9]+)\s*$', 1) AS INTEGER) IS NOT NULL
"""

TRADE_QUARANTINE_SQL = r"""
SELECT country_or_area, "year" AS year_text, count(*) AS n_rows, sum(coalesce(trade_usd, 0.0)) AS trade_usd
FROM global_trade
WHERE TRY_CAST(regexp_extract("year", '^\s*([0-9]+)\s*$', 1) AS INTEGER) IS NULL
GROUP BY country_or_area, "year"
"""
