"""What later trade rows changed in the panel."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ecopanel.functions.columns import usable_year
from ecopanel.functions.names import EXPORT, IMPORT, MEASURES, PANEL_KEYS
from ecopanel.operators.ingest import resolve_alias
from ecopanel.operators.panel import COUNTRY_PANEL_SQL
from ecopanel.streaming.feed import PANEL_REFRESH_FROM_FEED_SQL, distinct_feed

TRADE_MEASURES = [m for m in MEASURES if m.startswith(("import_", "export_"))]


def feed_rows_by_year(feed: DataFrame, aliases: DataFrame) -> DataFrame:
    """Import and export rows of the feed per country and year, re-sent copies left out."""
    rows = distinct_feed(feed).select("country_or_area", usable_year("year").alias("year"), "flow")
    rows = rows.where(F.col("year").isNotNull() & F.col("flow").isin(IMPORT, EXPORT))
    return resolve_alias(rows, aliases).groupBy(*PANEL_KEYS).agg(
        F.count_if(F.col("flow") == IMPORT).alias("n_import"),
        F.count_if(F.col("flow") == EXPORT).alias("n_export"),
    )


def panel_revisions(before: DataFrame, after: DataFrame, feed_rows: DataFrame) -> DataFrame:
    """Each trade measure before and after, for country-years of ``after`` that are new or
    have feed rows.

    A year with several panel rows carries the same trade values in each and gives one row
    per measure.
    """

    def yearly(panel: DataFrame, name: str) -> DataFrame:
        values = F.struct(*[F.max(m).alias(m) for m in TRADE_MEASURES])
        return panel.groupBy(*PANEL_KEYS).agg(values.alias(name))

    changed = (
        yearly(after, "after")
        .join(yearly(before, "before"), PANEL_KEYS, "left")
        .join(feed_rows, PANEL_KEYS, "left")
        .where(F.col("before").isNull() | F.col("n_import").isNotNull())
    )
    entries = [
        F.struct(
            F.lit(m).alias("metric"),
            F.col("before").isNull().alias("is_new"),
            F.coalesce("n_import" if m.startswith("import_") else "n_export", F.lit(0)).alias("n_feed_rows"),
            F.col(f"before.{m}").alias("value_before"),
            F.col(f"after.{m}").alias("value_after"),
        )
        for m in TRADE_MEASURES
    ]
    return changed.select(*PANEL_KEYS, F.inline(F.array(*entries)))


# Reference SQL (DuckDB dialect) over the raw tables, used by the tests.
PANEL_REVISIONS_SQL = (
    f"""
WITH older AS ({COUNTRY_PANEL_SQL}), newer AS ({PANEL_REFRESH_FROM_FEED_SQL}),
sent AS (
    SELECT DISTINCT country_or_area, "year", comm_code, flow, trade_usd, weight_kg, quantity
    FROM trade_feed WHERE flow IN ('Import', 'Export')
),
counted AS (
    SELECT coalesce(a.country, s.country_or_area) AS country, s.flow,
           TRY_CAST(regexp_extract(s."year", '^\\s*([0-9]+)\\s*$', 1) AS INTEGER) AS "year"
    FROM sent s LEFT JOIN country_aliases a ON a.trade_name = s.country_or_area
)
"""
    + "\nUNION ALL\n".join(
        f"""SELECT DISTINCT n.country, n."year", '{m}' AS metric, o.country IS NULL AS is_new,
       (SELECT count(*) FROM counted c WHERE c.country = n.country AND c."year" = n."year"
        AND c.flow = '{IMPORT if m.startswith("import_") else EXPORT}') AS n_feed_rows,
       o.{m} AS value_before, n.{m} AS value_after
FROM newer n LEFT JOIN older o ON o.country = n.country AND o."year" = n."year"
WHERE o.country IS NULL OR EXISTS (SELECT 1 FROM counted c WHERE c.country = n.country AND c."year" = n."year")"""
        for m in TRADE_MEASURES
    )
)
