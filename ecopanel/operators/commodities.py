"""Which commodities countries trade: overlaps, similarities and counts over spans of years."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ecopanel.functions.names import EXPORT, IMPORT
from ecopanel.operators.ingest import INGEST_TRADE_SQL

# Code of rows that repeat the sum of a reporter's other rows.
ALL_COMMODITIES = "TOTAL"

# Buckets of a sketch, as a power of two: counts are off by 0.8% on average, small ones exact.
SKETCH_BITS = 14


def trade_total_overlap(rows: DataFrame) -> DataFrame:
    """Country-years whose imports or exports count an all-commodities row beside others."""
    total = F.col("comm_code") == ALL_COMMODITIES
    sums = (
        rows.where(F.col("flow").isin(IMPORT, EXPORT))
        .groupBy("country", "year", "flow")
        .agg(
            F.count_if(total).alias("n_total_rows"),
            F.count_if(~total).alias("_others"),
            F.sum(F.when(total, F.col("trade_usd"))).alias("total_usd"),
            F.sum(F.when(~total, F.col("trade_usd"))).alias("commodities_usd"),
        )
        .where("n_total_rows > 0 and _others > 0")
        .drop("_others")
    )
    return sums.withColumn("excess_share", F.try_divide("total_usd", F.when(F.col("commodities_usd") != 0, F.col("commodities_usd"))))


def export_mix(rows: DataFrame) -> DataFrame:
    """Share of every commodity in a country's exports of all years."""
    exports = rows.where((F.col("flow") == EXPORT) & (F.col("comm_code") != ALL_COMMODITIES) & (F.col("trade_usd") > 0))
    by_code = exports.groupBy("country", "comm_code").agg(F.sum("trade_usd").alias("_usd"))
    totals = by_code.groupBy("country").agg(F.sum("_usd").alias("_total"))
    return by_code.join(totals, "country").select("country", "comm_code", (F.col("_usd") / F.col("_total")).alias("share"))


def run_export_similarity(valid: DataFrame, mix: DataFrame) -> DataFrame:
    """How much the export mixes of each two countries of a run overlap, from 0 to 1.

    Every two countries are compared once, however many runs ask for them.
    """
    known = valid.join(mix.select("country").distinct(), "country", "left_semi")
    members = known.groupBy("run_id").agg(F.array_sort(F.collect_set("country")).alias("countries"))
    later = lambda i: F.slice("countries", i + 2, F.size("countries"))
    pairs = members.select("run_id", F.posexplode("countries").alias("i", "country_a"), "countries").select(
        "run_id", "country_a", F.explode(later(F.col("i"))).alias("country_b")
    )
    of = lambda side: mix.select(F.col("country").alias(f"country_{side}"), "comm_code", F.col("share").alias(f"_{side}"))
    common = (
        pairs.select("country_a", "country_b")
        .distinct()
        .join(of("a"), "country_a")
        .join(of("b"), ["country_b", "comm_code"])
        .groupBy("country_a", "country_b")
        .agg(F.sum(F.least("_a", "_b")).alias("similarity"), F.count("*").alias("n_common"))
    )
    return pairs.join(common, ["country_a", "country_b"], "left").select(
        "run_id",
        "country_a",
        "country_b",
        F.coalesce("similarity", F.lit(0.0)).alias("similarity"),
        F.coalesce("n_common", F.lit(0)).cast("long").alias("n_common"),
    )


def commodity_summaries(rows: DataFrame) -> DataFrame:
    """A sketch of the commodity codes of every country and year; sketches can be united."""
    return rows.groupBy("country", "year").agg(F.hll_sketch_agg("comm_code", SKETCH_BITS).alias("sketch"))


def commodity_span_counts(summaries: DataFrame) -> DataFrame:
    """How many commodities each country traded from one year to another, for all its years.

    Only the summaries are read.  From each first year on, one united sketch takes in a year
    after the other, so a span costs one union, not one for each of its years.
    """
    years = summaries.groupBy("country").agg(F.array_sort(F.collect_list(F.struct("year", "sketch"))).alias("years"))
    spans = years.select("country", F.posexplode("years").alias("i", "first"), "years")
    empty = F.array().cast("array<struct<to_year: int, n_commodities: bigint>>")

    def take_in(so_far, year):
        united = F.hll_union(so_far["sketch"], year["sketch"])
        counted = F.struct(year["year"].alias("to_year"), F.hll_sketch_estimate(united).alias("n_commodities"))
        return F.struct(united.alias("sketch"), F.concat(so_far["found"], F.array(counted)).alias("found"))

    found = F.aggregate(
        F.slice("years", F.col("i") + 1, F.size("years")),
        F.struct(F.col("first.sketch").alias("sketch"), empty.alias("found")),
        take_in,
        lambda so_far: so_far["found"],
    )
    return spans.select("country", F.col("first.year").alias("from_year"), F.inline(found))


# Reference SQL (DuckDB dialect) over the raw tables, used by the tests.
TRADE_TOTAL_OVERLAP_SQL = f"""
WITH rows AS ({INGEST_TRADE_SQL})
SELECT country, "year", flow, count(*) FILTER (WHERE comm_code = 'TOTAL') AS n_total_rows,
       sum(trade_usd) FILTER (WHERE comm_code = 'TOTAL') AS total_usd,
       sum(trade_usd) FILTER (WHERE comm_code <> 'TOTAL') AS commodities_usd,
       sum(trade_usd) FILTER (WHERE comm_code = 'TOTAL')
           / nullif(sum(trade_usd) FILTER (WHERE comm_code <> 'TOTAL'), 0) AS excess_share
FROM rows WHERE flow IN ('Import', 'Export') GROUP BY country, "year", flow
HAVING n_total_rows > 0 AND count(*) > n_total_rows
"""

RUN_EXPORT_SIMILARITY_SQL = f"""
WITH rows AS ({INGEST_TRADE_SQL}),
usd AS (
    SELECT country, comm_code, sum(trade_usd) AS usd FROM rows
    WHERE flow = 'Export' AND comm_code <> 'TOTAL' AND trade_usd > 0 GROUP BY ALL
),
mix AS (SELECT country, comm_code, usd / sum(usd) OVER (PARTITION BY country) AS share FROM usd),
members AS (
    SELECT DISTINCT run_id, requested_name AS country FROM country_requests
    WHERE requested_name IN (SELECT Country FROM gdp_data) AND requested_name IN (SELECT country FROM mix)
)
SELECT a.run_id, a.country AS country_a, b.country AS country_b,
       coalesce(sum(least(x.share, y.share)) FILTER (WHERE y.share IS NOT NULL), 0.0) AS similarity, count(y.share) AS n_common
FROM members a JOIN members b ON b.run_id = a.run_id AND a.country < b.country
JOIN mix x ON x.country = a.country LEFT JOIN mix y ON y.country = b.country AND y.comm_code = x.comm_code
GROUP BY ALL
"""

# Exact counts, which the estimates come close to.
COMMODITY_SPAN_COUNTS_SQL = f"""
WITH rows AS ({INGEST_TRADE_SQL}),
years AS (SELECT DISTINCT country, "year" FROM rows),
codes AS (SELECT DISTINCT country, "year", comm_code FROM rows)
SELECT a.country, a."year" AS from_year, b."year" AS to_year, count(DISTINCT c.comm_code) AS n_commodities
FROM years a JOIN years b ON b.country = a.country AND b."year" >= a."year"
JOIN codes c ON c.country = a.country AND c."year" BETWEEN a."year" AND b."year"
GROUP BY ALL
"""
