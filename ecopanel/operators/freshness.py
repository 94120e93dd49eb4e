"""How recent a country's trade data was when a user asked for it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ecopanel.operators.ingest import resolve_alias


def newest_before(requests: DataFrame, arrivals: DataFrame) -> DataFrame:
    """``requests`` (country, requested_at, ...) with the newest arrival at or before each.

    ``arrivals`` has country, received_at and feed_id; of several at one time the largest feed_id
    counts.  Both columns are NULL where nothing had arrived.  A country's history is cut into
    days: each day's newest arrival is found before anything is sorted, the days before are
    summed up by a running maximum, and only arrivals on a request's own day are compared with
    it one by one.  So no request is paired with rows, and no task gets a country's whole feed.
    """
    own = requests.withColumn("_day", F.to_date("requested_at"))
    news = arrivals.select(
        "country", F.to_date("received_at").alias("_day"), F.struct("received_at", "feed_id").alias("_news")
    )
    asked = own.select("country", "_day").distinct()
    days = news.groupBy("country", "_day").agg(F.max("_news").alias("_news")).join(asked, ["country", "_day"], "full")
    earlier = Window.partitionBy("country").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    before = days.select("country", "_day", F.max("_news").over(earlier).alias("_before"))

    same_day = news.join(asked, ["country", "_day"], "left_semi").withColumn("_at", F.col("_news.received_at"))
    both = own.withColumn("_asked", F.lit(True)).withColumn("_at", F.col("requested_at")).unionByName(
        same_day, allowMissingColumns=True
    )
    so_far = Window.partitionBy("country", "_day").orderBy("_at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    newest = F.coalesce("_today", "_before")
    return (
        both.withColumn("_today", F.max("_news").over(so_far))
        .where("_asked")
        .join(before, ["country", "_day"], "left")
        .select(*requests.columns, newest["feed_id"].alias("feed_id"), newest["received_at"].alias("received_at"))
    )


def request_data_freshness(requests: DataFrame, catalog: DataFrame, feed: DataFrame, aliases: DataFrame) -> DataFrame:
    """Every valid typed name with the newest feed row of its country at that moment."""
    valid = requests.join(catalog, requests["requested_name"] == catalog["country"], "left_semi")
    arrivals = resolve_alias(feed.select("country_or_area", "received_at", "feed_id"), aliases)
    asked = valid.select("request_id", "run_id", F.col("requested_name").alias("country"), "requested_at")
    return newest_before(asked, arrivals)


# Reference SQL (DuckDB dialect) over the raw tables, used by the tests.
REQUEST_DATA_FRESHNESS_SQL = """
WITH arrivals AS (
    SELECT coalesce(a.country, t.country_or_area) AS country, t.feed_id, t.received_at
    FROM trade_feed t LEFT JOIN country_aliases a ON a.trade_name = t.country_or_area
)
SELECT r.request_id, r.run_id, r.requested_name AS country, r.requested_at,
       last(n.feed_id ORDER BY n.received_at, n.feed_id) AS feed_id, max(n.received_at) AS received_at
FROM country_requests r
LEFT JOIN arrivals n ON n.country = r.requested_name AND n.received_at <= r.requested_at
WHERE r.requested_name IN (SELECT Country FROM gdp_data)
GROUP BY ALL
"""
