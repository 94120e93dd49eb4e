"""When reporters send: their deliveries, and how long they have been silent.

The stream keeps one row per reporter name and hour: first and last arrival and the number of
rows.  Rows of one hour always belong together, so deliveries and silences follow exactly from
these rows, in whatever order the feed's rows arrived.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ecopanel.functions.text import plain_name

HOUR = 3_600_000_000  # in microseconds

ARRIVAL_KEYS = ["country_or_area", "hour"]


def hourly_arrivals(stream: DataFrame) -> DataFrame:
    """Per reporter name and hour: first and last arrival and number of rows."""
    hour = F.floor(F.unix_micros("received_at") / HOUR).cast("long").alias("hour")
    return stream.groupBy("country_or_area", hour).agg(
        F.min("received_at").alias("started_at"), F.max("received_at").alias("ended_at"), F.count("*").alias("n_rows")
    )


def _by_reporter(hourly: DataFrame) -> DataFrame:
    """Hourly arrivals with the spellings of a reporter's name put together."""
    names = hourly.select("country_or_area").distinct().withColumn("reporter", plain_name("country_or_area"))
    return hourly.join(names, "country_or_area").groupBy("reporter", "hour").agg(
        F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"), F.sum("n_rows").alias("n_rows")
    )


def _hours_between(earlier: Column, later: Column) -> Column:
    return (F.unix_micros(later) - F.unix_micros(earlier)) / HOUR


def deliveries(hourly: DataFrame, apart: int = 24) -> DataFrame:
    """Runs of a reporter's rows that follow each other in less than ``apart`` hours."""
    order = Window.partitionBy("reporter").orderBy("hour")
    pause = _hours_between(F.lag("ended_at").over(order), F.col("started_at"))
    starts = _by_reporter(hourly).withColumn("_starts", (F.coalesce(pause, F.lit(apart)) >= apart).cast("int"))
    return (
        starts.withColumn("_delivery", F.sum("_starts").over(order))
        .groupBy("reporter", "_delivery")
        .agg(F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"), F.sum("n_rows").alias("n_rows"))
        .drop("_delivery")
    )


def silences(hourly: DataFrame, longest: int = 720) -> DataFrame:
    """Times of more than ``longest`` hours in which a reporter sent nothing.

    A silence lasts, and has no ``resumed_at``, if the whole feed went on for as long after the
    reporter's latest row.
    """
    now = F.lit(hourly.agg(F.max("ended_at")).first()[0]).cast("timestamp")
    order = Window.partitionBy("reporter").orderBy("hour")
    following = F.lead("started_at").over(order)
    return (
        _by_reporter(hourly)
        .select("reporter", F.col("ended_at").alias("silent_since"), following.alias("resumed_at"))
        .where(_hours_between(F.col("silent_since"), F.coalesce("resumed_at", now)) > longest)
    )


# Reference SQL (DuckDB dialect): the results from all feed rows at once, used by the tests.
_ROWS_SQL = r"""
WITH sent AS (
    SELECT regexp_replace(nfc_normalize(country_or_area), '^\s+|\s+$', '', 'g') AS reporter, received_at
    FROM trade_feed
),
steps AS (
    SELECT *, lag(received_at) OVER w AS before, lead(received_at) OVER w AS after
    FROM sent WINDOW w AS (PARTITION BY reporter ORDER BY received_at)
)
"""

STREAM_REPORTER_DELIVERIES_SQL = (
    _ROWS_SQL
    + """
SELECT reporter, min(received_at) AS started_at, max(received_at) AS ended_at, count(*) AS n_rows
FROM (
    SELECT *, count(*) FILTER (WHERE before IS NULL OR received_at - before >= INTERVAL 24 HOUR)
        OVER (PARTITION BY reporter ORDER BY received_at) AS delivery
    FROM steps
) GROUP BY reporter, delivery
"""
)

STREAM_SILENT_REPORTERS_SQL = (
    _ROWS_SQL
    + """
SELECT reporter, received_at AS silent_since, after AS resumed_at FROM steps
WHERE coalesce(after, (SELECT max(received_at) FROM sent)) - received_at > INTERVAL 720 HOUR
"""
)
