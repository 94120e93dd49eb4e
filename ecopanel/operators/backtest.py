"""Backtest of both model families on each country's last panel years."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ecopanel.functions.names import MEASURES


def hold_out_last_years(panel: DataFrame, years: int = 3) -> tuple[DataFrame, DataFrame]:
    """The panel without each country's last ``years`` distinct years, and those years' rows.

    Held-out rows get ``horizon``: 1 for the country's first held-out year.
    """
    back = F.dense_rank().over(Window.partitionBy("country").orderBy(F.desc("year")))
    ranked = panel.withColumn("_back", back)
    earlier = ranked.where(F.col("_back") > years).drop("_back")
    # A country with fewer years than are held out has no earlier rows, so no models either.
    held = ranked.where(F.col("_back") <= years).withColumn("horizon", F.lit(years + 1) - F.col("_back"))
    return earlier, held.drop("_back")


def held_out_calendar(held: DataFrame) -> DataFrame:
    """Forecast dates of the held-out years for every measure, in the shape of
    ``future_calendar``: a year is forecast at the year end before it."""
    dates = held.select("country", "year", F.col("horizon").alias("step")).distinct()
    return dates.select(
        "country",
        F.explode(F.array(*[F.lit(m) for m in MEASURES])).alias("metric"),
        F.make_date(F.col("year") - 1, F.lit(12), F.lit(31)).alias("ds"),
        "year",
        "step",
    )


def last_values(series: DataFrame, min_years: int = 2) -> DataFrame:
    """Per country and measure, the mean value of the latest year that has one.

    Only countries whose eight measures all have values in ``min_years`` or more years.
    """
    yearly = series.where(F.col("y").isNotNull()).groupBy("country", "metric", "ds").agg(F.avg("y").alias("y"))
    last = (
        yearly.groupBy("country", "metric")
        .agg(F.max_by("y", "ds").alias("last_value"), F.count("*").alias("_years"))
        .where(F.col("_years") >= min_years)
    )
    complete = last.groupBy("country").count().where(F.col("count") == len(MEASURES))
    return last.join(complete, "country", "left_semi").drop("_years")


def backtest_points(held: DataFrame, forecast: DataFrame, scored: DataFrame, last: DataFrame) -> DataFrame:
    """Every held-out value ``y`` with the trend forecast (``yhat``), the networks'
    ``prediction`` and the last known value."""
    points = (
        held.unpivot(["country", "horizon"], MEASURES, "metric", "y")
        .where(F.col("y").isNotNull())
        .join(last, ["country", "metric"])
    )
    trend = forecast.select("country", "metric", F.col("step").alias("horizon"), "yhat")
    network = scored.select("country", F.col("target").alias("metric"), F.col("step").alias("horizon"), "prediction")
    keys = ["country", "metric", "horizon"]
    return points.join(trend, keys, "left").join(network, keys, "left")


def backtest_errors(points: DataFrame) -> DataFrame:
    """Mean absolute error per measure and horizon of the trend forecast, of the networks'
    prediction and of repeating the last known value, on the same points."""

    def mae(column: str, name: str):
        return F.avg(F.abs(F.col("y") - F.col(column))).alias(name)

    return points.groupBy("metric", "horizon").agg(
        F.count("*").alias("n"),
        mae("yhat", "trend_mae"),
        mae("prediction", "network_mae"),
        mae("last_value", "last_value_mae"),
    )


def direction_quality(points: DataFrame) -> DataFrame:
    """Per measure and model: how well it tells values that will rise from those that will fall.

    A value rises if it is above the last known one.  ``auc`` is the chance that the model
    predicts a larger change for a random rise than for a random fall, ties counting half; it is
    NULL without a rise or without a fall.  Models without any prediction are left out.

    Falls are counted per distinct change first, then summed up in two steps, within ranges of
    changes and over the ranges before, so no task ranks all points.
    """
    models = F.array(
        F.struct(F.lit("trend").alias("model"), F.col("yhat").alias("predicted")),
        F.struct(F.lit("network").alias("model"), F.col("prediction").alias("predicted")),
    )
    long = points.select("metric", "y", "last_value", F.inline(models)).where(F.col("predicted").isNotNull())
    rises = F.col("y") > F.col("last_value")
    keys = ["metric", "model"]
    changes = (
        long.withColumn("change", F.col("predicted") - F.col("last_value"))
        .groupBy(*keys, "change")
        .agg(F.count_if(rises).alias("rises"), F.count_if(~rises).alias("falls"))
        .withColumn("range", F.floor(F.col("change") * 100))
    )
    ranges = changes.groupBy(*keys, "range").agg(F.sum("falls").alias("falls"))
    up_to = lambda keys, order: Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    lower = ranges.select(*keys, "range", F.coalesce(F.sum("falls").over(up_to(keys, "range")), F.lit(0)).alias("lower"))
    within = F.coalesce(F.sum("falls").over(up_to([*keys, "range"], "change")), F.lit(0))
    won = F.col("rises") * (F.col("lower") + F.col("within") + F.col("falls") / 2)
    return (
        changes.withColumn("within", within)
        .join(lower, [*keys, "range"])
        .groupBy(*keys)
        .agg(
            F.sum("rises").alias("n_rises"),
            F.sum("falls").alias("n_falls"),
            F.sum(F.when(F.col("change") > 0, F.col("rises")).otherwise(0)).alias("hit_rises"),
            F.sum(F.when(F.col("change") > 0, 0).otherwise(F.col("falls"))).alias("hit_falls"),
            F.sum(won).alias("_won"),
        )
        .withColumn("auc", F.try_divide("_won", F.nullif(F.col("n_rises") * F.col("n_falls"), F.lit(0))))
        .drop("_won")
    )
