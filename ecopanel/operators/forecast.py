"""Series, calendars and forecasts for every country and measure.

Series are keyed by (country, metric, ds).  The least-squares stand-in and the evaluation of
the trend model are column expressions over grouped aggregates; only fitting the trend model
runs Python, on batches of short annual series.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ecopanel.functions.names import BANDS, MEASURES
from ecopanel.functions.trend import YEAR_DAYS, fit_trends
from ecopanel.operators.panel import PANEL_CTES_SQL
from ecopanel.session import ship_package

# z-value of the 80% central interval of a normal distribution.
Z80 = 1.2816

# Band parameters of the deterministic stand-in: noise sigma, Laplace scale of the slope
# changes and their number.
STANDIN_SIGMA = 0.01
STANDIN_LAMBDA = 0.02
STANDIN_CHANGEPOINTS = 4


def panel_to_series(panel: DataFrame) -> DataFrame:
    """One row per panel row and measure: ``(country, metric, ds = 1 January, y)``."""
    long = panel.unpivot(["country", "year"], MEASURES, "metric", "y")
    return long.select("country", "metric", F.make_date("year", F.lit(1), F.lit(1)).alias("ds"), "y")


def future_calendar(series: DataFrame, periods: int = 5) -> DataFrame:
    """History dates (step 0) and ``periods`` future year ends after the last panel year L.

    Future step s is dated 31 December of L + s - 1 and labelled year L + s; the first
    forecast date therefore lies in the last observed year, as year-end dating implies.
    """
    if periods < 0:
        raise ValueError("periods must not be negative")
    history = series.select("country", "metric", "ds").distinct().select(
        "country", "metric", "ds", F.year("ds").alias("year"), F.lit(0).alias("step")
    )
    if periods == 0:
        return history
    last = series.groupBy("country").agg(F.max(F.year("ds")).alias("_last"))
    metrics = series.select("country", "metric").distinct().join(last, "country")
    future = metrics.select(
        "country", "metric", "_last", F.explode(F.sequence(F.lit(1), F.lit(periods))).alias("step")
    ).select(
        "country",
        "metric",
        F.make_date(F.col("_last") + F.col("step") - 1, F.lit(12), F.lit(31)).alias("ds"),
        (F.col("_last") + F.col("step")).alias("year"),
        "step",
    )
    return history.unionByName(future)


def _line_fits(series: DataFrame) -> DataFrame:
    """Per series: least-squares line of y on the year, plus the first/last year and max |y|."""
    x = F.year("ds").cast("double")
    pts = series.where(F.col("y").isNotNull()).select("country", "metric", x.alias("x"), "y")
    return pts.groupBy("country", "metric").agg(
        F.regr_slope("y", "x").alias("_b"),
        F.regr_intercept("y", "x").alias("_a"),
        F.min("x").alias("_first"),
        F.max("x").alias("_last"),
        F.max(F.abs("y")).alias("_ymax"),
    )


def linear_trend_forecast(series: DataFrame, calendar: DataFrame) -> DataFrame:
    """Stand-in forecast: each series' least-squares line evaluated at every calendar year."""
    fits = _line_fits(series)
    return calendar.join(fits, ["country", "metric"], "left").select(
        "country",
        "metric",
        "ds",
        "year",
        "step",
        (F.col("_a") + F.col("_b") * F.col("year")).alias("yhat"),
    )


def closed_form_band(h, sigma, n_changepoints, lam, scale):
    """Half-width of the 80% band: z * scale * sqrt(sigma^2 + 2 S lambda^2 h^3 / 3)."""
    v = sigma * sigma + F.lit(2.0) * n_changepoints * lam * lam * F.pow(h, 3) / F.lit(3.0)
    return F.lit(Z80) * scale * F.sqrt(v)


def linear_forecast_bands(series: DataFrame, calendar: DataFrame) -> DataFrame:
    """Stand-in forecast with the closed-form band around it."""
    fits = _line_fits(series)
    rows = calendar.join(fits, ["country", "metric"], "left")
    yhat = F.col("_a") + F.col("_b") * F.col("year")
    t = F.try_divide(F.col("year") - F.col("_first"), F.col("_last") - F.col("_first"))
    h = F.greatest(t - F.lit(1.0), F.lit(0.0))
    half = closed_form_band(
        h, F.lit(STANDIN_SIGMA), F.lit(STANDIN_CHANGEPOINTS), F.lit(STANDIN_LAMBDA), F.col("_ymax")
    )
    half = F.when(yhat.isNotNull(), half)
    return rows.select(
        "country",
        "metric",
        "ds",
        "step",
        yhat.alias("yhat"),
        (yhat - half).alias("yhat_lower"),
        (yhat + half).alias("yhat_upper"),
    )


def future_rows(forecast: DataFrame) -> DataFrame:
    """The forecast without its history part."""
    return forecast.where(F.col("step") > 0)


def series_tail(series: DataFrame, n: int = 3) -> DataFrame:
    """Rows whose date is among the ``n`` latest distinct dates of their series."""
    w = Window.partitionBy("country", "metric").orderBy(F.desc("ds"))
    return series.withColumn("_r", F.dense_rank().over(w)).where(F.col("_r") <= n).drop("_r")


def forecast_wide(bands: DataFrame, calendar: DataFrame) -> DataFrame:
    """The eight measures' forecasts side by side per country, band and date."""
    long = bands.select(
        "country",
        "metric",
        "ds",
        F.inline(F.array(*[F.struct(F.lit(b).alias("band"), F.col(b).alias("value")) for b in BANDS])),
    )
    dates = calendar.select("country", "ds", "year", "step").distinct()
    wide = long.groupBy("country", "band", "ds").pivot("metric", MEASURES).agg(F.max("value"))
    return wide.join(dates, ["country", "ds"]).select("country", "band", "ds", "year", "step", *MEASURES)


TREND_PARAMS_SCHEMA = (
    "country string, metric string, n_points int, ds_start date, ds_end date, y_scale double, "
    "k double, m double, sigma double, changepoints array<double>, deltas array<double>, "
    "fourier array<double>, converged boolean"
)


# Series that one call of the trend kernel fits side by side.
FITTED_TOGETHER = 256


def fit_trend_params(series: DataFrame, yearly_order: int = 0) -> DataFrame:
    """Per country and measure: the fitted trend model's parameters.

    Each row that reaches Python is one annual series of a few dozen points, and a task fits
    them batch by batch; the number of series sets the parallelism.  Series with fewer
    than two points, or all on one date, get NULL parameters and hence NULL forecasts.
    ``yearly_order`` > 0 adds a yearly Fourier series (off by default: one point per year
    carries no within-year cycle).
    """
    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), FITTED_TOGETHER):
                pdf = batch.iloc[at : at + FITTED_TOGETHER].reset_index(drop=True)
                scales, fitted, points = {}, [], []
                for i, (days, values) in enumerate(zip(pdf.pop("days"), pdf.pop("values"))):
                    days, y = np.asarray(days, dtype=float), np.asarray(values, dtype=float)
                    if days[-1] > days[0]:
                        scales[i] = float(np.max(np.abs(y))) or 1.0
                        points.append(((days - days[0]) / (days[-1] - days[0]), y / scales[i], days))
                if points:
                    fitted = fit_trends(points, yearly_order=yearly_order)
                fits = dict(zip(scales, fitted))
                pdf["y_scale"] = pd.Series([scales.get(i) for i in range(len(pdf))], dtype=float)
                for name in ("k", "m", "sigma", "changepoints", "deltas", "fourier", "converged"):
                    pdf[name] = pd.Series([fits[i][name] if i in fits else None for i in range(len(pdf))], dtype=object)
                yield pdf

    # Python work per series is heavy relative to its bytes, so the series are spread over an
    # explicit number of partitions (which adaptive execution keeps) instead of letting
    # small shuffle partitions be coalesced into a few tasks.
    spark = series.sparkSession
    ship_package(spark)
    n_parts = 2 * max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    points = series.where(F.col("y").isNotNull()).repartition(n_parts, "country", "metric")
    whole = points.groupBy("country", "metric").agg(
        F.count("*").cast("int").alias("n_points"),
        F.min("ds").alias("ds_start"),
        F.max("ds").alias("ds_end"),
        F.array_sort(F.collect_list(F.struct(F.unix_date("ds").alias("day"), "y"))).alias("points"),
    )
    return whole.select(
        "country", "metric", "n_points", "ds_start", "ds_end", F.col("points.day").alias("days"), F.col("points.y").alias("values")
    ).mapInPandas(fit, TREND_PARAMS_SCHEMA)


def evaluate_trend(params: DataFrame, calendar: DataFrame) -> DataFrame:
    """Trend forecast and closed-form 80% band at every calendar date.

    Evaluation is a join plus array expressions; the slope-change sum is an ``aggregate``
    over the changepoints, so it stays inside generated code.
    """
    rows = calendar.join(params, ["country", "metric"], "left")
    t = F.try_divide(F.datediff("ds", "ds_start"), F.datediff("ds_end", "ds_start"))
    bends = F.aggregate(
        F.zip_with("changepoints", "deltas", lambda s, d: d * F.greatest(t - s, F.lit(0.0))),
        F.lit(0.0),
        lambda acc, v: acc + v,
    )
    day = F.unix_date("ds").cast("double")
    season = F.aggregate(
        F.transform(
            F.coalesce(F.col("fourier"), F.array().cast("array<double>")),
            lambda c, i: c
            * F.when(
                i % 2 == 0,
                F.sin(F.lit(2.0 * math.pi) * (F.floor(i / 2) + 1) * day / F.lit(YEAR_DAYS)),
            ).otherwise(F.cos(F.lit(2.0 * math.pi) * (F.floor(i / 2) + 1) * day / F.lit(YEAR_DAYS))),
        ),
        F.lit(0.0),
        lambda acc, v: acc + v,
    )
    trend = F.col("m") + F.col("k") * t + bends + season
    yhat = F.col("y_scale") * trend
    n_cp = F.size("changepoints")
    lam = F.when(
        n_cp > 0,
        F.aggregate(F.col("deltas"), F.lit(0.0), lambda acc, d: acc + F.abs(d)) / n_cp,
    ).otherwise(F.lit(0.0))
    h = F.greatest(t - F.lit(1.0), F.lit(0.0))
    # The posterior mode's sigma counts no points for the parameters fitted to them.
    used = F.size(F.filter("deltas", lambda d: F.abs(d) > 1e-9)) + 2
    freed = F.sqrt(F.col("n_points") / F.greatest(F.col("n_points") - used, F.lit(1)))
    half = freed * closed_form_band(h, F.col("sigma"), n_cp, lam, F.col("y_scale"))
    return rows.select(
        "country",
        "metric",
        "ds",
        "year",
        "step",
        yhat.alias("yhat"),
        (yhat - half).alias("yhat_lower"),
        (yhat + half).alias("yhat_upper"),
    )


def _backtest(series: DataFrame, holdout: int) -> tuple[DataFrame, DataFrame]:
    """Series without their last ``holdout`` dates, and those dates' points with forecasts.

    ``horizon`` 1 is the first held-out date.  Series with fewer than two earlier dates
    have no forecast and are left out.
    """
    if holdout < 1:
        raise ValueError("holdout must be at least 1")
    rank = F.dense_rank().over(Window.partitionBy("country", "metric").orderBy(F.desc("ds")))
    ranked = series.where(F.col("y").isNotNull()).withColumn("_back", rank)
    earlier = ranked.where(F.col("_back") > holdout).drop("_back")
    held = ranked.where(F.col("_back") <= holdout).withColumn("step", F.lit(holdout + 1) - F.col("_back"))
    calendar = held.select("country", "metric", "ds", F.year("ds").alias("year"), "step").distinct()
    forecast = evaluate_trend(fit_trend_params(earlier), calendar).where(F.col("yhat").isNotNull())
    points = held.select("country", "metric", "ds", "y").join(forecast, ["country", "metric", "ds"])
    return earlier, points.withColumnRenamed("step", "horizon")


def band_scales(series: DataFrame, holdout: int = 3, min_points: int = 12) -> DataFrame:
    """Per measure: the factor on the band's half-width that would have covered 80% of the
    points of each series' last ``holdout`` dates, forecast from the earlier ones.

    Series with fewer than ``min_points`` points before those dates are left out: errors of
    fits to so few points say little about the bands of the longer, final fits.
    """
    size = F.count("y").over(Window.partitionBy("country", "metric"))
    long = series.withColumn("_size", size).where(F.col("_size") >= min_points + holdout).drop("_size")
    _, points = _backtest(long, holdout)
    miss = F.try_divide(F.abs(F.col("y") - F.col("yhat")), F.col("yhat_upper") - F.col("yhat"))
    return points.groupBy("metric").agg(F.percentile_approx(miss, 0.8, 10_000).alias("band_scale"))


def scale_bands(forecast: DataFrame, scales: DataFrame) -> DataFrame:
    """``forecast`` with each measure's band widened or narrowed by its factor.

    There is one factor per measure, so the table is broadcast; without one the band stays.
    """
    factor = F.coalesce("band_scale", F.lit(1.0))
    return (
        forecast.join(F.broadcast(scales), "metric", "left")
        .withColumn("yhat_lower", F.col("yhat") - factor * (F.col("yhat") - F.col("yhat_lower")))
        .withColumn("yhat_upper", F.col("yhat") + factor * (F.col("yhat_upper") - F.col("yhat")))
        .select(*forecast.columns)
    )


def band_coverage(series: DataFrame, holdout: int = 3) -> DataFrame:
    """Backtest of the scaled 80% band on each series' last ``holdout`` dates.

    Trends and band factors come from earlier dates only.  Per measure and horizon (1 =
    first held-out date): held-out points, the share inside the band, and the mean absolute
    error.
    """
    earlier, points = _backtest(series, holdout)
    scaled = scale_bands(points, band_scales(earlier, holdout))
    inside = (F.col("y") >= F.col("yhat_lower")) & (F.col("y") <= F.col("yhat_upper"))
    return scaled.groupBy("metric", "horizon").agg(
        F.count("*").alias("n"),
        F.avg(inside.cast("double")).alias("coverage"),
        F.avg(F.abs(F.col("y") - F.col("yhat"))).alias("mae"),
    )


# Reference SQL (DuckDB dialect) over the raw tables, used by the tests.
SERIES_CTES_SQL = (
    PANEL_CTES_SQL
    + """,
series AS (
    SELECT country, metric, make_date("year", 1, 1) AS ds, y FROM panel
    UNPIVOT INCLUDE NULLS (y FOR metric IN ("""
    + ", ".join(MEASURES)
    + """))
),
last_year AS (SELECT country, max(year(ds)) AS l FROM series GROUP BY country),
calendar AS (
    SELECT DISTINCT country, metric, ds, CAST(year(ds) AS INTEGER) AS "year", 0 AS step FROM series
    UNION ALL
    SELECT country, metric, make_date(CAST(l + step - 1 AS INTEGER), 12, 31) AS ds,
           CAST(l + step AS INTEGER) AS "year", CAST(step AS INTEGER) AS step
    FROM (
        SELECT s.country, s.metric, l.l, unnest(range(1, 6)) AS step
        FROM (SELECT DISTINCT country, metric FROM series) s
        JOIN last_year l ON l.country = s.country
    )
),
fits AS (
    SELECT country, metric,
           CASE WHEN regr_sxx(y, year(ds)) > 0 THEN regr_slope(y, year(ds)) END AS b,
           CASE WHEN regr_sxx(y, year(ds)) > 0 THEN regr_intercept(y, year(ds)) END AS a,
           min(year(ds)) AS f, max(year(ds)) AS l, max(abs(y)) AS ymax
    FROM series WHERE y IS NOT NULL GROUP BY country, metric
),
linear AS (
    SELECT c.country, c.metric, c.ds, c."year", c.step, f.a + f.b * c."year" AS yhat,
           f.f, f.l, f.ymax
    FROM calendar c LEFT JOIN fits f ON f.country = c.country AND f.metric = c.metric
),
bands AS (
    SELECT country, metric, ds, "year", step, yhat,
           CASE WHEN yhat IS NOT NULL THEN 1.2816 * ymax * sqrt(0.01 ^ 2 + 2 * 4 * 0.02 ^ 2
                * greatest((("year" - f) / (l - f)) - 1.0, 0.0) ^ 3 / 3) END AS half
    FROM linear
)
"""
)

PANEL_TO_SERIES_SQL = SERIES_CTES_SQL + "SELECT * FROM series"

FUTURE_CALENDAR_SQL = SERIES_CTES_SQL + "SELECT * FROM calendar"

LINEAR_TREND_FORECAST_SQL = SERIES_CTES_SQL + 'SELECT country, metric, ds, "year", step, yhat FROM linear'

LINEAR_FORECAST_BANDS_SQL = (
    SERIES_CTES_SQL
    + "SELECT country, metric, ds, step, yhat, yhat - half AS yhat_lower, yhat + half AS yhat_upper FROM bands"
)

SERIES_TAIL_SQL = (
    SERIES_CTES_SQL
    + """
SELECT country, metric, ds, y FROM (
    SELECT *, dense_rank() OVER (PARTITION BY country, metric ORDER BY ds DESC) AS r FROM series
) WHERE r <= 3
"""
)

FORECAST_WIDE_CTES_SQL = (
    SERIES_CTES_SQL
    + """,
band_long AS (
    SELECT country, metric, ds, "year", step, 'yhat' AS band, yhat AS value FROM bands
    UNION ALL SELECT country, metric, ds, "year", step, 'yhat_lower', yhat - half FROM bands
    UNION ALL SELECT country, metric, ds, "year", step, 'yhat_upper', yhat + half FROM bands
),
wide AS (
    SELECT country, band, ds, "year", step,
"""
    + ",\n".join(f"           max(value) FILTER (WHERE metric = '{m}') AS {m}" for m in MEASURES)
    + """
    FROM band_long GROUP BY country, band, ds, "year", step
)
"""
)

FORECAST_WIDE_SQL = FORECAST_WIDE_CTES_SQL + "SELECT * FROM wide"
