"""Agreement between the network predictions and the trend forecasts, and the pair statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ecopanel.functions.names import BANDS
from ecopanel.operators.panel import PANEL_CTES_SQL
from ecopanel.functions.stats import (
    correlation_p_value,
    fit_equation,
    intercept,
    pearson_r,
    regression_sums,
    slope,
    slope_stderr,
)


def regression_table(pairs: DataFrame, keys: list[str], x: str = "x", y: str = "y") -> DataFrame:
    """Per group: n, r, r rounded half-even to 2 places, slope, intercept, stderr, p-value, equation.

    The slope is that of ``y`` regressed on ``x``.  Groups of any size are one aggregation.
    """
    sums = pairs.groupBy(*keys).agg(*regression_sums(x, y))
    r = pearson_r()
    b = slope()
    a = intercept()
    return sums.select(
        *keys,
        F.col("n").cast("bigint").alias("n"),
        r.alias("r"),
        F.bround(r, 2).alias("r_rounded"),
        b.alias("slope"),
        F.when(b.isNotNull(), a).alias("intercept"),
        slope_stderr(r).alias("stderr"),
        correlation_p_value(r).alias("p_value"),
        fit_equation(b, a).alias("equation"),
    )


def trade_pairs(panel: DataFrame) -> DataFrame:
    """Per panel row with both values: logged import value x and logged export value y."""
    return panel.where(
        F.col("import_trade_sum_usd_log").isNotNull() & F.col("export_trade_sum_usd_log").isNotNull()
    ).select(
        "country",
        "year",
        F.col("import_trade_sum_usd_log").alias("x"),
        F.col("export_trade_sum_usd_log").alias("y"),
    )


def trade_pair_regression(panel: DataFrame) -> DataFrame:
    return regression_table(trade_pairs(panel), ["country"])


def fitted_line(pairs: DataFrame, fits: DataFrame, keys: list[str]) -> DataFrame:
    """Each pair with its group's fitted value ``slope * x + intercept``."""
    coef = fits.select(*keys, "slope", "intercept")
    return pairs.join(coef, keys).withColumn("fitted", F.col("slope") * F.col("x") + F.col("intercept"))


def trade_pair_fitted_line(panel: DataFrame) -> DataFrame:
    pairs = trade_pairs(panel)
    return fitted_line(pairs, regression_table(pairs, ["country"]), ["country"]).select(
        "country", "year", "x", "y", "fitted"
    )


def forecast_long(forecast: DataFrame) -> DataFrame:
    """Future forecast rows, one per band: (country, band, metric, ds, step, value)."""
    return forecast.where(F.col("step") > 0).select(
        "country",
        "metric",
        "ds",
        "step",
        F.inline(F.array(*[F.struct(F.lit(b).alias("band"), F.col(b).alias("value")) for b in BANDS])),
    )


def pair_predictions(scored: DataFrame, forecast: DataFrame) -> DataFrame:
    """Each network prediction x with the trend forecast y of the same country, band,
    measure and future date."""
    trend = forecast_long(forecast).withColumnRenamed("metric", "target")
    return scored.where(F.col("step") > 0).join(trend, ["country", "band", "target", "ds", "step"]).select(
        "country",
        "band",
        F.col("target").alias("metric"),
        "ds",
        "step",
        F.col("prediction").alias("x"),
        F.col("value").alias("y"),
    )


def compare_models(pairs: DataFrame) -> DataFrame:
    """Per country, band and measure: how the trend forecast follows the network output."""
    return regression_table(pairs, ["country", "band", "metric"])


def comparison_fitted_points(pairs: DataFrame) -> DataFrame:
    """Complete pairs with the value of their country, band and measure's fitted line.

    Step s after the last panel year L is dated 31 December of L + s - 1 and belongs to year
    L + s.  ``fitted`` is NULL where all predictions of a line are equal.
    """
    keys = ["country", "band", "metric"]
    complete = pairs.where(F.col("x").isNotNull() & F.col("y").isNotNull())
    return fitted_line(complete, regression_table(complete, keys), keys).select(
        *keys, "step", (F.year("ds") + 1).alias("year"), "x", "y", "fitted"
    )


def forecast_horizon_agreement(pairs: DataFrame) -> DataFrame:
    """Per band, measure and forecast step, across countries: pairs, r, slope, mean gaps."""
    stats = regression_table(pairs, ["band", "metric", "step"]).select(
        "band", "metric", "step", "n", "r", "slope", "intercept"
    )
    gaps = pairs.groupBy("band", "metric", "step").agg(
        F.avg(F.abs(F.col("x") - F.col("y"))).alias("mean_abs_gap"),
        F.avg(F.col("x") - F.col("y")).alias("mean_gap"),
    )
    return stats.join(gaps, ["band", "metric", "step"])


# Reference SQL (DuckDB dialect) over the raw tables, used by the tests.  The p-value is
# computed independently of the incomplete beta: the two-sided Student t tail with
# n - 2 degrees of freedom as the finite series of Abramowitz & Stegun 26.7.3-4.
def regression_sql(source: str, keys: str) -> str:
    """SQL computing the regression table of ``y`` on ``x`` from relation ``source``."""
    return f"""
, sums AS (
    SELECT {keys}, regr_count(y, x) AS n, regr_sxx(y, x) AS sxx, regr_syy(y, x) AS syy,
           regr_sxy(y, x) AS sxy, regr_avgx(y, x) AS ax, regr_avgy(y, x) AS ay
    FROM {source} GROUP BY {keys}
),
stats AS (
    SELECT *, CASE WHEN sxx > 0 AND syy > 0 THEN least(1.0, greatest(-1.0, sxy / sqrt(sxx * syy))) END AS r,
           CASE WHEN sxx > 0 THEN sxy / sxx END AS slope
    FROM sums
),
tails AS (
    SELECT *, n - 2 AS dof, asin(abs(r)) AS th FROM stats
),
pvals AS (
    SELECT *,
        CASE WHEN n >= 3 AND r IS NOT NULL THEN
            1.0 - CASE WHEN dof % 2 = 0 THEN
                sin(th) * (SELECT sum(exp(lgamma(k + 0.5) - lgamma(k + 1) - 0.5 * ln(pi())) * pow(cos(th), 2 * k))
                           FROM range(0, CAST(dof / 2 AS BIGINT)) AS g(k))
            ELSE
                2.0 / pi() * (th + sin(th) * coalesce(
                    (SELECT sum(exp(2 * k * ln(2) + 2 * lgamma(k + 1) - lgamma(2 * k + 2)) * pow(cos(th), 2 * k + 1))
                     FROM range(0, CAST((dof - 1) / 2 AS BIGINT)) AS g(k)), 0.0))
            END
        END AS p_value
    FROM tails
)
SELECT {keys}, n, r, round_even(r, 2) AS r_rounded, slope,
       CASE WHEN slope IS NOT NULL THEN ay - slope * ax END AS intercept,
       CASE WHEN n >= 3 AND r IS NOT NULL THEN sqrt(greatest(0.0, 1 - r * r) * syy / sxx / (n - 2)) END AS stderr,
       greatest(p_value, 0.0) AS p_value,
       CASE WHEN slope IS NOT NULL THEN printf('y = %.8fx + %.2f', slope, ay - slope * ax) END AS equation
FROM pvals
"""


TRADE_PAIRS_CTE_SQL = """,
pairs AS (
    SELECT country, "year", import_trade_sum_usd_log AS x, export_trade_sum_usd_log AS y FROM panel
    WHERE import_trade_sum_usd_log IS NOT NULL AND export_trade_sum_usd_log IS NOT NULL
)
"""

TRADE_PAIR_REGRESSION_SQL = PANEL_CTES_SQL + TRADE_PAIRS_CTE_SQL + regression_sql("pairs", "country")

TRADE_PAIR_FITTED_LINE_SQL = (
    PANEL_CTES_SQL
    + TRADE_PAIRS_CTE_SQL
    + """,
fit AS (SELECT country, regr_slope(y, x) AS b, regr_intercept(y, x) AS a,
               regr_sxx(y, x) AS sxx FROM pairs GROUP BY country)
SELECT p.country, p."year", p.x, p.y, CASE WHEN f.sxx > 0 THEN f.b * p.x + f.a END AS fitted
FROM pairs p JOIN fit f ON f.country = p.country
"""
)
