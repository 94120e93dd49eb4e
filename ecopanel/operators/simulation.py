"""Simulated futures of the trend model: their bands, and totals over many countries.

A future adds to the forecast what the history suggests may happen: noise, and changes of the
slope that come at random times with Laplace distributed sizes.  The draws of a series depend
on its own name and the seed alone, so results stay the same however Spark deals the series out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ecopanel.functions.trend import YEAR_DAYS
from ecopanel.operators.forecast import evaluate_trend, future_rows

FUTURES = 1000

# Tonnes of one country that count in a total; only runaway futures are beyond.
MOST_TONNES = 1e30

# Series whose futures are in a task's memory at a time.
SERIES_AT_ONCE = 16


def future_trends(params: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per series: its forecasts by step, and the scatter of its futures in the measure's units.

    ``noise_sd`` is the deviation of the noise; slope changes come ``change_rate`` times a year
    with a mean size of ``change_scale`` a year.  All are NULL without a fitted trend.
    """
    years = F.datediff("ds_end", "ds_start") / F.lit(YEAR_DAYS)
    changes = F.size("changepoints")
    mean_change = F.aggregate("deltas", F.lit(0.0), lambda total, d: total + F.abs(d)) / F.greatest(changes, F.lit(1))
    # The fit's sigma counts no points for the parameters fitted to them.
    used = F.size(F.filter("deltas", lambda d: F.abs(d) > 1e-9)) + 2
    freed = F.sqrt(F.col("n_points") / F.greatest(F.col("n_points") - used, F.lit(1)))
    scatter = params.where(F.col("k").isNotNull()).select(
        "country",
        "metric",
        (F.col("sigma") * F.col("y_scale") * freed).alias("noise_sd"),
        (changes / years).alias("change_rate"),
        (mean_change * F.col("y_scale") / years).alias("change_scale"),
    )
    steps = future_rows(evaluate_trend(params, calendar)).groupBy("country", "metric").agg(
        F.array_sort(F.collect_list(F.struct("step", "year", "yhat"))).alias("steps")
    )
    return steps.join(scatter, ["country", "metric"], "left")


def simulated_deviations(
    rng: np.random.Generator, steps: np.ndarray, noise_sd: float, rate: float, scale: float, futures: int = FUTURES
) -> np.ndarray:
    """How far each future (row) is from the forecast at each step (column, in years)."""
    horizon = steps.max()
    counts = rng.poisson(rate * horizon, futures)
    most = counts.max()
    times = rng.uniform(0, horizon, (futures, most))
    sizes = rng.laplace(0, scale, (futures, most)) * (np.arange(most) < counts[:, None])
    noise = rng.normal(0, noise_sd, (futures, len(steps)))
    return noise + np.stack([(sizes * np.maximum(step - times, 0)).sum(axis=1) for step in steps], axis=1)


def _futures(row, seed: int) -> tuple[list, np.ndarray]:
    """The steps of one series (step, year, yhat) and its futures at them."""
    key = hashlib.sha256(f"{seed}|{row.country}|{row.metric}".encode()).digest()
    steps = np.array([s["step"] for s in row.steps], dtype=float)
    away = simulated_deviations(
        np.random.default_rng(int.from_bytes(key[:8], "big")), steps, row.noise_sd, row.change_rate, row.change_scale
    )
    return row.steps, np.array([s["yhat"] for s in row.steps], dtype=float) + away


def simulated_bands(trends: DataFrame, seed: int = 42) -> DataFrame:
    """Per series and step: the forecast and the 10% and 90% quantile of its futures."""
    columns = ["noise_sd", "change_rate", "change_scale"]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for row in pdf.itertuples():
                if pd.isna(row.noise_sd):
                    out += [(row.country, row.metric, s["step"], s["year"], *[None] * 6) for s in row.steps]
                    continue
                steps, futures = _futures(row, seed)
                for s, low, high in zip(steps, *np.quantile(futures, [0.1, 0.9], axis=0)):
                    scatter = (getattr(row, c) for c in columns)
                    out.append((row.country, row.metric, s["step"], s["year"], s["yhat"], *scatter, low, high))
            names = ["country", "metric", "step", "year", "yhat", *columns, "yhat_lower", "yhat_upper"]
            yield pd.DataFrame(out, columns=names)

    schema = "country string, metric string, step int, year int, yhat double, " + ", ".join(
        f"{c} double" for c in [*columns, "yhat_lower", "yhat_upper"]
    )
    return trends.mapInPandas(run, schema)


def tonnes_of_futures(batches: Iterator[pd.DataFrame], years: int, seed: int) -> Iterator[pd.DataFrame]:
    """Per series and year, for its last ``years`` steps: the tonnes of each of its futures.

    Few series share a frame, because their futures are thousands of times as large as their trends.
    """
    for pdf in batches:
        for at in range(0, len(pdf), SERIES_AT_ONCE):
            out = []
            for row in pdf.iloc[at : at + SERIES_AT_ONCE].itertuples():
                steps, futures = _futures(row, seed)
                tonnes = np.minimum(10.0 ** np.minimum(futures[:, -years:], 300), MOST_TONNES)
                out += [(s["year"], column) for s, column in zip(steps[-years:], tonnes.T)]
            yield pd.DataFrame(out, columns=["year", "tonnes"])


def world_totals(trends: DataFrame, years: int = 5, seed: int = 42) -> DataFrame:
    """Median and 80% band of the sum of all countries' tonnes, for the last ``years`` steps.

    ``trends`` forecasts logged tonnes, each country up to the same year.  The n-th future of
    every country makes up the n-th world.  Tonnes are summed as whole numbers, so the order of
    rows doesn't matter.
    """
    worlds = (
        trends.where(F.col("noise_sd").isNotNull())
        .mapInPandas(lambda batches: tonnes_of_futures(batches, years, seed), "year int, tonnes array<double>")
        .select("year", F.posexplode("tonnes").alias("world", "tonnes"))
        .groupBy("year", "world")
        .agg(F.count("*").alias("n_countries"), F.sum(F.col("tonnes").cast("decimal(31,0)")).cast("double").alias("total"))
    )
    return worlds.groupBy("year").agg(
        F.max("n_countries").alias("n_countries"),
        *[
            F.percentile("total", share).alias(name)
            for name, share in (("total_tonnes", 0.5), ("lower_tonnes", 0.1), ("upper_tonnes", 0.9))
        ],
    )
