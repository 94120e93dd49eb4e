"""Calendars, the trend model and its bands."""

import datetime as dt

import numpy as np
import pytest

from ecopanel.functions.trend import fit_trend, fit_trends
from ecopanel.operators.forecast import evaluate_trend, fit_trend_params, future_calendar


def _series(spark, points):
    # Made-up series rows: (country, metric, year, y).
    return spark.createDataFrame(
        [(c, m, dt.date(y, 1, 1), v) for c, m, y, v in points], "country string, metric string, ds date, y double"
    )


def _forecast(spark, points, periods=5):
    series = _series(spark, points)
    cal = future_calendar(series, periods)
    return evaluate_trend(fit_trend_params(series), cal).orderBy("ds").collect()


def test_future_calendar_dates(spark):
    series = _series(spark, [("a", "gdp", y, 1.0) for y in range(2010, 2017)])
    fut = [r for r in future_calendar(series, 3).orderBy("ds").collect() if r.step > 0]
    assert [r.ds for r in fut] == [dt.date(2016, 12, 31), dt.date(2017, 12, 31), dt.date(2018, 12, 31)]
    assert [r.year for r in fut] == [2017, 2018, 2019]
    assert future_calendar(series, 0).where("step > 0").count() == 0
    with pytest.raises(ValueError):
        future_calendar(series, -1)


def test_line_is_followed(spark):
    rows = _forecast(spark, [("a", "m", 1990 + i, 2.0 + 0.5 * i) for i in range(30)])
    for r in rows:
        t = r.ds.year + (r.ds.timetuple().tm_yday - 1) / 365.25
        assert r.yhat == pytest.approx(2.0 + 0.5 * (t - 1990), rel=0.02)


def test_last_slope_is_followed(spark):
    ys = [float(i) if i < 15 else 15.0 + 3.0 * (i - 15) for i in range(30)]
    rows = _forecast(spark, [("a", "m", 1990 + i, v) for i, v in enumerate(ys)])
    fut = [r.yhat for r in rows if r.step > 0]
    steps = np.diff(fut)
    assert np.allclose(steps, 3.0, rtol=0.05)


def test_constant_and_single_point(spark):
    rows = _forecast(spark, [("a", "m", 2000 + i, 7.0) for i in range(10)] + [("b", "m", 2000, 3.0)])
    assert all(r.yhat == pytest.approx(7.0, rel=1e-3) for r in rows if r.country == "a")
    assert all(r.yhat is None for r in rows if r.country == "b")


def test_band_contains_forecast_and_widens(spark):
    rng = np.random.default_rng(5)
    pts = [("a", "m", 1980 + i, 10 + 0.3 * i + rng.normal(scale=0.5)) for i in range(40)]
    rows = _forecast(spark, pts, periods=8)
    for r in rows:
        assert r.yhat_lower <= r.yhat <= r.yhat_upper
    widths = [r.yhat_upper - r.yhat_lower for r in rows if r.step > 0]
    assert all(b >= a - 1e-12 for a, b in zip(widths, widths[1:]))


def test_fit_recovers_slope_change():
    t = np.linspace(0, 1, 30)
    y = np.where(t < 0.5, t, 0.5 + 3 * (t - 0.5))
    fit = fit_trend(t, y / np.abs(y).max())
    assert fit["converged"] and fit["sigma"] > 0
    assert fit["k"] * np.abs(y).max() == pytest.approx(1, abs=0.2)
    assert (fit["k"] + sum(fit["deltas"])) * np.abs(y).max() == pytest.approx(3, abs=0.2)


def test_band_coverage_backtest(spark):
    from ecopanel.operators.forecast import band_coverage

    rng = np.random.default_rng(9)
    # Made-up noisy straight lines for 40 series of 30 years.
    pts = [("c%d" % c, "m", 1990 + i, 5 + 0.2 * i + rng.normal(scale=0.3)) for c in range(40) for i in range(30)]
    rows = {r.horizon: r for r in band_coverage(_series(spark, pts), holdout=3).collect()}
    assert set(rows) == {1, 2, 3}
    for r in rows.values():
        assert r.n == 40 and 0.0 < r.mae < 1.0


def test_band_covers_about_four_in_five(spark, data_dir):
    from ecopanel.plans.models import forecast_band_coverage

    rows = forecast_band_coverage(spark, f"{data_dir}/sf0.1").collect()
    assert 0.75 <= sum(r.n * r.coverage for r in rows) / sum(r.n for r in rows) <= 0.85


def test_fit_recovers_a_yearly_cycle():
    # Made-up monthly points over six years: a line plus a yearly sine.
    days = np.arange(0, 6 * 365, 30.0) + 10957.0
    t = (days - days[0]) / (days[-1] - days[0])
    y = 0.2 + 0.3 * t + 0.1 * np.sin(2 * np.pi * days / 365.25)
    fit = fit_trend(t, y, days=days, yearly_order=2)
    assert len(fit["fourier"]) == 4
    assert fit["fourier"][0] == pytest.approx(0.1, abs=0.01)
    assert abs(fit["fourier"][2]) < 0.01


def test_yearly_order_in_the_job(spark):
    rows = _series(spark, [("a", "m", 1990 + i, 1.0 + 0.1 * i) for i in range(20)])
    params = fit_trend_params(rows, yearly_order=3).collect()[0]
    assert len(params.fourier) == 6
    assert fit_trend_params(rows).collect()[0].fourier == []
    out = evaluate_trend(fit_trend_params(rows, yearly_order=3), future_calendar(rows, 2)).collect()
    assert all(r.yhat is not None and np.isfinite(r.yhat) for r in out)


def test_series_fitted_together_keep_their_own_fits():
    rng = np.random.default_rng(3)
    series = []
    for n in (2, 5, 12, 30, 45):
        y = np.cumsum(rng.normal(size=n)) + 5
        series.append((np.linspace(0, 1, n), y / np.abs(y).max(), None))
    for (t, y, _), fit in zip(series, fit_trends(series)):
        alone = fit_trend(t, y)
        assert fit["changepoints"] == alone["changepoints"] and fit["converged"] == alone["converged"]
        for name in ("k", "m", "sigma", "deltas"):
            assert fit[name] == pytest.approx(alone[name], abs=1e-8)
