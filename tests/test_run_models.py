"""Models per analysis run, early stopping and simulated futures."""

import numpy as np
import pytest

from ecopanel.functions.names import MEASURES
from ecopanel.operators import features as fx
from ecopanel.operators import forecast as fc
from ecopanel.operators import regressor as rg
from ecopanel.operators import simulation as sim
from ecopanel.plans import models

PANEL = "country string, year int, " + ", ".join(f"{m} double" for m in MEASURES)


@pytest.fixture(scope="module")
def panel(spark):
    """Four made-up countries whose measures follow a common level; D lacks one measure."""
    rng = np.random.default_rng(4)
    rows = []
    for c, country in enumerate("ABCD"):
        for year in range(1990, 2020):
            level = c + 0.05 * (year - 1990) + rng.normal(0, 0.05)
            values = [float(level * (i + 1) + rng.normal(0, 0.05)) for i in range(len(MEASURES))]
            rows.append((country, year, *values[:-1], None if country == "D" else values[-1]))
    return spark.createDataFrame(rows, PANEL).persist()


def test_training_ends_when_validation_stops_falling(panel):
    design = fx.with_split(fx.leave_one_out_design(panel)).persist()
    scalers = fx.scaler_fit(design)
    weights, report = rg.train_until_best(design, scalers, patience=3, epochs=8)
    history = rg.training_history(design, scalers, epochs=8, rounds=3).where("split = 'val'").collect()
    errors = {(r.target, r.epoch): r.mse for r in history}
    best = rg.models_from_weights(weights)
    validated = {r.target for r in history}
    assert best.keys() == {r.target for r in report.collect()} == validated and validated
    for r in report.collect():
        course = [errors[r.target, e] for e in range(1, r.stopped_epoch + 1)]
        assert r.val_mse_by_epoch == pytest.approx(course)
        assert r.best_epoch == int(np.argmin(course)) + 1 and r.best_val_mse == pytest.approx(min(course))
        assert r.stopped_epoch == min(8, r.best_epoch + 3)
    val = rg.score(design.where("split = 'val'"), scalers, weights, ["label", "split"])
    kept = {r.target: r.mse for r in rg.regression_metrics(val).collect()}
    assert kept == pytest.approx({r.target: r.best_val_mse for r in report.collect()})


def test_simulated_futures_have_the_spread_of_the_closed_form():
    steps = np.arange(1.0, 6.0)
    away = sim.simulated_deviations(np.random.default_rng(1), steps, 0.3, 2.0, 0.1, futures=200_000)
    expected = np.sqrt(0.3**2 + 2 * 2.0 * 0.1**2 * steps**3 / 3)
    assert away.std(axis=0) == pytest.approx(expected, rel=0.02)
    assert not sim.simulated_deviations(np.random.default_rng(1), steps, 0.0, 0.0, 0.0).any()


def test_simulated_bands_and_totals_do_not_depend_on_partitions(spark):
    steps = [(s, 2020 + s, 3.0 + s / 10) for s in range(1, 7)]
    rows = [(c, "co2", steps, 0.1, 0.5, 0.05) for c in "ABCDEF"] + [("G", "co2", [(1, 2021, None)], None, None, None)]
    rows.append(("H", "co2", steps, 0.0, 1.0, 0.0))
    schema = "country string, metric string, steps array<struct<step: int, year: int, yhat: double>>, noise_sd double, change_rate double, change_scale double"
    one, many = (spark.createDataFrame(r, schema).repartition(n) for r, n in ((rows, 1), (rows[::-1], 5)))
    bands = sorted(map(tuple, sim.simulated_bands(one).collect()), key=str)
    assert bands == sorted(map(tuple, sim.simulated_bands(many).collect()), key=str)
    assert [b[4:] for b in bands if b[0] == "G"] == [(None,) * 6]
    assert all(b[8] == b[4] == b[9] for b in bands if b[0] == "H")
    totals = sorted(map(tuple, sim.world_totals(one).collect()))
    assert totals == sorted(map(tuple, sim.world_totals(many).collect()))
    assert [t[:2] for t in totals] == [(y, 7) for y in range(2022, 2027)]
    assert all(low < middle < high for _, _, middle, low, high in totals)
    assert totals[0][2] == pytest.approx(7 * 10**3.2, rel=0.1)


def test_finished_stages_of_a_run_are_read_again(spark, panel, tmp_path, monkeypatch):
    first = models.ModelChain(spark, "", panel=panel, epochs=1, run_dir=f"file://{tmp_path}/run")
    comparison = sorted(map(str, first.comparison.collect()))
    monkeypatch.setattr(rg, "train_regressors", None)
    monkeypatch.setattr(fc, "fit_trend_params", None)
    again = models.ModelChain(spark, "", panel=None, run_dir=first.run_dir)
    assert sorted(map(str, again.comparison.collect())) == comparison


def test_jobs_of_one_folder_train_once(spark, data_dir, monkeypatch):
    folder, calls, train = f"{data_dir}/sf0.001", [], rg.train_regressors
    monkeypatch.setattr(models, "_CHAINS", {})
    monkeypatch.setattr(rg, "train_regressors", lambda *args, **named: calls.append(1) or train(*args, **named))
    assert models.pair_predictions(spark, folder).count() > 0
    assert models.compare_models(spark, folder).count() > 0
    assert len(calls) == 1
