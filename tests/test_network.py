"""The network kernels and the data-parallel training job."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from ecopanel.functions import network as nn
from ecopanel.functions.names import MEASURES
from ecopanel.operators.features import leave_one_out_design, scaler_fit, with_split
from ecopanel.operators.regressor import (
    _training_rounds,
    completed_panel,
    fixed_network_weights,
    gap_predictions,
    models_from_weights,
    score,
    train_regressors,
    training_history,
    training_report,
)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(3)
    layers = nn.glorot_layers([4, 5, 5, 5, 5, 5, 1], nn.HIDDEN_ACTIVATIONS + ["linear"], seed=1)
    for layer in layers:
        layer["b"] = rng.normal(size=layer["b"].shape) * 0.1
        if layer["act"] == "prelu":
            layer["alpha"] = np.full_like(layer["alpha"], 0.2)
    x, y = rng.normal(size=(9, 4)), rng.normal(size=9)
    grads = nn._gradients(layers, x, y)
    eps = 1e-6
    for li, key in [(0, "w"), (3, "alpha"), (4, "b"), (5, "w")]:
        flat = layers[li][key].reshape(-1)
        for idx in range(min(3, flat.size)):
            old = flat[idx]
            flat[idx] = old + eps
            up = nn.mse(layers, x, y)
            flat[idx] = old - eps
            down = nn.mse(layers, x, y)
            flat[idx] = old
            assert grads[li][key].reshape(-1)[idx] == pytest.approx((up - down) / (2 * eps), rel=1e-4, abs=1e-7)


def _linear_design(spark, n=2000):
    # Made-up training rows: label linear in seven features, plus rows with NULLs.
    rng = np.random.default_rng(11)
    x = rng.normal(size=(n, 7))
    y = x @ np.array([1.0, -2.0, 0.5, 3.0, 0.0, 1.5, -1.0]) + 10.0 + rng.normal(scale=0.1, size=n)
    buckets = rng.integers(0, 100, size=n)
    split = np.where(buckets < 80, "train", np.where(buckets < 96, "test", "val"))
    rows = [("gdp", f"c{i % 50}", 1900 + i, float(y[i]), [float(v) for v in x[i]], str(split[i])) for i in range(n)]
    rows += [("gdp", "nulls", 1, None, [1.0] * 7, "train"), ("gdp", "nulls", 2, 1.0, [None] + [1.0] * 6, "train")]
    return spark.createDataFrame(rows, "target string, country string, year int, label double, features array<double>, split string")


@pytest.mark.parametrize("shard_rows,rounds", [(100_000, 1), (400, 4)])
def test_training_beats_label_variance(spark, shard_rows, rounds):
    design = _linear_design(spark)
    complete = design.where("label IS NOT NULL AND NOT exists(features, v -> v IS NULL)")
    scalers = scaler_fit(complete)
    weights = train_regressors(complete, scalers, epochs=20, shard_rows=shard_rows, rounds=rounds)
    for layers in models_from_weights(weights).values():
        assert all(np.all(np.isfinite(l["w"])) for l in layers)
    scored = score(complete, scalers, weights, ["country", "year", "split", "label"])
    report = training_report(scored).collect()[0]
    assert report.test_mse < 0.1 * report.test_label_variance


def test_null_feature_gives_null_prediction(spark):
    design = _linear_design(spark, n=200)
    complete = design.where("label IS NOT NULL AND NOT exists(features, v -> v IS NULL)")
    scalers = scaler_fit(complete)
    weights = train_regressors(complete, scalers, epochs=1)
    scored = score(design.where("country = 'nulls'"), scalers, weights, ["country", "year"])
    preds = {r.year: r.prediction for r in scored.collect()}
    assert preds[2] is None and preds[1] is not None


def test_rounds_of_one_shard_equal_plain_training(spark):
    design = _linear_design(spark, n=300).where("country <> 'nulls'")
    scalers = scaler_fit(design)
    one, ten = (
        models_from_weights(train_regressors(design, scalers, epochs=10, rounds=rounds))["gdp"]
        for rounds in (1, 10)
    )
    for a, b in zip(one, ten):
        assert np.allclose(a["w"], b["w"], atol=1e-9) and np.allclose(a["b"], b["b"], atol=1e-9)


def test_history_ends_at_the_trained_network(spark):
    design = _linear_design(spark, n=300).where("country <> 'nulls'")
    scalers = scaler_fit(design)
    rows = training_history(design, scalers, epochs=4, rounds=2).collect()
    assert sorted({r.epoch for r in rows}) == [1, 2, 3, 4] and len(rows) == 12
    weights = train_regressors(design, scalers, epochs=4, rounds=2)
    report = training_report(score(design, scalers, weights, ["country", "year", "split", "label"])).first()
    last = {r.split: r for r in rows if r.epoch == 4}
    assert last["test"].mse == pytest.approx(report.test_mse) and last["train"].n == report.n_train


def test_gap_rows_are_filled_and_others_kept(spark):
    # Made-up panel rows: complete, one gap, two gaps.
    full = [float(i) for i in range(8)]
    rows = [("a", 2000, *full), ("a", 2001, *full[:7], None), ("a", 2002, *full[:6], None, None)]
    panel = spark.createDataFrame(rows, "country string, year int, " + ", ".join(f"{m} double" for m in MEASURES))
    design = leave_one_out_design(panel)
    gaps = gap_predictions(panel, scaler_fit(design.where("year = 2000").withColumn("split", F.lit("train"))), fixed_network_weights(spark))
    (gap,) = gaps.collect()
    assert (gap.year, gap.target) == (2001, MEASURES[7]) and gap.prediction is not None
    done = {r.year: r for r in completed_panel(panel, gaps).collect()}
    assert done[2001][MEASURES[7]] == gap.prediction and done[2002][MEASURES[7]] is None and len(done) == 3


def test_gradients_are_written_into_given_arrays():
    rng = np.random.default_rng(4)
    layers = nn.regressor_layers(7, seed=2)
    x, y = rng.normal(size=(5, 7)), rng.normal(size=5)
    flat = np.zeros(len(nn.flatten(layers)))
    nn._gradients(layers, x, y, nn._views(flat, layers))
    assert np.array_equal(flat, nn.flatten(nn._gradients(layers, x, y)))


def test_every_training_group_has_a_task_of_its_own(spark):
    # Made-up panel rows.
    rng = np.random.default_rng(6)
    panel = spark.createDataFrame(
        [(f"c{i % 40}", 1980 + i // 40, *rng.normal(size=8).tolist()) for i in range(800)], ["country", "year", *MEASURES]
    )
    design = with_split(leave_one_out_design(panel))
    rows, _ = next(_training_rounds(design, scaler_fit(design), epochs=1, seed=42, shard_rows=400, rounds=1))
    groups = rows.groupBy(F.spark_partition_id()).agg(F.countDistinct("group").alias("n")).collect()
    assert len(groups) == 16 and all(r.n == 1 for r in groups)


def test_long_training_leaves_no_subnormal_numbers():
    # Inputs that are always zero leave the first weights idle while their moments fade.
    layers = nn.glorot_layers([2, 3, 1], ["relu", "linear"], seed=1)
    state = nn.fresh_state(layers)
    size = len(state) // 3
    state[size : 2 * size] = 1e-3
    n = 7000
    (state,) = nn.adam_epochs(state, layers, np.zeros((n, 2)), np.ones(n), range(1, 2), seed=3, batch_size=1)
    left = np.abs(state[state != 0])
    assert state[-1] == n and left.min() > np.finfo(np.float32).tiny


def test_blocks_of_rows_give_the_same_output():
    layers = nn.regressor_layers(7, seed=2)
    x = np.random.default_rng(5).normal(size=(23, 7))
    assert np.allclose(nn.forward(layers, x, block_rows=5), nn.forward(layers, x), atol=1e-12)
    assert len(nn.forward(layers, x[:0])) == 0


def test_idle_units_are_left_out_of_training_steps(monkeypatch):
    sizes = []
    plain = nn._gradients
    monkeypatch.setattr(nn, "_gradients", lambda net, *rest: sizes.append(net[0]["w"].shape) or plain(net, *rest))
    rng = np.random.default_rng(7)
    x, y = rng.normal(size=(40, 2)), rng.normal(size=40)
    small = nn.glorot_layers([2, 3, 1], ["swish", "linear"], seed=1)
    wide = nn.glorot_layers([2, 5, 1], ["swish", "linear"], seed=2)
    for layer, few in zip(wide, small):
        layer["w"][:] = 0.0
        layer["w"][: few["w"].shape[0], : few["w"].shape[1]] = few["w"]
    trained = []
    for layers in (small, wide):
        *_, state = nn.adam_epochs(nn.fresh_state(layers), layers, x, y, range(1, 4), seed=3)
        trained.append(nn.state_layers(state, layers))
    assert set(sizes) == {(3, 2)}
    assert np.array_equal(trained[0][0]["w"], trained[1][0]["w"][:3]) and not trained[1][0]["w"][3:].any()
    assert np.allclose(nn.forward(trained[0], x), nn.forward(trained[1], x), atol=1e-12)
