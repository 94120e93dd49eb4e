"""Neural regressors per panel measure: scoring, training and error reports.

Scoring is a ``mapInPandas`` forward pass over Arrow batches with the weights broadcast
once per executor.  Training is data-parallel: rows of each target are hashed into shards
of bounded size; in every round each (target, shard) group runs local Adam epochs from the
broadcast optimiser state, and Spark averages the shards' states weighted by their row
counts.  The state includes Adam's moments and step count, so the rounds of a single shard
add up to plain mini-batch training.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence, Set

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ecopanel.functions import network as nn
from ecopanel.functions.names import MEASURES
from ecopanel.operators.features import DESIGN_CTES_SQL, feature_names_by_target, standardise
from ecopanel.operators.forecast import FORECAST_WIDE_CTES_SQL
from ecopanel.operators.panel import PANEL_CTES_SQL
from ecopanel.session import ship_package

WEIGHTS_SCHEMA = T.StructType(
    [
        T.StructField("target", T.StringType(), False),
        T.StructField("layer", T.IntegerType(), False),
        T.StructField("activation", T.StringType(), False),
        T.StructField("n_in", T.IntegerType(), False),
        T.StructField("n_out", T.IntegerType(), False),
        T.StructField("w", T.ArrayType(T.DoubleType(), False), False),
        T.StructField("b", T.ArrayType(T.DoubleType(), False), False),
        T.StructField("alpha", T.ArrayType(T.DoubleType(), False), False),
    ]
)


def weights_frame(spark: SparkSession, models: dict[str, list[dict]]) -> DataFrame:
    """The weight table: one row per target and layer, ``w`` row-major (n_out x n_in)."""
    rows = []
    for target, layers in models.items():
        for i, layer in enumerate(layers):
            n_out, n_in = layer["w"].shape
            rows.append(
                (
                    target,
                    i,
                    layer["act"],
                    int(n_in),
                    int(n_out),
                    [float(v) for v in layer["w"].ravel()],
                    [float(v) for v in layer["b"]],
                    [float(v) for v in layer["alpha"]],
                )
            )
    return spark.createDataFrame(rows, WEIGHTS_SCHEMA)


def models_from_weights(weights: DataFrame) -> dict[str, list[dict]]:
    """Read a weight table back into NumPy layers (model parameters only reach the driver)."""
    models: dict[str, list[dict]] = {}
    for r in weights.orderBy("target", "layer").collect():
        models.setdefault(r["target"], []).append(
            {
                "act": r["activation"],
                "w": np.asarray(r["w"], dtype=float).reshape(r["n_out"], r["n_in"]),
                "b": np.asarray(r["b"], dtype=float),
                "alpha": np.asarray(r["alpha"], dtype=float),
            }
        )
    return models


def fixed_network_weights(spark: SparkSession, width: int = 3, prelu_slope: float = 0.25) -> DataFrame:
    """A deterministic network per target for checking the scoring path without training.

    Layers 0-4 have ``width`` units (ReLU, ReLU, ReLU, PReLU, swish), layer 5 one linear
    unit.  Unit j of layer l weighs input i by ((3i + 5j + l) mod 7 - 2) / 10 and has bias
    (j - 1) / 10.
    """
    acts = nn.HIDDEN_ACTIVATIONS + [nn.OUTPUT_ACTIVATION]
    sizes = [len(MEASURES) - 1] + [width] * len(nn.HIDDEN_ACTIVATIONS) + [1]
    layers = []
    for l, (n_in, n_out, act) in enumerate(zip(sizes[:-1], sizes[1:], acts)):
        w = np.array([[((3 * i + 5 * j + l) % 7 - 2) / 10 for i in range(n_in)] for j in range(n_out)])
        b = np.array([(j - 1) / 10 for j in range(n_out)])
        alpha = np.full(n_out, prelu_slope if act == "prelu" else 0.0)
        layers.append({"act": act, "w": w, "b": b, "alpha": alpha})
    return weights_frame(spark, {t: layers for t in MEASURES})


WIDTH = len(MEASURES) - 1
INPUTS = [f"_x{i}" for i in range(WIDTH)]


def scaled_inputs(
    df: DataFrame, scalers: DataFrame, keep: list[str], features: str = "features", by: Sequence[str] = ("target",)
) -> DataFrame:
    """The columns ``keep`` and the standardised features as one double column each."""
    return standardise(df, scalers, features=features, out="_scaled", by=by).select(
        *keep, *[F.get("_scaled", F.lit(i)).cast("double").alias(name) for i, name in enumerate(INPUTS)]
    )


def score(
    df: DataFrame,
    scalers: DataFrame,
    weights: DataFrame,
    keys: list[str],
    features: str = "features",
) -> DataFrame:
    """Add ``prediction``: each row's target network applied to its standardised features.

    ``df`` holds ``target`` and a raw feature array.  The prediction is NULL when a feature
    is NULL or the target has no scaler or no network.
    """
    spark = df.sparkSession
    ship_package(spark)
    models = models_from_weights(weights)
    shared = spark.sparkContext.broadcast(models)
    scaled = scaled_inputs(df, scalers, [*keys, "target"], features)
    out_schema = T.StructType(
        [f for f in scaled.schema.fields if f.name not in INPUTS]
        + [T.StructField("prediction", T.DoubleType(), True)]
    )

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        nets = shared.value
        for pdf in batches:
            pred = np.full(len(pdf), np.nan)
            x = pdf[INPUTS].to_numpy(dtype=float)
            complete = np.isfinite(x).all(axis=1)
            for target, idx in pdf.groupby("target").indices.items():
                idx = idx[complete[idx]]
                if target in nets and len(idx):
                    pred[idx] = nn.forward(nets[target], x[idx])
            out = pdf.drop(columns=INPUTS)
            out["prediction"] = pd.Series(pred).where(~np.isnan(pred), None)
            yield out

    return scaled.mapInPandas(run, out_schema)


def first_layers(target: str, seed: int) -> list[dict]:
    """A target's network before training."""
    return nn.regressor_layers(WIDTH, seed + 1000 * MEASURES.index(target))


def order_seed(target: str, seed: int, shard: int = 0) -> int:
    """Seed of the order in which a shard's rows are trained on."""
    return seed + 7919 * (MEASURES.index(target) + 1) + 104729 * shard


def training_rows(pdf: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Standardised features and labels of one group's rows, in an order of their own."""
    pdf = pdf.sort_values(["country", "year", "label", *INPUTS], kind="mergesort")
    return pdf[INPUTS].to_numpy(dtype=float), pdf["label"].to_numpy(dtype=float)


# Values of an optimiser state that travel in one row while shards are averaged.
PIECE = 4096


def _training_rounds(
    split_design: DataFrame,
    scalers: DataFrame,
    epochs: int,
    seed: int,
    shard_rows: int,
    rounds: int,
    every_epoch: bool = False,
    stopped: Set[str] = frozenset(),
) -> Iterator[tuple[DataFrame, dict[int, dict[str, list[dict]]]]]:
    """Train round by round; yields the scaled rows and the networks by epoch and target.

    A round yields the networks after its last epoch, or after each of its epochs.  With
    several shards the network of an epoch is the row-weighted average over the shards.
    Targets that the caller adds to ``stopped`` between rounds aren't trained further.
    """
    if epochs < 1 or rounds < 1:
        raise ValueError("epochs and rounds must be positive")
    spark = split_design.sparkSession
    ship_package(spark)
    stats = {
        r["target"]: r
        for r in split_design.where(F.col("split") == "train")
        .groupBy("target")
        .agg(F.count("*").alias("n"), F.avg("label").alias("mu"), F.stddev_pop("label").alias("sd"))
        .collect()
    }
    targets = [t for t in MEASURES if t in stats]
    if not targets:
        return
    mean = {t: float(stats[t]["mu"]) for t in targets}
    scale = {t: float(stats[t]["sd"]) or 1.0 for t in targets}
    # Each (target, shard) group gets its own dense number and, as the number of its partition,
    # its own task: training is CPU-heavy per byte, so groups must not share tasks.
    shards = {t: math.ceil(stats[t]["n"] / shard_rows) for t in targets}
    first = {t: sum(shards[o] for o in targets[:i]) for i, t in enumerate(targets)}
    total = sum(shards.values())
    lookup = lambda values: F.element_at(
        F.create_map(*[F.lit(x) for t in targets for x in (t, values[t])]), F.col("target")
    )
    rows = (
        scaled_inputs(
            split_design.where(F.col("target").isin(targets)),
            scalers,
            ["target", "country", "year", "split", "label"],
        )
        .withColumn("shard", F.pmod(F.xxhash64("country", "year"), lookup(shards)))
        .withColumn("group", (lookup(first) + F.col("shard")).cast("int"))
        .repartitionById(total, "group")
        .persist()
    )
    layers = {t: first_layers(t, seed) for t in targets}
    states = {t: nn.fresh_state(layers[t]) for t in targets}

    def trainer(shared, span: range):
        def fit_shard(pdf: pd.DataFrame) -> pd.DataFrame:
            target, shard = pdf["target"].iloc[0], int(pdf["shard"].iloc[0])
            x, label = training_rows(pdf)
            y = (label - mean[target]) / scale[target]
            shard_seed = order_seed(target, seed, shard)
            out = []
            for epoch, state in zip(
                span, nn.adam_epochs(shared.value[target], layers[target], x, y, span, shard_seed)
            ):
                if epoch == span[-1] or every_epoch:
                    values = state if epoch == span[-1] else state[: len(state) // 3]
                    for at in range(0, len(values), PIECE):
                        out.append((target, epoch, at, len(y), values[at : at + PIECE]))
            return pd.DataFrame(out, columns=["target", "epoch", "at", "n", "piece"])

        def fit_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            found = [pdf for pdf in batches if len(pdf)]
            if found:
                for _, pdf in pd.concat(found).groupby("group"):
                    yield fit_shard(pdf)

        return fit_partition

    def average(pdf: pd.DataFrame) -> pd.DataFrame:
        mixed = np.average(np.stack(pdf["piece"].to_list()), axis=0, weights=pdf["n"])
        return pdf.iloc[:1].assign(n=pdf["n"].sum(), piece=[mixed])

    schema = "target string, epoch int, at int, n long, piece array<double>"
    step = math.ceil(epochs / rounds)
    try:
        for start in range(0, epochs, step):
            targets = [t for t in targets if t not in stopped]
            if not targets:
                return
            span = range(start + 1, min(start + step, epochs) + 1)
            shared = spark.sparkContext.broadcast(states)
            pieces = (
                rows.where((F.col("split") == "train") & F.col("target").isin(targets))
                .mapInPandas(trainer(shared, span), schema)
                .groupBy("target", "epoch", "at")
                .applyInPandas(average, schema)
                .collect()
            )
            found: dict[tuple[int, str], list] = {}
            for r in sorted(pieces, key=lambda r: r["at"]):
                found.setdefault((r["epoch"], r["target"]), []).append(r["piece"])
            vectors = {key: np.concatenate(parts) for key, parts in found.items()}
            states = {t: vectors[span[-1], t] for t in targets}
            nets: dict[int, dict[str, list[dict]]] = {}
            for (epoch, t), vector in vectors.items():
                nets.setdefault(epoch, {})[t] = nn.fold_label_scale(
                    nn.state_layers(vector, layers[t]), mean[t], scale[t]
                )
            shared.unpersist()
            yield rows, nets
    finally:
        rows.unpersist()


def train_regressors(
    split_design: DataFrame,
    scalers: DataFrame,
    epochs: int = 100,
    seed: int = 42,
    shard_rows: int = 50_000,
    rounds: int = 5,
) -> DataFrame:
    """Train one network per target on its training rows; return the weight table.

    Training rows of a target are split into ``ceil(n / shard_rows)`` hash shards.  Each of
    ``rounds`` rounds runs its share of the local epochs per shard from the current
    optimiser state and replaces it by the row-weighted average.  Labels are standardised
    with the training mean and deviation during training and folded back into the output
    layer, so predictions are in the label's own units.  Only training rows are used.
    """
    nets: dict[int, dict[str, list[dict]]] = {epochs: {}}
    for _, nets in _training_rounds(split_design, scalers, epochs, seed, shard_rows, rounds):
        pass
    return weights_frame(split_design.sparkSession, nets[epochs])


def training_history(
    split_design: DataFrame,
    scalers: DataFrame,
    epochs: int = 100,
    seed: int = 42,
    shard_rows: int = 50_000,
    rounds: int = 5,
) -> DataFrame:
    """Per target, epoch and split: rows and errors of the network after that epoch.

    The networks are those of :func:`train_regressors`.  After each round the rows of every
    split are scored by the round's networks inside the tasks, which return sums only.
    """
    found = []
    for rows, nets in _training_rounds(split_design, scalers, epochs, seed, shard_rows, rounds, every_epoch=True):
        found += _epoch_errors(rows, nets)
    return split_design.sparkSession.createDataFrame(found, EPOCH_ERRORS_SCHEMA)


EPOCH_ERRORS_SCHEMA = "target string, epoch int, split string, n long, mse double, mae double"


def _epoch_errors(rows: DataFrame, nets: dict[int, dict[str, list[dict]]]) -> list[Row]:
    """Errors of each epoch's networks on the splits of their targets' ``rows``."""
    shared = rows.sparkSession.sparkContext.broadcast(nets)

    def errors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            x, y = pdf[INPUTS].to_numpy(dtype=float), pdf["label"].to_numpy(dtype=float)
            out = []
            for (target, split), idx in pdf.groupby(["target", "split"]).indices.items():
                for epoch, trained in shared.value.items():
                    if target in trained:
                        err = nn.forward(trained[target], x[idx]) - y[idx]
                        out.append((target, epoch, split, len(idx), err @ err, np.abs(err).sum()))
            yield pd.DataFrame(out, columns=["target", "epoch", "split", "n", "mse", "mae"])

    sums = rows.mapInPandas(errors, EPOCH_ERRORS_SCHEMA).groupBy("target", "epoch", "split")
    n = F.sum("n")
    found = sums.agg(n.alias("n"), (F.sum("mse") / n).alias("mse"), (F.sum("mae") / n).alias("mae")).collect()
    shared.unpersist()
    return found


def train_until_best(
    split_design: DataFrame,
    scalers: DataFrame,
    patience: int = 10,
    epochs: int = 100,
    seed: int = 42,
    shard_rows: int = 50_000,
) -> tuple[DataFrame, DataFrame]:
    """Train each network until its validation error stops falling; keep the best epoch's.

    A target's training ends after ``patience`` epochs in a row without a new lowest mean
    squared error on its val rows, at the latest after ``epochs``.  Its course is that of
    :func:`train_regressors` up to there.  Targets without train or val rows are left out.

    Returns the kept networks' weight table, and per target ``stopped_epoch``, ``best_epoch``,
    ``best_val_mse`` and ``val_mse_by_epoch``.  Rows are trained on in rounds of ``patience``
    epochs; what a round trains beyond a target's end is thrown away.
    """
    history: dict[str, list[float]] = {}
    best: dict[str, tuple[int, list[dict]]] = {}
    stopped: set[str] = set()
    rounds = math.ceil(epochs / patience)
    for rows, nets in _training_rounds(
        split_design, scalers, epochs, seed, shard_rows, rounds, every_epoch=True, stopped=stopped
    ):
        errors = {(r["epoch"], r["target"]): r["mse"] for r in _epoch_errors(rows.where(F.col("split") == "val"), nets)}
        for epoch in sorted(nets):
            for target in nets[epoch].keys() - stopped:
                if (epoch, target) not in errors:
                    stopped.add(target)
                    continue
                seen = history.setdefault(target, [])
                if not seen or errors[epoch, target] < min(seen):
                    best[target] = epoch, nets[epoch][target]
                seen.append(errors[epoch, target])
                if epoch - best[target][0] >= patience:
                    stopped.add(target)
    spark = split_design.sparkSession
    report = [(t, len(seen), best[t][0], min(seen), seen) for t, seen in history.items()]
    schema = "target string, stopped_epoch int, best_epoch int, best_val_mse double, val_mse_by_epoch array<double>"
    return weights_frame(spark, {t: net for t, (_, net) in best.items()}), spark.createDataFrame(report, schema)


def _gaps() -> F.Column:
    """How many measures a panel row lacks."""
    return sum((F.col(m).isNull().cast("int") for m in MEASURES), F.lit(0))


def gap_predictions(panel: DataFrame, scalers: DataFrame, weights: DataFrame) -> DataFrame:
    """Panel rows that lack exactly one measure, its name as ``target``, and its prediction."""
    missing = F.coalesce(*[F.when(F.col(m).isNull(), F.lit(m)) for m in MEASURES])
    others = F.filter(F.array(*MEASURES), lambda v: v.isNotNull())
    rows = panel.where(_gaps() == 1).withColumn("target", missing).withColumn("features", others)
    return score(rows, scalers, weights, ["country", "year", *MEASURES])


def completed_panel(panel: DataFrame, gaps: DataFrame) -> DataFrame:
    """``panel`` with the rows of :func:`gap_predictions` filled in."""
    filled = gaps.select(
        "country",
        "year",
        *[F.when(F.col("target") == m, F.col("prediction")).otherwise(F.col(m)).alias(m) for m in MEASURES],
    )
    return panel.where(_gaps() != 1).unionByName(filled)


def regression_metrics(scored: DataFrame) -> DataFrame:
    """Per target and split: rows, mean absolute and mean squared error of the predictions."""
    err = F.col("prediction") - F.col("label")
    return scored.where(F.col("prediction").isNotNull()).groupBy("target", "split").agg(
        F.count("*").alias("n"), F.avg(F.abs(err)).alias("mae"), F.avg(err * err).alias("mse")
    )


def training_report(scored: DataFrame) -> DataFrame:
    """One row per target: split sizes, train and test error, and the test label variance."""
    err = F.col("prediction") - F.col("label")
    is_train, is_test = F.col("split") == "train", F.col("split") == "test"
    return scored.groupBy("target").agg(
        F.count_if(is_train).alias("n_train"),
        F.count_if(is_test).alias("n_test"),
        F.count_if(F.col("split") == "val").alias("n_val"),
        F.avg(F.when(is_train, err * err)).alias("train_mse"),
        F.avg(F.when(is_test, err * err)).alias("test_mse"),
        F.avg(F.when(is_test, F.abs(err))).alias("test_mae"),
        F.var_pop(F.when(is_test, F.col("label"))).alias("test_label_variance"),
    )


def permutation_importance(
    split_design: DataFrame,
    scalers: DataFrame,
    weights: DataFrame,
    split: str = "test",
    seed: int = 42,
    bucket_rows: int = 10_000,
) -> DataFrame:
    """Per target and feature: how much the network's error grows when that feature is
    shuffled across rows of ``split``.

    Each row is copied once per feature position; within hash buckets of about
    ``bucket_rows`` rows (per target and position) the feature's values are rotated along a
    seeded random order, which breaks the feature's link to the label while keeping its
    distribution.  Buckets bound every window partition, however many rows a target has.
    """
    rows = split_design.where(F.col("split") == split).select("target", "country", "year", "label", "features")
    n_feat = len(MEASURES) - 1
    n_rows = rows.count()
    n_buckets = max(1, math.ceil(n_rows / (len(MEASURES) * bucket_rows)))
    expanded = rows.select("*", F.explode(F.sequence(F.lit(0), F.lit(n_feat - 1))).alias("pos"))
    order = F.xxhash64(F.lit(seed), "target", "pos", "country", "year")
    expanded = expanded.withColumn("_u", order).withColumn("_bucket", F.pmod(F.col("_u"), F.lit(n_buckets)))
    w = Window.partitionBy("target", "pos", "_bucket").orderBy("_u", "country", "year")
    value = F.element_at("features", F.col("pos") + 1)
    donor = F.coalesce(
        F.lead(value).over(w),
        F.first(value).over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)),
    )
    permuted = expanded.withColumn("_donor", donor).withColumn(
        "features",
        F.transform("features", lambda x, i: F.when(i == F.col("pos"), F.col("_donor")).otherwise(x)),
    )
    keys = ["country", "year", "pos", "label"]
    shuffled = score(permuted, scalers, weights, keys)
    base = score(rows.withColumn("pos", F.lit(-1)), scalers, weights, keys)
    err = (F.col("prediction") - F.col("label")) ** 2
    base_mse = base.groupBy("target").agg(F.avg(err).alias("base_mse"))
    perm_mse = shuffled.groupBy("target", "pos").agg(F.count("*").alias("n"), F.avg(err).alias("permuted_mse"))
    return perm_mse.join(base_mse, "target").select(
        "target",
        F.col("pos").cast("int").alias("pos"),
        F.element_at(F.element_at(feature_names_by_target(), F.col("target")), F.col("pos") + 1).alias("feature"),
        "n",
        "base_mse",
        "permuted_mse",
        (F.col("permuted_mse") - F.col("base_mse")).alias("mse_increase"),
    )

# Reference SQL (DuckDB dialect) over the raw tables for scoring the stand-in forecasts with
# the fixed network, used by the tests.
def _fixed_network_sql(width: int = 3, prelu_slope: float = 0.25) -> str:
    def act(name: str, z: str) -> str:
        if name == "relu":
            return f"CASE WHEN ({z}) > 0 THEN ({z}) WHEN ({z}) <= 0 THEN 0.0 END"
        if name == "prelu":
            return f"CASE WHEN ({z}) > 0 THEN ({z}) WHEN ({z}) <= 0 THEN {prelu_slope} * ({z}) END"
        if name == "swish":
            return f"({z}) / (1.0 + exp(-({z})))"
        return z

    targets = "\n    UNION ALL\n".join(
        f"    SELECT country, band, ds, step, '{t}' AS target, [{', '.join(f for f in MEASURES if f != t)}] AS f "
        "FROM wide WHERE step > 0"
        for t in MEASURES
    )
    n_feat = len(MEASURES) - 1
    ctes = [
        f"wide_targets AS (\n{targets}\n)",
        "net_in AS (SELECT w.country, w.band, w.ds, w.step, w.target, "
        + ", ".join(f"(w.f[{i + 1}] - l.means[{i + 1}]) / l.scales[{i + 1}] AS a{i}" for i in range(n_feat))
        + " FROM wide_targets w LEFT JOIN scaler_lists l ON l.target = w.target)",
    ]
    acts = nn.HIDDEN_ACTIVATIONS + [nn.OUTPUT_ACTIVATION]
    sizes = [n_feat] + [width] * len(nn.HIDDEN_ACTIVATIONS) + [1]
    prev = "net_in"
    for l, (n_in, n_out, a) in enumerate(zip(sizes[:-1], sizes[1:], acts)):
        units = []
        for j in range(n_out):
            z = " + ".join(f"({((3 * i + 5 * j + l) % 7 - 2) / 10}) * a{i}" for i in range(n_in))
            z = f"{z} + ({(j - 1) / 10})"
            units.append(f"{act(a, z)} AS a{j}")
        ctes.append(f"l{l} AS (SELECT country, band, ds, step, target, {', '.join(units)} FROM {prev})")
        prev = f"l{l}"
    design_suffix = DESIGN_CTES_SQL[len(PANEL_CTES_SQL):]
    return (
        FORECAST_WIDE_CTES_SQL
        + design_suffix
        + ",\n"
        + ",\n".join(ctes)
        + f"\nSELECT country, band, ds, step, target, a0 AS prediction FROM {prev}"
    )


SCORE_FIXED_NETWORK_SQL = _fixed_network_sql()
