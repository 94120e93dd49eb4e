"""The regressors' design: leave-one-out rows, seeded splits, standardisation, baselines.

Every step is a column expression or a grouped aggregate keyed by target (and feature
position), so the design grows with the panel without any group being gathered whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ecopanel.functions.names import MEASURES, features_of
from ecopanel.operators.panel import PANEL_CTES_SQL

SPLIT_SEED = 42


def feature_names_by_target():
    """Literal map: target -> array of its seven feature names, in panel order."""
    return F.create_map(
        *[x for t in MEASURES for x in (F.lit(t), F.array(*[F.lit(f) for f in features_of(t)]))]
    )


def leave_one_out_design(panel: DataFrame, keys: Sequence[str] = ("country", "year")) -> DataFrame:
    """Eight rows per panel row: each measure once as label, the other seven as features."""
    entries = F.array(
        *[
            F.struct(
                F.lit(t).alias("target"),
                F.col(t).alias("label"),
                F.array(*[F.col(f) for f in features_of(t)]).alias("features"),
            )
            for t in MEASURES
        ]
    )
    return panel.select(*keys, F.inline(entries)).select("target", *keys, "label", "features")


def complete_rows(design: DataFrame) -> DataFrame:
    """Design rows whose label and all seven features are non-NULL."""
    return design.where(F.col("label").isNotNull() & F.forall("features", lambda x: x.isNotNull()))


def split_bucket(seed: int | Column = SPLIT_SEED):
    """md5 of 'seed|target|country|year', first eight hex digits as an unsigned integer, mod 100."""
    key = F.concat_ws("|", F.lit(seed).cast("string"), F.col("target"), F.col("country"), F.col("year").cast("string"))
    return F.pmod(F.conv(F.substring(F.md5(key), 1, 8), 16, 10).cast("bigint"), F.lit(100)).cast("int")


def split_name(bucket):
    return F.when(bucket < 80, F.lit("train")).when(bucket < 96, F.lit("test")).otherwise(F.lit("val"))


def with_split(design: DataFrame, seed: int | Column = SPLIT_SEED) -> DataFrame:
    """Complete design rows with their ``bucket`` and ``split`` (train 80, test 16, val 4)."""
    return complete_rows(design).withColumn("bucket", split_bucket(seed)).withColumn(
        "split", split_name(F.col("bucket"))
    )


def split_rows(design: DataFrame, seed: int = SPLIT_SEED) -> DataFrame:
    return with_split(design, seed).select("target", "country", "year", "bucket", "split")


def scaler_fit(split_design: DataFrame, by: Sequence[str] = ("target",)) -> DataFrame:
    """Per model and feature position: training mean and population deviation (1 if 0).

    ``by`` names the columns that tell models apart, ``target`` among them.
    """
    train = split_design.where(F.col("split") == "train")
    per_pos = train.select(*by, F.posexplode("features").alias("pos", "x")).groupBy(*by, "pos").agg(
        F.avg("x").alias("mean"), F.stddev_pop("x").alias("_sd")
    )
    return per_pos.select(
        *by,
        F.col("pos").cast("int").alias("pos"),
        F.element_at(F.element_at(feature_names_by_target(), F.col("target")), F.col("pos") + 1).alias("feature"),
        "mean",
        F.when(F.col("_sd") == 0, F.lit(1.0)).otherwise(F.col("_sd")).alias("scale"),
    )


def scaler_arrays(scalers: DataFrame, by: Sequence[str] = ("target",)) -> DataFrame:
    """One row per model with ``means`` and ``scales`` arrays in feature order."""
    return scalers.groupBy(*by).agg(
        F.array_sort(F.collect_list(F.struct("pos", "mean", "scale"))).alias("_s")
    ).select(
        *by,
        F.transform("_s", lambda s: s["mean"]).alias("means"),
        F.transform("_s", lambda s: s["scale"]).alias("scales"),
    )


def standardise(
    df: DataFrame,
    scalers: DataFrame,
    features: str = "features",
    out: str = "scaled",
    by: Sequence[str] = ("target",),
) -> DataFrame:
    """Add ``out``: each feature minus its model's training mean, over its scale.

    With one model per target the scaler table has at most eight targets of seven positions,
    so it is broadcast.  Rows whose model has no scaler get NULL.
    """
    arrays = scaler_arrays(scalers, by)
    if list(by) == ["target"]:
        arrays = F.broadcast(arrays)
    scaled = F.when(
        F.col("means").isNotNull(),
        F.transform(
            F.col(features),
            lambda x, i: (x - F.element_at("means", i + 1)) / F.element_at("scales", i + 1),
        ),
    )
    return df.join(arrays, list(by), "left").withColumn(out, scaled).drop("means", "scales")


def scaler_apply(split_design: DataFrame, scalers: DataFrame) -> DataFrame:
    return standardise(split_design, scalers).select(
        "target", "country", "year", "split", "label", "scaled"
    )


def mean_baseline_metrics(split_design: DataFrame) -> DataFrame:
    """Per target and split: error of always predicting the target's mean training label."""
    means = split_design.where(F.col("split") == "train").groupBy("target").agg(F.avg("label").alias("_m"))
    err = F.col("label") - F.col("_m")
    return (
        split_design.join(F.broadcast(means), "target")
        .groupBy("target", "split")
        .agg(F.count("*").alias("n"), F.avg(F.abs(err)).alias("mae"), F.avg(err * err).alias("mse"))
    )


# Reference SQL (DuckDB dialect) over the raw tables, used by the tests.
DESIGN_CTES_SQL = (
    PANEL_CTES_SQL
    + ",\ndesign AS (\n"
    + "\n    UNION ALL\n".join(
        f"    SELECT '{t}' AS target, country, \"year\", {t} AS label, "
        f"[{', '.join(features_of(t))}] AS features FROM panel"
        for t in MEASURES
    )
    + "\n),\n"
    + """split_design AS (
    SELECT *, CAST(('0x' || substr(md5(concat_ws('|', '42', target, country, CAST("year" AS VARCHAR))), 1, 8))
                   AS BIGINT) % 100 AS bucket
    FROM design
    WHERE label IS NOT NULL AND len(list_filter(features, lambda x: x IS NULL)) = 0
),
splits AS (
    SELECT *, CASE WHEN bucket < 80 THEN 'train' WHEN bucket < 96 THEN 'test' ELSE 'val' END AS split
    FROM split_design
),
scalers AS (
    SELECT target, CAST(pos - 1 AS INTEGER) AS pos, avg(x) AS mean,
           CASE WHEN stddev_pop(x) = 0 THEN 1.0 ELSE stddev_pop(x) END AS scale
    FROM (SELECT target, unnest(features) AS x, generate_subscripts(features, 1) AS pos
          FROM splits WHERE split = 'train')
    GROUP BY target, pos
),
scaler_lists AS (
    SELECT target, list(mean ORDER BY pos) AS means, list(scale ORDER BY pos) AS scales
    FROM scalers GROUP BY target
)
"""
)

LEAVE_ONE_OUT_DESIGN_SQL = DESIGN_CTES_SQL + "SELECT target, country, \"year\", label, features FROM design"

SPLIT_ROWS_SQL = DESIGN_CTES_SQL + 'SELECT target, country, "year", CAST(bucket AS INTEGER) AS bucket, split FROM splits'

FEATURE_NAMES_SQL = "\n    UNION ALL\n".join(
    f"    SELECT '{t}' AS target, {i} AS pos, '{f}' AS feature"
    for t in MEASURES
    for i, f in enumerate(features_of(t))
)

SCALER_FIT_SQL = (
    DESIGN_CTES_SQL
    + ", names AS (\n"
    + FEATURE_NAMES_SQL
    + "\n)\nSELECT s.target, s.pos, n.feature, s.mean, s.scale FROM scalers s "
    + "JOIN names n ON n.target = s.target AND n.pos = s.pos"
)

SCALER_APPLY_SQL = (
    DESIGN_CTES_SQL
    + """
SELECT d.target, d.country, d."year", d.split, d.label,
       list_transform(d.features, lambda x, i: (x - l.means[i]) / l.scales[i]) AS scaled
FROM splits d JOIN scaler_lists l ON l.target = d.target
"""
)

MEAN_BASELINE_METRICS_SQL = (
    DESIGN_CTES_SQL
    + """
, m AS (SELECT target, avg(label) AS m FROM splits WHERE split = 'train' GROUP BY target)
SELECT d.target, d.split, count(*) AS n, avg(abs(d.label - m.m)) AS mae, avg((d.label - m.m) ^ 2) AS mse
FROM splits d JOIN m ON m.target = d.target GROUP BY d.target, d.split
"""
)
