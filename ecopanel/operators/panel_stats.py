"""Statistics over the panel and the GDP record: summaries, correlations, roll-ups, clusters."""

from __future__ import annotations

from itertools import combinations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ecopanel.functions.names import MEASURES
from ecopanel.functions.stats import pearson_r, regression_sums
from ecopanel.operators.ingest import melt
from ecopanel.operators.panel import PANEL_CTES_SQL
from ecopanel.sources.tables import GDP_YEAR_COLUMN


def gdp_growth_summary(gdp_wide: DataFrame) -> DataFrame:
    """Per distinct country: years with a value, their span, mean, extremes, compounded growth.

    Repeated identical rows count once.  A country without any value has ``n_years`` 0 and
    NULL elsewhere.
    """
    year_cols = [c for c in gdp_wide.columns if GDP_YEAR_COLUMN.match(c)]
    long = melt(gdp_wide.select("Country", *year_cols), ["Country"], year_cols, "column", "g")
    cells = long.select(
        F.col("Country").alias("country"),
        F.regexp_extract("column", r"(\d{4})$", 1).cast("int").alias("year"),
        "g",
    ).distinct()
    has = F.col("g").isNotNull()
    return cells.groupBy("country").agg(
        F.count("g").cast("int").alias("n_years"),
        F.min(F.when(has, F.col("year"))).alias("first_year"),
        F.max(F.when(has, F.col("year"))).alias("last_year"),
        F.avg("g").alias("mean"),
        F.min("g").alias("min"),
        F.max("g").alias("max"),
        (F.product(F.lit(1.0) + F.col("g") / 100.0) - 1.0).alias("compounded"),
    )


def panel_correlation_matrix(panel: DataFrame) -> DataFrame:
    """Pooled Pearson r for each of the 28 pairs of panel measures.

    Every panel row is expanded into its 28 (a, b) value pairs and one grouped aggregation
    over the pair names computes all correlations in a single pass.
    """
    pairs = list(combinations(MEASURES, 2))
    expanded = panel.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(a).alias("measure_a"),
                        F.lit(b).alias("measure_b"),
                        F.col(a).alias("a"),
                        F.col(b).alias("b"),
                    )
                    for a, b in pairs
                ]
            )
        )
    )
    return expanded.groupBy("measure_a", "measure_b").agg(*regression_sums("a", "b")).select(
        "measure_a", "measure_b", F.col("n").cast("bigint").alias("n"), pearson_r().alias("r")
    )


def country_gdp_emissions_correlation(panel: DataFrame) -> DataFrame:
    """Per panel country: Pearson r of GDP growth and logged emissions."""
    return panel.groupBy("country").agg(
        *regression_sums("gdp", "annual_co2_emissions_tonnes_log")
    ).select("country", F.col("n").cast("bigint").alias("n"), pearson_r().alias("r"))


def panel_decade_rollup(panel: DataFrame) -> DataFrame:
    """Mean GDP growth and logged emissions per country and decade, plus a per-country total."""
    decade = (F.col("year") - F.pmod(F.col("year"), F.lit(10))).alias("decade")
    return (
        panel.select("country", decade, "gdp", "annual_co2_emissions_tonnes_log")
        .rollup("country", "decade")
        .agg(
            F.grouping("country").alias("_gc"),
            F.count("*").alias("n_rows"),
            F.avg("gdp").alias("avg_gdp"),
            F.avg("annual_co2_emissions_tonnes_log").alias("avg_co2_log"),
        )
        .where(F.col("_gc") == 0)
        .select("country", F.col("decade").cast("int").alias("decade"), "n_rows", "avg_gdp", "avg_co2_log")
    )


def country_profiles(panel: DataFrame) -> DataFrame:
    """Per country, the mean of each measure over its panel rows (NULL values skipped)."""
    return panel.groupBy("country").agg(*[F.avg(m).alias(m) for m in MEASURES])


def country_clustering(panel: DataFrame, k: int = 4, seed: int = 42, max_iter: int = 50) -> DataFrame:
    """K-means clusters of country profiles (standardised measure means).

    Each country is described by the mean of every measure, standardised over countries; a
    measure a country never reports sits at the average.  Lloyd iterations run as Spark
    ML's distributed k-means, so both the assignment and the centroid update are
    DataFrame aggregations over all countries.
    """
    profiles = country_profiles(panel).persist()
    stats = profiles.agg(
        *[F.avg(m).alias(f"mu_{m}") for m in MEASURES],
        *[F.stddev_pop(m).alias(f"sd_{m}") for m in MEASURES],
    )
    mu_sd = stats.first()
    standardised = profiles.select(
        "country",
        *[
            F.coalesce(
                (F.col(m) - F.lit(mu_sd[f"mu_{m}"])) / F.lit(mu_sd[f"sd_{m}"] or None),
                F.lit(0.0),
            ).alias(m)
            for m in MEASURES
        ],
    )
    features = VectorAssembler(inputCols=MEASURES, outputCol="features").transform(standardised)
    n_countries = profiles.count()
    model = KMeans(k=max(1, min(k, n_countries)), seed=seed, maxIter=max_iter).fit(features)
    assigned = model.transform(features)
    centers = model.clusterCenters()
    center_col = F.array(*[F.array(*[F.lit(float(v)) for v in c]) for c in centers])
    vec = F.array(*[F.col(m) for m in MEASURES])
    dist = F.sqrt(
        F.aggregate(
            F.zip_with(vec, F.element_at(center_col, F.col("prediction") + 1), lambda a, b: (a - b) * (a - b)),
            F.lit(0.0),
            lambda acc, v: acc + v,
        )
    )
    return assigned.select(
        "country",
        F.col("prediction").cast("int").alias("cluster"),
        dist.alias("distance"),
        *MEASURES,
    )


# Reference SQL (DuckDB dialect) over the raw tables, used by the tests.
GDP_GROWTH_SUMMARY_SQL = r"""
WITH gdp_wide AS (SELECT * EXCLUDE (Code) FROM gdp_data),
cells AS (
    SELECT DISTINCT Country AS country, CAST(right(name, 4) AS INTEGER) AS "year", value AS g
    FROM gdp_wide UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS('^gdp_[0-9]{4}$')))
)
SELECT country, CAST(count(g) AS INTEGER) AS n_years,
       min("year") FILTER (WHERE g IS NOT NULL) AS first_year,
       max("year") FILTER (WHERE g IS NOT NULL) AS last_year,
       avg(g) AS mean, min(g) AS min, max(g) AS max,
       product(1.0 + g / 100.0) - 1.0 AS compounded
FROM cells GROUP BY country
"""

PANEL_CORRELATION_MATRIX_SQL = (
    PANEL_CTES_SQL
    + """,
names AS (
    SELECT * FROM (VALUES (1, 'gdp'), (2, 'annual_co2_emissions_tonnes_log'),
        (3, 'import_trade_sum_usd_log'), (4, 'import_weight_sum_kg_log'), (5, 'import_quantity_sum_log'),
        (6, 'export_trade_sum_usd_log'), (7, 'export_weight_sum_kg_log'), (8, 'export_quantity_sum_log'))
        t(pos, metric)
),
numbered AS (
    SELECT row_number() OVER () AS rid, * FROM panel
),
long AS (
    SELECT rid, metric, value FROM numbered
    UNPIVOT INCLUDE NULLS (value FOR metric IN (gdp, annual_co2_emissions_tonnes_log,
        import_trade_sum_usd_log, import_weight_sum_kg_log, import_quantity_sum_log,
        export_trade_sum_usd_log, export_weight_sum_kg_log, export_quantity_sum_log))
)
SELECT na.metric AS measure_a, nb.metric AS measure_b,
       count(*) FILTER (WHERE a.value IS NOT NULL AND b.value IS NOT NULL) AS n,
       CASE WHEN regr_sxx(b.value, a.value) > 0 AND regr_syy(b.value, a.value) > 0
            THEN regr_sxy(b.value, a.value) / sqrt(regr_sxx(b.value, a.value) * regr_syy(b.value, a.value)) END AS r
FROM names na JOIN names nb ON na.pos < nb.pos
JOIN long a ON a.metric = na.metric
JOIN long b ON b.metric = nb.metric AND b.rid = a.rid
GROUP BY na.metric, nb.metric
"""
)

COUNTRY_GDP_EMISSIONS_CORRELATION_SQL = (
    PANEL_CTES_SQL
    + """
SELECT country, regr_count(annual_co2_emissions_tonnes_log, gdp) AS n,
       CASE WHEN regr_sxx(annual_co2_emissions_tonnes_log, gdp) > 0 AND regr_syy(annual_co2_emissions_tonnes_log, gdp) > 0
            THEN regr_sxy(annual_co2_emissions_tonnes_log, gdp)
                 / sqrt(regr_sxx(annual_co2_emissions_tonnes_log, gdp) * regr_syy(annual_co2_emissions_tonnes_log, gdp)) END AS r
FROM panel GROUP BY country
"""
)

PANEL_DECADE_ROLLUP_SQL = (
    PANEL_CTES_SQL
    + """
SELECT country, CAST("year" - ("year" % 10) AS INTEGER) AS decade, count(*) AS n_rows,
       avg(gdp) AS avg_gdp, avg(annual_co2_emissions_tonnes_log) AS avg_co2_log
FROM panel GROUP BY country, "year" - ("year" % 10)
UNION ALL
SELECT country, NULL, count(*), avg(gdp), avg(annual_co2_emissions_tonnes_log) FROM panel GROUP BY country
"""
)

EMISSIONS_PER_EXPORT_VALUE_SQL = (
    PANEL_CTES_SQL
    + """
SELECT country, "year", pow(10, annual_co2_emissions_tonnes_log) / pow(10, export_trade_sum_usd_log) AS intensity
FROM panel WHERE annual_co2_emissions_tonnes_log IS NOT NULL AND export_trade_sum_usd_log IS NOT NULL
"""
)
