"""The aligned country-year panel and the steps that build it.

Order matters: source gaps are filled with zero first, trade is summed per country and year,
each source's year extent gives a per-country common window, the sources are joined on
(country, year) inside that window, and only then are the measures logged.  Trade is reduced
per reporter name before aliases are resolved, so the one large table is aggregated
map-side and never shuffled row by row.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ecopanel.functions.columns import log10_positive
from ecopanel.functions.names import EXPORT, IMPORT, MEASURES, PANEL_COLUMNS, TRADE_SUMS
from ecopanel.operators.ingest import load_emissions, load_gdp, resolve_alias, usable_trade
from ecopanel.sources.tables import Sources


def _flow_sums(df: DataFrame, keys: list[str], partial: bool) -> DataFrame:
    """Six conditional sums per key: value, weight and quantity for imports, then exports.

    A sum is NULL when the key has no row of that flow.  With ``partial`` the input is
    already a set of such sums, and they are added up again.
    """
    aggs = []
    for flow, prefix in ((IMPORT, "import"), (EXPORT, "export")):
        for qty, name in (("trade_usd", "trade_sum_usd"), ("weight_kg", "weight_sum_kg"), ("quantity", "quantity_sum")):
            out = f"{prefix}_{name}"
            src = F.col(out) if partial else F.when(F.col("flow") == flow, F.col(qty))
            aggs.append(F.sum(src).alias(out))
    return df.groupBy(*keys).agg(*aggs)


def trade_totals(trade: DataFrame, aliases: DataFrame) -> DataFrame:
    """Yearly import and export sums of value, weight and quantity per resolved country.

    Only flows exactly ``Import`` and ``Export`` count; repeated rows are summed as often as
    they occur.  The alias table is broadcast (it has about one row per 20 countries), so
    names are resolved inside the scan stage; partial aggregation then reduces every task's
    rows to one per country and year before the single shuffle, so a reporter holding a third
    of all rows adds no skew.
    """
    rows = usable_trade(trade).where(F.col("flow").isin(IMPORT, EXPORT))
    return _flow_sums(resolve_alias(rows, aliases), ["country", "year"], partial=False).select(
        "country", "year", *TRADE_SUMS
    )


def year_extent(gdp_long: DataFrame, emissions: DataFrame, totals: DataFrame) -> DataFrame:
    """First and last year per country in each panel source: gdp, emissions, imports, exports."""

    def extent(df: DataFrame, source: str, where=None) -> DataFrame:
        if where is not None:
            df = df.where(where)
        return df.groupBy("country").agg(
            F.lit(source).alias("source"),
            F.min("year").cast("int").alias("min_year"),
            F.max("year").cast("int").alias("max_year"),
        )

    return (
        extent(gdp_long, "gdp")
        .unionByName(extent(emissions, "emissions"))
        .unionByName(extent(totals, "imports", F.col("import_trade_sum_usd").isNotNull()))
        .unionByName(extent(totals, "exports", F.col("export_trade_sum_usd").isNotNull()))
    )


def common_window(extents: DataFrame) -> DataFrame:
    """Per country with all four sources: latest first year ``lo``, earliest last year ``hi``.

    A window with ``lo > hi`` is kept; its country has an empty panel.
    """
    return (
        extents.groupBy("country")
        .agg(
            F.max("min_year").alias("lo"),
            F.min("max_year").alias("hi"),
            F.count("*").alias("_n_sources"),
        )
        .where(F.col("_n_sources") == 4)
        .select("country", "lo", "hi")
    )


def clip_years(df: DataFrame, window: DataFrame) -> DataFrame:
    """Keep rows whose year lies inside the country's window, both ends included."""
    return (
        df.join(window, "country")
        .where(F.col("year").between(F.col("lo"), F.col("hi")))
        .drop("lo", "hi")
    )


def assemble_panel(
    gdp_long: DataFrame, emissions: DataFrame, totals: DataFrame, window: DataFrame
) -> DataFrame:
    """Join the clipped sources on (country, year) and log the measures.

    The years come from any source inside the window.  A year with two different emission
    values gives two rows; exact repeats collapse.  GDP is not logged.
    """
    gdp_w = clip_years(gdp_long, window)
    emis_w = clip_years(
        emissions.select("country", "year", "annual_co2_emissions_tonnes").distinct(), window
    )
    tot_w = clip_years(totals, window)
    keys = (
        gdp_w.select("country", "year")
        .unionByName(emis_w.select("country", "year"))
        .unionByName(tot_w.select("country", "year"))
        .distinct()
    )
    joined = (
        keys.join(gdp_w, ["country", "year"], "left")
        .join(emis_w, ["country", "year"], "left")
        .join(tot_w, ["country", "year"], "left")
    )
    return joined.select(
        "country",
        F.col("year").cast("int").alias("year"),
        F.col("gdp").cast("double").alias("gdp"),
        log10_positive("annual_co2_emissions_tonnes").alias("annual_co2_emissions_tonnes_log"),
        *[log10_positive(c).alias(f"{c}_log") for c in TRADE_SUMS],
    )


def _one_pass_sql() -> str:
    nulls = ", ".join(f"CAST(NULL AS DOUBLE) AS {c}" for c in TRADE_SUMS)
    sums = ", ".join(TRADE_SUMS)
    by_key = ", ".join(f"max({c}) OVER k AS {c}" for c in TRADE_SUMS)
    logs = ", ".join(f"CASE WHEN {c} > 0 THEN log10({c}) END AS {c}_log" for c in TRADE_SUMS)
    conds = [
        "_src = 0",
        "_src = 1",
        "_src = 2 AND import_trade_sum_usd IS NOT NULL",
        "_src = 2 AND export_trade_sum_usd IS NOT NULL",
    ]
    extents = ", ".join(
        f"min(CASE WHEN {c} THEN year END) OVER w AS _first{i}, max(CASE WHEN {c} THEN year END) OVER w AS _last{i}"
        for i, c in enumerate(conds)
    )
    firsts = ", ".join(f"_first{i}" for i in range(4))
    lasts = ", ".join(f"_last{i}" for i in range(4))
    complete = " AND ".join(f"_first{i} IS NOT NULL" for i in range(4))
    return f"""
WITH stacked AS (
    SELECT country, year, 0 AS _src, CAST(gdp AS DOUBLE) AS gdp, CAST(NULL AS DOUBLE) AS _tonnes, {nulls}
    FROM {{gdp}}
    UNION ALL
    SELECT country, year, 1, CAST(NULL AS DOUBLE), annual_co2_emissions_tonnes, {nulls}
    FROM {{emissions}}
    UNION ALL
    SELECT country, year, 2, CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), {sums}
    FROM {{totals}}
),
bounds AS (
    SELECT *, {extents} FROM stacked WINDOW w AS (PARTITION BY country)
),
windowed AS (
    SELECT * FROM bounds
    WHERE {complete} AND year BETWEEN greatest({firsts}) AND least({lasts})
),
keyed AS (
    SELECT country, year, _src, _tonnes, max(gdp) OVER k AS gdp, {by_key},
           max(CASE WHEN _src = 1 THEN 1 ELSE 0 END) OVER k AS _has_em,
           row_number() OVER (PARTITION BY country, year, _src, _tonnes ORDER BY _src) AS _rn_value,
           row_number() OVER (PARTITION BY country, year ORDER BY _src) AS _rn_key
    FROM windowed WINDOW k AS (PARTITION BY country, year)
)
SELECT country, CAST(year AS INT) AS year, gdp,
       CASE WHEN _src = 1 AND _tonnes > 0 THEN log10(_tonnes) END AS annual_co2_emissions_tonnes_log,
       {logs}
FROM keyed
WHERE (_src = 1 AND _rn_value = 1) OR (_has_em = 0 AND _rn_key = 1)
"""


_ONE_PASS_SQL = _one_pass_sql()


def panel_in_one_pass(gdp_long: DataFrame, emissions: DataFrame, totals: DataFrame) -> DataFrame:
    """The panel from the three long sources with a single shuffle by country.

    The sources are stacked into one frame and hash-partitioned by country once (the
    exchange the first window inserts; GDP copies are not removed beforehand, since the
    per-year maximum absorbs them).  Window functions over that partitioning give each
    country's source extents and common window, and each (country, year)'s GDP value and
    trade sums; rows are then emitted one per distinct emission value of the year, or one
    with NULL emissions when the year has none.  Every window partition holds one
    country's aggregated rows (a few per year), so no partition grows with the raw data.
    Same result as :func:`assemble_panel`.  Written as one SQL statement so the plan is
    analysed once.
    """
    return gdp_long.sparkSession.sql(
        _ONE_PASS_SQL,
        gdp=gdp_long.select("country", "year", "gdp"),
        emissions=emissions.select("country", "year", "annual_co2_emissions_tonnes"),
        totals=totals.select("country", "year", *TRADE_SUMS),
    )


@dataclass
class PanelBuild:
    """The lazily built stages of the panel for one set of source tables."""

    gdp_wide: DataFrame
    emissions_raw: DataFrame
    trade_raw: DataFrame
    aliases: DataFrame

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "PanelBuild":
        src = Sources(spark, folder)
        return cls(src.gdp, src.emissions, src.trade, src.aliases)

    @cached_property
    def gdp(self) -> DataFrame:
        return load_gdp(self.gdp_wide)

    @cached_property
    def emissions(self) -> DataFrame:
        return load_emissions(self.emissions_raw)

    @cached_property
    def totals(self) -> DataFrame:
        return trade_totals(self.trade_raw, self.aliases)

    @cached_property
    def extents(self) -> DataFrame:
        return year_extent(self.gdp, self.emissions, self.totals)

    @cached_property
    def window(self) -> DataFrame:
        return common_window(self.extents)

    @cached_property
    def panel(self) -> DataFrame:
        return panel_in_one_pass(load_gdp(self.gdp_wide, distinct=False), self.emissions, self.totals)


def build_panel(spark: SparkSession, folder: str) -> DataFrame:
    """The panel of the tables in ``folder``, as a lazy plan (no sort)."""
    return PanelBuild.from_folder(spark, folder).panel


def write_panel(panel: DataFrame, path: str) -> DataFrame:
    """Write the panel as a table keyed by country and year; return it re-read.

    The panel's last stage is already hash-partitioned by country, so each output file
    holds whole countries, sorted by country and year, without another shuffle.  The
    returned frame reads the written files, which cuts the lineage for later stages.
    """
    spark = panel.sparkSession
    table = panel.select(*PANEL_COLUMNS)
    table.sortWithinPartitions("country", "year").write.mode("errorifexists").parquet(path)
    return spark.read.schema(table.schema).parquet(path)


def union_panels(*panels: DataFrame) -> DataFrame:
    """Stack separately built panels by column name, keeping every row."""
    out = panels[0].select(*PANEL_COLUMNS)
    for p in panels[1:]:
        out = out.unionByName(p.select(*PANEL_COLUMNS))
    return out


def order_by_year(panel: DataFrame) -> DataFrame:
    """The panel sorted by country and ascending year."""
    return panel.orderBy("country", "year", F.col("annual_co2_emissions_tonnes_log").asc_nulls_first())


__all__ = [
    "MEASURES",
    "trade_totals",
    "year_extent",
    "common_window",
    "clip_years",
    "assemble_panel",
    "PanelBuild",
    "build_panel",
    "write_panel",
    "order_by_year",
]


# Reference SQL (DuckDB dialect) over the raw tables, used by the tests to check the jobs
# above.  PANEL_CTES_SQL defines the shared steps; each query constant adds its final SELECT.
PANEL_CTES_SQL = r"""
WITH
trade_usable AS (
    SELECT country_or_area,
           TRY_CAST(regexp_extract("year", '^\s*([0-9]+)\s*$', 1) AS INTEGER) AS "year",
           comm_code, flow, category,
           coalesce(trade_usd, 0.0) AS trade_usd,
           coalesce(weight_kg, 0.0) AS weight_kg,
           coalesce(quantity, 0.0) AS quantity
    FROM global_trade
),
trade_typed AS (
    SELECT coalesce(a.country, u.country_or_area) AS country, u.*
    FROM trade_usable u LEFT JOIN country_aliases a ON u.country_or_area = a.trade_name
    WHERE u."year" IS NOT NULL
),
totals AS (
    SELECT country, "year",
           sum(trade_usd) FILTER (WHERE flow = 'Import') AS import_trade_sum_usd,
           sum(weight_kg) FILTER (WHERE flow = 'Import') AS import_weight_sum_kg,
           sum(quantity) FILTER (WHERE flow = 'Import') AS import_quantity_sum,
           sum(trade_usd) FILTER (WHERE flow = 'Export') AS export_trade_sum_usd,
           sum(weight_kg) FILTER (WHERE flow = 'Export') AS export_weight_sum_kg,
           sum(quantity) FILTER (WHERE flow = 'Export') AS export_quantity_sum
    FROM trade_typed WHERE flow IN ('Import', 'Export')
    GROUP BY country, "year"
),
gdp_wide AS (
    SELECT * EXCLUDE (Code) FROM gdp_data
),
gdp_long AS (
    SELECT DISTINCT Country AS country, CAST(right(name, 4) AS INTEGER) AS "year",
           coalesce(value, 0.0) AS gdp
    FROM gdp_wide UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS('^gdp_[0-9]{4}$')))
),
emissions AS (
    SELECT Entity AS country, Code AS code, "Year" AS "year",
           coalesce(annual_co2_emissions_tonnes, 0.0) AS tonnes
    FROM global_emissions
),
extents AS (
    SELECT country, 'gdp' AS source, min("year") AS min_year, max("year") AS max_year
    FROM gdp_long GROUP BY country
    UNION ALL
    SELECT country, 'emissions', min("year"), max("year") FROM emissions GROUP BY country
    UNION ALL
    SELECT country, 'imports', min("year"), max("year") FROM totals
    WHERE import_trade_sum_usd IS NOT NULL GROUP BY country
    UNION ALL
    SELECT country, 'exports', min("year"), max("year") FROM totals
    WHERE export_trade_sum_usd IS NOT NULL GROUP BY country
),
windows AS (
    SELECT country, max(min_year) AS lo, min(max_year) AS hi
    FROM extents GROUP BY country HAVING count(*) = 4
),
panel_keys AS (
    SELECT country, "year" FROM gdp_long
    UNION SELECT country, "year" FROM emissions
    UNION SELECT country, "year" FROM totals
),
panel_raw AS (
    SELECT DISTINCT k.country, k."year", g.gdp, e.tonnes,
           t.import_trade_sum_usd, t.import_weight_sum_kg, t.import_quantity_sum,
           t.export_trade_sum_usd, t.export_weight_sum_kg, t.export_quantity_sum
    FROM panel_keys k
    JOIN windows w ON k.country = w.country AND k."year" BETWEEN w.lo AND w.hi
    LEFT JOIN gdp_long g ON g.country = k.country AND g."year" = k."year"
    LEFT JOIN emissions e ON e.country = k.country AND e."year" = k."year"
    LEFT JOIN totals t ON t.country = k.country AND t."year" = k."year"
),
panel AS (
    SELECT country, CAST("year" AS INTEGER) AS "year", CAST(gdp AS DOUBLE) AS gdp,
           CASE WHEN tonnes > 0 THEN log10(tonnes) END AS annual_co2_emissions_tonnes_log,
           CASE WHEN import_trade_sum_usd > 0 THEN log10(import_trade_sum_usd) END AS import_trade_sum_usd_log,
           CASE WHEN import_weight_sum_kg > 0 THEN log10(import_weight_sum_kg) END AS import_weight_sum_kg_log,
           CASE WHEN import_quantity_sum > 0 THEN log10(import_quantity_sum) END AS import_quantity_sum_log,
           CASE WHEN export_trade_sum_usd > 0 THEN log10(export_trade_sum_usd) END AS export_trade_sum_usd_log,
           CASE WHEN export_weight_sum_kg > 0 THEN log10(export_weight_sum_kg) END AS export_weight_sum_kg_log,
           CASE WHEN export_quantity_sum > 0 THEN log10(export_quantity_sum) END AS export_quantity_sum_log
    FROM panel_raw
)
"""

COUNTRY_PANEL_SQL = PANEL_CTES_SQL + "SELECT * FROM panel"

TRADE_TOTALS_SQL = PANEL_CTES_SQL + "SELECT * FROM totals"

YEAR_EXTENT_SQL = (
    PANEL_CTES_SQL
    + 'SELECT country, source, CAST(min_year AS INTEGER) AS min_year, '
    + 'CAST(max_year AS INTEGER) AS max_year FROM extents'
)

COMMON_WINDOW_SQL = (
    PANEL_CTES_SQL
    + "SELECT country, CAST(lo AS INTEGER) AS lo, CAST(hi AS INTEGER) AS hi FROM windows"
)
