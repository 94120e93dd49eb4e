"""The panel does not depend on partitioning, on other countries, or on Python."""

from pyspark.sql import functions as F

from ecopanel.operators.ingest import filter_countries
from ecopanel.operators.panel import PanelBuild
from ecopanel.sources.tables import Sources


def _rows(df):
    rows = [tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.collect()]
    return sorted(rows, key=lambda r: tuple((v is None, 0 if v is None else v) for v in r))


def test_panel_plan_has_no_python(spark, data_dir):
    plan = PanelBuild.from_folder(spark, f"{data_dir}/sf0.001").panel._jdf.queryExecution().executedPlan().toString()
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


def test_panel_same_under_other_partitioning(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    expected = _rows(PanelBuild.from_folder(spark, folder).panel)
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        src = Sources(spark, folder)
        shuffled = PanelBuild(
            src.gdp.repartition(5), src.emissions.orderBy(F.rand(1)), src.trade.repartition(7), src.aliases
        )
        assert _rows(shuffled.panel) == expected
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)


def test_country_rows_do_not_depend_on_other_countries(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    full = PanelBuild.from_folder(spark, folder).panel
    some = [r.country for r in full.select("country").distinct().orderBy("country").limit(3).collect()]
    src = Sources(spark, folder)
    names = some + [r.trade_name for r in src.aliases.where(F.col("country").isin(some)).collect()]
    alone = PanelBuild(
        filter_countries(src.gdp, "Country", some),
        filter_countries(src.emissions, "Entity", some),
        filter_countries(src.trade, "country_or_area", names),
        src.aliases,
    ).panel
    assert _rows(alone) == _rows(full.where(F.col("country").isin(some)))


def test_country_filter_reaches_the_scan(spark, data_dir):
    src = Sources(spark, f"{data_dir}/sf0.001")
    plan = filter_countries(src.trade, "country_or_area", ["X"])._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(country_or_area,X)" in plan


def test_join_assembly_equals_one_pass(spark, data_dir):
    from ecopanel.operators.panel import assemble_panel

    for name in ("sf0.001", "odd"):
        b = PanelBuild.from_folder(spark, f"{data_dir}/{name}")
        joined = assemble_panel(b.gdp, b.emissions, b.totals, b.window)
        assert _rows(joined) == _rows(b.panel)
