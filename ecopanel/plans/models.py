"""Jobs over the model chain: design, regressors, forecasts, scoring and comparison.

``ModelChain`` holds the stages of one run.  The panel and the split design are written to
the run folder once, which cuts their lineage; every stage that a later one reads again is
a written table rather than a recomputed plan.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ecopanel.functions.names import BANDS, MEASURES, PANEL_COLUMNS
from ecopanel.operators import backtest as bt
from ecopanel.operators import compare as cmp
from ecopanel.operators.catalog import country_catalog, validate_countries
from ecopanel.operators import features as fx
from ecopanel.operators import forecast as fc
from ecopanel.operators import regressor as rg
from ecopanel.operators import run_models as rm
from ecopanel.operators import simulation as sim
from ecopanel.operators.panel import PanelBuild, write_panel
from ecopanel.session import fresh_dir
from ecopanel.sources.tables import Sources, file_states, path_exists, table_path


def stored(name: str) -> Callable:
    """Make a stage of ``ModelChain`` a table of its run's folder, made once."""

    def as_table(make: Callable[[ModelChain], DataFrame]) -> cached_property:
        def stage(chain: ModelChain) -> DataFrame:
            finished = chain._finished(name)
            return chain._write(make(chain), name) if finished is None else finished

        return cached_property(stage)

    return as_table


class ModelChain:
    """The stages of one run over one folder of source tables.

    ``countries`` limits the run to these countries; ``panel`` replaces the panel built from
    the folder.  Stages that an earlier run finished in ``run_dir`` are read instead of made
    again, so give the folder of a run only with that run's tables and settings.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        periods: int = 5,
        epochs: int = 100,
        seed: int = 42,
        shard_rows: int = 50_000,
        rounds: int = 5,
        band_inputs: str = "bands",
        yearly_order: int = 0,
        run_dir: str | None = None,
        countries: Sequence[str] | None = None,
        panel: DataFrame | None = None,
    ):
        self.spark = spark
        self.folder = folder
        self.periods = periods
        self.epochs = epochs
        self.seed = seed
        self.shard_rows = shard_rows
        self.rounds = rounds
        self.band_inputs = band_inputs
        self.yearly_order = yearly_order
        self.run_dir = run_dir or fresh_dir(spark, "model_run")
        self.resumed = run_dir is not None
        self.countries = countries
        self.given_panel = panel

    def _finished(self, name: str) -> DataFrame | None:
        """A stage that an earlier run finished in this run's folder."""
        path = f"{self.run_dir}/{name}"
        if self.resumed and path_exists(self.spark, f"{path}/_SUCCESS"):
            return self.spark.read.parquet(path)
        return None

    def _write(self, df: DataFrame, name: str) -> DataFrame:
        path = self._free_path(name)
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def _free_path(self, name: str) -> str:
        """Where to write a stage: its own folder, or one beside what a failed attempt left."""
        path = f"{self.run_dir}/{name}"
        return f"{path}-{uuid.uuid4().hex[:12]}" if path_exists(self.spark, path) else path

    @cached_property
    def build(self) -> PanelBuild:
        return PanelBuild.from_folder(self.spark, self.folder)

    @cached_property
    def panel(self) -> DataFrame:
        finished = self._finished("panel")
        if finished is not None:
            return finished.select(*PANEL_COLUMNS)
        panel = self.build.panel if self.given_panel is None else self.given_panel
        if self.countries is not None:
            panel = panel.where(F.col("country").isin(list(self.countries)))
        return write_panel(panel, self._free_path("panel"))

    # Design and regressors.
    @cached_property
    def design(self) -> DataFrame:
        return fx.leave_one_out_design(self.panel)

    @stored("design")
    def split_design(self) -> DataFrame:
        return fx.with_split(self.design, self.seed)

    @stored("scalers")
    def scalers(self) -> DataFrame:
        return fx.scaler_fit(self.split_design)

    @stored("weights")
    def weights(self) -> DataFrame:
        return rg.train_regressors(
            self.split_design,
            self.scalers,
            epochs=self.epochs,
            seed=self.seed,
            shard_rows=self.shard_rows,
            rounds=self.rounds,
        )

    @cached_property
    def design_scored(self) -> DataFrame:
        keys = ["country", "year", "split", "label"]
        return rg.score(self.split_design, self.scalers, self.weights, keys)

    # Forecasts.
    @stored("series")
    def series(self) -> DataFrame:
        return fc.panel_to_series(self.panel)

    @stored("calendar")
    def calendar(self) -> DataFrame:
        return fc.future_calendar(self.series, self.periods)

    @stored("trend_params")
    def trend_params(self) -> DataFrame:
        return fc.fit_trend_params(self.series, self.yearly_order)

    @stored("band_scales")
    def band_scales(self) -> DataFrame:
        return fc.band_scales(self.series)

    @stored("forecast")
    def forecast(self) -> DataFrame:
        forecast = fc.evaluate_trend(self.trend_params, self.calendar)
        return fc.scale_bands(forecast, self.band_scales)

    @stored("forecast_wide")
    def forecast_wide(self) -> DataFrame:
        return fc.forecast_wide(self.forecast, self.calendar)

    # Scoring and comparison.
    @stored("scored")
    def scored(self) -> DataFrame:
        return score_wide(self.forecast_wide, self.scalers, self.weights, self.band_inputs)

    @stored("pairs")
    def pairs(self) -> DataFrame:
        return cmp.pair_predictions(self.scored, self.forecast)

    @stored("comparison")
    def comparison(self) -> DataFrame:
        return cmp.compare_models(self.pairs)


_CHAINS: dict[tuple, ModelChain] = {}


def shared_chain(spark: SparkSession, folder: str) -> ModelChain:
    """The run with default settings over a folder's tables.

    Jobs of one application share it, so the regressors are trained once for all of them.  It
    starts anew when a source table's files have changed or the run's own are gone.
    """
    tables = ("gdp_data", "global_emissions", "global_trade", "country_aliases")
    files = tuple(file_states(spark, table_path(folder, table)) for table in tables)
    key = (spark.sparkContext.applicationId, folder, files)
    chain = _CHAINS.get(key)
    if chain is None or not path_exists(spark, chain.run_dir):
        chain = _CHAINS[key] = ModelChain(spark, folder)
    return chain


def score_wide(wide: DataFrame, scalers: DataFrame, weights: DataFrame, band_inputs: str = "bands") -> DataFrame:
    """Network prediction of every measure from the other seven, per country, band and date.

    With ``band_inputs="bands"`` each band's row is scored from that band's forecasts.
    With ``"point"`` every band is scored from the point forecasts, so the three bands get
    equal predictions (the behaviour of feeding the point forecast three times).
    """
    if band_inputs not in ("bands", "point"):
        raise ValueError("band_inputs must be 'bands' or 'point'")
    future = fc.future_rows(wide)
    if band_inputs == "point":
        future = future.where(F.col("band") == "yhat").withColumn(
            "band", F.explode(F.array(*[F.lit(b) for b in BANDS]))
        )
    entries = F.array(
        *[
            F.struct(
                F.lit(t).alias("target"),
                F.array(*[F.col(f) for f in MEASURES if f != t]).alias("features"),
            )
            for t in MEASURES
        ]
    )
    rows = future.select("country", "band", "ds", "step", F.inline(entries))
    return rg.score(rows, scalers, weights, ["country", "band", "ds", "step"]).select(
        "country", "band", "ds", "step", "target", "prediction"
    )


def forecast_trend_parameters(spark: SparkSession, folder: str) -> DataFrame:
    return shared_chain(spark, folder).trend_params


def forecast_simulated_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Every series' forecast of the next five years with the band of its simulated futures."""
    chain = shared_chain(spark, folder)
    futures = sim.future_trends(chain.trend_params, fc.future_calendar(chain.series, 5))
    return sim.simulated_bands(futures, chain.seed)


def world_emissions_outlook(spark: SparkSession, folder: str) -> DataFrame:
    """The world's emissions in the five years after the panel's last, with an 80% band."""
    chain = shared_chain(spark, folder)
    emissions = chain.series.where(F.col("metric") == "annual_co2_emissions_tonnes_log")
    # The latest year is that of any country, with or without emissions.
    lasts = chain.panel.groupBy("country").agg(F.max("year").alias("last"))
    last, first = lasts.agg(F.max("last"), F.min("last")).first()
    periods = last - first + 5 if last is not None else 0
    calendar = fc.future_calendar(emissions, periods).where(F.col("year") <= F.lit(last) + 5)
    return sim.world_totals(sim.future_trends(chain.trend_params, calendar), 5, chain.seed)


def forecast_series(spark: SparkSession, folder: str) -> DataFrame:
    return shared_chain(spark, folder).forecast


def train_regressors(spark: SparkSession, folder: str) -> DataFrame:
    """Train the eight networks; return split sizes and hold-out errors per target."""
    chain = shared_chain(spark, folder)
    return rg.training_report(chain.design_scored)


def regression_metrics(spark: SparkSession, folder: str) -> DataFrame:
    chain = shared_chain(spark, folder)
    return rg.regression_metrics(chain.design_scored.where(F.col("split").isin("train", "test")))


def training_history(spark: SparkSession, folder: str) -> DataFrame:
    """Error of every network on each split after every training epoch."""
    chain = shared_chain(spark, folder)
    return rg.training_history(chain.split_design, chain.scalers, chain.epochs, chain.seed)


def regressor_early_stopping(spark: SparkSession, folder: str, run_dir: str | None = None) -> DataFrame:
    """Where each network's validation error was lowest, and how its network of then does.

    The kept networks are written to the run folder as ``best_weights``.
    """
    chain = ModelChain(spark, folder, run_dir=run_dir)
    weights, report = rg.train_until_best(chain.split_design, chain.scalers, epochs=chain.epochs, seed=chain.seed)
    weights = chain._write(weights, "best_weights")
    test = chain.split_design.where(F.col("split") == "test")
    metrics = rg.regression_metrics(rg.score(test, chain.scalers, weights, ["split", "label"]))
    return report.join(metrics.select("target", F.col("mse").alias("test_mse")), "target", "left").select(
        "target", "stopped_epoch", "best_epoch", "best_val_mse", "test_mse", "val_mse_by_epoch"
    )


def panel_gap_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """What the networks predict where a panel row lacks exactly one measure.

    The panel with these gaps filled is written to the run folder as ``completed_panel``.
    """
    chain = shared_chain(spark, folder)
    gaps = chain._write(rg.gap_predictions(chain.panel, chain.scalers, chain.weights), "gaps")
    chain._write(rg.completed_panel(chain.panel, gaps), "completed_panel")
    return gaps.select("country", "year", F.col("target").alias("metric"), "prediction")


def regressor_feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Rise in each trained network's test error when one of its features is shuffled."""
    chain = shared_chain(spark, folder)
    return rg.permutation_importance(chain.split_design, chain.scalers, chain.weights)


def score_forecasts(spark: SparkSession, folder: str) -> DataFrame:
    return shared_chain(spark, folder).scored


def pair_predictions(spark: SparkSession, folder: str) -> DataFrame:
    return shared_chain(spark, folder).pairs


def compare_models(spark: SparkSession, folder: str) -> DataFrame:
    return shared_chain(spark, folder).comparison


def comparison_fitted_points(spark: SparkSession, folder: str) -> DataFrame:
    """Every pair of network prediction and trend forecast with its fitted line value."""
    return cmp.comparison_fitted_points(shared_chain(spark, folder).pairs)


def forecast_horizon_agreement(spark: SparkSession, folder: str) -> DataFrame:
    return cmp.forecast_horizon_agreement(shared_chain(spark, folder).pairs)


def forecast_compare_report(spark: SparkSession, folder: str) -> DataFrame:
    """Run the whole chain for all countries, writing every intermediate table.

    The run folder receives: panel, design, scalers, weights, series, calendar, trend_params,
    band_scales, forecast, forecast_wide, scored, pairs, comparison, and the per-run country selections of the typed
    requests with their comparison rows.  Returns the comparison table.
    """
    chain = ModelChain(spark, folder)
    comparison = chain.comparison
    src = Sources(spark, folder)
    selections = validate_countries(src.requests, country_catalog(src.gdp))
    chain._write(selections, "run_selections")
    chain._write(
        selections.select("run_id", "country").join(comparison, "country"),
        "run_comparisons",
    )
    chain._write(rg.training_report(chain.design_scored), "training_report")
    return comparison


def requested_run_comparison(spark: SparkSession, folder: str, run_dir: str | None = None) -> DataFrame:
    """Networks trained on each analysis run's own countries, compared with their forecasts.

    The run folder receives, beside the tables of the forecasts: run_setups (which setup each
    run has), and per setup run_scalers, run_networks and run_pairs.
    """
    src = Sources(spark, folder)
    chain = ModelChain(spark, folder, run_dir=run_dir)
    valid = validate_countries(src.requests, country_catalog(src.gdp))
    runs = chain._write(rm.analysis_runs(valid, src.settings, chain.panel), "run_setups")
    chain.periods = runs.agg(F.coalesce(F.max("periods"), F.lit(0))).first()[0]
    setups = rm.run_setups(runs)
    design = chain._write(rm.run_design(setups, chain.panel), "run_design")
    scalers = chain._write(fx.scaler_fit(design, rm.MODEL), "run_scalers")
    networks = chain._write(rm.train_run_regressors(design, scalers, chain.epochs), "run_networks")
    scored = rm.score_run_forecasts(setups, chain.forecast_wide, scalers, networks)
    pairs = chain._write(rm.pair_run_predictions(scored, chain.forecast), "run_pairs")
    return rm.compare_runs(runs, pairs).select(
        "run_id", "country", "band", "metric", "n", "x_mean", "y_mean", "r", "slope", "intercept"
    )


def forecast_band_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """How often the last three panel years of each series fall inside the 80% band."""
    return fc.band_coverage(fc.panel_to_series(stored_panel(spark, folder)), holdout=3)


def _backtest_points(spark: SparkSession, folder: str) -> DataFrame:
    """What trends and networks say about each country's last three panel years unseen."""
    earlier, held = bt.hold_out_last_years(stored_panel(spark, folder))
    chain = ModelChain(spark, folder, panel=earlier)
    calendar = bt.held_out_calendar(held)
    forecast = chain._write(fc.evaluate_trend(chain.trend_params, calendar), "held_out_forecast")
    wide = fc.forecast_wide(forecast, calendar).where(F.col("band") == "yhat")
    scored = score_wide(wide, chain.scalers, chain.weights)
    return bt.backtest_points(held, forecast, scored, bt.last_values(chain.series))


def model_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Errors of trends and networks on each country's last three panel years, which neither
    saw, beside those of repeating the last known value."""
    return bt.backtest_errors(_backtest_points(spark, folder))


def forecast_direction_quality(spark: SparkSession, folder: str) -> DataFrame:
    """How well trends and networks foresee whether a measure rises or falls in these years."""
    return bt.direction_quality(_backtest_points(spark, folder))


# Stand-in stages: deterministic forecasts and a fixed network, checkable by SQL.
def stored_panel(spark: SparkSession, folder: str) -> DataFrame:
    """The panel written once to a fresh folder, for jobs that read it several times."""
    return write_panel(PanelBuild.from_folder(spark, folder).panel, fresh_dir(spark, "panel"))


def _standin(spark: SparkSession, folder: str):
    panel = stored_panel(spark, folder)
    series = fc.panel_to_series(panel)
    calendar = fc.future_calendar(series, 5)
    return panel, series, calendar


def panel_to_series(spark: SparkSession, folder: str) -> DataFrame:
    return fc.panel_to_series(PanelBuild.from_folder(spark, folder).panel)


def future_calendar(spark: SparkSession, folder: str) -> DataFrame:
    return _standin(spark, folder)[2]


def linear_trend_forecast(spark: SparkSession, folder: str) -> DataFrame:
    _, series, calendar = _standin(spark, folder)
    return fc.linear_trend_forecast(series, calendar)


def linear_forecast_bands(spark: SparkSession, folder: str) -> DataFrame:
    _, series, calendar = _standin(spark, folder)
    return fc.linear_forecast_bands(series, calendar)


def series_tail(spark: SparkSession, folder: str) -> DataFrame:
    return fc.series_tail(_standin(spark, folder)[1], 3)


def forecast_wide(spark: SparkSession, folder: str) -> DataFrame:
    _, series, calendar = _standin(spark, folder)
    return fc.forecast_wide(fc.linear_forecast_bands(series, calendar), calendar)


def _split(spark: SparkSession, folder: str) -> DataFrame:
    return fx.with_split(fx.leave_one_out_design(stored_panel(spark, folder)))


def leave_one_out_design(spark: SparkSession, folder: str) -> DataFrame:
    return fx.leave_one_out_design(PanelBuild.from_folder(spark, folder).panel)


def split_rows(spark: SparkSession, folder: str) -> DataFrame:
    return fx.split_rows(fx.leave_one_out_design(PanelBuild.from_folder(spark, folder).panel))


def scaler_fit(spark: SparkSession, folder: str) -> DataFrame:
    return fx.scaler_fit(_split(spark, folder))


def scaler_apply(spark: SparkSession, folder: str) -> DataFrame:
    split = _split(spark, folder)
    return fx.scaler_apply(split, fx.scaler_fit(split))


def mean_baseline_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return fx.mean_baseline_metrics(_split(spark, folder))


def score_fixed_network(spark: SparkSession, folder: str) -> DataFrame:
    """Score the stand-in forecasts' future rows with the fixed-weight network per target."""
    panel, series, calendar = _standin(spark, folder)
    wide = fc.forecast_wide(fc.linear_forecast_bands(series, calendar), calendar)
    scalers = fx.scaler_fit(fx.with_split(fx.leave_one_out_design(panel)))
    return score_wide(wide, scalers, rg.fixed_network_weights(spark))


def trade_pair_regression(spark: SparkSession, folder: str) -> DataFrame:
    return cmp.trade_pair_regression(PanelBuild.from_folder(spark, folder).panel)


def trade_pair_fitted_line(spark: SparkSession, folder: str) -> DataFrame:
    return cmp.trade_pair_fitted_line(PanelBuild.from_folder(spark, folder).panel)

