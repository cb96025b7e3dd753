"""Queries over logged runs, their saved models and their backtests."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spudcast.config import DEFAULT_EXPERIMENT, ReleaseGate
from spudcast.evaluation import backtests, importances, runs
from spudcast.evaluation.forecaster import (
    SCORES_SCHEMA,
    Forecaster,
    compare_algorithms,
    load_shared_transformers,
)
from spudcast.plans.evaluate import ERROR_METRICS_SCHEMA, evaluate, tag_best_runs
from spudcast.production.cleaning import clean
from spudcast.production.wells import well_table
from spudcast.queries.inputs import raw_wells, scoring_config
from spudcast.session import run_concurrently
from spudcast.sources.reports import read_reports
from spudcast.sources.run_store import RunStore
from spudcast.sources.scratch import scratch_path, stage
from spudcast.sources.tables import (
    read_table,
    create_small_dataframe,
    table_path,
    write_csv,
)

log = logging.getLogger(__name__)


def evaluate_best_run(spark: SparkSession, folder: str) -> DataFrame:
    """Return the best run's error metrics on all current wells, or no rows if there is no model."""
    return _run_evaluation(spark, folder)


def evaluate_feature_table(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate the best run on a CSV feature table built from the delivered production files."""
    source_path = table_path(folder, "production_files")
    quarantine_path = scratch_path(spark, "quarantine")
    delivered_wells_df = stage(
        well_table(clean(read_reports(spark, source_path, quarantine_path)))
    )
    test_data_path = scratch_path(spark, "test_data")
    write_csv(
        load_shared_transformers(RunStore(spark, folder)).prepare_wells(
            delivered_wells_df
        ),
        test_data_path,
    )
    return _run_evaluation(spark, folder, test_data_path)


def score_wells_best_model(spark: SparkSession, folder: str) -> DataFrame:
    """Score each well with the best saved model and return predicted and actual production."""
    config = scoring_config(spark, folder)
    load_tasks = [
        lambda: Forecaster.chosen(spark, config),
        lambda: raw_wells(spark, folder),
    ]
    forecaster, wells_df = run_concurrently(spark, load_tasks)
    return (
        forecaster.score_wells(wells_df)
        if forecaster
        else create_small_dataframe(spark, [], SCORES_SCHEMA)
    )


def compare_saved_models(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate each algorithm's best model on current wells.

    Use this to check whether the best logged run still outperforms the others.
    """
    return compare_algorithms(
        raw_wells(spark, folder), RunStore(spark, folder), DEFAULT_EXPERIMENT
    )


def select_best_run(spark: SparkSession, folder: str) -> DataFrame:
    """Select each experiment's best finished run and tag it in a copy of the runs table."""
    return tag_best_runs(RunStore(spark, folder), scratch_path(spark, "runs"))


def compare_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Return all finished runs with their latest metrics, ranked within each experiment."""
    store = RunStore(spark, folder)
    return runs.compare_runs(store.runs(), store.metrics())


def rank_feature_importances(spark: SparkSession, folder: str) -> DataFrame:
    """Return each saved model's top 15 features and write the full rankings to CSV."""
    ranking_df = importances.rank_saved_importances(
        read_table(spark, folder, "saved_models")
    )
    write_csv(ranking_df, scratch_path(spark, "importances"))
    return ranking_df.filter(
        F.col("importance_rank") <= importances.NUM_REPORTED_FEATURES
    )


def regression_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute MAE, RMSE, R-squared and MAPE on values in barrels per backtested run and split."""
    return backtests.regression_metrics(_read_predictions(spark, folder))


def quality_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Check each backtested run's test metrics against the release thresholds."""
    return backtests.quality_gate(_read_predictions(spark, folder), ReleaseGate())


def residual_table(spark: SparkSession, folder: str) -> DataFrame:
    """Return the data points for each backtest's actual-versus-predicted and residual plots."""
    return backtests.residual_table(_read_predictions(spark, folder))


def prediction_errors_by_reservoir(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate each run's test errors by reservoir to identify prediction bias."""
    return backtests.errors_by_reservoir(_read_predictions(spark, folder))


def _read_predictions(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "run_predictions")


def _run_evaluation(
    spark: SparkSession, folder: str, test_data: str | None = None
) -> DataFrame:
    config = scoring_config(spark, folder)
    output_path = scratch_path(spark, "evaluation")
    try:
        return evaluate(spark, config, output_path, test_data=test_data)
    except runs.NoModelError as exc:
        log.warning("Nothing will be evaluated. %s", exc)
        return create_small_dataframe(spark, [], ERROR_METRICS_SCHEMA)
