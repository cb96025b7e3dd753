"""Evaluation jobs: evaluate a logged run on current wells and tag the best runs."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spudcast.config import Config
from spudcast.evaluation import runs
from spudcast.evaluation.forecaster import Forecaster
from spudcast.evaluation.importances import (
    NUM_REPORTED_FEATURES,
    build_importance_table,
)
from spudcast.evaluation.metrics import error_metrics, evaluate_release_gate
from spudcast.plans.preprocess import read_feature_table
from spudcast.production import cleaning
from spudcast.production.wells import well_table
from spudcast.session import run_concurrently
from spudcast.sources.files import join_path, require_disjoint_paths
from spudcast.sources.reports import read_reports
from spudcast.sources.run_store import RunStore, with_best_tag
from spudcast.sources.scratch import stage
from spudcast.sources.tables import table_path, write_table, write_tables

log = logging.getLogger(__name__)

ERROR_METRICS_SCHEMA = """
    run_id string, model_name string, wells bigint,
    mae double, rmse double, r2 double, mape double"""


def evaluate(
    spark: SparkSession,
    config: Config,
    output_dir: str,
    run_id: str | None = None,
    test_data: str | None = None,
) -> DataFrame:
    """Score all wells with a run's model (default: best run) and return one row of error metrics.

    Wells come from the feature table at ``test_data`` if given, otherwise from the reports.
    Writes the metrics, per-well forecasts and residuals, release gate result, top feature
    importances and run comparison to ``output_dir``. Raises ``NoModelError`` if the
    experiment is unknown, has no finished run, or the run saved no model.
    """
    require_disjoint_paths(spark, test_data or config.reports, output_dir)
    store = RunStore(spark, config.run_store)
    runs_df = runs.get_experiment_runs(store, config.experiment)
    run_id = run_id or runs.get_best_run_id(store, config.experiment)
    log.info("Evaluating run %s", run_id)

    if test_data:
        forecaster = Forecaster.load(store, run_id)
        scores_df = forecaster.score_table(read_feature_table(spark, test_data))
    else:
        clean_df = cleaning.clean(
            read_reports(spark, config.reports, join_path(output_dir, "quarantine"))
        )
        tasks = [
            lambda: Forecaster.load(store, run_id),
            lambda: stage(well_table(clean_df)),
        ]
        forecaster, wells_df = run_concurrently(spark, tasks)
        scores_df = forecaster.score_wells(wells_df)
    scores_df = write_table(scores_df, join_path(output_dir, "well_scores"))
    importances_df = build_importance_table(spark, forecaster.model.importances)
    outputs = {
        "errors": lambda: _compute_error_metrics(scores_df, store, run_id),
        "release_gate": lambda: scores_df.agg(*evaluate_release_gate(config.gate)),
        "importances": lambda: importances_df.filter(
            F.col("importance_rank") <= NUM_REPORTED_FEATURES
        ),
        "run_comparison": lambda: runs.compare_runs(runs_df, store.metrics()),
    }
    return write_tables(spark, outputs, output_dir)["errors"]


def tag_best_runs(
    store: RunStore,
    output_path: str,
    metric: str = runs.SELECTION_METRIC,
    higher_is_better: bool = True,
) -> DataFrame:
    """Write a copy of the runs with each experiment's best run tagged; return the best runs."""
    require_disjoint_paths(
        store.spark, table_path(store.folder, "training_runs"), output_path
    )
    best_runs_df = stage(
        runs.best_runs(store.runs(), store.metrics(), metric, higher_is_better)
    )
    write_table(with_best_tag(store.runs(), best_runs_df), output_path)
    return best_runs_df


def _compute_error_metrics(
    scores_df: DataFrame, store: RunStore, run_id: str
) -> DataFrame:
    logged_name = (
        store.runs().filter(F.col("run_id") == run_id).agg(F.max("model_name")).scalar()
    )
    metrics_df = scores_df.groupBy("run_id").agg(
        F.count("*").alias("wells"), *error_metrics()
    )
    model_name = F.coalesce(logged_name, F.lit(runs.UNNAMED_MODEL)).alias("model_name")
    return metrics_df.select("run_id", model_name, *metrics_df.columns[1:])
