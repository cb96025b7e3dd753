"""Compare each experiment's finished runs by their latest logged metrics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spudcast.evaluation.metrics import STANDARD_METRICS
from spudcast.functions.numeric import finite_or_null
from spudcast.operators.ranking import with_rank
from spudcast.operators.sampling import TEST, TRAIN
from spudcast.sources.run_store import FINISHED, RunStore

SPLIT_METRICS = tuple(
    f"{split}_{name}" for split in (TRAIN, TEST) for name in STANDARD_METRICS
)
LOGGED_METRICS = ("train_time_sec", *SPLIT_METRICS)
SELECTION_METRIC = "test_r2"
UNNAMED_MODEL = "unknown"


class NoModelError(LookupError):
    """Raised when the run store has no model matching the request."""


def finished_runs(
    runs: DataFrame, metrics: DataFrame, metric_names: Sequence[str]
) -> DataFrame:
    """Return finished runs with a column for each metric's latest value (null if not finite)."""
    order_key = F.struct("logged_at", "entry_id")
    latest = [
        F.max_by("metric_value", F.when(F.col("metric_name") == name, order_key)).alias(
            name
        )
        for name in metric_names
    ]
    entries = metrics.withColumn("metric_value", finite_or_null("metric_value"))
    pivoted = (
        entries.filter(F.col("metric_name").isin(*metric_names))
        .groupBy("run_id")
        .agg(*latest)
    )
    return runs.filter(F.col("run_status") == FINISHED).join(pivoted, "run_id", "left")


def compare_runs(runs: DataFrame, metrics: DataFrame) -> DataFrame:
    """Return finished runs with their metrics, ranked within each experiment by test R-squared."""
    id_columns = ["run_id", "experiment_name", "model_name", "algorithm_name"]
    finished = finished_runs(runs, metrics, LOGGED_METRICS)
    ranked = with_rank(
        finished.select(*id_columns, "started_at", *LOGGED_METRICS),
        [F.desc_nulls_last(SELECTION_METRIC), F.desc("started_at"), "run_id"],
        within=["experiment_name"],
        rank="run_rank",
    )
    return ranked.select(*id_columns, F.col("run_rank").cast("int"), *LOGGED_METRICS)


def best_runs(
    runs: DataFrame,
    metrics: DataFrame,
    metric: str = SELECTION_METRIC,
    higher_is_better: bool = True,
    per: str = "experiment_name",
) -> DataFrame:
    """Return the best finished run per group, breaking ties by latest start, then lowest run ID."""
    order_key = F.struct(
        F.isnull(metric),
        -F.col(metric) if higher_is_better else F.col(metric),
        F.lit("1970-01-01").cast("timestamp_ntz") - F.col("started_at"),
        "run_id",
    )
    model_name = F.coalesce("model_name", F.lit(UNNAMED_MODEL)).alias("model_name")
    best_run = F.min_by(F.struct("run_id", model_name, metric), order_key)
    grouped = finished_runs(runs, metrics, [metric]).groupBy(per)
    best_per_group = grouped.agg(
        best_run.alias("winner"), F.count("*").alias("finished_runs")
    )
    return best_per_group.select(per, "winner.*", "finished_runs")


def get_experiment_runs(store: RunStore, experiment: str) -> DataFrame:
    """Return all runs of an experiment, regardless of status."""
    return store.runs().filter(F.col("experiment_name") == experiment)


def get_best_run_id(store: RunStore, experiment: str) -> str:
    """Return the ID of the experiment's best finished run, or raise ``NoModelError`` if none."""
    runs = get_experiment_runs(store, experiment)
    best_rows = best_runs(runs, store.metrics()).collect()
    if best_rows:
        return best_rows[0].run_id
    reason = "is unknown" if runs.isEmpty() else "has no finished run"
    raise NoModelError(f"Experiment {experiment!r} {reason} in {store.folder}")
