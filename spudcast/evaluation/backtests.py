"""Backtest error metrics, computed from each run's stored log-scale predictions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spudcast.columns import SPLIT
from spudcast.config import ReleaseGate
from spudcast.evaluation.metrics import (
    ACTUAL,
    PREDICTED,
    error_metrics,
    evaluate_release_gate,
    residual,
)
from spudcast.functions.numeric import finite_or_null
from spudcast.functions.text import category_label
from spudcast.operators.joins import lookup_join
from spudcast.operators.sampling import TEST

_AXIS_HEADROOM = 1.05


def convert_to_barrels(predictions: DataFrame) -> DataFrame:
    """Keep rows with finite log values and add actual and predicted barrels. Supports streaming."""
    is_finite = (
        finite_or_null("actual_log").isNotNull()
        & finite_or_null("predicted_log").isNotNull()
    )
    barrel_columns = {
        ACTUAL: F.expm1("actual_log"),
        PREDICTED: F.expm1("predicted_log"),
    }
    return predictions.filter(is_finite).withColumns(barrel_columns)


def get_valid_predictions(predictions: DataFrame, *extra_columns: str) -> DataFrame:
    """Return deduplicated finite predictions in barrels, with run, split and ``extra_columns``."""
    columns = ["prediction_id", "run_id", SPLIT, ACTUAL, PREDICTED, *extra_columns]
    return convert_to_barrels(predictions).select(columns).distinct()


def regression_metrics(predictions: DataFrame) -> DataFrame:
    """Compute MAE, RMSE, R-squared and MAPE for each run and split."""
    grouped = get_valid_predictions(predictions).groupBy("run_id", SPLIT)
    return grouped.agg(F.count("*").alias("predictions"), *error_metrics())


def quality_gate(predictions: DataFrame, gate: ReleaseGate) -> DataFrame:
    """Check each run's test metrics against the release gate."""
    grouped = get_valid_predictions(predictions.filter(F.col(SPLIT) == TEST)).groupBy(
        "run_id"
    )
    return grouped.agg(F.count("*").alias("predictions"), *evaluate_release_gate(gate))


def errors_by_reservoir(predictions: DataFrame) -> DataFrame:
    """Compute test error metrics, including bias, for each run and reservoir."""
    test_df = get_valid_predictions(
        predictions.filter(F.col(SPLIT) == TEST), "reservoir"
    )
    grouped = test_df.groupBy("run_id", category_label("reservoir").alias("reservoir"))
    metrics = error_metrics("bias", "mae", "rmse", "mape")
    return grouped.agg(F.count("*").alias("predictions"), *metrics)


def residual_table(predictions: DataFrame) -> DataFrame:
    """Return residual plot data in thousands of barrels, with an axis limit per run and split."""
    group_keys = ["run_id", SPLIT]
    # Duplicates do not affect the maximum, so skip the deduplication shuffle for the axis limits.
    limit = _AXIS_HEADROOM * (F.max(F.greatest(ACTUAL, PREDICTED)) / 1000)
    limits = (
        convert_to_barrels(predictions)
        .groupBy(*group_keys)
        .agg(limit.alias("axis_limit_kbbl"))
    )
    points = get_valid_predictions(predictions).select(
        "prediction_id",
        *group_keys,
        (F.col(ACTUAL) / 1000).alias("actual_kbbl"),
        (F.col(PREDICTED) / 1000).alias("predicted_kbbl"),
        (residual() / 1000).alias("residual_kbbl"),
    )
    return lookup_join(points, limits, group_keys)
