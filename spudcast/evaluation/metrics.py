"""Forecast error metrics, as aggregate expressions over ``actual_bbl`` and ``predicted_bbl``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from spudcast.config import ReleaseGate
from spudcast.functions.statistics import is_non_constant

ACTUAL, PREDICTED = "actual_bbl", "predicted_bbl"
STANDARD_METRICS = ("mae", "rmse", "r2", "mape")


def residual() -> Column:
    """Return predicted minus actual barrels, so over-prediction is positive."""
    return F.col(PREDICTED) - F.col(ACTUAL)


def error_metrics(*names: str) -> list[Column]:
    """Return the named aggregates (bias, mae, rmse, r2, mape), defaulting to all except bias."""
    metrics = _build_metric_columns()
    return [metrics[name].alias(name) for name in names or STANDARD_METRICS]


def evaluate_release_gate(gate: ReleaseGate) -> list[Column]:
    """Return aggregates for R-squared, mean-normalized RMSE and whether they pass the gate."""
    metrics = _build_metric_columns()
    normalized_rmse = F.when(
        F.avg(ACTUAL) > 0, F.try_divide(metrics["rmse"], F.avg(ACTUAL))
    )
    r2_ok = F.coalesce(metrics["r2"] >= gate.min_r2, F.lit(False))
    rmse_ok = F.coalesce(normalized_rmse <= gate.max_rmse_share, F.lit(False))
    return [
        metrics["r2"].alias("r2"),
        normalized_rmse.alias("rmse_share"),
        r2_ok.alias("r2_ok"),
        rmse_ok.alias("rmse_ok"),
        (r2_ok & rmse_ok).alias("passed"),
    ]


def _build_metric_columns() -> dict[str, Column]:
    error = residual()
    mae = F.avg(F.abs(error))
    mse = F.avg(error * error)
    raw_r2 = 1 - F.try_divide(mse, F.var_pop(ACTUAL))
    # When the actuals are constant, R-squared is 1 for a perfect forecast and 0 otherwise.
    r2 = F.when(is_non_constant(ACTUAL), raw_r2).otherwise((mae == 0).cast("double"))
    return {
        "bias": F.avg(error),
        "mae": mae,
        # When all errors are equal, floating-point rounding could put RMSE below MAE.
        "rmse": F.greatest(F.sqrt(mse), mae),
        "r2": F.when(F.count("*") > 1, r2),
        "mape": 100
        * F.avg(F.when(F.col(ACTUAL) > 0, F.try_divide(F.abs(error), ACTUAL))),
    }
