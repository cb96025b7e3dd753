"""Fit Arps' hyperbolic decline, ``q(t) = rate / (1 + b * decline * t) ** (1 / b)``, per well.

Spark aggregates each well into one fixed-width row, and NumPy fits a whole batch of rows at once.
The fit uses least squares on the log scale, where the optimal rate has a closed form given the
other two parameters. Those are initialised by grid search and refined by damped Gauss-Newton steps.

The shape parameters are (1 / decline, b). In this parameterisation, nearly equivalent curves lie
on a straight line that the optimiser can follow; using the decline itself would curve that valley
of the error surface.
"""

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spudcast.columns import MONTH, WELL
from spudcast.production.decline import CURVE_MONTHS
from spudcast.production.wells import oil_by_month

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Month 1 is usually a partial month, so curves start at month 2.
FIT_MONTHS = range(2, CURVE_MONTHS + 1)
MIN_POINTS = 6
DECLINE_BOUNDS = (0.001, 2.0)
B_BOUNDS = (0.01, 2.0)

_FIT_SCHEMA = (
    "initial_rate double, initial_decline double, b_factor double, squared_error double"
)
_AGES = np.arange(len(FIT_MONTHS), dtype=float)
_LOWER, _UPPER = np.sort([np.reciprocal(DECLINE_BOUNDS), B_BOUNDS]).T
_GRID = np.array(
    [
        (1 / d, b)
        for d in np.geomspace(*DECLINE_BOUNDS, 64)
        for b in np.linspace(*B_BOUNDS, 9)
    ]
)
_REFINEMENT_STEPS = 16


def fit_declines(clean_reports: DataFrame) -> DataFrame:
    """Return the fitted curve and its squared log error for each well with enough months of oil."""
    in_range = F.col(WELL).isNotNull() & F.col(MONTH).between(
        FIT_MONTHS[0], FIT_MONTHS[-1]
    )
    wells = clean_reports.where(in_range).groupBy(WELL).agg(*oil_by_month(FIT_MONTHS))
    month_columns = wells.columns[1:]
    point_count = F.size(F.filter(F.array(*month_columns), lambda oil: oil > 0))
    fit = F.pandas_udf(fit_batch, _FIT_SCHEMA)(F.struct(*month_columns))
    fitted = wells.where(point_count >= MIN_POINTS).withColumns(
        {"points": point_count, "fit": fit}
    )
    return fitted.select(WELL, "points", "fit.*")


def fit_batch(monthly_oil: pd.DataFrame) -> pd.DataFrame:
    """Fit one curve per row of monthly volumes, excluding missing and zero months."""
    oil = monthly_oil.to_numpy(dtype=float)
    mask = (oil > 0).astype(float)
    log_oil = np.log(np.where(oil > 0, oil, 1.0))

    params = _grid_search(log_oil, mask)
    residuals, log_rate = _residuals(params, log_oil, mask)
    damping = np.full(len(oil), 1e-3)
    for _ in range(_REFINEMENT_STEPS):
        trial_params = np.clip(
            params + _levenberg_marquardt_step(params, residuals, mask, damping),
            _LOWER,
            _UPPER,
        )
        trial_residuals, trial_log_rate = _residuals(trial_params, log_oil, mask)
        improved = (trial_residuals**2).sum(axis=1) < (residuals**2).sum(axis=1)
        params[improved], log_rate[improved] = (
            trial_params[improved],
            trial_log_rate[improved],
        )
        residuals[improved] = trial_residuals[improved]
        damping *= np.where(improved, 0.5, 8.0)

    return pd.DataFrame(
        {
            "initial_rate": np.exp(log_rate),
            "initial_decline": 1 / params[:, 0],
            "b_factor": params[:, 1],
            "squared_error": (residuals**2).sum(axis=1),
        }
    )


def _log_decline(params: np.ndarray) -> np.ndarray:
    """Compute ``ln(rate / q(t))`` at every age for each pair of shape parameters."""
    loss_ratio, b = params[:, :1], params[:, 1:]
    return np.log1p(b / loss_ratio * _AGES) / b


def _centre(values: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's deviations from its mean over valid points (0 elsewhere), and that mean."""
    mean = (values * mask).sum(axis=1) / mask.sum(axis=1)
    return (values - mean[:, None]) * mask, mean


def _residuals(
    params: np.ndarray, log_oil: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return _centre(log_oil + _log_decline(params), mask)


def _grid_search(log_oil: np.ndarray, mask: np.ndarray) -> np.ndarray:
    """Find each well's best grid point by expanding the squared error into matrix products."""
    log_declines = _log_decline(_GRID).T
    centred_sum_sq = mask @ log_declines**2 - (mask @ log_declines) ** 2 / mask.sum(
        axis=1, keepdims=True
    )
    return _GRID[
        (centred_sum_sq + 2 * _centre(log_oil, mask)[0] @ log_declines).argmin(axis=1)
    ]


def _levenberg_marquardt_step(
    params: np.ndarray, residuals: np.ndarray, mask: np.ndarray, damping: np.ndarray
) -> np.ndarray:
    """Compute a Levenberg-Marquardt step, holding parameters at an active bound fixed."""
    loss_ratio, b = params[:, :1], params[:, 1:]
    scaled_ages = _AGES / (loss_ratio + b * _AGES)
    d_loss_ratio = -scaled_ages / loss_ratio
    d_b = (scaled_ages - _log_decline(params)) / b
    jacobian = np.stack(
        [_centre(derivative, mask)[0] for derivative in (d_loss_ratio, d_b)], axis=1
    )

    gradient = (jacobian @ residuals[:, :, None])[:, :, 0]
    is_free = ~(
        ((params <= _LOWER) & (gradient > 0)) | ((params >= _UPPER) & (gradient < 0))
    )
    jacobian *= is_free[:, :, None]
    hessian = jacobian @ jacobian.transpose(0, 2, 1)
    hessian += np.eye(2) * (hessian * damping[:, None, None] + 1e-12)
    return -np.linalg.solve(hessian, (gradient * is_free)[:, :, None])[:, :, 0]
