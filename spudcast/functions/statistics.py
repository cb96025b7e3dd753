"""Statistical aggregates and distribution functions that return null when undefined."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from spudcast.functions.numeric import clip

# Treat correlations this close to 1 as perfect, to allow for floating-point error.
_PERFECT_CORRELATION = 1 - 1e-15


def is_non_constant(column: Column | str) -> Column:
    """Aggregate: whether the column has multiple distinct values. Exact, unlike a variance check."""
    return F.min(column) < F.max(column)


def pearson(x: Column | str, y: Column | str) -> Column:
    """Aggregate: Pearson correlation of two non-null columns; null if either is constant."""
    correlation = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return F.when(is_non_constant(x) & is_non_constant(y), clip(correlation, -1.0, 1.0))


def least_squares(x: Column | str, y: Column | str) -> tuple[Column, Column]:
    """Aggregates: OLS slope and intercept of ``y`` on ``x``; null if ``x`` is constant."""
    slope = F.when(is_non_constant(x), F.try_divide(F.covar_pop(x, y), F.var_pop(x)))
    return slope, F.avg(y) - slope * F.avg(x)


def sample_skewness(column: Column | str) -> Column:
    """Aggregate: bias-corrected skewness; null for fewer than three values, else 0 if constant."""
    n = F.count(column).cast("double")
    corrected = F.skewness(column) * F.try_divide(F.sqrt(n * (n - 1)), n - 2)
    return F.when(n >= 3, F.when(is_non_constant(column), corrected).otherwise(0.0))


def correlation_t_value(r: Column, n: Column) -> Column:
    """Return the t statistic of a correlation over ``n`` pairs; null if perfect or ``n < 3``."""
    return F.when(
        (n >= 3) & (F.abs(r) < _PERFECT_CORRELATION),
        r * F.sqrt(F.try_divide(n - 2, 1 - r * r)),
    )


def two_sided_p_value(t: Column, dof: Column) -> Column:
    """Return the two-sided p-value of a Student's t statistic with ``dof`` degrees of freedom."""
    x = F.try_divide(dof, dof + t * t)
    return F.when(
        t.isNotNull(),
        _call_special_function("Beta", "regularizedBeta", x, dof / 2, F.lit(0.5)),
    )


def normal_order_statistic(rank: Column, n: Column) -> Column:
    """Median of the ``rank``-th smallest of ``n`` standard normal draws (Filliben, 1975)."""
    # Plotting positions are expressed as 2p - 1, which is symmetric and exactly 0 at the middle rank.
    max_position = 2 * F.pow(0.5, 1 / n) - 1
    interior_position = (2 * rank - n - 1) / (n + 0.365)
    position = (
        F.when(rank == n, max_position)
        .when(rank == 1, -max_position)
        .otherwise(interior_position)
    )
    return math.sqrt(2) * _call_special_function("Erf", "erfInv", position)


def _call_special_function(class_name: str, method_name: str, *args: Column) -> Column:
    """Call a special function from Apache Commons Math, which ships with Spark."""
    java_class = F.lit(f"org.apache.commons.math3.special.{class_name}")
    return F.java_method(java_class, F.lit(method_name), *args).cast("double")
