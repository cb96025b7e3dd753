"""Numeric column expressions that represent missing values as null, never NaN."""

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def finite_or_null(column: str) -> Column:
    """Cast to double, replacing NaN and infinities with null. Spark evaluates NaN >= 0 as true."""
    return F.expr(f"if(abs(double({column})) < double('inf'), double({column}), null)")


def clip(value: Column, lower: float, upper: float) -> Column:
    """Clip to ``[lower, upper]``, preserving nulls (``least`` would return the bound instead)."""
    return F.when(value < lower, lower).when(value > upper, upper).otherwise(value)


def sum_non_null(columns: Sequence[str]) -> Column:
    """Sum the columns row-wise from left to right, skipping nulls; return null if all are null."""
    sum_expr = " + ".join(f"coalesce({name}, 0)" for name in columns)
    return F.expr(f"if(coalesce({', '.join(columns)}) IS NULL, null, {sum_expr})")


def count_non_null(columns: Sequence[str]) -> Column:
    """Count the non-null values across ``columns`` in each row."""
    return F.expr(" + ".join(f"int({name} IS NOT NULL)" for name in columns))


def percent(numerator: Column, denominator: Column) -> Column:
    """Return ``100 * numerator / denominator``, or null if the denominator is 0."""
    return F.try_divide(100.0 * numerator, denominator)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with logical OR."""
    return reduce(operator.or_, conditions)
