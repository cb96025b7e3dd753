"""Exact quantiles for groups of any size.

Spark's ``percentile`` collects all of a group's values in one task's memory. This module uses
histograms instead. The first scan counts values per coarse cell (histogram bin) to locate the cell
containing each quantile. The second scan filters to those cells and counts per fine cell and per
value. There are about a million coarse cells, four million fine cells per coarse cell and at most
six million doubles per fine cell, which bounds how much any task has to sort regardless of row
count or distribution.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spudcast.operators.joins import null_safe_join
from spudcast.operators.reshape import VALUE, melt
from spudcast.operators.sizes import broadcast_if_fits
from spudcast.sources.scratch import stage

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}

_FREQUENCY = "_frequency"
_FINE_CELLS_PER_DOUBLING = 2.0**30
_FINE_CELL_BITS = 22
_EXPONENT_LOWER_BOUND = -1075


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    levels: Mapping[str, float],
    *,
    few_groups: bool = False,
) -> DataFrame:
    """Compute linearly interpolated quantiles of a column of finite doubles, ignoring nulls.

    Returns one row per group with non-null values: ``keys``, ``value_count``, ``mean_value`` and
    one column per name in ``levels``. Set ``few_groups`` only if the number of groups does not grow
    with the data, as their cells are then broadcast without a size check.
    """
    non_null = df.select(*keys, F.col(value_col).alias(VALUE)).filter(
        F.col(VALUE).isNotNull()
    )
    binned = non_null.withColumn(
        "_coarse", F.shiftright(_fine_cell_id(F.col(VALUE)), _FINE_CELL_BITS)
    )
    search_keys = [*keys, "value_count", "mean_value", "_place"]
    target_cells = _locate_coarse_cells(binned, keys, levels).select(
        *search_keys, "_before", "_coarse"
    )
    # Both branches compute the cells once, so a task retry cannot round a mean differently.
    target_cells = (
        F.broadcast(target_cells)
        if few_groups
        else broadcast_if_fits(stage(target_cells))
    )

    grouped = null_safe_join(binned, target_cells, [*keys, "_coarse"]).groupBy(
        *search_keys, "_before", VALUE
    )
    value_counts = stage(grouped.agg(F.count("*").alias(_FREQUENCY)))
    value_counts = value_counts.withColumn("_fine", _fine_cell_id(F.col(VALUE)))
    fine_counts = value_counts.groupBy(*search_keys, "_before", "_fine").agg(
        F.sum(_FREQUENCY).alias(_FREQUENCY)
    )
    candidates = null_safe_join(
        value_counts.drop("_before"),
        _narrow_search(fine_counts, search_keys, "_fine"),
        [*search_keys, "_fine"],
    )
    order_stats = _narrow_search(
        candidates.repartition(*keys, "value_count"), search_keys, VALUE
    )

    quantiles = [_interpolate(level).alias(name) for name, level in levels.items()]
    return order_stats.groupBy(*keys, "value_count", "mean_value").agg(*quantiles)


def column_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    variable_col: str,
    levels: Mapping[str, float],
) -> DataFrame:
    """Return one row of exact quantiles per non-empty column, with its name in ``variable_col``."""
    return exact_quantiles(
        melt(df, columns, variable_col), [variable_col], VALUE, levels, few_groups=True
    )


def overall_quantiles(
    df: DataFrame, value_col: str, levels: Mapping[str, float]
) -> dict[str, float | None]:
    """Collect a column's quantiles as Python floats; each is None if the column has no values."""
    rows = column_quantiles(df, [value_col], "series", levels).collect()
    return {name: rows[0][name] if rows else None for name in levels}


def _fine_cell_id(value: Column) -> Column:
    """Return a cell id that is non-decreasing in ``value``, using equal-width log-scale cells."""
    log_magnitude = F.log2(F.abs(value)) - _EXPONENT_LOWER_BOUND
    cell_id = (F.signum(value) * log_magnitude * _FINE_CELLS_PER_DOUBLING).cast(
        "bigint"
    )
    return F.coalesce(cell_id, F.lit(0))


def _quantile_position(level: float) -> Column:
    """Return a quantile's zero-based fractional position in the sorted values."""
    return level * (F.col("value_count") - 1)


def _contains_position() -> Column:
    return F.col("_place").between(
        F.col("_before"), F.col("_before") + F.col(_FREQUENCY) - 1
    )


def _locate_coarse_cells(
    binned: DataFrame, keys: Sequence[str], levels: Mapping[str, float]
) -> DataFrame:
    """Find the coarse cells containing each quantile's floor and ceiling positions.

    ``_before`` is the number of values in the group's preceding cells.
    """
    histogram = binned.groupBy(*keys, "_coarse").agg(
        F.sum(VALUE).alias("_sum"), F.count("*").alias(_FREQUENCY)
    )
    running_window = Window.partitionBy(*keys).orderBy("_coarse")
    group_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative = histogram.withColumns(
        {
            "_before": F.sum(_FREQUENCY).over(running_window) - F.col(_FREQUENCY),
            "value_count": F.sum(_FREQUENCY).over(group_window),
            "mean_value": F.sum("_sum").over(group_window)
            / F.sum(_FREQUENCY).over(group_window),
        }
    )
    positions = [
        round_fn(_quantile_position(level))
        for level in levels.values()
        for round_fn in (F.floor, F.ceil)
    ]
    candidates = cumulative.withColumn(
        "_place", F.explode(F.array_distinct(F.array(*positions)))
    )
    return candidates.filter(_contains_position())


def _narrow_search(
    histogram: DataFrame, search_keys: Sequence[str], subcell_col: str
) -> DataFrame:
    """Narrow the current cell to the subcell that contains the target position."""
    running_count = F.sum(_FREQUENCY).over(
        Window.partitionBy(*search_keys).orderBy(subcell_col)
    )
    cumulative = histogram.withColumn(
        "_before", F.col("_before") + running_count - F.col(_FREQUENCY)
    )
    return cumulative.filter(_contains_position()).select(
        *search_keys, "_before", subcell_col
    )


def _interpolate(level: float) -> Column:
    position = _quantile_position(level)
    lower = F.max(F.when(F.col("_place") == F.floor(position), F.col(VALUE)))
    upper = F.max(F.when(F.col("_place") == F.ceil(position), F.col(VALUE)))
    return lower + (upper - lower) * (position - F.floor(position))
