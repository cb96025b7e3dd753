"""Summary tables for descriptive statistics, histograms and box plots."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spudcast.functions.numeric import finite_or_null
from spudcast.functions.statistics import is_non_constant
from spudcast.operators.joins import null_safe_join, lookup_join
from spudcast.operators.quantiles import QUARTILES, column_quantiles, exact_quantiles
from spudcast.operators.reshape import (
    VALUE,
    aggregate_per_label,
    aggregate_and_explode,
    melt,
    aggregate_array_per_label,
)

PERCENTILE_BAND = {"p05": 0.05, **QUARTILES, "p95": 0.95}

# The rank error of an approximate quantile is at most the value count divided by this accuracy.
SKETCH_ACCURACY = 5000

_IQR_MULTIPLIER = 1.5


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute count, mean, sample stddev, min, max and exact quartiles over finite values."""
    quartiles_df = column_quantiles(
        _finite_values(df, columns), columns, "column_name", QUARTILES
    )
    return described(aggregate_and_explode(df, moments(columns)), quartiles_df)


def moments(columns: Sequence[str]) -> Column:
    """Build an array aggregate of count, stddev, min and max over each column's finite values."""

    def build_aggs(column: str) -> list[Column]:
        return [
            F.count(finite_or_null(column)).alias("value_count"),
            F.stddev_samp(finite_or_null(column)).alias("std_value"),
            F.min(finite_or_null(column)).alias("min_value"),
            F.max(finite_or_null(column)).alias("max_value"),
        ]

    return aggregate_array_per_label("column_name", columns, build_aggs)


def described(
    moments_per_column: DataFrame, quartiles_per_column: DataFrame
) -> DataFrame:
    """Join precomputed moments and quartiles into the ``describe`` output."""
    quartiles_df = F.broadcast(quartiles_per_column.drop("value_count"))
    stats = [
        "value_count",
        "mean_value",
        "std_value",
        "min_value",
        *QUARTILES,
        "max_value",
    ]
    return moments_per_column.join(quartiles_df, "column_name", "left").select(
        "column_name", *stats
    )


def estimate_percentiles(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's approximate percentiles and exact count, min and max in one pass."""

    def build_aggs(column: str) -> list[Column]:
        return [
            F.count(column).alias("value_count"),
            F.min(column).alias("min_value"),
            *estimated_quantiles(column, PERCENTILE_BAND),
            F.max(column).alias("max_value"),
        ]

    return aggregate_per_label(
        _finite_values(df, columns), "column_name", columns, build_aggs
    )


def estimated_quantiles(
    column: Column | str, levels: Mapping[str, float]
) -> list[Column]:
    """Build one named approximate quantile aggregate per level, sharing one mergeable sketch."""
    percentiles = F.percentile_approx(column, list(levels.values()), SKETCH_ACCURACY)
    return [percentiles[index].alias(name) for index, name in enumerate(levels)]


def histograms(
    df: DataFrame, columns: Sequence[str], label_col: str, bins: int, *, count: str
) -> DataFrame:
    """Compute an equal-width histogram from each column's min to its max, including empty bins.

    The last bin is closed on the right, and a constant column is given a range of width 1.
    Returns ``label_col``, ``bin_no``, ``bin_low``, ``bin_high`` and the column named by ``count``.
    """
    long_df = melt(df, columns, label_col).filter(F.col(VALUE).isNotNull())
    margin = F.when(is_non_constant(VALUE), 0.0).otherwise(0.5)
    ranges_df = long_df.groupBy(label_col).agg(
        (F.min(VALUE) - margin).alias("low"), (F.max(VALUE) + margin).alias("high")
    )
    low = F.col("low")
    width = F.col("high") - F.col("low")
    bin_no = F.least(
        F.floor(F.try_divide(bins * (F.col(VALUE) - low), width)), F.lit(bins - 1)
    )
    counts_df = (
        null_safe_join(long_df, F.broadcast(ranges_df), [label_col])
        .groupBy(label_col, bin_no.cast("int").alias("bin_no"))
        .count()
    )
    bin_numbers = F.explode(F.sequence(F.lit(0), F.lit(bins - 1)))
    bins_df = ranges_df.withColumn("bin_no", bin_numbers)
    return null_safe_join(
        bins_df, F.broadcast(counts_df), [label_col, "bin_no"], "left"
    ).select(
        label_col,
        "bin_no",
        (low + F.col("bin_no") * width / bins).alias("bin_low"),
        (low + (F.col("bin_no") + 1) * width / bins).alias("bin_high"),
        F.coalesce("count", F.lit(0)).alias(count),
    )


def tukey_fences(p25: Column, p75: Column) -> tuple[Column, Column]:
    """Return the lower and upper Tukey fences, 1.5 interquartile ranges beyond the quartiles."""
    margin = _IQR_MULTIPLIER * (p75 - p25)
    return p25 - margin, p75 + margin


def box_plots(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    levels: Mapping[str, float] = QUARTILES,
    *,
    count: str,
) -> DataFrame:
    """Compute each group's ``count``, exact quantiles, whiskers and number of ``outliers``.

    ``df`` is scanned twice, so it should be materialised.
    """
    non_null_df = df.select(*keys, value_col).dropna(subset=value_col)
    quantiles_df = exact_quantiles(non_null_df, keys, value_col, levels).drop(
        "mean_value"
    )
    within_fences = F.col(value_col).between(*tukey_fences(F.col("p25"), F.col("p75")))
    return (
        lookup_join(non_null_df, quantiles_df, keys)
        .groupBy(*quantiles_df.columns)
        .agg(
            F.min(F.when(within_fences, F.col(value_col))).alias("whisker_low"),
            F.max(F.when(within_fences, F.col(value_col))).alias("whisker_high"),
            F.count_if(~within_fences).alias("outliers"),
        )
        .withColumnRenamed("value_count", count)
    )


def _finite_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.select([finite_or_null(column).alias(column) for column in columns])
