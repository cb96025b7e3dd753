"""Aggregate clean monthly reports into one row per well.

The monthly pivot, the features and the static attributes are computed in one scan, using
fixed-size aggregation buffers. Partial aggregation runs before the shuffle, so a well may have any
number of reports, and Spark prunes the aggregates that a caller does not select.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spudcast.columns import (
    CATEGORICAL_FEATURES,
    COMPLETION,
    FIRST_YEAR_MONTHS,
    MONTH,
    NUMERIC_FEATURES,
    OPERATOR,
    PRODUCTION_FEATURES,
    RECORD,
    TARGET,
    WELL,
)
from spudcast.functions.numeric import clip, count_non_null, sum_non_null
from spudcast.production import cleaning

FIRST_YEAR = range(1, FIRST_YEAR_MONTHS + 1)
OIL_MONTHS = tuple(f"oil_month_{month}" for month in FIRST_YEAR)
GAS_MONTHS = tuple(f"gas_month_{month}" for month in FIRST_YEAR)
STATIC_ATTRIBUTES = (*COMPLETION, *CATEGORICAL_FEATURES, OPERATOR)

# Maps each pivot column to its source column and producing month.
_PIVOT = {
    **{name: ("monthly_oil", month) for month, name in enumerate(OIL_MONTHS, start=1)},
    **{name: ("monthly_gas", month) for month, name in enumerate(GAS_MONTHS, start=1)},
    "oil_per_perf_ft_m1": ("oil_per_perf_ft", 1),
}
_MAX_GAS_OIL_RATIO = 50_000.0


def oil_by_month(months: Iterable[int] = FIRST_YEAR) -> list[Column]:
    """Build an aggregate for a well's oil in each given month, named like ``oil_month_3``."""
    return [
        _value_in_month("monthly_oil", month).alias(f"oil_month_{month}")
        for month in months
    ]


def first_position() -> Column:
    """Build an aggregate for a group's minimum sort key: month (nulls last), then record ID.

    Both are packed into one number which, unlike a struct, supports hash aggregation.
    """
    return F.expr(f"min(coalesce(decimal({MONTH}), {2**31}) * {2**64} + {RECORD})")


def first_non_null(column: Column, order_by: Column) -> Column:
    """Build an aggregate for the first non-null value of ``column``, ordered by ``order_by``."""
    return F.min_by(column, F.when(column.isNotNull(), order_by))


def monthly_pivot(clean_reports: DataFrame) -> DataFrame:
    """Pivot the first twelve months of oil and gas to columns, for wells with a full first year."""
    wells = clean_reports.groupBy(WELL).agg(*_month_bounds(), *_pivot_aggregates())
    return _filter_full_first_year(wells).select(WELL, *_PIVOT)


def production_features(clean_reports: DataFrame) -> DataFrame:
    """Compute early-production features and the target for wells with a full first year."""
    return _with_features(monthly_pivot(clean_reports)).select(
        WELL, *PRODUCTION_FEATURES, TARGET
    )


def static_attributes(clean_reports: DataFrame) -> DataFrame:
    """Return completion design, geology, operator and vintage for wells with a full first year."""
    return _filter_full_first_year(_aggregate_by_well(clean_reports)).select(
        WELL, *STATIC_ATTRIBUTES, "vintage_year"
    )


def well_table(clean_reports: DataFrame) -> DataFrame:
    """Return the raw model inputs, target and operator for wells with a full first year."""
    return well_table_from_aggregates(_aggregate_by_well(clean_reports))


def aggregate_well_reports(reports: DataFrame) -> DataFrame:
    """Aggregate raw reports by well, so one scan yields both the well table and the filter report.

    A rejected report's month number is set to null, so it contributes only to the counts.
    """
    validated = reports.withColumn(cleaning.RULES_PASSED, cleaning.rules_passed())
    masked = cleaning.normalise_reports(validated).withColumn(
        MONTH, cleaning.clean_month()
    )
    return _aggregate_by_well(masked, **cleaning.remaining_row_counts())


def well_table_from_aggregates(well_aggregates: DataFrame) -> DataFrame:
    """Build ``well_table`` from the output of ``aggregate_well_reports``."""
    numeric_columns = [F.col(name).cast("double") for name in NUMERIC_FEATURES]
    wells = _with_features(_filter_full_first_year(well_aggregates))
    return wells.select(WELL, *numeric_columns, *CATEGORICAL_FEATURES, TARGET, OPERATOR)


def first_year_totals(clean_reports: DataFrame) -> DataFrame:
    """Compute each well's first-year totals to date and flag the wells ``ready`` for training.

    Supports streaming DataFrames.
    """
    wells = (
        clean_reports.filter(F.col(WELL).isNotNull())
        .groupBy(WELL)
        .agg(*_month_bounds(), *oil_by_month())
    )
    totals = wells.select(
        WELL,
        count_non_null(OIL_MONTHS).alias("months_reported"),
        "last_month",
        sum_non_null(OIL_MONTHS).alias(TARGET),
        F.greatest(*OIL_MONTHS).alias("peak_monthly_oil"),
    )
    is_ready = cleaning.has_full_first_year() & (F.col(TARGET) > 0)
    return totals.filter(F.col("months_reported") > 0).withColumn("ready", is_ready)


def filter_oil_producers(wells: DataFrame) -> DataFrame:
    """Keep wells with positive first-year oil; only these can be used for training or scoring."""
    return wells.filter(F.col(TARGET) > 0)


def _aggregate_by_well(reports: DataFrame, **counts: Column) -> DataFrame:
    """Aggregate each well's pivot columns, static attributes and any named report ``counts``.

    Picking a string value forces a sort-based aggregation. A well's attributes repeat from month
    to month, so its reports are first hash-aggregated into a few distinct attribute versions, and
    only those are sorted.
    """
    versions = reports.groupBy(WELL, *STATIC_ATTRIBUTES).agg(
        *[count.alias(name) for name, count in counts.items()],
        F.when(F.min(MONTH).isNotNull(), first_position()).alias("position"),
        F.min(F.when(F.col(MONTH) == 1, F.col("production_date"))).alias("first_date"),
        *_month_bounds(),
        *_pivot_aggregates(),
        *[
            F.expr(f"min({RECORD}) FILTER (WHERE {MONTH} = {m}) AS record_{m}")
            for m in FIRST_YEAR
        ],
    )
    return versions.groupBy(WELL).agg(
        F.year(F.min("first_date")).alias("vintage_year"),
        F.min("first_month").alias("first_month"),
        F.max("last_month").alias("last_month"),
        *[
            F.expr(f"min_by({name}, record_{m}) AS {name}")
            for name, (_, m) in _PIVOT.items()
        ],
        *[
            first_non_null(F.col(name), F.col("position")).alias(name)
            for name in STATIC_ATTRIBUTES
        ],
        *[F.sum(name).alias(name) for name in counts],
    )


def _month_bounds() -> list[Column]:
    return [F.min(MONTH).alias("first_month"), F.max(MONTH).alias("last_month")]


def _pivot_aggregates() -> list[Column]:
    return [
        _value_in_month(column, month).alias(name)
        for name, (column, month) in _PIVOT.items()
    ]


def _value_in_month(column: str, month: int) -> Column:
    """Build an aggregate for a well's value in one producing month, using the lowest record ID."""
    return F.expr(f"min_by({column}, {RECORD}) FILTER (WHERE {MONTH} = {month})")


def _filter_full_first_year(wells: DataFrame) -> DataFrame:
    return wells.filter(
        cleaning.has_full_first_year() & (F.col("first_month") <= FIRST_YEAR_MONTHS)
    )


def _with_features(pivoted: DataFrame) -> DataFrame:
    oil_m1 = F.col("oil_month_1")
    oil_m6 = F.col("oil_month_6")
    total_oil = sum_non_null(OIL_MONTHS)
    total_gas = sum_non_null(GAS_MONTHS)
    return pivoted.withColumns(
        {
            "cum_oil_3mo": sum_non_null(OIL_MONTHS[:3]),
            "cum_oil_6mo": sum_non_null(OIL_MONTHS[:6]),
            "peak_monthly_oil": F.greatest(*OIL_MONTHS),
            "decline_rate_m1_to_m6": clip(
                F.try_divide(oil_m1 - oil_m6, oil_m1), -1.0, 1.0
            ),
            "avg_gor_12mo": clip(
                F.try_divide(total_gas, total_oil), 0.0, _MAX_GAS_OIL_RATIO
            ),
            TARGET: total_oil,
        }
    )
