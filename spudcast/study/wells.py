"""Well-level table for the exploratory study.

Unlike training, the study does not deduplicate reports: a well needs twelve reports in its first
twelve months, and its first-year oil is their sum, so a month reported twice is counted twice.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spudcast.columns import (
    CATEGORICAL_FEATURES,
    COMPLETION,
    FIRST_YEAR_MONTHS,
    MONTH,
    TARGET,
    WELL,
)
from spudcast.functions.numeric import count_non_null, finite_or_null, sum_non_null
from spudcast.functions.text import or_unknown
from spudcast.operators.summaries import describe
from spudcast.production import cleaning
from spudcast.production.wells import (
    OIL_MONTHS,
    first_non_null,
    first_position,
    oil_by_month,
)

ATTRIBUTES = (*COMPLETION, *CATEGORICAL_FEATURES)
FIRST_YEARS = "first_years"

_TARGET_TOLERANCE_BBL = 0.001

# Sum oil as decimals so that equal volumes give equal targets regardless of row order.
_BBL_DECIMAL_TYPE = "decimal(38, 18)"
_DECIMAL_LIMIT_BBL = 1e19


def study_wells(reports: DataFrame, attributes: Sequence[str] = ()) -> DataFrame:
    """Return one row per study well with its first-year oil and the requested attributes.

    An attribute is a report column, or ``first_years`` for the years of the month-1 reports.
    Reports with identical attributes are pre-aggregated to reduce the rows Spark has to sort.
    """
    oil_df = _filter_oil_rows_with_well_id(reports)
    if set(attributes) <= {FIRST_YEARS}:
        oil_df = oil_df.filter(_in_first_year())
    partial_agg_df = oil_df.groupBy(
        WELL, *[_clean_attribute(name).alias(name) for name in attributes]
    ).agg(
        first_position().alias("position"),
        F.count(_first_year_oil()).alias("reports"),
        F.sum(_first_year_oil()).alias("oil"),
        F.try_sum(_first_year_oil().try_cast(_BBL_DECIMAL_TYPE)).alias("exact_oil"),
    )
    target = _sum_target_oil(F.sum("reports"), F.col("oil"), F.col("exact_oil")).alias(
        TARGET
    )
    wells = partial_agg_df.groupBy(WELL).agg(
        target, *[_first_non_null_attribute(name).alias(name) for name in attributes]
    )
    return wells.filter(F.col(TARGET).isNotNull())


def describe_wells(wells: DataFrame) -> DataFrame:
    """Compute summary statistics for first-year oil and the completion features."""
    return describe(wells, (TARGET, *COMPLETION))


def compare_target_rules(reports: DataFrame) -> DataFrame:
    """Compare the training and study targets for every well that has at least one of them."""
    oil = _first_year_oil()
    wells = (
        _filter_oil_rows_with_well_id(reports)
        .groupBy(WELL)
        .agg(
            F.max(MONTH).alias("last_month"),
            _sum_target_oil(F.count(oil), oil, oil.try_cast(_BBL_DECIMAL_TYPE)).alias(
                "study_oil"
            ),
            *oil_by_month(),
        )
    )
    targets_df = wells.select(
        WELL,
        F.when(cleaning.has_full_first_year(), sum_non_null(OIL_MONTHS)).alias(
            "training_oil"
        ),
        "study_oil",
        count_non_null(OIL_MONTHS).alias("distinct_months"),
    )
    training_oil = F.col("training_oil")
    study_oil = F.col("study_oil")
    agreement = (
        F.when(study_oil.isNull(), "training_only")
        .when(training_oil.isNull(), "study_only")
        .when(F.abs(training_oil - study_oil) < _TARGET_TOLERANCE_BBL, "same")
        .otherwise("different")
    )
    eligible_df = targets_df.filter(training_oil.isNotNull() | study_oil.isNotNull())
    return eligible_df.withColumn("agreement", agreement)


def _filter_oil_rows_with_well_id(reports: DataFrame) -> DataFrame:
    return cleaning.oil_rows(reports).filter(F.col(WELL).isNotNull())


def _in_first_year() -> Column:
    return F.col(MONTH).between(1, FIRST_YEAR_MONTHS)


def _first_year_oil() -> Column:
    return F.when(_in_first_year(), F.col("monthly_oil"))


def _sum_target_oil(report_count: Column, oil: Column, exact_oil: Column) -> Column:
    """Sum oil as decimals, falling back to doubles on overflow; null with too few reports."""
    exact_sum = F.when(
        F.sum(oil) < _DECIMAL_LIMIT_BBL, F.try_sum(exact_oil).cast("double")
    )
    return F.when(report_count >= FIRST_YEAR_MONTHS, exact_sum.otherwise(F.sum(oil)))


def _clean_attribute(name: str) -> Column:
    if name == FIRST_YEARS:
        return F.when(F.col(MONTH) == 1, F.year("production_date"))
    if name == "landing_zone":
        return or_unknown(name)
    return finite_or_null(name) if name in COMPLETION else F.col(name)


def _first_non_null_attribute(name: str) -> Column:
    if name == FIRST_YEARS:
        return F.collect_set(name)
    return first_non_null(F.col(name), F.col("position"))
