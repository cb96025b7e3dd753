"""Queries that audit the raw monthly reports."""

from pyspark.sql import DataFrame, SparkSession

from spudcast.columns import GEOLOGY, MEASURES
from spudcast.operators.summaries import estimate_percentiles
from spudcast.production import audits, sequence
from spudcast.queries.inputs import reports


def production_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Return the export's row count, well count and date range."""
    return audits.overview(reports(spark, folder))


def null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile missing values per column, flagging columns that are more than 50% missing."""
    return audits.null_profile(reports(spark, folder))


def duplicate_row_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count exact duplicate reports and reports with a duplicate well-month key."""
    return audits.duplicate_audit(reports(spark, folder))


def negative_volume_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count the negative values in each volume column, which are physically impossible."""
    return audits.negative_volumes(reports(spark, folder))


def producing_days_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count the reports dropped for zero, negative or missing producing days."""
    return audits.producing_days(reports(spark, folder))


def describe_production(spark: SparkSession, folder: str) -> DataFrame:
    """Compute summary statistics, including exact quartiles, for every numeric column."""
    return audits.describe_measures(reports(spark, folder))


def approx_production_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate percentiles per numeric column in one pass, without a large shuffle."""
    return estimate_percentiles(reports(spark, folder), MEASURES)


def categorical_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct count and missing percentage of each string column."""
    return audits.categorical_summary(audits.text_combinations(reports(spark, folder)))


def category_value_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count reports for each landing zone and for the 15 most frequent reservoirs."""
    return audits.category_value_counts(
        audits.text_combinations(reports(spark, folder), GEOLOGY)
    )


def producing_sequence(spark: SparkSession, folder: str) -> DataFrame:
    """Number each well's months by date and flag mismatches with the reported number."""
    return sequence.producing_sequence(reports(spark, folder))


def operator_data_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Count data quality issues per operator to show whose reports are dropped in cleaning."""
    return audits.operator_quality(reports(spark, folder))


def approx_wells_per_operator(spark: SparkSession, folder: str) -> DataFrame:
    """Return the approximate distinct well count per operator and for the whole export."""
    return audits.estimate_wells_per_operator(reports(spark, folder))
