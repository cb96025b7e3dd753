"""Validate the lines of a CSV delivery and build table upserts from the accepted ones."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spudcast.columns import MONTH, RECORD, WELL
from spudcast.operators.reshape import last_per_key
from spudcast.operators.sieve import deduplicate_by_key
from spudcast.operators.sizes import is_auto_broadcast
from spudcast.production import cleaning
from spudcast.sources.csv_export import (
    HEADER,
    LINE_COLUMNS,
    MALFORMED,
    REPORT,
    Export,
    open_export,
)
from spudcast.sources.schemas import REPORT_COLUMNS

WELL_MONTH = [WELL, MONTH]
ACCEPTED = "accepted"


def may_be_rejected() -> Column:
    """Return a predicate for reports that may be quarantined and so must keep their raw text."""
    return F.isnotnull(cleaning.first_failed_rule()) | F.isnull(WELL)


def open_delivery(spark: SparkSession, path: str) -> Export:
    """Open CSV files, or a table of their lines, for ``validate_lines``."""
    return open_export(spark, path, may_be_rejected())


def validate_lines(export: Export, *, require_well: bool = False) -> DataFrame:
    """Add a ``verdict`` to each parsed line: header, malformed, accepted or its first failed rule.

    The raw text of accepted lines is set to null because it is not needed downstream.
    """
    verdict = F.coalesce(
        F.nullif(F.col("line_kind"), F.lit(REPORT)),
        cleaning.first_failed_rule(),
        F.when(F.isnull(WELL) & require_well, WELL),
        F.lit(ACCEPTED),
    )
    validated = export.parsed.withColumn("verdict", verdict).drop("line_kind")
    return validated.withColumn(
        "csv_line", F.when(F.col("verdict") != ACCEPTED, F.col("csv_line"))
    )


def accepted(validated: DataFrame) -> DataFrame:
    """Return the normalised accepted reports with their source line ID and file name."""
    reports = validated.filter(F.col("verdict") == ACCEPTED)
    return cleaning.normalise_reports(reports).select(
        "line_id", "file_name", *REPORT_COLUMNS
    )


def get_quarantined_lines(validated: DataFrame) -> DataFrame:
    """Return the raw malformed and rejected lines with their verdict."""
    return validated.filter(~F.col("verdict").isin(HEADER, ACCEPTED)).select(
        *LINE_COLUMNS, "verdict"
    )


def load_log(validated: DataFrame) -> DataFrame:
    """Count each file's lines by validation outcome and sum the oil in its accepted lines."""
    verdict = F.col("verdict")
    accepted_oil = F.when(verdict == ACCEPTED, F.col("monthly_oil")).otherwise(0.0)
    return validated.groupBy("file_name").agg(
        F.count_if(verdict == HEADER).alias("header_lines"),
        F.count_if(verdict == MALFORMED).alias("malformed_lines"),
        F.count_if(~verdict.isin(HEADER, MALFORMED, ACCEPTED)).alias("rejected_lines"),
        F.count_if(verdict == ACCEPTED).alias("accepted_lines"),
        F.sum(accepted_oil).alias("accepted_oil"),
    )


def deduplicate_well_months(reports: DataFrame) -> DataFrame:
    """Clean a full export and deduplicate it by well and month, keeping the first report."""
    clean_reports = (
        cleaning.clean(reports)
        .filter(F.col(WELL).isNotNull())
        .select(RECORD, *REPORT_COLUMNS)
    )
    deduplicated = deduplicate_by_key(clean_reports, WELL_MONTH, [RECORD])
    return deduplicated.select(*REPORT_COLUMNS, F.lit("kept").alias("change_kind"))


def build_upserts(validated: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the last accepted report per well and month, marked as an update or an insert."""
    latest = last_per_key(accepted(validated), WELL_MONTH, ["line_id"])
    existing_keys = existing.select(*WELL_MONTH)
    # For a small delivery, a broadcast semi join prefilters the existing keys without a shuffle.
    # A large one shuffles them anyway, so the semi join would only read and sort it twice.
    if is_auto_broadcast(latest.select(*WELL_MONTH)):
        existing_keys = existing_keys.join(latest, WELL_MONTH, "left_semi")
    updates = existing_keys.withColumn("change_kind", F.lit("updated"))
    upserts = latest.join(updates, WELL_MONTH, "left")
    return upserts.select(*REPORT_COLUMNS, "change_kind").fillna(
        {"change_kind": "inserted"}
    )
