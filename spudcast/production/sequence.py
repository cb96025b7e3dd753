"""Derive each well's producing month numbers from its production dates."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spudcast.columns import MONTH, RECORD, WELL
from spudcast.production.wells import first_non_null


def producing_sequence(reports: DataFrame) -> DataFrame:
    """Number each well's calendar months in date order and compare with the reported number.

    Reports are first aggregated to one row per well and month, which bounds the size of the
    window partitions that have to be sorted.
    """
    well_months = (
        reports.filter(F.col(WELL).isNotNull() & F.col("production_date").isNotNull())
        .groupBy(WELL, F.trunc("production_date", "month").alias("production_month"))
        .agg(first_non_null(F.col(MONTH), F.col(RECORD)).alias("reported_no"))
    )
    sequence_no = F.row_number().over(
        Window.partitionBy(WELL).orderBy("production_month")
    )
    numbered = well_months.select(
        WELL, "production_month", sequence_no.alias("sequence_no"), "reported_no"
    )
    return numbered.withColumn(
        "differs", ~F.col("reported_no").eqNullSafe(F.col("sequence_no"))
    )
