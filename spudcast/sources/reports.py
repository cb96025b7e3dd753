"""Read monthly production reports from Parquet tables or CSV exports."""

from pyspark.sql import DataFrame, SparkSession

from spudcast.columns import RECORD, WELL
from spudcast.sources import tables
from spudcast.sources.csv_export import open_export


def read_reports(spark: SparkSession, path: str, quarantine_path: str) -> DataFrame:
    """Read a typed Parquet table or a CSV export, writing malformed lines to ``quarantine_path``.

    For CSV exports and tables ingested from them, the line order is used as ``record_id``.
    """
    columns = spark.read.parquet(path).columns if tables.is_parquet(spark, path) else []
    if RECORD in columns:
        return tables.read_with_schema(spark, path, "monthly_production")
    if WELL in columns:
        if "line_id" not in columns:
            raise ValueError(
                f"{path} needs a record_id, to choose among repeated reports"
            )
        return tables.read_with_schema(spark, path, "ingested").withColumnRenamed(
            "line_id", RECORD
        )
    export = open_export(spark, path)
    tables.write_table(export.malformed(), quarantine_path)
    return export.reports().withColumnRenamed("line_id", RECORD)


def is_from_csv(reports_df: DataFrame) -> bool:
    """Return whether ``read_reports`` parsed these reports from CSV lines."""
    return "file_name" in reports_df.columns
