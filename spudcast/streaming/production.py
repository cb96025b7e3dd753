"""Streaming jobs for production reports: file ingestion and running first-year totals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spudcast.columns import WELL
from spudcast.production import cleaning, deliveries, wells
from spudcast.session import run_concurrently
from spudcast.sources import csv_export, tables
from spudcast.sources.scratch import stage
from spudcast.streaming.feed import StreamRunner


def ingest_files(feed: StreamRunner) -> DataFrame:
    """Append valid rows to ``reports`` and rejects to ``quarantine``; return the per-file load log.

    The source is either CSV files, each parsed by its own header, or Parquet with one line per row.
    """
    reports, quarantine, load_log = map(
        feed.append_table, ("reports", "quarantine", "load_log")
    )
    is_parquet = tables.is_parquet(feed.spark, feed.source)

    def process_batch(batch_name: str, lines_df: DataFrame) -> None:
        if is_parquet:
            export = csv_export.Export.of_table(lines_df)
        else:
            export = csv_export.Export.of_files(lines_df, deliveries.may_be_rejected())
        validated_df = stage(deliveries.validate_lines(export))
        writes = [
            lambda: reports.add(batch_name, deliveries.accepted(validated_df)),
            lambda: quarantine.add(
                batch_name, deliveries.get_quarantined_lines(validated_df)
            ),
            lambda: load_log.add(batch_name, deliveries.load_log(validated_df)),
        ]
        run_concurrently(feed.spark, writes)

    stream_df = (
        feed.rows("production_files")
        if is_parquet
        else csv_export.with_file_metadata(feed.text())
    )
    feed.run(stream_df, process_batch)
    log_df = load_log.read()
    return log_df.groupBy("file_name").agg(
        *[F.sum(name).alias(name) for name in log_df.columns[1:]]
    )


def track_first_years(feed: StreamRunner) -> DataFrame:
    """Upsert ``first_year_totals`` as reports arrive, keeping twelve months of state per well."""
    totals_df = wells.first_year_totals(cleaning.clean(feed.rows("monthly_production")))
    return feed.upsert(totals_df, "first_year_totals", [WELL])
