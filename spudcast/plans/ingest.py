"""Raw CSV jobs: ingest exports into a typed table and audit their unprocessed contents."""

from pyspark.sql import DataFrame, SparkSession

from spudcast.production import export_audit
from spudcast.session import run_concurrently
from spudcast.sources.csv_export import open_export, read_lines_with_position
from spudcast.sources.files import require_disjoint_paths
from spudcast.sources.scratch import scratch_scope, stage
from spudcast.sources.tables import write_table, write_tables


def ingest(
    spark: SparkSession, input_path: str, output_path: str, quarantine_path: str
) -> DataFrame:
    """Write well-formed lines to a typed table, quarantine the rest and return the table.

    Both outputs are overwritten, so reruns are idempotent.
    """
    require_disjoint_paths(spark, input_path, output_path, quarantine_path)
    export = open_export(spark, input_path)
    tasks = [
        lambda: write_table(export.reports(), output_path),
        lambda: write_table(export.malformed(), quarantine_path),
    ]
    return run_concurrently(spark, tasks)[0]


def audit_export(spark: SparkSession, input_path: str, output_dir: str) -> DataFrame:
    """Profile every column in the CSV headers and write the ``audit`` and ``quarantine`` tables."""
    require_disjoint_paths(spark, input_path, output_dir)
    lines_df = read_lines_with_position(spark, input_path)
    with scratch_scope(spark):
        headers_df = stage(export_audit.file_headers(lines_df))
        parsed_df = stage(export_audit.read_cells(lines_df, headers_df))
        outputs = {
            "audit": lambda: export_audit.audit_columns(parsed_df, headers_df),
            "quarantine": lambda: parsed_df.filter("cells IS NULL").drop("cells"),
        }
        return write_tables(spark, outputs, output_dir)["audit"]
