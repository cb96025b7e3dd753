"""Queries over delivered CSV files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from spudcast.config import FeaturePaths
from spudcast.plans.deliver import FEATURE_INPUTS, ProductionStore
from spudcast.plans.ingest import audit_export, ingest
from spudcast.plans.preprocess import preprocess
from spudcast.production.deliveries import open_delivery
from spudcast.queries.inputs import reports
from spudcast.sources.schemas import REPORT_COLUMNS
from spudcast.sources.scratch import scratch_path
from spudcast.sources.tables import table_path


def ingest_production_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest well-formed CSV lines as typed rows, setting unparseable values to null."""
    output_paths = (scratch_path(spark, "reports"), scratch_path(spark, "quarantine"))
    return ingest(spark, table_path(folder, "production_files"), *output_paths)


def audit_csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """Profile missing, distinct and numeric values per header column, including unknown columns."""
    return audit_export(
        spark, table_path(folder, "production_files"), scratch_path(spark, "audit")
    )


def preprocess_csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """Run the preprocessing job on raw CSV lines, writing the feature table as CSV."""
    paths = FeaturePaths.under(scratch_path(spark, "features"))
    return preprocess(spark, table_path(folder, "production_files"), paths).table


def merge_production_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the deliveries into the clean production table and return the result."""
    return _build_merged_store(spark, folder, REPORT_COLUMNS).reports.read()


def refresh_well_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return the well features after merging the deliveries, recomputing only affected wells."""
    store = _build_merged_store(spark, folder, FEATURE_INPUTS)
    store.refresh_features()
    return store.features.read()


def _build_merged_store(
    spark: SparkSession, folder: str, columns: Sequence[str]
) -> ProductionStore:
    store = ProductionStore(spark, scratch_path(spark, "production"), columns)
    store.load(reports(spark, folder))
    store.merge(open_delivery(spark, table_path(folder, "production_files")))
    return store
