"""Preprocessing job: turn monthly reports into one imputed, encoded and scaled row per well."""

import logging
from dataclasses import astuple, dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spudcast.columns import CATEGORICAL_FEATURES, FEATURES, NUMERIC_FEATURES, TARGET
from spudcast.config import FeaturePaths
from spudcast.features.transformers import Transformers
from spudcast.production import cleaning, wells
from spudcast.session import run_concurrently
from spudcast.sources import tables
from spudcast.sources.files import require_disjoint_paths
from spudcast.sources.reports import is_from_csv, read_reports
from spudcast.sources.scratch import stage

log = logging.getLogger(__name__)

_NUMBER_TYPES = {
    **dict.fromkeys((*NUMERIC_FEATURES, TARGET), "double"),
    **dict.fromkeys(CATEGORICAL_FEATURES, "int"),
}
_REPORT_SCHEMA = "stage_no int, stage_name string, rows_left bigint, wells_left bigint, nulls_left bigint"


@dataclass(frozen=True)
class Features:
    """A saved feature table and the fitted transformers that produced it."""

    table: DataFrame
    transformers: Transformers


def preprocess(
    spark: SparkSession, input_path: str, paths: FeaturePaths, fit: bool = True
) -> Features:
    """Build the feature table from the reports at ``input_path`` and save it with its transformers.

    Parquet input produces a Parquet table; CSV input produces a CSV table and a quarantine table.
    Reports are aggregated by well in one pass, and all later steps use those aggregates. Reruns
    overwrite the outputs. If ``fit`` is False, the transformers at ``paths`` are reused unchanged.
    The job report lists row and well counts after each stage and the null count after imputation.
    """
    require_disjoint_paths(spark, input_path, *astuple(paths))
    saved_transformers = (
        None if fit else Transformers.load(spark, paths.encoders, paths.scaler)
    )
    reports_df = read_reports(spark, input_path, paths.quarantine)
    well_aggs_df = stage(wells.aggregate_well_reports(reports_df))
    wells_df = wells.well_table_from_aggregates(well_aggs_df)

    transformers = saved_transformers or Transformers.fit(wells_df)
    write = tables.write_csv if is_from_csv(reports_df) else tables.write_table
    features_df = transformers.prepare_wells(wells_df)
    tasks = [
        partial(write, features_df, paths.table),
        partial(_write_report, well_aggs_df, wells_df, features_df, paths.report),
    ]
    if fit:
        tasks.append(partial(transformers.save, paths.encoders, paths.scaler))
    written_df, *_ = run_concurrently(spark, tasks)
    return Features(written_df, transformers)


def load_features(spark: SparkSession, paths: FeaturePaths) -> Features | None:
    """Load the saved feature table and transformers, or return None if any is incomplete."""
    if not all(
        tables.is_complete(spark, p)
        for p in (paths.table, paths.encoders, paths.scaler)
    ):
        return None
    features_df = read_feature_table(spark, paths.table)
    return Features(features_df, Transformers.load(spark, paths.encoders, paths.scaler))


def read_feature_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a feature table from Parquet or from CSV files with a header row."""
    if tables.is_parquet(spark, path):
        return spark.read.parquet(path)
    csv_df = tables.read_csv(spark, path)
    numeric_cols = [name for name in csv_df.columns if name in _NUMBER_TYPES]
    casts = {
        name: F.col(name).cast("double").cast(_NUMBER_TYPES[name])
        for name in numeric_cols
    }
    return csv_df.withColumns(casts)


def _write_report(
    ledger: DataFrame, raw: DataFrame, table: DataFrame, path: str
) -> None:
    spark = table.sparkSession
    null_count_expr = sum(F.count_if(F.isnull(name)) for name in FEATURES)
    tasks = [
        cleaning.filter_report_of_wells(ledger).collect,
        raw.count,
        table.agg(F.count("*"), null_count_expr).first,
    ]
    rule_stats, pivot_count, (oil_well_count, null_count) = run_concurrently(
        spark, tasks
    )
    stages = [
        *(
            (r.rule_name, r.rows_before - r.rows_removed, r.wells_after, None)
            for r in rule_stats
        ),
        ("pivot", pivot_count, pivot_count, None),
        ("feature_table", oil_well_count, oil_well_count, null_count),
    ]
    for name, row_count, well_count, _ in stages:
        log.info("After %s: %d rows, %d wells", name, row_count, well_count)
    log.info("Nulls left after imputation: %d", null_count)
    rows = [(stage_no, *stats) for stage_no, stats in enumerate(stages, start=1)]
    tables.write_table(
        tables.create_small_dataframe(spark, rows, _REPORT_SCHEMA).coalesce(1), path
    )
