"""Shared helpers for loading query inputs from a data folder."""

from pyspark.sql import DataFrame, SparkSession

from spudcast.config import Config
from spudcast.production import cleaning
from spudcast.production.wells import well_table
from spudcast.sources.scratch import scratch_path, stage
from spudcast.sources.tables import read_table, table_path


def reports(spark: SparkSession, folder: str) -> DataFrame:
    """Read the raw monthly production reports."""
    return read_table(spark, folder, "monthly_production")


def clean_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Read the monthly production reports and apply the cleaning rules."""
    return cleaning.clean(reports(spark, folder))


def raw_wells(spark: SparkSession, folder: str) -> DataFrame:
    """Build each well's untransformed model inputs and materialize them for reuse."""
    return stage(well_table(clean_reports(spark, folder)))


def scoring_config(spark: SparkSession, folder: str) -> Config:
    """Return a default config that uses the runs and models saved in ``folder``."""
    return Config(
        table_path(folder, "monthly_production"),
        scratch_path(spark, "features"),
        folder,
    )


def training_config(spark: SparkSession, folder: str) -> Config:
    """Return a default config that logs to a new run store in scratch space."""
    output_paths = (scratch_path(spark, "features"), scratch_path(spark, "runs"))
    return Config(table_path(folder, "monthly_production"), *output_paths)
