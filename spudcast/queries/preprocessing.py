"""Queries that transform monthly reports into the feature table."""

from pyspark.sql import DataFrame, SparkSession

from spudcast.columns import CATEGORICAL_FEATURES
from spudcast.config import DataSettings, FeaturePaths
from spudcast.evaluation.forecaster import load_shared_transformers
from spudcast.features.encoder import Encoder
from spudcast.features.scaler import Scaler
from spudcast.features.target_encoding import encode_out_of_fold
from spudcast.plans.preprocess import preprocess
from spudcast.production import cleaning, headers, wells
from spudcast.queries.inputs import clean_reports, raw_wells, reports
from spudcast.sources.run_store import RunStore
from spudcast.sources.scratch import scratch_path
from spudcast.sources.tables import read_table, table_path, write_table
from spudcast.training.dataset import split_before_fitting


def preprocess_ml_ready(spark: SparkSession, folder: str) -> DataFrame:
    """Run the preprocessing job and return one imputed, encoded and scaled row per well."""
    paths = FeaturePaths.under(scratch_path(spark, "features"))
    return preprocess(spark, table_path(folder, "monthly_production"), paths).table


def preprocess_with_saved_transformers(spark: SparkSession, folder: str) -> DataFrame:
    """Transform current wells with an existing model's saved encoders and scaler."""
    return load_shared_transformers(RunStore(spark, folder)).prepare_wells(
        raw_wells(spark, folder)
    )


def train_only_feature_table(spark: SparkSession, folder: str) -> DataFrame:
    """Build the feature table, fitting transformers on the train split only to avoid leakage."""
    features_df, transformers = split_before_fitting(
        raw_wells(spark, folder), DataSettings()
    )
    transformers.save(scratch_path(spark, "encoders"), scratch_path(spark, "scaler"))
    return features_df


def clean_production(spark: SparkSession, folder: str) -> DataFrame:
    """Return the valid oil well reports and log what each cleaning rule removes."""
    cleaning.log_removals(reports(spark, folder))
    return clean_reports(spark, folder)


def drop_short_wells(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cleaned reports of wells that have reached producing month 12."""
    return cleaning.drop_short_wells(clean_reports(spark, folder))


def cleaning_filter_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows removed by each cleaning rule and the wells remaining after it."""
    return cleaning.filter_report(reports(spark, folder))


def monthly_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """Pivot each well's first 12 months of oil and gas production into columns."""
    return wells.monthly_pivot(clean_reports(spark, folder))


def well_features(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each well's first-year, cumulative and peak oil, decline rate and gas-oil ratio."""
    return wells.production_features(clean_reports(spark, folder))


def well_static_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each well's design, geology, operator and vintage from its earliest reports."""
    return wells.static_attributes(clean_reports(spark, folder))


def merge_well_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Fill each well's missing design and geology attributes from its latest header record."""
    headers_df = read_table(spark, folder, "well_headers")
    return headers.fill_from_headers(well_static_attributes(spark, folder), headers_df)


def fit_label_encoders(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the label encoders, then save their category mappings for scoring and return them."""
    encoder = Encoder.fit(
        well_static_attributes(spark, folder).select(*CATEGORICAL_FEATURES)
    )
    return write_table(encoder.classes, scratch_path(spark, "encoders"))


def fit_numeric_transformers(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the scaler, then save and return each numeric feature's median, mean and scale."""
    scaler = Scaler.fit(raw_wells(spark, folder))
    return write_table(scaler.to_table(spark), scratch_path(spark, "scaler"))


def target_encode_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Apply frequency encoding and out-of-fold target encoding to each well's categories."""
    encoded_df, encodings_df = encode_out_of_fold(
        raw_wells(spark, folder), DataSettings()
    )
    write_table(encodings_df, scratch_path(spark, "encodings"))
    return encoded_df
