"""Exploratory data analysis (EDA) queries. Each reads only the columns it needs."""

from pyspark.sql import DataFrame, SparkSession

from spudcast.columns import COMPLETION, OPERATOR
from spudcast.plans.study import write_report
from spudcast.production import decline, hyperbolic
from spudcast.queries.inputs import clean_reports, reports
from spudcast.sources.scratch import scratch_path, stage
from spudcast.sources.tables import table_path
from spudcast.study import completion, groups, target, wells


def eda_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write every section of the EDA report and return its summary metrics."""
    source_path = table_path(folder, "monthly_production")
    return write_report(spark, source_path, scratch_path(spark, "report"))


def eda_well_table(spark: SparkSession, folder: str) -> DataFrame:
    """Return the wells used for EDA with their first-year oil, completion and geology."""
    return _load_study_wells(spark, folder, *wells.ATTRIBUTES)


def target_rule_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Compare well eligibility and first-year oil between the training and EDA rules."""
    return wells.compare_target_rules(reports(spark, folder))


def well_summary_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute summary statistics for first-year oil and the completion measures."""
    return wells.describe_wells(_materialize_study_wells(spark, folder, *COMPLETION))


def target_histograms(spark: SparkSession, folder: str) -> DataFrame:
    """Compute 80-bin histograms of raw and log-transformed first-year oil."""
    return target.histograms(_materialize_study_wells(spark, folder))


def target_skewness(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the skewness of first-year oil and flag whether a log transform is recommended."""
    return target.skewness(_load_study_wells(spark, folder))


def target_qq_points(spark: SparkSession, folder: str) -> DataFrame:
    """Compute normal Q-Q plot points for log-transformed first-year oil, one per well."""
    return target.qq_points(_materialize_study_wells(spark, folder))


def target_iqr_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Return wells whose first-year oil is more than 1.5 * IQR below Q1 or above Q3."""
    return target.iqr_outliers(_materialize_study_wells(spark, folder))


def top_wells(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 wells by first-year oil."""
    return target.top_wells(_load_study_wells(spark, folder))


def benchmark_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Recompute the advisor's benchmarks from current wells and assign each well to a band."""
    return target.benchmark_bands(_materialize_study_wells(spark, folder))


def completion_histograms(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a 60-bin histogram of each completion measure."""
    return completion.histograms(_materialize_study_wells(spark, folder, *COMPLETION))


def completion_boxplots(spark: SparkSession, folder: str) -> DataFrame:
    """Compute box plot statistics and the percentile band for each completion measure."""
    return completion.box_plots(_materialize_study_wells(spark, folder, *COMPLETION))


def completion_target_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the completion measures by their correlation with first-year oil."""
    return completion.target_correlations(_load_study_wells(spark, folder, *COMPLETION))


def correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Correlate the completion measures and first-year oil pairwise, flagging collinear pairs."""
    return completion.correlation_matrix(_load_study_wells(spark, folder, *COMPLETION))


def proppant_quartile_uplift(spark: SparkSession, folder: str) -> DataFrame:
    """Compute first-year oil per proppant quartile and its uplift over the lowest quartile."""
    return completion.proppant_uplift(
        _materialize_study_wells(spark, folder, "total_proppant")
    )


def completion_trend_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return 100-point linear trend lines of first-year oil on proppant and on lateral length."""
    return completion.trend_lines(
        _load_study_wells(spark, folder, "total_proppant", "lateral_length")
    )


def lateral_length_significance(spark: SparkSession, folder: str) -> DataFrame:
    """Run a t-test on the correlation between lateral length and first-year oil."""
    return completion.lateral_significance(
        _load_study_wells(spark, folder, "lateral_length")
    )


def scatter_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Deterministically sample up to 3000 wells to plot proppant against first-year oil."""
    return completion.proppant_scatter(
        _load_study_wells(spark, folder, "total_proppant")
    )


def lateral_scatter_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Deterministically sample up to 3000 wells to plot lateral length against first-year oil."""
    return completion.lateral_scatter(
        _load_study_wells(spark, folder, "lateral_length")
    )


def reservoir_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 15 reservoirs by median first-year oil among those with at least 30 wells."""
    return groups.reservoir_ranking(
        _materialize_study_wells(spark, folder, "reservoir")
    )


def landing_zone_boxplots(spark: SparkSession, folder: str) -> DataFrame:
    """Compute box plot statistics of first-year oil per landing zone with at least 20 wells."""
    return groups.landing_zone_box_plots(
        _materialize_study_wells(spark, folder, "landing_zone")
    )


def vintage_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Compute well counts and median first-year oil by year of first production, 2005 to 2024."""
    return groups.vintage_trend(
        _materialize_study_wells(spark, folder, wells.FIRST_YEARS)
    )


def operator_well_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Rank wells within each operator and include the operator's median first-year oil."""
    return groups.rank_wells_by_operator(
        _materialize_study_wells(spark, folder, OPERATOR)
    )


def stratified_well_split(spark: SparkSession, folder: str) -> DataFrame:
    """Split the wells 80/20, stratified by reservoir."""
    return groups.split_by_reservoir(_load_study_wells(spark, folder, "reservoir"))


def decline_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the field-wide mean, median and quartiles of oil for each of the first 36 months."""
    return decline.field_curve(reports(spark, folder))


def operator_decline_curves(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each operator's decline curve with the field-wide curve."""
    return decline.operator_curves(reports(spark, folder))


def approx_reservoir_decline_curves(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each reservoir's decline curve using approximate quartiles."""
    return decline.estimate_reservoir_curves(reports(spark, folder))


def fit_hyperbolic_decline(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a hyperbolic decline curve to each well's producing months 2 to 36."""
    return hyperbolic.fit_declines(clean_reports(spark, folder))


def _load_study_wells(spark: SparkSession, folder: str, *attributes: str) -> DataFrame:
    return wells.study_wells(reports(spark, folder), attributes)


def _materialize_study_wells(
    spark: SparkSession, folder: str, *attributes: str
) -> DataFrame:
    """Materialize the EDA well table for analyses that read it more than once."""
    return stage(_load_study_wells(spark, folder, *attributes))
