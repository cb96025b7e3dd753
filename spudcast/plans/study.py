"""Exploratory analysis job: write each audit and analysis as a table in a report directory."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spudcast.columns import MEASURES, MONTH, TARGET
from spudcast.functions.numeric import finite_or_null
from spudcast.operators.quantiles import QUARTILES, exact_quantiles
from spudcast.operators.reshape import VALUE, melt
from spudcast.operators.summaries import described
from spudcast.production import audits, decline
from spudcast.session import run_concurrently
from spudcast.sources.files import join_path, require_disjoint_paths
from spudcast.sources.reports import is_from_csv, read_reports
from spudcast.sources.scratch import stage
from spudcast.sources.tables import is_parquet, write_table, write_tables
from spudcast.study import completion, groups, target
from spudcast.study import wells as study

TOTAL_SECTIONS = (
    "overview",
    "schema_and_missing_values",
    "negative_volumes",
    "producing_days",
)
WELL_SECTIONS = {
    "well_summary": study.describe_wells,
    "target_histograms": target.histograms,
    "target_skewness": target.skewness,
    "target_qq_points": target.qq_points,
    "target_outliers": target.iqr_outliers,
    "top_wells": target.top_wells,
    "completion_histograms": completion.histograms,
    "completion_box_plots": completion.box_plots,
    "target_correlations": completion.target_correlations,
    "correlation_matrix": completion.correlation_matrix,
    "reservoir_ranking": groups.reservoir_ranking,
    "landing_zone_box_plots": groups.landing_zone_box_plots,
    "vintage_trend": groups.vintage_trend,
    "proppant_uplift": completion.proppant_uplift,
    "proppant_scatter": completion.proppant_scatter,
    "lateral_scatter": completion.lateral_scatter,
    "lateral_significance": completion.lateral_significance,
    "trend_lines": completion.trend_lines,
}

_CURVE_OIL = "oil_on_curve"


def write_report(spark: SparkSession, input_path: str, output_dir: str) -> DataFrame:
    """Write every section under ``output_dir`` and return one row of headline metrics.

    The reports are scanned six times: once each for the well table, the totals, the repeated
    well-months and the combined duplicate and category counts, and twice for all quartiles.
    Well-level sections read the saved well table.
    """
    require_disjoint_paths(spark, input_path, output_dir)
    reports_df = read_reports(spark, input_path, join_path(output_dir, "quarantine"))
    if is_from_csv(reports_df) and is_parquet(spark, input_path):
        reports_df = stage(reports_df)
    wells_df = study.study_wells(reports_df, [*study.ATTRIBUTES, study.FIRST_YEARS])
    tasks = [
        lambda: _write_well_sections(
            write_table(wells_df, join_path(output_dir, "wells")), output_dir
        ),
        lambda: audits.run_single_pass_audits(reports_df),
        lambda: stage(_compute_quartiles(reports_df)),
        lambda: _write_report_count_sections(
            stage(audits.count_reports(reports_df)), output_dir
        ),
    ]
    well_sections, totals, quartiles_df, *_ = run_concurrently(spark, tasks)
    curve_df = quartiles_df.filter(F.col("column_name") == _CURVE_OIL).drop(
        "column_name"
    )
    sections = {
        **{name: partial(totals.get, name) for name in TOTAL_SECTIONS},
        "numeric_summary": partial(described, totals["moments"], quartiles_df),
        "decline_curve": partial(decline.as_curve, curve_df),
        "headline": partial(_headline_metrics, well_sections | totals),
    }
    return write_tables(spark, sections, output_dir)["headline"]


def _write_well_sections(wells_df: DataFrame, output_dir: str) -> dict[str, DataFrame]:
    sections = {
        name: partial(builder, wells_df) for name, builder in WELL_SECTIONS.items()
    }
    return write_tables(wells_df.sparkSession, sections, output_dir)


def _write_report_count_sections(counts_df: DataFrame, output_dir: str) -> None:
    write_table(
        audits.duplicate_audit(counts_df, tallied=True),
        join_path(output_dir, "duplicates"),
    )
    _write_category_sections(
        stage(audits.text_combinations(counts_df, tallied=True)), output_dir
    )


def _write_category_sections(
    combinations_df: DataFrame, output_dir: str
) -> dict[str, DataFrame]:
    sections = {
        "category_summary": partial(audits.categorical_summary, combinations_df),
        "category_counts": partial(audits.category_value_counts, combinations_df),
    }
    return write_tables(combinations_df.sparkSession, sections, output_dir)


def _compute_quartiles(reports_df: DataFrame) -> DataFrame:
    """Compute quartiles for all measures and for oil by decline curve month in a single search."""
    value_exprs = {name: finite_or_null(name) for name in MEASURES}
    value_exprs[_CURVE_OIL] = F.when(decline.is_on_curve(), F.col("monthly_oil"))
    wide_df = reports_df.withColumns({**value_exprs, "month": F.col(MONTH)})
    long_df = melt(wide_df, value_exprs, "column_name", keep=["month"])
    long_df = long_df.withColumn(
        MONTH, F.when(F.col("column_name") == _CURVE_OIL, F.col("month"))
    )
    return exact_quantiles(
        long_df, ["column_name", MONTH], VALUE, QUARTILES, few_groups=True
    )


def _headline_metrics(sections: Mapping[str, DataFrame]) -> DataFrame:
    target_stats_df = sections["well_summary"].filter(F.col("column_name") == TARGET)
    return target_stats_df.select(
        sections["overview"].select("row_count").scalar().alias("raw_rows"),
        sections["overview"].select("well_count").scalar().alias("raw_wells"),
        sections["producing_days"].select("rows_after").scalar().alias("valid_rows"),
        sections["oil_rows"].scalar().alias("oil_rows"),
        F.col("value_count").alias("study_wells"),
        F.col("mean_value").alias("target_mean"),
        F.col("p25").alias("target_p25"),
        F.col("p50").alias("target_median"),
        F.col("p75").alias("target_p75"),
        F.col("max_value").alias("target_max"),
    )
