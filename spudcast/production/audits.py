"""Data quality audits for raw exports: counts, nulls, duplicates, invalid values and categories."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spudcast.columns import GEOLOGY, MEASURES, MONTH, OPERATOR, RECORD, VOLUMES, WELL
from spudcast.functions.numeric import any_of, finite_or_null, percent
from spudcast.functions.text import or_unknown
from spudcast.operators.ranking import top_rows, with_rank
from spudcast.operators.reshape import (
    VALUE,
    aggregate_per_label,
    aggregate_and_explode,
    melt,
    aggregate_array_per_label,
)
from spudcast.operators.sieve import flag_possible_duplicates
from spudcast.operators.summaries import describe, moments
from spudcast.production import cleaning
from spudcast.sources.schemas import REPORT_COLUMNS, REPORT_TYPES
from spudcast.sources.scratch import stage

TEXT_COLUMNS = tuple(
    name for name, data_type in REPORT_TYPES.items() if data_type == "string"
)

# The theta sketch keeps up to 2^14 hashes: it is exact below that, with about 0.8% error above.
_SKETCH_BITS = 14


def overview(df: DataFrame) -> DataFrame:
    """Return one row with the report count, well count and production date range."""
    return aggregate_and_explode(df, _overview())


def null_profile(df: DataFrame) -> DataFrame:
    """Profile each report column's type and missing values, ranked by descending missing count."""
    return _rank_by_missing(aggregate_and_explode(df, _missing_values()))


def run_single_pass_audits(df: DataFrame) -> dict[str, DataFrame]:
    """Compute the global aggregate audits, plus ``moments`` and ``oil_rows``, in a single scan."""
    is_oil = cleaning.passes_rules(*VOLUMES, "producing_days", "production_type")
    agg_exprs = {
        "overview": _overview(),
        "schema_and_missing_values": _missing_values(),
        "negative_volumes": _negative_volumes(),
        "producing_days": _producing_days(),
        "moments": moments(MEASURES),
        "oil_rows": _single_row_array(F.count_if(is_oil).alias("oil_rows")),
    }
    totals_df = stage(df.agg(*[expr.alias(name) for name, expr in agg_exprs.items()]))
    tables = {name: totals_df.select(F.inline(name)) for name in agg_exprs}
    tables["schema_and_missing_values"] = _rank_by_missing(
        tables["schema_and_missing_values"]
    )
    return tables


def count_reports(df: DataFrame) -> DataFrame:
    """Count reports grouped by the string columns, a ``valid`` flag and a ``details`` struct.

    Duplicates must share a well and month, so only candidate duplicates keep their date and numeric
    columns in ``details``. All other rows aggregate into a few string combinations per well.
    """
    details = [
        _nan_as_null(name).alias(name)
        for name in REPORT_TYPES
        if name not in TEXT_COLUMNS
    ]
    flagged_df = flag_possible_duplicates(df, [WELL, MONTH], "suspect")
    return flagged_df.groupBy(
        *TEXT_COLUMNS,
        F.coalesce(
            cleaning.passes_rules(*VOLUMES, "producing_days"), F.lit(False)
        ).alias("valid"),
        F.when(F.col("suspect"), F.struct(*details)).alias("details"),
    ).count()


def duplicate_audit(df: DataFrame, *, tallied: bool = False) -> DataFrame:
    """Return one row with the counts of exact duplicates and repeated well-months.

    If ``tallied`` is True, ``df`` must be the output of ``count_reports``.
    """
    counts_df = df if tallied else count_reports(df)
    extra_copies = F.when(F.col("details").isNotNull(), F.col("count") - 1)
    well_months_df = counts_df.groupBy(WELL, F.col("details")[MONTH].alias(MONTH)).agg(
        F.sum("count").alias("rows"), F.sum(extra_copies).alias("copies")
    )
    row_count = F.col("rows")
    duplicate_count = _sum_or_zero(F.col("copies"))
    has_key = F.col(WELL).isNotNull() & F.col(MONTH).isNotNull()
    return well_months_df.agg(
        _sum_or_zero(row_count).alias("total_rows"),
        duplicate_count.alias("duplicate_rows"),
        percent(duplicate_count, _sum_or_zero(row_count)).alias("duplicate_pct"),
        _sum_or_zero(F.when(has_key, row_count - 1)).alias("repeated_well_months"),
    )


def describe_measures(df: DataFrame) -> DataFrame:
    """Compute summary statistics for every numeric column, including out-of-range values."""
    return describe(df, MEASURES)


def negative_volumes(df: DataFrame) -> DataFrame:
    """Count the negative values in each of the four volume columns."""
    return aggregate_and_explode(df, _negative_volumes())


def producing_days(df: DataFrame) -> DataFrame:
    """Return a one-row summary of reports with valid volumes but invalid producing days."""
    return aggregate_and_explode(df, _producing_days())


def text_combinations(
    df: DataFrame, columns: Sequence[str] = TEXT_COLUMNS, *, tallied: bool = False
) -> DataFrame:
    """Count valid reports per combination of string column values.

    These values repeat across a well's reports, so the result is small.
    If ``tallied`` is True, ``df`` must be the output of ``count_reports``.
    """
    if tallied:
        return df.filter("valid").groupBy(*columns).agg(F.sum("count").alias("count"))
    return cleaning.valid_rows(df).groupBy(*columns).count()


def categorical_summary(combinations: DataFrame) -> DataFrame:
    """Compute each column's distinct count and null percentage from ``text_combinations``."""
    counts_df = _count_values(combinations, TEXT_COLUMNS)

    def build_aggs(column: str) -> list[Column]:
        row_count = F.when(F.col("column_name") == column, F.col("row_count"))
        null_count = _sum_or_zero(F.when(F.col(VALUE).isNull(), row_count))
        return [
            F.count(F.when(F.col(VALUE).isNotNull(), row_count)).alias(
                "distinct_values"
            ),
            percent(null_count, F.sum(row_count)).alias("missing_pct"),
        ]

    return aggregate_per_label(counts_df, "column_name", TEXT_COLUMNS, build_aggs)


def category_value_counts(
    combinations: DataFrame, top_reservoirs: int = 15
) -> DataFrame:
    """Rank landing zones and top reservoirs separately by their ``text_combinations`` counts."""
    filled_df = combinations.withColumn("landing_zone", or_unknown("landing_zone"))
    counts_df = _count_values(filled_df, GEOLOGY).dropna(subset=VALUE)
    ranked_df = with_rank(
        counts_df, [F.desc("row_count"), VALUE], within=["column_name"], rank="rank"
    )
    is_included = (F.col("column_name") == "landing_zone") | (
        F.col("rank") <= top_reservoirs
    )
    return ranked_df.filter(is_included).select(
        "column_name",
        F.col(VALUE).alias("category_value"),
        "row_count",
        F.col("rank").cast("int").alias("value_rank"),
    )


def operator_quality(df: DataFrame) -> DataFrame:
    """Count reports, wells, re-sent reports and failures of each quality check per operator."""
    violations = {
        "negative_volume_rows": any_of(finite_or_null(name) < 0 for name in VOLUMES),
        "missing_volume_rows": any_of(
            finite_or_null(name).isNull() for name in VOLUMES
        ),
        "bad_days_rows": cleaning.fails_rule("producing_days"),
        "bad_month_rows": cleaning.fails_rule(MONTH),
    }
    # Pre-aggregate by well to use one distinct count; two would triple the rows.
    per_well_df = df.groupBy(or_unknown(OPERATOR).alias(OPERATOR), WELL).agg(
        F.count("*").alias("rows"),
        F.count_distinct(RECORD).alias("records"),
        F.count_if(any_of(violations.values())).alias("faulty"),
        *[F.count_if(condition).alias(name) for name, condition in violations.items()],
    )
    return per_well_df.groupBy(OPERATOR).agg(
        F.sum("rows").alias("row_count"),
        F.count(WELL).alias("wells"),
        (F.sum("rows") - F.sum("records")).alias("resent_rows"),
        *[F.sum(name).alias(name) for name in violations],
        percent(F.sum("faulty"), F.sum("rows")).alias("faulty_pct"),
    )


def estimate_wells_per_operator(df: DataFrame) -> DataFrame:
    """Estimate distinct wells per operator with theta sketches, merging them for the total."""
    well_hash = F.when(F.col(WELL).isNotNull(), F.xxhash64(WELL))
    operators_df = df.groupBy(or_unknown(OPERATOR).alias(OPERATOR)).agg(
        F.count("*").alias("row_count"),
        F.theta_sketch_agg(well_hash, _SKETCH_BITS).alias("sketch"),
    )
    total_df = operators_df.agg(
        F.lit("total").alias("group_level"),
        F.lit("ALL").alias(OPERATOR),
        _sum_or_zero(F.col("row_count")).alias("row_count"),
        F.theta_union_agg("sketch", _SKETCH_BITS).alias("sketch"),
    )
    rollup_df = total_df.unionByName(
        operators_df.withColumn("group_level", F.lit("operator"))
    )
    return rollup_df.withColumn(
        "wells_estimate", F.theta_sketch_estimate("sketch")
    ).drop("sketch")


def _single_row_array(*fields: Column) -> Column:
    return F.array(F.struct(*fields))


def _overview() -> Column:
    return _single_row_array(
        F.count("*").alias("row_count"),
        F.count_distinct(WELL).alias("well_count"),
        F.min("production_date").alias("first_date"),
        F.max("production_date").alias("last_date"),
    )


def _missing_values() -> Column:
    def build_aggs(column: str) -> list[Column]:
        non_null_count = F.count(_nan_as_null(column))
        return [
            F.lit(REPORT_TYPES[column]).alias("data_type"),
            non_null_count.alias("non_null_rows"),
            percent(F.count("*") - non_null_count, F.count("*")).alias("null_pct"),
            (F.count("*") - non_null_count).alias("missing"),
        ]

    return aggregate_array_per_label("column_name", REPORT_COLUMNS, build_aggs)


def _rank_by_missing(profile_df: DataFrame) -> DataFrame:
    ranked_df = top_rows(
        profile_df, len(REPORT_COLUMNS), "missing", "column_name", rank="missing_rank"
    )
    null_count = F.col("missing")
    flags = {
        "has_missing": null_count > 0,
        "above_half": null_count > F.col("non_null_rows"),
    }
    return ranked_df.withColumns(flags).drop("missing")


def _negative_volumes() -> Column:
    def build_aggs(column: str) -> list[Column]:
        negative_count = F.count_if(F.col(column) < 0)
        negative_pct = percent(negative_count, F.count("*"))
        return [
            negative_count.alias("negative_rows"),
            negative_pct.alias("negative_pct"),
        ]

    return aggregate_array_per_label("column_name", VOLUMES, build_aggs)


def _producing_days() -> Column:
    volumes_valid = cleaning.passes_rules(*VOLUMES)
    days = F.col("producing_days")
    rows_before = F.count_if(volumes_valid)
    rows_after = F.count_if(volumes_valid & (days > 0))
    zero_count = F.count_if(volumes_valid & (days == 0))
    return _single_row_array(
        rows_before.alias("rows_before"),
        zero_count.alias("zero_days"),
        F.count_if(volumes_valid & (days < 0)).alias("negative_days"),
        F.count_if(volumes_valid & days.isNull()).alias("null_days"),
        (rows_before - rows_after).alias("rows_removed"),
        rows_after.alias("rows_after"),
        percent(zero_count, rows_before).alias("zero_pct"),
        percent(rows_before - rows_after, rows_before).alias("removed_pct"),
    )


def _count_values(combinations: DataFrame, columns: Sequence[str]) -> DataFrame:
    long_df = melt(combinations, columns, "column_name", keep=["count"])
    return long_df.groupBy("column_name", VALUE).agg(F.sum("count").alias("row_count"))


def _nan_as_null(name: str) -> Column:
    return (
        F.when(~F.isnan(name), F.col(name))
        if REPORT_TYPES[name] == "double"
        else F.col(name)
    )


def _sum_or_zero(count: Column) -> Column:
    return F.coalesce(F.sum(count), F.lit(0))
