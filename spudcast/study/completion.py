"""Completion design and its effect on first-year oil, from a materialised table of study wells."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spudcast.columns import COMPLETION, TARGET, WELL
from spudcast.functions import statistics
from spudcast.operators import summaries
from spudcast.operators.quantiles import QUARTILES, overall_quantiles
from spudcast.operators.ranking import top_rows
from spudcast.operators.reshape import VALUE, aggregate_per_label, melt
from spudcast.operators.sampling import bounded_sample

# Lateral lengths outside this range, in feet, indicate vertical wells or data entry errors.
PLAUSIBLE_LATERAL_RANGE = (1000, 25000)
COLLINEARITY_THRESHOLD = 0.85

_NEGLIGIBLE_P_VALUE = 1e-9


def histograms(wells: DataFrame, bins: int = 60) -> DataFrame:
    """Compute a histogram for each completion feature."""
    return summaries.histograms(wells, COMPLETION, "feature_name", bins, count="wells")


def box_plots(wells: DataFrame) -> DataFrame:
    """Compute box-plot statistics and the 5th to 95th percentile band per completion feature."""
    long_df = melt(wells, COMPLETION, "feature_name")
    band = summaries.PERCENTILE_BAND
    return summaries.box_plots(long_df, ["feature_name"], VALUE, band, count="wells")


def target_correlations(wells: DataFrame) -> DataFrame:
    """Rank completion features by correlation with first-year oil, using complete cases only."""

    def build_aggregates(feature: str) -> list[Column]:
        return [
            F.count("*").alias("wells"),
            statistics.pearson(feature, TARGET).alias("pearson_r"),
        ]

    corr_df = aggregate_per_label(
        wells.dropna(subset=COMPLETION), "feature_name", COMPLETION, build_aggregates
    )
    return top_rows(
        corr_df, len(COMPLETION), "pearson_r", "feature_name", rank="feature_rank"
    )


def correlation_matrix(wells: DataFrame) -> DataFrame:
    """Compute the lower-triangular correlation matrix of completion features and first-year oil."""
    variables = (*COMPLETION, TARGET)
    cells = [
        F.struct(
            F.lit(row).alias("row_name"),
            F.lit(column).alias("column_name"),
            F.count("*").alias("wells"),
            statistics.pearson(row, column).alias("pearson_r"),
        )
        for row_index, row in enumerate(variables)
        for column in variables[:row_index]
    ]
    matrix_df = wells.dropna(subset=variables).agg(F.array(*cells).alias("cells"))
    is_collinear = F.abs("pearson_r") > COLLINEARITY_THRESHOLD
    return (
        matrix_df.select(F.inline("cells"))
        .withColumn("collinear", is_collinear)
        .fillna(False)
    )


def proppant_uplift(wells: DataFrame) -> DataFrame:
    """Summarise first-year oil per proppant quartile, with each median as a ratio to quartile 1's.

    Wells are binned by value, so those with equal proppant always fall in the same quartile.
    """
    proppant = F.col("total_proppant")
    edges = overall_quantiles(wells, "total_proppant", QUARTILES)
    quartile = 1 + sum((proppant > F.lit(edge)).cast("int") for edge in edges.values())
    binned_df = wells.filter(proppant.isNotNull()).withColumn("quartile_no", quartile)
    stats_df = summaries.box_plots(
        binned_df, ["quartile_no"], TARGET, count="wells"
    ).drop("outliers")
    baseline_median = (
        stats_df.filter(F.col("quartile_no") == 1).agg(F.max("p50")).scalar()
    )
    return stats_df.withColumn("uplift", F.try_divide("p50", baseline_median))


def trend_lines(wells: DataFrame, points: int = 100) -> DataFrame:
    """Return points on least-squares fits of first-year oil on proppant and on lateral length."""
    cleaned_df = wells.withColumn("lateral_length", _plausible_lateral())
    long_df = melt(
        cleaned_df, ["total_proppant", "lateral_length"], "feature_name", [TARGET]
    ).dropna()
    slope, intercept = statistics.least_squares(VALUE, TARGET)
    fits_df = long_df.groupBy("feature_name").agg(
        F.count("*").alias("wells"),
        slope.alias("slope"),
        intercept.alias("intercept"),
        F.min(VALUE).alias("low"),
        F.max(VALUE).alias("high"),
    )
    x = F.col("low") + (F.col("high") - F.col("low")) * F.col("point_no") / (points - 1)
    return (
        fits_df.filter(F.col("slope").isNotNull())
        .withColumn("point_no", F.explode(F.sequence(F.lit(0), F.lit(points - 1))))
        .select(
            "feature_name",
            "point_no",
            "wells",
            "slope",
            "intercept",
            x.alias("x_value"),
        )
        .withColumn(
            "fitted_oil", F.col("intercept") + F.col("slope") * F.col("x_value")
        )
    )


def lateral_significance(wells: DataFrame) -> DataFrame:
    """Correlate lateral length with first-year oil; return one row, with a two-sided t-test."""
    corr_df = wells.filter(_plausible_lateral().isNotNull()).agg(
        F.count("*").alias("wells"),
        statistics.pearson("lateral_length", TARGET).alias("pearson_r"),
    )
    t_value = statistics.correlation_t_value(F.col("pearson_r"), F.col("wells"))
    p_value = statistics.two_sided_p_value(t_value, F.col("wells") - 2)
    reported_p_value = F.when(p_value < _NEGLIGIBLE_P_VALUE, 0.0).otherwise(p_value)
    return corr_df.withColumns({"t_value": t_value, "p_value": reported_p_value})


def proppant_scatter(wells: DataFrame, size: int = 3000, seed: int = 42) -> DataFrame:
    """Sample wells deterministically for a scatter plot of proppant against first-year oil."""
    return bounded_sample(
        wells.select(WELL, "total_proppant", TARGET).dropna(), WELL, size, seed
    )


def lateral_scatter(wells: DataFrame, size: int = 3000, seed: int = 42) -> DataFrame:
    """Sample wells with a plausible lateral length deterministically for a scatter plot."""
    valid_df = wells.select(WELL, "lateral_length", TARGET).filter(
        _plausible_lateral().isNotNull()
    )
    return bounded_sample(valid_df, WELL, size, seed)


def _plausible_lateral() -> Column:
    return F.when(
        F.col("lateral_length").between(*PLAUSIBLE_LATERAL_RANGE),
        F.col("lateral_length"),
    )
