"""Distribution of first-year oil, computed from a materialised table of study wells."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spudcast.columns import TARGET, WELL
from spudcast.config import Benchmarks
from spudcast.functions import statistics
from spudcast.functions.numeric import percent
from spudcast.operators import summaries
from spudcast.operators.joins import lookup_join
from spudcast.operators.quantiles import QUARTILES, overall_quantiles
from spudcast.operators.ranking import top_rows, with_rank
from spudcast.operators.reshape import with_constants
from spudcast.sources.scratch import stage

BENCHMARK_QUANTILES = {**QUARTILES, "p90": 0.9}


def histograms(wells: DataFrame, bins: int = 80) -> DataFrame:
    """Compute histograms of first-year oil on the raw and log scales."""
    scales_df = wells.select(F.col(TARGET).alias("raw"), F.log1p(TARGET).alias("log"))
    return summaries.histograms(
        scales_df, scales_df.columns, "value_scale", bins, count="wells"
    )


def skewness(wells: DataFrame) -> DataFrame:
    """Return one row with raw and log skewness, and flags for whether the log transform helps."""
    skewness_df = wells.agg(
        F.count("*").alias("wells"),
        statistics.sample_skewness(TARGET).alias("raw_skew"),
        statistics.sample_skewness(F.log1p(TARGET)).alias("log_skew"),
    )
    flags = {
        "log_recommended": F.abs("raw_skew") > 1,
        "log_near_normal": F.abs("log_skew") < 0.5,
    }
    return skewness_df.withColumns(flags).fillna(False)


def qq_points(wells: DataFrame) -> DataFrame:
    """Compute normal Q-Q plot points for log first-year oil, with their least-squares fit."""
    ranked_df = with_rank(
        wells.select(WELL, TARGET), [TARGET, WELL], rank="well_rank", size="wells"
    )
    quantile = statistics.normal_order_statistic(F.col("well_rank"), F.col("wells"))
    x, y = "normal_quantile", "log_target"
    points_df = stage(
        ranked_df.select(WELL, "well_rank", F.log1p(TARGET).alias(y), quantile.alias(x))
    )
    slope, intercept = statistics.least_squares(x, y)
    fit_df = points_df.agg(
        slope.alias("fit_slope"),
        intercept.alias("fit_intercept"),
        statistics.pearson(x, y).alias("fit_r"),
    )
    return with_constants(points_df, fit_df.first().asDict())


def iqr_outliers(wells: DataFrame) -> DataFrame:
    """Return wells outside Tukey's fences, with the fences and the overall outlier percentage."""
    quartiles = overall_quantiles(wells, TARGET, {"p25": 0.25, "p75": 0.75})
    lower, upper = summaries.tukey_fences(F.col("p25"), F.col("p75"))
    side = F.when(F.col(TARGET) < lower, "low").when(F.col(TARGET) > upper, "high")
    flagged_df = with_constants(wells, quartiles).select(
        WELL,
        TARGET,
        side.alias("side"),
        lower.alias("lower_fence"),
        upper.alias("upper_fence"),
    )
    outlier_pct_df = flagged_df.agg(
        percent(F.count("side"), F.count("*")).alias("outlier_pct")
    )
    return with_constants(
        flagged_df.filter(F.col("side").isNotNull()), outlier_pct_df.first().asDict()
    )


def top_wells(wells: DataFrame, count: int = 10) -> DataFrame:
    """Return the top ``count`` wells by first-year oil."""
    top_df = top_rows(wells.select(WELL, TARGET), count, TARGET, WELL, rank="well_rank")
    return top_df.select("well_rank", WELL, TARGET)


def benchmark_band(oil: Column, benchmarks: Benchmarks) -> Column:
    """Map a first-year oil volume to its benchmark band, or to null if the volume is null."""
    return (
        F.when(oil < benchmarks.p25, "below_p25")
        .when(oil < benchmarks.p50, "p25_p50")
        .when(oil < benchmarks.p75, "p50_p75")
        .when(oil <= benchmarks.p90, "p75_p90")
        .when(oil > benchmarks.p90, "top_10")
    )


def benchmark_bands(wells: DataFrame) -> DataFrame:
    """Return each well's benchmark band and percent rank, along with the benchmark quantiles."""
    benchmarks = overall_quantiles(wells, TARGET, BENCHMARK_QUANTILES)
    ranked_df = with_rank(
        wells.select(WELL, TARGET), [TARGET, WELL], rank="rank", size="wells"
    )
    count_below_df = ranked_df.groupBy(TARGET).agg((F.min("rank") - 1).alias("smaller"))
    percent_rank = F.coalesce(F.try_divide("smaller", F.col("wells") - 1), F.lit(0.0))
    band = benchmark_band(F.col(TARGET), Benchmarks(**benchmarks))
    return with_constants(
        lookup_join(ranked_df, count_below_df, [TARGET]), benchmarks
    ).select(
        WELL,
        TARGET,
        band.alias("benchmark_band"),
        percent_rank.alias("share_below"),
        *BENCHMARK_QUANTILES
    )
