"""First-year oil of the study wells, grouped by reservoir, landing zone, vintage and operator."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spudcast.columns import OPERATOR, SPLIT, TARGET, WELL
from spudcast.functions.text import category_label
from spudcast.operators import summaries
from spudcast.operators.joins import lookup_join
from spudcast.operators.quantiles import exact_quantiles
from spudcast.operators.ranking import top_rows, with_rank
from spudcast.operators.sampling import with_split
from spudcast.study.wells import FIRST_YEARS


def reservoir_ranking(
    wells: DataFrame, count: int = 15, min_wells: int = 30
) -> DataFrame:
    """Return the top reservoirs by median first-year oil, requiring ``min_wells`` wells or more."""
    medians_df = _compute_group_medians(
        wells.filter(F.col("reservoir").isNotNull()), "reservoir"
    )
    eligible_df = medians_df.filter(F.col("wells") >= min_wells)
    top_df = top_rows(
        eligible_df, count, "median_oil", "reservoir", rank="reservoir_rank"
    )
    return top_df.select("reservoir", "reservoir_rank", "wells", "median_oil")


def landing_zone_box_plots(wells: DataFrame, min_wells: int = 20) -> DataFrame:
    """Compute first-year oil box plots for landing zones with at least ``min_wells`` wells."""
    stats_df = summaries.box_plots(wells, ["landing_zone"], TARGET, count="wells")
    return stats_df.filter(F.col("wells") >= min_wells).drop("outliers")


def vintage_trend(wells: DataFrame, first: int = 2005, last: int = 2024) -> DataFrame:
    """Compute the well count and median first-year oil per year of first production."""
    vintages_df = wells.withColumn("vintage_year", F.explode(FIRST_YEARS))
    return _compute_group_medians(
        vintages_df.filter(F.col("vintage_year").between(first, last)), "vintage_year"
    )


def rank_wells_by_operator(wells: DataFrame) -> DataFrame:
    """Rank each operator's wells by first-year oil, adding the operator's well count and median."""
    with_operator_df = wells.select(WELL, OPERATOR, TARGET).filter(
        F.col(OPERATOR).isNotNull()
    )
    ranked_df = with_rank(
        with_operator_df,
        [F.desc(TARGET), WELL],
        within=[OPERATOR],
        rank="well_rank",
        size="operator_wells",
    )
    median_rows_df = ranked_df.filter(
        F.abs(2 * F.col("well_rank") - F.col("operator_wells") - 1) <= 1
    )
    medians_df = median_rows_df.groupBy(OPERATOR).agg(
        F.avg(TARGET).alias("operator_median")
    )
    return lookup_join(ranked_df, medians_df, [OPERATOR])


def split_by_reservoir(
    wells: DataFrame, test_fraction: float = 0.2, seed: int = 42
) -> DataFrame:
    """Assign wells to a train/test split stratified by reservoir."""
    labelled_df = wells.select(WELL, category_label("reservoir").alias("reservoir"))
    return with_split(
        labelled_df, WELL, test_fraction, seed, name=SPLIT, strata=["reservoir"]
    )


def _compute_group_medians(wells: DataFrame, group_col: str) -> DataFrame:
    medians_df = exact_quantiles(wells, [group_col], TARGET, {"median_oil": 0.5})
    return medians_df.select(
        group_col, F.col("value_count").alias("wells"), "median_oil"
    )
