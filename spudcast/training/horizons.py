"""Models restricted to features available before drilling or early in production.

Several features use first-year data that is unavailable at prediction time. This target leakage
inflates the measured performance of a model trained on all features.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spudcast.columns import (
    COMPLETION,
    FEATURES,
    GEOLOGY,
    NUMERIC_FEATURES,
    TARGET,
    WELL,
)
from spudcast.config import RANDOM_FOREST, ModelSpec
from spudcast.evaluation.forecaster import Forecaster
from spudcast.evaluation.metrics import PREDICTED
from spudcast.functions.statistics import pearson
from spudcast.operators.ranking import with_rank
from spudcast.operators.reshape import aggregate_per_label
from spudcast.sources.scratch import stage

# Months of production required before each feature is available.
FEATURE_AVAILABILITY_MONTHS = {
    **dict.fromkeys((*COMPLETION, *GEOLOGY), 0),
    **dict.fromkeys(("production_type", "well_status", "vintage_year"), 1),
    "oil_month_1": 1,
    "oil_per_perf_ft_m1": 1,
    "oil_month_2": 2,
    "oil_month_3": 3,
    "cum_oil_3mo": 3,
    "cum_oil_6mo": 6,
    "decline_rate_m1_to_m6": 6,
    "peak_monthly_oil": 12,
    "avg_gor_12mo": 12,
}

# Design features alone have little predictive power, so use shallow trees and large leaves.
PRE_DRILL_FOREST = ModelSpec(
    "pre_drill", RANDOM_FOREST, 100, 7, min_leaf=10, feature_share=0.5
)
EARLY_FOREST = ModelSpec(
    "early_forecast", RANDOM_FOREST, 100, 8, min_leaf=4, feature_share=0.5
)

# Candidate proppant and fluid volumes, as percentages of the filed volumes.
DESIGN_PERCENTS = (50, 75, 100, 125, 150)


def get_available_features(months: int) -> tuple[str, ...]:
    """Return the features available after ``months`` months of production; 0 means pre-drill."""
    return tuple(
        name for name in FEATURES if FEATURE_AVAILABILITY_MONTHS[name] <= months
    )


def build_leakage_report(wells: DataFrame, observed_months: int) -> DataFrame:
    """Report each numeric feature's availability, ``leaks`` flag and target correlation."""

    def build_aggregates(feature: str) -> list[Column]:
        both_non_null = F.isnotnull(feature) & F.isnotnull(TARGET)
        return [
            F.lit(FEATURE_AVAILABILITY_MONTHS[feature]).alias("known_after_months"),
            F.lit(FEATURE_AVAILABILITY_MONTHS[feature] > observed_months).alias(
                "leaks"
            ),
            F.count_if(both_non_null).alias("wells"),
            pearson(
                F.when(both_non_null, F.col(feature)),
                F.when(both_non_null, F.col(TARGET)),
            ).alias("pearson_r"),
        ]

    return aggregate_per_label(
        wells, "feature_name", NUMERIC_FEATURES, build_aggregates
    )


def screen_wells(planned_df: DataFrame, forecaster: Forecaster) -> DataFrame:
    """Rank planned wells by their pre-drill forecast of first-year oil."""
    predictions_df = stage(
        _forecast_designs(planned_df, forecaster, [WELL, "total_proppant"])
    )
    return with_rank(predictions_df, [F.desc(PREDICTED), WELL], rank="screen_rank")


def rank_designs(
    planned_df: DataFrame,
    forecaster: Forecaster,
    percents: Sequence[int] = DESIGN_PERCENTS,
) -> DataFrame:
    """Rank a grid of proppant and fluid volumes for each planned well by pre-drill forecast.

    ``uplift_bbl`` is the gain over the filed design. Ties are broken in favour of smaller volumes.
    """
    designs_df = planned_df.filter("total_proppant > 0 AND total_fluid > 0")
    volume_cols = {"proppant_pct": "total_proppant", "fluid_pct": "total_fluid"}
    for pct_col, volume_col in volume_cols.items():
        designs_df = designs_df.withColumn(pct_col, F.explode(F.lit(list(percents))))
        designs_df = designs_df.withColumn(
            volume_col, F.col(volume_col) * (F.col(pct_col) / 100)
        )
    well_window = Window.partitionBy(WELL)
    baseline = F.when(
        F.expr("proppant_pct = 100 AND fluid_pct = 100"), F.col(PREDICTED)
    )
    return _forecast_designs(
        designs_df, forecaster, [WELL, *volume_cols, *volume_cols.values()]
    ).withColumns(
        {
            "uplift_bbl": F.col(PREDICTED) - F.max(baseline).over(well_window),
            "design_rank": F.row_number().over(
                well_window.orderBy(F.desc(PREDICTED), *volume_cols)
            ),
        }
    )


def _forecast_designs(
    designs_df: DataFrame, forecaster: Forecaster, columns: Sequence[str]
) -> DataFrame:
    """Return each design's forecast along with the unscaled values of ``columns``."""
    if missing := [
        name for name in forecaster.model.features if name not in designs_df.columns
    ]:
        raise ValueError(
            f"Run {forecaster.run_id} needs {missing}, which a planned well lacks"
        )
    features_df = forecaster.transformers.transform(
        designs_df.withColumn("given", F.struct(*columns))
    )
    return forecaster.model.predict(features_df).select("given.*", PREDICTED)
