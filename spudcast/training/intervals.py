"""Prediction intervals (low, mid and high) using split conformal prediction.

The model is fitted on most of the training wells. Its log-scale residuals on the remaining
calibration wells estimate its error on unseen wells.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spudcast.columns import SPLIT, TARGET, WELL
from spudcast.config import RANDOM_FOREST, ModelSpec
from spudcast.evaluation.metrics import ACTUAL, PREDICTED
from spudcast.operators.quantiles import overall_quantiles
from spudcast.operators.sampling import TRAIN, is_sampled
from spudcast.sources.scratch import stage
from spudcast.training.dataset import TrainingSet
from spudcast.training.learners import fit

INTERVAL_FOREST = ModelSpec(
    "intervals", RANDOM_FOREST, 100, 8, min_leaf=4, feature_share=0.5
)
INTERVAL_QUANTILES = {"low_bbl": 0.1, "mid_bbl": 0.5, "high_bbl": 0.9}

_CALIBRATION_SHARE = 0.25


def forecast_intervals(
    dataset: TrainingSet, spec: ModelSpec = INTERVAL_FOREST
) -> DataFrame:
    """Return each well's actual first-year oil and 10th, 50th and 90th percentile forecasts."""
    is_calibration = is_sampled(
        WELL, _CALIBRATION_SHARE, dataset.settings.seed, "calibration"
    )
    model = fit(spec, dataset.examples(among=~is_calibration))

    log_prediction = F.log1p(F.greatest(PREDICTED, F.lit(0.0))).alias("centre")
    scored_df = stage(
        model.predict(dataset.rows).select(WELL, SPLIT, TARGET, log_prediction)
    )
    calibration_df = scored_df.filter((F.col(SPLIT) == TRAIN) & is_calibration)
    residuals_df = calibration_df.withColumn("miss", F.log1p(TARGET) - F.col("centre"))
    offsets = overall_quantiles(residuals_df, "miss", INTERVAL_QUANTILES)
    if None in offsets.values():
        raise ValueError("There are too few train wells to calibrate intervals on")

    bounds = [
        F.greatest(F.expm1(F.col("centre") + offset), F.lit(0.0)).alias(name)
        for name, offset in offsets.items()
    ]
    return scored_df.select(WELL, SPLIT, F.col(TARGET).alias(ACTUAL), *bounds)
