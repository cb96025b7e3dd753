"""Collect the supporting data that an LLM or a person needs to explain each forecast."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spudcast.advisor import answers, forecasts
from spudcast.advisor.estimates import ESTIMATED_FEATURES, with_estimates
from spudcast.advisor.replies import PARAMETERS
from spudcast.config import Benchmarks
from spudcast.evaluation.metrics import PREDICTED


def briefs(
    forecast_df: DataFrame, importances: Mapping[str, float], benchmarks: Benchmarks
) -> DataFrame:
    """Return supporting columns and a ``brief`` text for each row scored by ``with_forecast``."""
    top_features = iter(forecasts.leading_features(importances).items())
    ranking_cols = []
    for rank in range(1, forecasts.NUM_TOP_FEATURES + 1):
        name, importance = next(top_features, (None, None))
        ranking_cols.append(F.lit(name).cast("string").alias(f"top_feature_{rank}"))
        ranking_cols.append(
            F.lit(importance).cast("double").alias(f"top_importance_{rank}")
        )
    return with_estimates(forecast_df.dropna(subset="run_id")).select(
        *(
            "request_id",
            "run_id",
            PREDICTED,
            *PARAMETERS,
            *ESTIMATED_FEATURES,
            *ranking_cols,
        ),
        F.lit(float(benchmarks.mean)).alias("field_mean_bbl"),
        F.lit(float(benchmarks.maximum)).alias("field_max_bbl"),
        answers.format_forecast_answer(importances, benchmarks).alias("brief"),
    )
