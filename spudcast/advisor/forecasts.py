"""Forecast first-year oil for routed requests and add the columns that explain each forecast."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spudcast.advisor.estimates import with_estimates
from spudcast.advisor.replies import PARAMETERS
from spudcast.advisor.routing import PREDICT
from spudcast.columns import CATEGORICAL_FEATURES, FEATURES
from spudcast.config import Benchmarks
from spudcast.evaluation.forecaster import Forecaster
from spudcast.evaluation.importances import sort_features_by_importance
from spudcast.evaluation.metrics import PREDICTED
from spudcast.features.transformers import Transformers
from spudcast.study.target import benchmark_band

FORECAST_COLUMNS = ("run_id", PREDICTED, "benchmark_band", "top_features")

NUM_TOP_FEATURES = 3


def with_model_inputs(requests: DataFrame, transformers: Transformers) -> DataFrame:
    """Add all scaled and encoded features, preserving the raw parameters in the ``stated`` struct.

    Missing numeric values are imputed with the saved median, or 0 if none was saved.
    """
    features = with_estimates(requests.withColumn("stated", F.struct(*PARAMETERS)))
    return transformers.transform(with_all_features(features), without_median=0.0)


def with_all_features(requests: DataFrame) -> DataFrame:
    """Add any missing feature columns as typed nulls."""
    missing_cols = {
        name: F.lit(None).cast("string" if name in CATEGORICAL_FEATURES else "double")
        for name in FEATURES
        if name not in requests.columns
    }
    return requests.withColumns(missing_cols)


def with_forecast(
    requests: DataFrame, forecaster: Forecaster | None, benchmarks: Benchmarks
) -> DataFrame:
    """Add ``FORECAST_COLUMNS`` to materialized, routed requests, scoring only complete ones.

    The columns are null for all other requests, and for every row if there is no model.
    """
    null_cols = {
        name: F.lit(None).cast("double" if name == PREDICTED else "string")
        for name in FORECAST_COLUMNS
    }
    if forecaster is None:
        return requests.withColumns(null_cols)
    is_complete = F.col("route") == PREDICT
    inputs = with_model_inputs(requests.filter(is_complete), forecaster.transformers)
    scored = forecaster.model.predict(inputs).select(
        *[
            f"stated.{name}" if name in PARAMETERS else name
            for name in requests.columns
        ],
        F.lit(forecaster.run_id),
        PREDICTED,
        benchmark_band(F.col(PREDICTED), benchmarks),
        F.lit(",".join(leading_features(forecaster.model.importances))),
    )
    return requests.filter(~is_complete).withColumns(null_cols).union(scored)


def leading_features(importances: Mapping[str, float]) -> dict[str, float]:
    """Return the top ``NUM_TOP_FEATURES`` feature importances in descending order."""
    return {
        name: importances[name]
        for name in sort_features_by_importance(importances)[:NUM_TOP_FEATURES]
    }
