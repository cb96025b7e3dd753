"""Backtest the advisor's forecasts by replaying historical wells as requests."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spudcast.advisor.estimates import with_estimates
from spudcast.advisor.forecasts import with_all_features
from spudcast.advisor.replies import PARAMETERS
from spudcast.advisor.routing import REQUIRED_PARAMETERS
from spudcast.columns import EARLY_OIL, NUMERIC_FEATURES, TARGET
from spudcast.evaluation.forecaster import Forecaster
from spudcast.evaluation.metrics import ACTUAL, error_metrics, residual
from spudcast.features.scaler import compute_feature_medians
from spudcast.production.wells import filter_oil_producers

ACCURACY_SCHEMA = """
    months_known int, fill_rule string, wells bigint,
    mae double, rmse double, r2 double, mape double, mean_error double"""


def accuracy_by_months_known(wells: DataFrame, forecaster: Forecaster) -> DataFrame:
    """Compute error metrics on a materialized well table given the design and 0 to 3 months of oil.

    Remaining numeric nulls are imputed with 0 or the median over all wells, per ``fill_rule``.
    """
    medians = compute_feature_medians(wells, NUMERIC_FEATURES)
    requests = (
        filter_oil_producers(wells)
        .dropna(subset=list(REQUIRED_PARAMETERS))
        .select(*PARAMETERS, F.col(TARGET).alias(ACTUAL))
        .withColumn(
            "months_known", F.explode(F.sequence(F.lit(0), F.lit(len(EARLY_OIL))))
        )
        .withColumn("fill_rule", F.explode(F.lit(["zero", "median"])))
    )
    months_known = F.col("months_known")
    masked_cols = {
        name: F.when(months_known > i, F.col(name)) for i, name in enumerate(EARLY_OIL)
    }
    use_median = F.col("fill_rule") == "median"
    imputed_cols = {
        name: F.coalesce(
            name, F.when(use_median, medians.get(name, 0.0)).otherwise(0.0)
        )
        for name in NUMERIC_FEATURES
    }
    features = with_all_features(
        with_estimates(requests.withColumns(masked_cols))
    ).withColumns(imputed_cols)
    scored = forecaster.model.predict(forecaster.transformers.transform(features))
    return scored.groupBy("months_known", "fill_rule").agg(
        F.count("*").alias("wells"),
        *error_metrics(),
        F.avg(residual()).alias("mean_error")
    )
