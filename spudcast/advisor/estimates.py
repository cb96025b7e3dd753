"""Estimate the model's production features from the first one to three months of oil."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spudcast.columns import EARLY_OIL
from spudcast.functions.numeric import clip
from spudcast.operators.reshape import aggregate_per_label

# A typical well's monthly oil production as a fraction of the previous month's.
MONTHLY_RETENTION_RATE = 0.85

EXTRAPOLATED_FEATURES = ("cum_oil_6mo", "peak_monthly_oil", "decline_rate_m1_to_m6")
ESTIMATED_FEATURES = ("cum_oil_3mo", *EXTRAPOLATED_FEATURES, "oil_per_perf_ft_m1")


def with_estimates(df: DataFrame) -> DataFrame:
    """Set the ``ESTIMATED_FEATURES`` columns, which are null unless month 1 oil is positive."""
    return df.withColumns(_build_estimate_columns())


def backtest(wells: DataFrame) -> DataFrame:
    """Compute each extrapolated feature's estimation error against actual production."""
    producing_wells = wells.filter(F.col("oil_month_1") > 0)
    estimates = _build_estimate_columns()

    def build_metrics(name: str) -> list[Column]:
        actual = F.col(name)
        estimate = F.when(actual.isNotNull(), estimates[name])
        return [
            F.count(actual).alias("wells"),
            F.avg(actual).alias("mean_true"),
            F.avg(estimate).alias("mean_estimate"),
            F.avg(estimate - actual).alias("mean_error"),
            F.avg(F.abs(estimate - actual)).alias("mean_abs_error"),
        ]

    return aggregate_per_label(
        producing_wells, "feature_name", EXTRAPOLATED_FEATURES, build_metrics
    )


def _build_estimate_columns() -> dict[str, Column]:
    oil_m1, oil_m2, oil_m3 = (F.coalesce(name, F.lit(0.0)) for name in EARLY_OIL)
    oil_m4 = F.when(oil_m3 > 0, MONTHLY_RETENTION_RATE * oil_m3).otherwise(
        MONTHLY_RETENTION_RATE**2 * oil_m2
    )
    oil_q1 = oil_m1 + oil_m2 + oil_m3
    oil_q2 = oil_m4 * (1 + MONTHLY_RETENTION_RATE + MONTHLY_RETENTION_RATE**2)
    perforated_ft = F.col("perforated_interval")
    estimates = {
        "cum_oil_3mo": oil_q1,
        "cum_oil_6mo": oil_q1 + oil_q2,
        "peak_monthly_oil": F.greatest(oil_m1, oil_m2, oil_m3),
        "decline_rate_m1_to_m6": clip(
            F.try_divide(oil_m1 - oil_q2 / 3, oil_m1), 0.0, 1.0
        ),
        "oil_per_perf_ft_m1": F.when(
            perforated_ft > 0, F.try_divide(oil_m1, perforated_ft)
        ),
    }
    return {name: F.when(oil_m1 > 0, value) for name, value in estimates.items()}
