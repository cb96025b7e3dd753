"""Decline curves: monthly oil by producing month at field, operator and reservoir level."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spudcast.columns import MONTH, OPERATOR, VOLUMES
from spudcast.functions.text import category_label, or_unknown
from spudcast.operators.quantiles import QUARTILES, exact_quantiles
from spudcast.operators.summaries import estimated_quantiles
from spudcast.production import cleaning

CURVE_MONTHS = 36

_OIL_QUARTILES = {"p25_oil": 0.25, "median_oil": 0.5, "p75_oil": 0.75}


def field_curve(reports: DataFrame) -> DataFrame:
    """Compute count, mean and exact quartiles of oil per producing month up to ``CURVE_MONTHS``."""
    rows = _curve_rows(reports)
    return as_curve(
        exact_quantiles(rows, [MONTH], "monthly_oil", QUARTILES, few_groups=True)
    )


def is_on_curve() -> Column:
    """Return a predicate matching the reports included in the decline curves."""
    is_valid_oil = cleaning.passes_rules(*VOLUMES, "producing_days", "production_type")
    return F.col(MONTH).between(1, CURVE_MONTHS) & is_valid_oil


def as_curve(quartiles: DataFrame) -> DataFrame:
    """Rename the exact quartile columns of monthly oil to match the decline curve schema."""
    renames = {
        "value_count": "report_count",
        "mean_value": "mean_oil",
        **dict(zip(QUARTILES, _OIL_QUARTILES)),
    }
    return quartiles.withColumnsRenamed(renames)


def operator_curves(reports: DataFrame) -> DataFrame:
    """Compute each operator's curve and the ratio of its median to the field median per month."""
    rows = _curve_rows(reports).withColumn(OPERATOR, or_unknown(OPERATOR))
    field_stats = exact_quantiles(
        rows, [MONTH], "monthly_oil", {"field_median": 0.5}, few_groups=True
    )
    median_per_month = F.broadcast(field_stats.select(MONTH, "field_median"))
    curves = as_curve(
        exact_quantiles(rows, [OPERATOR, MONTH], "monthly_oil", QUARTILES)
    )
    ratio = F.try_divide("median_oil", "field_median").alias("ratio_to_field")
    return curves.join(median_per_month, MONTH).select(*curves.columns, ratio)


def estimate_reservoir_curves(reports: DataFrame) -> DataFrame:
    """Compute each reservoir's curve with approximate quartiles, using one small shuffle."""
    reservoir = category_label("reservoir").alias("reservoir")
    return (
        _curve_rows(reports)
        .groupBy(reservoir, MONTH)
        .agg(
            F.count("*").alias("report_count"),
            F.avg("monthly_oil").alias("mean_oil"),
            *estimated_quantiles("monthly_oil", _OIL_QUARTILES),
        )
    )


def _curve_rows(reports: DataFrame) -> DataFrame:
    return reports.filter(is_on_curve())
