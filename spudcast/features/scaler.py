"""Median imputation and standardization for numeric features."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spudcast.columns import NUMERIC_FEATURES
from spudcast.functions.statistics import is_non_constant
from spudcast.functions.text import lookup_value
from spudcast.operators.quantiles import column_quantiles
from spudcast.operators.reshape import VALUE, melt
from spudcast.sources.schemas import SCHEMAS
from spudcast.sources.tables import read_with_schema, create_small_dataframe


class ScalingParams(NamedTuple):
    """Fitted parameters for one feature. Statistics are None for a feature with no values."""

    missing_wells: int | None
    median: float | None
    mean: float | None
    scale: float | None


@dataclass(frozen=True)
class Scaler:
    """Standard scaler that applies per-feature parameters as literals, avoiding a join."""

    scalings: Mapping[str, ScalingParams]

    @classmethod
    def fit(
        cls, wells: DataFrame, features: Sequence[str] = NUMERIC_FEATURES
    ) -> "Scaler":
        """Fit exact medians, then the mean and population standard deviation after imputation."""
        medians = compute_feature_medians(wells, features)
        imputed = F.coalesce(VALUE, lookup_value(F.col("feature_name"), medians))
        is_constant = ~is_non_constant(VALUE)
        stats_df = (
            melt(wells, features, "feature_name")
            .groupBy("feature_name")
            .agg(
                F.count_if(F.isnull(VALUE)),
                F.when(is_constant, F.min(VALUE)).otherwise(F.avg(imputed)),
                F.when(is_constant, 1.0).otherwise(F.stddev_pop(imputed)),
            )
        )
        scalings = dict.fromkeys(features, ScalingParams(0, None, None, None))
        for name, null_count, mean, scale in stats_df.collect():
            scalings[name] = ScalingParams(null_count, medians.get(name), mean, scale)
        return cls(scalings)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Scaler":
        """Load a saved scaler. Medians are None if they were not saved."""
        stats_df = read_with_schema(spark, path, "saved_scaler")
        return cls(
            {name: ScalingParams(*params) for name, *params in stats_df.collect()}
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per feature, in the schema that ``load`` expects."""
        rows = [(name, *params) for name, params in self.scalings.items()]
        return create_small_dataframe(spark, rows, SCHEMAS["saved_scaler"]).coalesce(1)

    def with_medians_from(self, wells: DataFrame) -> "Scaler":
        """Return a copy with any missing medians computed from ``wells``."""
        missing = [
            name for name, params in self.scalings.items() if params.median is None
        ]
        medians = compute_feature_medians(wells, missing) if missing else {}
        updated = {
            name: self.scalings[name]._replace(median=medians[name]) for name in medians
        }
        return Scaler({**self.scalings, **updated})

    def transform(
        self, df: DataFrame, without_median: float | None = None
    ) -> DataFrame:
        """Standardize the features in ``df`` after imputing their nulls with the median."""
        scaled_columns = {}
        for name in [name for name in df.columns if name in self.scalings]:
            _, median, mean, scale = self.scalings[name]
            imputed = F.coalesce(
                name, F.lit(without_median if median is None else median)
            )
            scaled_columns[name] = (imputed - F.lit(mean)) / F.lit(scale)
        return df.withColumns(scaled_columns)


def compute_feature_medians(
    wells: DataFrame, features: Sequence[str]
) -> dict[str, float]:
    """Return the exact median of each feature with at least one non-null value."""
    medians = column_quantiles(wells, features, "feature_name", {"median": 0.5})
    return dict(medians.select("feature_name", "median").collect())
