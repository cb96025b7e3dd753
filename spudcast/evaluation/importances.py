"""Feature importance rankings."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spudcast.sources.tables import create_small_dataframe

NUM_REPORTED_FEATURES = 15
NUM_LOGGED_FEATURES = 10

_METRIC_PREFIX = "fi_"
_UNSAFE, _SAFE = " /", "__"


def rank_saved_importances(saved_models: DataFrame) -> DataFrame:
    """Rank every saved model's features, sorting within each row to avoid a shuffle."""
    sortable = F.transform(
        "importances", lambda x: F.struct(-x["importance"], x.alias("of"))
    )
    ranked = saved_models.select("run_id", F.posexplode(F.sort_array(sortable)))
    safe_name = F.concat(
        F.lit(_METRIC_PREFIX), F.translate("col.of.feature_name", _UNSAFE, _SAFE)
    )
    return ranked.select(
        "run_id",
        (F.col("pos") + 1).alias("importance_rank"),
        "col.of.*",
        F.when(F.col("pos") < NUM_LOGGED_FEATURES, safe_name).alias("metric_name"),
    )


def sort_features_by_importance(importances: Mapping[str, float]) -> list[str]:
    """Return feature names in descending order of importance, breaking ties by name."""
    return sorted(importances, key=lambda name: (-importances[name], name))


def build_importance_table(
    spark: SparkSession, importances: Mapping[str, float]
) -> DataFrame:
    """Return one model's ranked feature importances as a DataFrame."""
    names = sort_features_by_importance(importances)
    rows = [(name, importances[name], rank) for rank, name in enumerate(names, start=1)]
    schema = "feature_name string, importance double, importance_rank int"
    return create_small_dataframe(spark, rows, schema).coalesce(1)


def build_importance_metrics(importances: Mapping[str, float]) -> dict[str, float]:
    """Return the top feature importances, keyed by sanitized metric name for logging."""
    translation = str.maketrans(_UNSAFE, _SAFE)
    top_names = sort_features_by_importance(importances)[:NUM_LOGGED_FEATURES]
    return {
        _METRIC_PREFIX + name.translate(translation): importances[name]
        for name in top_names
    }
