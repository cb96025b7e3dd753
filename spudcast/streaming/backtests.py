"""Streaming error metrics for backtest predictions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spudcast.columns import SPLIT
from spudcast.evaluation.backtests import convert_to_barrels
from spudcast.evaluation.metrics import ACTUAL, PREDICTED, error_metrics
from spudcast.streaming.feed import StreamRunner, once


def track_daily_errors(feed: StreamRunner) -> DataFrame:
    """Upsert ``daily_errors`` per run, split and date; late rows count toward their score date."""
    keys = ["run_id", SPLIT, "score_date"]
    barrels_df = convert_to_barrels(feed.rows("run_predictions"))
    dated_df = barrels_df.withColumn("score_date", F.to_date("scored_at"))
    deduped_df = once(
        dated_df.select("prediction_id", *keys, ACTUAL, PREDICTED), ["prediction_id"]
    )
    metrics_df = deduped_df.groupBy(*keys).agg(
        F.count("*").alias("predictions"), *error_metrics("mae", "rmse", "mape")
    )
    return feed.upsert(metrics_df, "daily_errors", keys)
