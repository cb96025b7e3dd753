"""Streaming queries that process all available data in a source table and return the output."""

from pyspark.sql import DataFrame, SparkSession

from spudcast.evaluation.forecaster import Forecaster
from spudcast.queries.inputs import scoring_config
from spudcast.sources.scratch import scratch_path
from spudcast.sources.tables import table_path
from spudcast.streaming import advisor, backtests, production
from spudcast.streaming.feed import StreamRunner


def stream_production_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the delivered files and return each file's line counts by ingestion status."""
    return production.ingest_files(
        _create_stream_runner(spark, folder, "production_files")
    )


def stream_first_year_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Track each well's running first-year oil total and its eligibility for training."""
    return production.track_first_years(
        _create_stream_runner(spark, folder, "monthly_production")
    )


def stream_advisor_forecasts(spark: SparkSession, folder: str) -> DataFrame:
    """Return one forecast per complete request, using the best model as of stream startup."""
    config = scoring_config(spark, folder)
    runner = _create_stream_runner(spark, folder, "advisor_requests")
    return advisor.forecast_requests(
        runner, Forecaster.chosen(spark, config), config.benchmarks
    )


def stream_advisor_route_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count requests and sessions per hourly window and route."""
    return advisor.count_routes(
        _create_stream_runner(spark, folder, "advisor_requests")
    )


def stream_session_history(spark: SparkSession, folder: str) -> DataFrame:
    """Count each session's resets and its conversation turns since the latest reset."""
    return advisor.track_sessions(
        _create_stream_runner(spark, folder, "advisor_requests")
    )


def stream_prediction_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate prediction errors by run, split and day."""
    return backtests.track_daily_errors(
        _create_stream_runner(spark, folder, "run_predictions")
    )


def _create_stream_runner(spark: SparkSession, folder: str, table: str) -> StreamRunner:
    return StreamRunner(spark, table_path(folder, table), scratch_path(spark, "stream"))
