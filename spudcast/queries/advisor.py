"""Queries over the advisor's request log."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spudcast.advisor import estimates, extraction, forecasts, replay, replies, routing
from spudcast.advisor.glossary import DEFAULT_GLOSSARY, Glossary
from spudcast.columns import FEATURES
from spudcast.evaluation.forecaster import Forecaster, load_shared_transformers
from spudcast.evaluation.metrics import PREDICTED
from spudcast.features.encoder import Encoder
from spudcast.plans.advise import advise, write_briefs
from spudcast.production.wells import production_features
from spudcast.queries.inputs import clean_reports, raw_wells, scoring_config
from spudcast.session import run_concurrently
from spudcast.sources.run_store import RunStore
from spudcast.sources.scratch import scratch_path
from spudcast.sources.tables import (
    read_table,
    create_small_dataframe,
    table_path,
    write_table,
)

_OUTCOME = ("request_id", "route", "missing_fields", *forecasts.FORECAST_COLUMNS)


def advisor_forecasts(spark: SparkSession, folder: str) -> DataFrame:
    """Run the advisor job, returning each request's route and, if complete, forecast and band."""
    return _run_advisor(spark, folder).select(*_OUTCOME)


def advisor_forecasts_with_fallback(spark: SparkSession, folder: str) -> DataFrame:
    """Run the advisor job, falling back to the user's message when the LLM returned no JSON."""
    return _run_advisor(spark, folder, read_messages=True).select(
        *_OUTCOME, "parameter_source"
    )


def write_forecast_explanations(spark: SparkSession, folder: str) -> DataFrame:
    """Generate a plain-language answer to every message that is not blank or a command."""
    answers = _run_advisor(spark, folder).dropna(subset="answer")
    return answers.select("request_id", "session_id", "route", PREDICTED, "answer")


def explanation_briefs(spark: SparkSession, folder: str) -> DataFrame:
    """Return each forecast's stated and derived features, top importances and field benchmarks."""
    source_path = table_path(folder, "advisor_requests")
    output_path = scratch_path(spark, "briefs")
    return write_briefs(spark, scoring_config(spark, folder), source_path, output_path)


def parse_advisor_replies(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the LLM's replies into typed parameters; the written table keeps unparsed text."""
    parsed = replies.parse_replies(_read_requests(spark, folder))
    return write_table(parsed, scratch_path(spark, "replies")).drop("raw_reply")


def route_advisor_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Return each request's route and its missing required fields."""
    return routing.route_requests(_read_requests(spark, folder))


def derive_request_features(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate cumulative, peak and decline features from the monthly oil that a user provides."""
    parsed = replies.parse_replies(_read_requests(spark, folder))
    feature_replies = parsed.filter(F.col("reply_kind") == replies.HAS_FEATURES)
    return estimates.with_estimates(feature_replies).select(
        "request_id", *estimates.ESTIMATED_FEATURES
    )


def build_request_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Build the 18 input features that a saved model expects for each complete request."""
    routed = routing.route_requests(_read_requests(spark, folder), *replies.PARAMETERS)
    complete_requests = routed.filter(F.col("route") == routing.PREDICT)
    transformers = load_shared_transformers(RunStore(spark, folder))
    return forecasts.with_model_inputs(complete_requests, transformers).select(
        "request_id", *FEATURES
    )


def extract_parameters_from_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Extract well parameters from each user message, converted to feet, pounds and barrels."""
    return extraction.extract_parameters(
        _read_requests(spark, folder), _load_glossary(spark, folder)
    )


def read_free_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Extract parameters from free-text messages without a reply, using the folder's glossary."""
    glossary = DEFAULT_GLOSSARY.with_terms(read_table(spark, folder, "message_terms"))
    return extraction.extract_parameters(
        read_table(spark, folder, "advisor_messages"), glossary
    )


def audit_parser_replies(spark: SparkSession, folder: str) -> DataFrame:
    """Count how often the LLM dropped, changed or hallucinated a value, per parameter."""
    return extraction.audit_replies(
        _read_requests(spark, folder), _load_glossary(spark, folder)
    )


def serving_estimate_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest the features the advisor estimates from three months against actual values."""
    return estimates.backtest(production_features(clean_reports(spark, folder)))


def advisor_accuracy_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest the advisor on real wells given 0 to 3 months of oil, imputing zeros or medians."""
    config = scoring_config(spark, folder)
    loaders = [
        lambda: Forecaster.chosen(spark, config),
        lambda: raw_wells(spark, folder),
    ]
    forecaster, wells = run_concurrently(spark, loaders)
    if forecaster is None:
        return create_small_dataframe(spark, [], replay.ACCURACY_SCHEMA)
    return replay.accuracy_by_months_known(wells, forecaster)


def _load_glossary(spark: SparkSession, folder: str) -> Glossary:
    return DEFAULT_GLOSSARY.with_classes(
        Encoder.load(spark, table_path(folder, "saved_encoders"))
    )


def _read_requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "advisor_requests")


def _run_advisor(
    spark: SparkSession, folder: str, read_messages: bool = False
) -> DataFrame:
    config = replace(scoring_config(spark, folder), read_messages=read_messages)
    source_path = table_path(folder, "advisor_requests")
    return advise(spark, config, source_path, scratch_path(spark, "advisor"))
