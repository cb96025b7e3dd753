"""Advisor job: generate one answer for each logged request."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from spudcast.advisor import answers, extraction, forecasts, replies, routing
from spudcast.advisor.briefs import briefs
from spudcast.advisor.estimates import with_estimates
from spudcast.advisor.glossary import DEFAULT_GLOSSARY
from spudcast.config import Config
from spudcast.evaluation.forecaster import Forecaster
from spudcast.session import run_concurrently
from spudcast.sources.files import require_disjoint_paths
from spudcast.sources.scratch import stage
from spudcast.sources.tables import read_with_schema, write_table, write_tables

log = logging.getLogger(__name__)


def advise(
    spark: SparkSession,
    config: Config,
    input_path: str,
    output_dir: str,
    run_id: str | None = None,
) -> DataFrame:
    """Route, forecast and explain the requests at ``input_path``; return the written answers.

    Uses the model from ``run_id``, defaulting to the experiment's best run. Writes ``answers`` and
    ``unparsed_replies`` to ``output_dir``. Unparsed replies are included even when parameters were
    extracted from the message as a fallback.
    """
    require_disjoint_paths(spark, input_path, output_dir)
    forecaster, routed_df = _stage_routed_requests(spark, config, input_path, run_id)
    forecast_df = forecasts.with_forecast(
        routed_df.drop("raw_reply"), forecaster, config.benchmarks
    )
    answer = answers.answer(_importances(forecaster), config.benchmarks)
    outputs = {
        "answers": lambda: with_estimates(forecast_df).withColumn("answer", answer),
        "unparsed_replies": lambda: replies.get_unparsed_replies(routed_df),
    }
    written_tables = write_tables(spark, outputs, output_dir)
    if unparsed_count := written_tables["unparsed_replies"].count():
        log.warning(
            "%d replies were not JSON; their text is kept under %s",
            unparsed_count,
            output_dir,
        )
    return written_tables["answers"]


def write_briefs(
    spark: SparkSession,
    config: Config,
    input_path: str,
    output_path: str,
    run_id: str | None = None,
) -> DataFrame:
    """Write and return the supporting facts needed to explain each forecast."""
    require_disjoint_paths(spark, input_path, output_path)
    forecaster, routed_df = _stage_routed_requests(spark, config, input_path, run_id)
    forecast_df = forecasts.with_forecast(routed_df, forecaster, config.benchmarks)
    return write_table(
        briefs(forecast_df, _importances(forecaster), config.benchmarks), output_path
    )


def _stage_routed_requests(
    spark: SparkSession, config: Config, input_path: str, run_id: str | None
) -> tuple[Forecaster | None, DataFrame]:
    """Return the forecaster, if any, and the staged requests with their routes and parameters."""
    requests_df = read_with_schema(spark, input_path, "advisor_requests")
    if not config.read_messages:
        routed_df = routing.route_requests(
            requests_df, *replies.PARAMETERS, replies.raw_reply()
        )
        tasks = [
            lambda: Forecaster.chosen(spark, config, run_id),
            lambda: stage(routed_df),
        ]
        return tuple(run_concurrently(spark, tasks))
    glossary = DEFAULT_GLOSSARY.with_reservoirs(config.known_reservoirs)
    if forecaster := Forecaster.chosen(spark, config, run_id):
        glossary = glossary.with_classes(forecaster.transformers.encoder)
    filled_df = extraction.with_fallback_replies(requests_df, glossary)
    routed_df = routing.route_requests(
        filled_df, *replies.PARAMETERS, "raw_reply", "parameter_source"
    )
    return forecaster, stage(routed_df)


def _importances(forecaster: Forecaster | None) -> Mapping[str, float]:
    return forecaster.model.importances if forecaster else {}
