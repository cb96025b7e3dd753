"""Forecast wells' first-year oil on Spark. Each command prints the first rows of its result."""

import logging
import sys
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from spudcast.config import FeaturePaths, load_config
from spudcast.evaluation.forecaster import Forecaster
from spudcast.evaluation.runs import SELECTION_METRIC, NoModelError
from spudcast.plans import (
    advise,
    deliver,
    evaluate,
    ingest,
    preprocess,
    screen,
    study,
    train,
)
from spudcast.production.deliveries import open_delivery
from spudcast.queries.catalog import QUERIES
from spudcast.session import build_session
from spudcast.sources.files import join_path
from spudcast.sources.reports import read_reports
from spudcast.sources.run_store import RunStore
from spudcast.sources.tables import write_table
from spudcast.streaming import advisor, backtests, production
from spudcast.streaming.feed import StreamRunner

_STREAMS = {
    "ingest": production.ingest_files,
    "first-years": production.track_first_years,
    "routes": advisor.count_routes,
    "sessions": advisor.track_sessions,
    "errors": backtests.track_daily_errors,
}
_TRIGGER_INTERVAL_HELP = (
    'keep running, with a batch at this interval, such as "1 minute"'
)
_RUN_HELP = "use this run instead of the experiment's best"
_APPLY_HELP = "apply the given encoders and scaler instead of fitting new ones"
_REUSE_HELP = "start from the written feature table, if there is one"


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. User errors exit with a message instead of a traceback."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("spudcast").setLevel(logging.INFO)
    try:
        config_path = vars(args).get("config")
        args.config = load_config(config_path) if config_path else None
        args.job(SparkSession.getActiveSession() or build_session(), args).show()
    except (NoModelError, ValueError, FileExistsError, FileNotFoundError) as error:
        sys.exit(f"spudcast: {error}")


def _ingest(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load CSV files into a typed table, quarantining malformed lines."""
    return ingest.ingest(spark, args.input, args.output, args.quarantine)


def _audit(spark: SparkSession, args: Namespace) -> DataFrame:
    """Audit every column listed in the CSV files' headers."""
    return ingest.audit_export(spark, args.input, args.output)


def _preprocess(spark: SparkSession, args: Namespace) -> DataFrame:
    """Build the feature table and its transformers from monthly reports in Parquet or CSV."""
    quarantine_path = args.quarantine or f"{args.output.rstrip('/')}_quarantine"
    report_path = args.report or f"{args.output.rstrip('/')}_report"
    paths = FeaturePaths(
        args.output, args.encoders, args.scaler, quarantine_path, report_path
    )
    return preprocess.preprocess(
        spark, args.input, paths, fit=not args.apply_saved
    ).table


def _study(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write all exploratory analysis tables."""
    return study.write_report(spark, args.input, args.output)


def _train(spark: SparkSession, args: Namespace) -> DataFrame:
    """Train the configured models, log their runs and tag the best."""
    return train.train_models(spark, args.config, args.reuse_features)


def _search(spark: SparkSession, args: Namespace) -> DataFrame:
    """Cross-validate hyperparameters, then train and save the best model."""
    return train.search_settings(spark, args.config, args.reuse_features)


def _evaluate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Score all current wells, or a feature table, with a run's model and report its errors."""
    return evaluate.evaluate(
        spark, args.config, args.output, args.run_id, args.test_data
    )


def _screen(spark: SparkSession, args: Namespace) -> DataFrame:
    """Rank the planned wells of a header table with a pre-drill model."""
    ranked = screen.screen(spark, args.config, args.input, args.output, args.run_id)
    return ranked.orderBy("screen_rank")


def _tag_best(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write a copy of the runs table with each experiment's best run tagged."""
    store = RunStore(spark, args.run_store)
    return evaluate.tag_best_runs(
        store, args.output, args.metric, not args.lower_is_better
    )


def _advise(spark: SparkSession, args: Namespace) -> DataFrame:
    """Generate forecasts for a table of requests."""
    return advise.advise(spark, args.config, args.input, args.output, args.run_id)


def _advise_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    """Generate forecasts for a stream of requests."""
    runner = StreamRunner(spark, args.input, args.output, args.every)
    forecaster = Forecaster.chosen(spark, args.config, args.run_id)
    return advisor.forecast_requests(runner, forecaster, args.config.benchmarks)


def _deliver(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge a CSV delivery into a production store and refresh the affected wells' features."""
    store = deliver.ProductionStore(spark, args.store)
    if args.start_from:
        store.load(
            read_reports(
                spark, args.start_from, join_path(args.store, "first_quarantine")
            )
        )
    store.merge(open_delivery(spark, args.input))
    store.refresh_features()
    store.compact()
    return store.features.read().groupBy("refresh_kind").count()


def _stream(spark: SparkSession, args: Namespace) -> DataFrame:
    """Keep tables up to date as files arrive; run again to resume."""
    return _STREAMS[args.name](StreamRunner(spark, args.input, args.output, args.every))


def _query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a single query on a data folder."""
    result = QUERIES[args.name](spark, args.data)
    return write_table(result, args.output) if args.output else result


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="spudcast", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, job: Callable, *path_flags: str) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for flag in path_flags:
            subparser.add_argument(flag, required=True, metavar="PATH")
        return subparser

    add_command("ingest", _ingest, "--input", "--output", "--quarantine")
    add_command("audit", _audit, "--input", "--output")
    subparser = add_command(
        "preprocess", _preprocess, "--input", "--output", "--encoders", "--scaler"
    )
    subparser.add_argument(
        "--quarantine", metavar="PATH", help="for malformed CSV lines"
    )
    subparser.add_argument(
        "--report", metavar="PATH", help="for the rows left after each stage"
    )
    subparser.add_argument("--apply-saved", action="store_true", help=_APPLY_HELP)
    add_command("study", _study, "--input", "--output")

    for name, job in (("train", _train), ("search", _search)):
        subparser = add_command(name, job, "--config")
        subparser.add_argument(
            "--reuse-features", action="store_true", help=_REUSE_HELP
        )
    subparser = add_command("evaluate", _evaluate, "--config", "--output")
    subparser.add_argument("--run-id", help=_RUN_HELP)
    subparser.add_argument(
        "--test-data", metavar="PATH", help="score this feature table"
    )
    subparser = add_command("tag-best", _tag_best, "--run-store", "--output")
    subparser.add_argument("--metric", default=SELECTION_METRIC)
    subparser.add_argument("--lower-is-better", action="store_true")

    for name, job in (("screen", _screen), ("advise", _advise)):
        add_command(name, job, "--config", "--input", "--output").add_argument(
            "--run-id", help=_RUN_HELP
        )
    subparser = add_command(
        "advise-stream", _advise_stream, "--config", "--input", "--output"
    )
    subparser.add_argument("--run-id", help=_RUN_HELP)
    subparser.add_argument("--every", help=_TRIGGER_INTERVAL_HELP)

    subparser = add_command("deliver", _deliver, "--input", "--store")
    subparser.add_argument(
        "--start-from", metavar="PATH", help="the reports to start a new store from"
    )
    subparser = add_command("stream", _stream, "--input", "--output")
    subparser.add_argument("name", choices=_STREAMS)
    subparser.add_argument("--every", help=_TRIGGER_INTERVAL_HELP)
    subparser = add_command("query", _query, "--data")
    subparser.add_argument(
        "name", choices=QUERIES, metavar="name", help="one of those below"
    )
    subparser.formatter_class = RawDescriptionHelpFormatter
    subparser.epilog = "\n".join(
        f"{name}\n    {query.__doc__}" for name, query in QUERIES.items()
    )
    subparser.add_argument(
        "--output", metavar="PATH", help="also write the result there"
    )
    return parser
