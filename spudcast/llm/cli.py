"""Run one corpus job on Spark. Outputs must not exist yet, so nothing is ever overwritten."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from spudcast.llm import queries
from spudcast.llm.arc import read_arc
from spudcast.llm.warc import convert_to_warc
from spudcast.session import build_session
from spudcast.sources import files

_QUERIES = {
    "articles": queries.page_articles,
    "quality-rules": queries.quality_verdicts,
    "quality-grades": queries.quality_grades,
    "toxicity": queries.toxicity_scores,
    "boilerplate": queries.texts_without_boilerplate,
    "near-duplicates": queries.near_duplicate_components,
    "contamination": queries.benchmark_contamination,
    "personal-data": queries.personal_data_spans,
    "pack": queries.packed_pieces,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand, failing fast if an output path already exists."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session("corpus")
    for path in filter(None, [args.output, vars(args).get("problems")]):
        if files.exists(spark, path):
            parser.error(f"{path} exists already")
    args.job(spark, args)


def _write_query(
    query: Callable[[SparkSession, str], DataFrame],
    spark: SparkSession,
    args: Namespace,
) -> None:
    query(spark, args.data).write.parquet(args.output)


def _convert(spark: SparkSession, args: Namespace) -> None:
    """Convert ARC files to WARC, and list the records that were damaged."""
    convert_to_warc(read_arc(spark, args.archives), args.output).write.parquet(
        args.problems
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="python -m spudcast.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, query in _QUERIES.items():
        subparser = subparsers.add_parser(name, help=query.__doc__)
        subparser.add_argument("data", help="the folder with the corpus tables")
        subparser.add_argument("output", help="where to write the result as Parquet")
        subparser.set_defaults(job=partial(_write_query, query))
    subparser = subparsers.add_parser("convert", help=_convert.__doc__)
    subparser.add_argument(
        "archives", help="an ARC file, a folder of them or a pattern"
    )
    subparser.add_argument("output", help="the folder for the WARC files")
    subparser.add_argument(
        "problems", help="where to list the damaged records as Parquet"
    )
    subparser.set_defaults(job=_convert)
    return parser
