"""From raw documents to packed training sequences, in five stages.

Each stage takes a SparkSession, the previous stage's output and the data directory. All stages
except the last preserve the input columns.

    spark-submit corpus_pipeline.py DATA_FOLDER OUTPUT
"""

from argparse import ArgumentParser
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from spudcast.llm.decontamination import drop_contaminated
from spudcast.llm.line_spread import strip_boilerplate
from spudcast.llm.near_duplicates import drop_near_duplicates
from spudcast.llm.packing import pack_documents
from spudcast.llm.queries import read_corpus_table, training_labels
from spudcast.llm.toxicity import drop_toxic, learn_lexicon
from spudcast.session import build_session
from spudcast.sources.files import exists
from spudcast.sources.scratch import stage_result


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a lexicon learned from the labels. Null texts are kept."""
    return drop_toxic(docs, learn_lexicon(docs, training_labels(spark, sf_dir)))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate boilerplate lines shared by many sources and drop documents left empty."""
    return strip_boilerplate(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest-id document per near-duplicate group. Texts with no words are not grouped."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an entire benchmark item or any of its word 10-grams."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all document chunks into sequences. A null text yields only the end token."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", toxicity),
    ("line_dedup", line_dedup),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""

    def run_stages() -> DataFrame:
        docs = read_corpus_table(spark, sf_dir, "documents")
        for _, stage_fn in STAGES:
            docs = stage_result(spark, partial(stage_fn, spark, docs, sf_dir))
        return docs

    return stage_result(spark, run_stages)


if __name__ == "__main__":
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data", help="the folder with documents, labels and benchmark")
    parser.add_argument("output", help="a new folder for the packed pieces")
    args = parser.parse_args()
    session = build_session("corpus_pipeline")
    if exists(session, args.output):
        parser.error(f"{args.output} exists already")
    run(session, args.data).write.parquet(args.output)
