"""Tests that jobs tolerate task failures and invalid UTF-8. All texts and corruption are synthetic."""

from collections.abc import Iterator

import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spudcast.llm.decontamination import contamination_report
from spudcast.llm.line_spread import remove_boilerplate
from spudcast.llm.main_text import extract_main_text
from spudcast.llm.near_duplicates import near_duplicate_groups
from spudcast.llm.packing import pack_documents
from spudcast.llm.quality_rules import judge_quality
from spudcast.llm.sanitisation import sanitise
from spudcast.llm.toxicity import score_toxicity
from spudcast.sources import scratch
from tests.llm.corpus import documents, generate_text

ITEMS_SCHEMA = "item_id bigint, text string"


def leaks(docs: DataFrame) -> DataFrame:
    benchmark = documents(
        docs.sparkSession,
        [(1, generate_text(2, 12)), (2, "caf\ufffd idiot")],
        ITEMS_SCHEMA,
    )
    return contamination_report(docs, benchmark)


def articles(docs: DataFrame) -> DataFrame:
    return extract_main_text(docs.select(F.col("text").alias("html"))).select(
        F.length("text")
    )


def collect_sorted_strings(df: DataFrame) -> list[str]:
    return sorted(map(str, df.collect()))


@pytest.mark.parametrize(
    "operator",
    [remove_boilerplate, near_duplicate_groups, leaks, sanitise, pack_documents],
)
def test_results_are_unchanged_after_write_task_retries(spark, monkeypatch, operator):
    texts = [
        f"{generate_text(n % 8, 90)} user{n % 16}@example.org\nAll rights reserved"
        for n in range(24)
    ]
    rows = [(n, text, f"site {n}") for n, text in enumerate(texts)]
    docs = documents(spark, rows, "doc_id bigint, text string, source string")
    expected = collect_sorted_strings(operator(docs))
    original_write = scratch._written
    retry_count = spark.sparkContext.accumulator(0)

    def fail_first_attempt(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("The task was lost")
        retry_count.add(1)

    def write_with_task_failures(df: DataFrame, path: str) -> DataFrame:
        return original_write(df.mapInArrow(fail_first_attempt, df.schema), path)

    monkeypatch.setattr(scratch, "_written", write_with_task_failures)
    assert collect_sorted_strings(operator(docs)) == expected
    assert retry_count.value > 0


@pytest.mark.parametrize(
    "operator", [score_toxicity, judge_quality, articles, leaks, pack_documents]
)
def test_invalid_utf8_is_decoded_as_replacement_character(spark, operator):
    def run_operator(content: bytes) -> list[str]:
        binary_df = documents(spark, [(1, content)], "doc_id bigint, text binary")
        docs = binary_df.withColumn("text", F.col("text").cast("string"))
        return collect_sorted_strings(operator(docs).drop("text"))

    assert run_operator(b"caf\xe9 idiot") == run_operator("caf\ufffd idiot".encode())
