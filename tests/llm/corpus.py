"""Helpers for building small synthetic test corpora."""

import random
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spudcast.sources.tables import create_small_dataframe

DOCUMENTS_SCHEMA = "doc_id bigint, text string"
VOCABULARY = [
    "".join(parts)
    for parts in product("bdfgkmnprstvz", "aeou", "bdgkmnprstvz", "aeoué")
]

# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "text_key",
    "row",
    "count",
    "first",
    "doc",
    "finding",
    "node",
    "spans",
    "site",
    "a.b",
)


def words(seed: int, count: int) -> list[str]:
    return random.Random(seed).choices(VOCABULARY, k=count)


def generate_text(seed: int, word_count: int) -> str:
    return " ".join(words(seed, word_count))


def documents(spark: SparkSession, rows, schema: str = DOCUMENTS_SCHEMA) -> DataFrame:
    return create_small_dataframe(spark, rows, schema)


def create_numbered_documents(spark: SparkSession, texts) -> DataFrame:
    return documents(spark, enumerate(texts))


def with_conflicting_columns(df: DataFrame, *extra_cols: str) -> DataFrame:
    return df.select(
        "*",
        *(F.lit("mine").alias(name) for name in (*CONFLICTING_COLUMNS, *extra_cols))
    )


def collect_sorted_by_id(df: DataFrame) -> list:
    return sorted(df.collect(), key=lambda row: (row[0] is None, row[0]))
