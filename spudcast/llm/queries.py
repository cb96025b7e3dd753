"""Queries that run the corpus operators on a data folder with production settings.

The folder contains the Parquet tables ``documents`` (doc_id, text, lang, source, n_chars),
``labels`` (doc_id, quality, toxic), ``pages`` (page_id, url, html) and ``benchmark``
(item_id, text).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spudcast.llm.decontamination import contamination_report
from spudcast.llm.identifiers import PATTERNS
from spudcast.llm.labels import is_held_out
from spudcast.llm.line_spread import remove_boilerplate
from spudcast.llm.main_text import extract_main_text
from spudcast.llm.near_duplicates import near_duplicate_groups
from spudcast.llm.ordinal import fit_ordinal, grade_texts
from spudcast.llm.packing import pack_documents
from spudcast.llm.quality_rules import judge_quality
from spudcast.llm.sanitisation import TERM, sanitise
from spudcast.llm.toxicity import REJECT_SCORE_THRESHOLD, learn_lexicon, score_toxicity
from spudcast.operators.sizes import spread
from spudcast.sources.tables import table_path

# Ordinal grades derived from a document's quality and toxic labels.
JUNK, ABUSIVE_PROSE, CLEAN_PROSE = range(3)


def read_corpus_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read all columns of a table in the data folder."""
    return spark.read.parquet(table_path(folder, table))


def training_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Return the labels, excluding the held-out set."""
    return read_corpus_table(spark, folder, "labels").filter(~is_held_out())


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity using a lexicon learned from the training labels."""
    docs = _read_texts(spark, folder)
    lexicon = learn_lexicon(docs, training_labels(spark, folder))
    return score_toxicity(spread(docs), lexicon).select(
        "doc_id",
        is_held_out().alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= REJECT_SCORE_THRESHOLD).cast("int").alias("predicted"),
        "toxic_hits",
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into 2048-token training sequences and return each piece's position."""
    return pack_documents(_read_texts(spark, folder))


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a near-duplicate group, identified by its smallest document ID."""
    groups = near_duplicate_groups(_read_texts(spark, folder))
    return groups.select("doc_id", "n_shingles", "component_id", "group_size")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's word counts, compression metrics and quality filter result."""
    return judge_quality(spread(_read_texts(spark, folder))).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *(
            "base_failed",
            "kept",
            "compression_ratio",
            "odd_chunk_share",
            "compression_fault",
        ),
    )


def page_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = spread(
        read_corpus_table(spark, folder, "pages").select("page_id", "url", "html")
    )
    n_chars = F.length("text").cast("bigint").alias("n_chars")
    return extract_main_text(pages).select("page_id", "url", "text", n_chars)


def texts_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Remove lines shared by ten or more sources from each document."""
    docs = read_corpus_table(spark, folder, "documents")
    return remove_boilerplate(docs).select("doc_id", "text", "n_removed")


def quality_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's expected grade (junk to clean prose) and prose probability."""
    docs = _read_texts(spark, folder)
    is_prose = F.col("quality") == 1
    is_toxic = F.col("toxic") == 1
    grade = (
        F.when(~is_prose, JUNK)
        .when(is_prose & is_toxic, ABUSIVE_PROSE)
        .when(is_prose & ~is_toxic, CLEAN_PROSE)
    )
    model = fit_ordinal(docs, training_labels(spark, folder).withColumn("grade", grade))
    return grade_texts(spread(docs), model, min_grade=ABUSIVE_PROSE).select(
        "doc_id",
        "kept",
        "expected_grade",
        "tail_probability",
        is_held_out().alias("held_out"),
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return the spans of each document's identifiers and of the terms that disclose them."""

    def filter_spans(kind: str) -> Column:
        return F.filter("spans", lambda span: span.kind == kind)

    def format_spans(*kinds: str) -> Column:
        spans = F.concat(*map(filter_spans, kinds))
        formatted = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(formatted, ",")

    return sanitise(spread(_read_texts(spark, folder))).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in PATTERNS
        ),
        F.sha2(format_spans(*PATTERNS), 256).alias("base_sha256"),
        format_spans(*PATTERNS, TERM).alias("spans"),
        F.size(filter_spans(TERM)).cast("bigint").alias("n_terms"),
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many words of each document overlap benchmark passages, and which items match."""
    items = read_corpus_table(spark, folder, "benchmark")
    item_list = F.array_join(F.sort_array(F.col("item_ids").cast("array<string>")), ",")
    return contamination_report(_read_texts(spark, folder), items).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(item_list, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def _read_texts(spark: SparkSession, folder: str) -> DataFrame:
    return read_corpus_table(spark, folder, "documents").select("doc_id", "text")
