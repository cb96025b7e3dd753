"""Detect near-duplicate documents by the Jaccard similarity of their word shingles.

Text is split on ASCII whitespace, and A to Z are lower-cased. Each document is represented by the
set of its 64-bit shingle hashes; a text with too few words forms a single shingle. Two documents
match if the Jaccard similarity of their sets reaches the threshold. There are no false negatives.

Identical sets are deduplicated before the join, and most of the rest are pruned: by the pigeonhole
principle, a set has no match if its number of unique segment subsets exceeds the number of tokens
by which similar sets may differ.
"""

from functools import partial

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spudcast.llm.batches import map_values, to_utf8_bytes
from spudcast.llm.documents import ROW_KEY, join_findings, text_key
from spudcast.llm.segments import Scheme, parity_sketch
from spudcast.llm.set_join import find_similar_groups, find_similar_pairs
from spudcast.llm.shingles import hash_shingles, hash_words
from spudcast.operators.sizes import spread
from spudcast.sources.scratch import stage, stage_result

SHINGLE_WORDS = 5
THRESHOLD = 0.8

_SUMMARY_SCHEMA = """
    n_shingles long, fingerprint binary,
    bands array<struct<band long, owner long, tolerance long>>, subsets array<array<long>>"""
_CLASS_COLUMNS = ("fingerprint", "first", "group_size")
_SHINGLE_SET_SCHEMA = "size bigint, tokens array<bigint>, sketch array<bigint>"


def near_duplicate_groups(
    docs: DataFrame, threshold: float = THRESHOLD, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Assign each input row to a near-duplicate group (a connected component of matching pairs).

    Returns ``doc_id``, ``text_key``, ``n_shingles``, ``component_id`` (the group's smallest id),
    ``group_size`` (its row count) and ``is_first`` (true for the document with that id).

    A null text or one without words has no shingles and matches nothing. Each row is compared by
    its own text, even if its id is duplicated, and rows with the same id and text get identical
    results. Null ids sort last, so a group's id is null only if all of its ids are. Other columns
    are ignored.
    """
    scheme = Scheme.of(threshold)
    texts = spread(docs.select("doc_id", "text"))
    return stage_result(
        docs.sparkSession,
        partial(_assign_duplicate_groups, texts, scheme, shingle_words),
    )


def find_near_duplicate_pairs(
    docs: DataFrame, threshold: float = THRESHOLD, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return matching pairs of distinct sets: ``doc_id``, the larger ``other_id`` and ``jaccard``.

    Documents with identical sets are represented by their smallest id. A large group of near
    duplicates produces very many pairs, which ``near_duplicate_groups`` avoids materialising.
    """
    scheme = Scheme.of(threshold)

    def build_pairs() -> DataFrame:
        *_, shingle_sets = _screen_candidates(
            spread(docs.select("doc_id", "text")), scheme, shingle_words
        )
        representatives = shingle_sets.select("node", "first")
        pairs = find_similar_pairs(shingle_sets, scheme).join(representatives, "node")
        return pairs.join(representatives.toDF("other", "second"), "other").select(
            F.least("first", "second")["doc_id"].alias("doc_id"),
            F.greatest("first", "second")["doc_id"].alias("other_id"),
            "jaccard",
        )

    return stage_result(docs.sparkSession, build_pairs)


def drop_near_duplicates(
    docs: DataFrame, threshold: float = THRESHOLD, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group, preserving all columns.

    Documents without words are retained, except that rows with the same id and text are
    deduplicated.
    """
    groups = near_duplicate_groups(docs, threshold, shingle_words).filter(
        "group_size > 1"
    )
    key_counts = groups.groupBy(*ROW_KEY, "is_first").count()
    duplicate_keys = stage(key_counts.filter(~F.col("is_first") | (F.col("count") > 1)))
    unique_docs = join_findings(docs, duplicate_keys.select(*ROW_KEY), "left_anti")
    repeated_docs = join_findings(
        docs, duplicate_keys.filter("is_first").select(*ROW_KEY), "left_semi"
    )
    deduplicated = repeated_docs.groupBy("doc_id", text_key()).agg(
        F.first(F.struct("doc.*")).alias("row")
    )
    return unique_docs.union(deduplicated.select("row.*"))


def shingle_set(text: bytes, shingle_words: int) -> np.ndarray:
    """Return the sorted, distinct shingle hashes of a UTF-8 text."""
    word_hashes = hash_words(text.lower().split())
    if not len(word_hashes):
        return word_hashes
    hashes = np.sort(hash_shingles(word_hashes, min(shingle_words, len(word_hashes))))
    return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])


def _dedup_sort_key() -> Column:
    return F.struct(F.isnull("doc_id").alias("unnamed"), *ROW_KEY)


def _screen_candidates(
    docs: DataFrame, scheme: Scheme, shingle_words: int
) -> tuple[DataFrame, ...]:
    """Return row summaries, equivalence classes of identical sets, and candidate sets to join."""
    summary = map_values(
        partial(_summarise_text, scheme, shingle_words),
        to_utf8_bytes(),
        _SUMMARY_SCHEMA,
    )
    # A document without words is fingerprinted by its row key, so it forms its own class.
    fallback_fingerprint = F.to_json(F.struct(*ROW_KEY)).cast("binary")
    summaries = stage(
        docs.select("doc_id", text_key(), summary.alias("summary"))
        .select(*ROW_KEY, "summary.*")
        .withColumn("fingerprint", F.coalesce("fingerprint", fallback_fingerprint))
    )
    classes = stage(
        summaries.groupBy("fingerprint", "bands").agg(
            F.min(_dedup_sort_key()).alias("first"), F.count("*").alias("group_size")
        )
    )
    shingle_sets = stage(
        _load_shingle_sets(
            docs, stage(_find_candidate_classes(classes, summaries)), shingle_words
        )
    )
    return summaries, classes, shingle_sets


def _assign_duplicate_groups(
    docs: DataFrame, scheme: Scheme, shingle_words: int
) -> DataFrame:
    summaries, classes, shingle_sets = _screen_candidates(docs, scheme, shingle_words)
    candidate_groups = stage(
        _resolve_class_groups(shingle_sets, find_similar_groups(shingle_sets, scheme))
    )
    groups = (
        classes.drop("bands")
        .join(candidate_groups, "fingerprint", "left_anti")
        .union(candidate_groups)
    )
    return summaries.join(groups, "fingerprint").select(
        *ROW_KEY,
        "n_shingles",
        F.col("first.doc_id").alias("component_id"),
        "group_size",
        (_dedup_sort_key() == F.col("first")).alias("is_first"),
    )


def _find_candidate_classes(classes: DataFrame, summaries: DataFrame) -> DataFrame:
    """Return the classes that may have a match, with the ``bands`` that could not be pruned."""
    per_band = summaries.select("bands.owner", F.posexplode("subsets"))
    subsets = per_band.select(
        F.expr("owner[pos] AS owner"), F.explode("col").alias("signature")
    )
    signature_owners = subsets.groupBy("signature").agg(
        F.min("owner").alias("owner"), F.max("owner").alias("last_owner")
    )
    unique_counts = (
        signature_owners.filter("owner = last_owner").groupBy("owner").count()
    )
    # If the owner hashes of two classes collide, their combined count is unsafe for pruning.
    is_unique_owner = F.count("*").over(Window.partitionBy("owner")) == 1
    return (
        classes.select(*_CLASS_COLUMNS, F.inline("bands"))
        .join(unique_counts, "owner", "left")
        .withColumn(
            "alone",
            is_unique_owner & (F.coalesce("count", F.lit(0)) > F.col("tolerance")),
        )
        .filter("NOT alone")
        .groupBy(*_CLASS_COLUMNS)
        .agg(F.collect_list("band").alias("bands"))
        .select("*", "first.doc_id", "first.text_key")
    )


def _load_shingle_sets(
    docs: DataFrame, classes: DataFrame, shingle_words: int
) -> DataFrame:
    """Re-read the first document of each class to compute its full shingle set."""
    texts = join_findings(docs, classes, "inner").select(
        *_CLASS_COLUMNS, "bands", "text"
    )
    shingle_record = map_values(
        partial(_build_shingle_record, shingle_words),
        to_utf8_bytes(),
        _SHINGLE_SET_SCHEMA,
    )
    return (
        texts.dropDuplicates(["fingerprint"])
        .withColumns({"set": shingle_record, "node": F.monotonically_increasing_id()})
        .select("node", *_CLASS_COLUMNS, "bands", "set.*")
    )


def _resolve_class_groups(shingle_sets: DataFrame, roots: DataFrame) -> DataFrame:
    """Return the first document and total size of each candidate class's group."""
    members = shingle_sets.join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
    groups = members.groupBy("root").agg(
        F.min("first").alias("first"), F.sum("group_size").alias("group_size")
    )
    return (
        members.select("fingerprint", "root").join(stage(groups), "root").drop("root")
    )


def _summarise_text(scheme: Scheme, shingle_words: int, text: bytes) -> tuple:
    """Build a ``_SUMMARY_SCHEMA`` record. Identical sets get the same owner hash in each band."""
    tokens = shingle_set(text, shingle_words)
    if not (size := len(tokens)):
        return 0, None, [], []
    fingerprint = xxhash.xxh3_128_digest(tokens)
    bands = scheme.bands(size)
    band_records = [
        (
            band,
            xxhash.xxh3_64_intdigest(fingerprint, band) - 2**63,
            scheme.tolerance_in(band, size),
        )
        for band in bands
    ]
    return (
        size,
        fingerprint,
        band_records,
        [scheme.subsets(tokens, band)[0].view(np.int64) for band in bands],
    )


def _build_shingle_record(shingle_words: int, text: bytes) -> tuple:
    tokens = shingle_set(text, shingle_words)
    return len(tokens), tokens.view(np.int64), parity_sketch(tokens)
