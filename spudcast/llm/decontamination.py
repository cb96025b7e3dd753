"""Benchmark contamination detection using a prefix-filtered set similarity join.

Each benchmark item is split into sliding windows of words, each a set of positional shingles. A
window matches a document span of the same length if enough of its shingles occur at the same
offsets. If ``needed`` of ``n`` shingles must match, any ``n - needed + 1`` of them include a match,
so only that many of the rarest are used as join keys. Candidates are verified against the words.

Document texts are scanned once and never shuffled. A Bloom filter of the benchmark shingles gives
an upper bound on the overlap at each position, and the scan only emits passages where that bound
meets the threshold.

Words are runs of ASCII letters, digits and non-ASCII characters; only A to Z are lower-cased.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spudcast.llm.batches import map_values, to_utf8_bytes
from spudcast.llm.bloom import build_filter, might_contain
from spudcast.llm.documents import ROW_KEY, join_findings, text_key
from spudcast.llm.shingles import (
    hash_shingles,
    hash_words,
    split_normalised_words,
    mix_bits,
)
from spudcast.operators.joins import null_safe_join
from spudcast.operators.reshape import with_column_evaluated_once
from spudcast.operators.sizes import broadcast_if_fits, spread
from spudcast.sources.scratch import stage, stage_result

_PASSAGE_SCHEMA = "width int, first int, words array<string>, tokens array<bigint>"


@dataclass(frozen=True)
class MatchSettings:
    """Passage matching settings. An item shorter than ``window_words`` forms a single window.

    A ``containment`` of 1 requires an exact match of the window. A lower value is the fraction of
    its shingles that must match, which tolerates a few word substitutions.
    """

    window_words: int = 10
    shingle_words: int = 5
    containment: float = 1.0

    def __post_init__(self):
        if (
            min(self.window_words, self.shingle_words) < 1
            or not 0 < self.containment <= 1
        ):
            raise ValueError(
                "Sizes must be positive, and the containment above 0 and at most 1"
            )

    def shingles(self, width: int) -> int:
        """Return the number of shingles in a window of ``width`` words."""
        return max(width - self.shingle_words, 0) + 1

    def needed(self, width: int) -> int:
        """Return the minimum number of matching shingles for a window of ``width`` words."""
        return math.ceil(
            Fraction(self.containment).limit_denominator() * self.shingles(width)
        )

    def tokens(self, word_hashes: np.ndarray, width: int) -> np.ndarray:
        """Return a text's shingle hashes, salted with the window width."""
        shingle_hashes = hash_shingles(word_hashes, min(self.shingle_words, width))
        return mix_bits(shingle_hashes + np.uint64(width)).view(np.int64)


class _SearchResult(NamedTuple):
    """Per-document word counts, benchmark windows and verified matches."""

    scanned: DataFrame
    windows: DataFrame
    found: DataFrame

    def leaks(self) -> DataFrame:
        """Join matches to their item IDs. A phrase shared by several items yields a row for each."""
        item_phrases_df = broadcast_if_fits(self.windows.select("phrase", "item_id"))
        grouped = self.found.join(item_phrases_df, "phrase").groupBy(
            *ROW_KEY, "item_id", "start", "width"
        )
        return grouped.agg(F.max("containment").alias("containment"))


def find_leaks(
    docs_df: DataFrame, items_df: DataFrame, matching: MatchSettings = MatchSettings()
) -> DataFrame:
    """Return one row per document, position and benchmark item with a matching window.

    ``items_df`` has ``item_id`` and ``text``. Returns ``doc_id``, ``text_key``, ``item_id``,
    ``start`` and ``width`` (in document words), and ``containment``. Null texts in either input are
    treated as empty, and duplicate rows are counted once.
    """
    return stage_result(
        docs_df.sparkSession,
        lambda: _search_corpus(docs_df, items_df, matching).leaks(),
    )


def contamination_report(
    docs_df: DataFrame, items_df: DataFrame, matching: MatchSettings = MatchSettings()
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit`` (leaked words) and sorted ``item_ids`` per row.

    Each input row is evaluated on its own text, even if its ID is null or duplicated. Items with a
    null ID count towards ``n_hit`` but are omitted from ``item_ids``. Other columns are ignored.
    """

    def build_report() -> DataFrame:
        result = _search_corpus(docs_df, items_df, matching)
        spans = F.collect_set(F.struct("start", "width"))
        positions = F.transform(
            spans, lambda span: F.sequence(span.start, span.start + span.width - 1)
        )
        totals_df = (
            result.leaks()
            .groupBy(*ROW_KEY)
            .agg(
                F.size(F.array_distinct(F.flatten(positions))).alias("n_hit"),
                F.sort_array(F.collect_set("item_id")).alias("item_ids"),
            )
        )
        return null_safe_join(
            result.scanned, broadcast_if_fits(stage(totals_df)), ROW_KEY, "left"
        ).select(
            "doc_id",
            "n_words",
            F.coalesce("n_hit", F.lit(0)).cast("bigint").alias("n_hit"),
            F.coalesce("item_ids", F.array()).alias("item_ids"),
        )

    return stage_result(docs_df.sparkSession, build_report)


def drop_contaminated(
    docs_df: DataFrame, items_df: DataFrame, matching: MatchSettings = MatchSettings()
) -> DataFrame:
    """Drop rows with any benchmark match, leaving columns unchanged. Skips the item ID lookup."""
    contaminated_df = stage_result(
        docs_df.sparkSession,
        lambda: _search_corpus(docs_df, items_df, matching)
        .found.select(*ROW_KEY)
        .distinct(),
    )
    return join_findings(docs_df, contaminated_df, "left_anti")


def _search_corpus(
    docs_df: DataFrame, items_df: DataFrame, matching: MatchSettings
) -> _SearchResult:
    windows_df = stage(_build_item_windows(items_df, matching))
    widths = [width for (width,) in windows_df.select("width").distinct().collect()]
    bloom_filter = build_filter(windows_df.select(F.explode("tokens")))
    scan_col = map_values(
        partial(_scan, matching, widths, bloom_filter),
        to_utf8_bytes(),
        f"n_words bigint, stretches array<struct<{_PASSAGE_SCHEMA}>>",
    )
    scanned_df = spread(docs_df.select("doc_id", "text")).select(
        "doc_id", text_key(), scan_col.alias("scan")
    )
    scanned_df = stage(scanned_df.select(*ROW_KEY, "scan.*"))
    doc_shingles_df = _explode_shingles(scanned_df, matching)
    prefixes_df = broadcast_if_fits(
        stage(_select_prefix_shingles(windows_df, doc_shingles_df, matching))
    )
    matches_df = _verified(
        doc_shingles_df.join(prefixes_df, ["token", "width"]), matching
    )
    return _SearchResult(scanned_df.drop("stretches"), windows_df, matches_df)


def _build_item_windows(items_df: DataFrame, matching: MatchSettings) -> DataFrame:
    """Return one row per item and window, with its ``width``, text (``phrase``) and ``tokens``."""
    tokenised_col = map_values(
        partial(_tokenise_item, matching), to_utf8_bytes(), _PASSAGE_SCHEMA
    )
    tokenised_df = items_df.select("item_id", F.inline(F.array(tokenised_col))).filter(
        "width > 0"
    )
    width, start = F.col("width"), F.col("place")
    num_windows = F.size("words") - width + 1
    return (
        tokenised_df.withColumn("place", F.explode(F.sequence(F.lit(1), num_windows)))
        .select(
            "item_id",
            width,
            F.array_join(F.slice("words", start, width), " ").alias("phrase"),
            F.slice("tokens", start, F.size("tokens") - num_windows + 1).alias(
                "tokens"
            ),
        )
        .distinct()
    )


def _explode_shingles(scanned_df: DataFrame, matching: MatchSettings) -> DataFrame:
    """Return one row per passage shingle, with context words covering every window containing it."""
    passages_df = scanned_df.select(*ROW_KEY, F.inline("stretches"))
    shingles_df = passages_df.select(
        "*", F.posexplode("tokens").alias("place", "token")
    )
    shingle_index = F.col("place")
    lookback = F.least(
        shingle_index, F.lit(matching.shingles(matching.window_words) - 1)
    )
    return shingles_df.select(
        *ROW_KEY,
        "token",
        "width",
        (F.col("first") + shingle_index).alias("position"),
        lookback.alias("lead"),
        F.slice("words", shingle_index - lookback + 1, lookback + F.col("width")).alias(
            "context"
        ),
    )


def _select_prefix_shingles(
    windows_df: DataFrame, doc_shingles_df: DataFrame, matching: MatchSettings
) -> DataFrame:
    """Select each distinct window's rarest shingles by corpus frequency, with their ``offset``."""
    min_overlap_by_width = F.lit(
        [matching.needed(width) for width in range(matching.window_words + 1)]
    )
    window_shingles_df = (
        windows_df.drop("item_id")
        .distinct()
        .select(
            "phrase",
            "width",
            F.size("tokens").alias("shingles"),
            min_overlap_by_width[F.col("width")].alias("needed"),
            F.posexplode("tokens").alias("offset", "token"),
        )
    )
    frequencies_df = stage(doc_shingles_df.groupBy("token").count())
    rarity_rank = F.row_number().over(
        Window.partitionBy("phrase").orderBy("count", "token", "offset")
    )
    return (
        window_shingles_df.join(frequencies_df, "token", "left")
        .withColumn("rarity", rarity_rank)
        .filter("rarity <= shingles - needed + 1 AND count IS NOT NULL")
        .drop("rarity", "count")
    )


def _verified(candidates_df: DataFrame, matching: MatchSettings) -> DataFrame:
    """Apply the position and length filters, then keep candidates with enough exact overlap."""
    window_start = F.col("lead") - F.col("offset")
    width = F.col("width")
    aligned_df = candidates_df.filter(
        (window_start >= 0) & (window_start + width <= F.size("context"))
    ).withColumns(
        {
            "seen": F.slice("context", window_start + 1, width),
            "sought": F.split("phrase", " "),
        }
    )

    def is_shingle_match(position: Column) -> Column:
        shingle_size = F.lit(matching.shingle_words)
        return F.slice("seen", position, shingle_size) == F.slice(
            "sought", position, shingle_size
        )

    match_count = F.size(F.filter(F.sequence(F.lit(1), "shingles"), is_shingle_match))
    overlap = F.when(F.col("seen") == F.col("sought"), F.col("shingles")).otherwise(
        match_count
    )
    return (
        with_column_evaluated_once(aligned_df, "overlap", overlap)
        .filter("overlap >= needed")
        .select(
            *ROW_KEY,
            "phrase",
            width,
            (F.col("position") - F.col("offset")).alias("start"),
            (F.col("overlap") / F.col("shingles")).alias("containment"),
        )
    )


def _tokenise_item(matching: MatchSettings, text: bytes) -> tuple:
    words = split_normalised_words(text)
    width = min(len(words), matching.window_words)
    return width, 0, words, matching.tokens(hash_words(words), width)


def _scan(
    matching: MatchSettings, widths: list[int], known: np.ndarray, text: bytes
) -> tuple:
    """Return a text's word count and candidate passages.

    A passage merges consecutive windows that each have enough hits in the Bloom filter ``known``.
    """
    words = split_normalised_words(text)
    word_hashes = hash_words(words)
    passages = []
    for width in widths:
        tokens = matching.tokens(word_hashes, width)
        num_shingles = matching.shingles(width)
        cum_hits = np.concatenate([[0], np.cumsum(might_contain(known, tokens))])
        starts = np.flatnonzero(
            cum_hits[num_shingles:] - cum_hits[:-num_shingles] >= matching.needed(width)
        )
        if len(starts):
            for run in np.split(starts, np.flatnonzero(np.diff(starts) > 1) + 1):
                first, last = int(run[0]), int(run[-1])
                passage = (
                    words[first : last + width],
                    tokens[first : last + num_shingles],
                )
                passages.append((width, first, *passage))
    return len(words), passages
