"""Quality filters based on word statistics and compression ratios.

The zstandard compression ratio of prose depends mostly on its length. Repetitive text compresses
much better, and encoded or random text much worse. The ratio is computed for the whole text, to
detect long-range repetition, and for fixed-size chunks, to detect junk that would be averaged out.

The acceptable range is fitted to the corpus: each text is compared with the median and standard
deviation of its peer group, the texts with the same script and a similar length.
"""

import math
import unicodedata
from collections import Counter
from functools import partial

import numpy as np
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spudcast.llm.batches import map_values, to_utf8_bytes
from spudcast.llm.documents import text_key
from spudcast.llm.shingles import coverage_mask, hash_shingles, hash_words
from spudcast.sources.scratch import scratch_scope, stage

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW_WORDS = 8

# Corpus-independent (min, max) ratio of compressed to raw size for prose, keyed by length in bytes.
# Limits are interpolated on a log scale between lengths and held constant beyond the last one.
RATIO_BANDS = {
    16: (0.00, 10.0),
    64: (0.50, 1.30),
    128: (0.42, 1.10),
    256: (0.36, 0.98),
    512: (0.31, 0.86),
    1024: (0.27, 0.75),
    4096: (0.20, 0.70),
    16384: (0.16, 0.66),
    65536: (0.13, 0.63),
}
CHUNK_BYTES = 1024
MAX_OUTLIER_CHUNK_FRACTION = 0.3

MIN_GROUP_SIZE = 30
# Names and numbers make good prose compress worse, so the margin above the median is wider.
SPREADS_BELOW, SPREADS_ABOVE = 3, 8

# Maps each peer group to its (min, max) compression ratio.
Limits = dict[str, tuple[float, float]]

# Length band widths on a log2 scale. The narrowest band with enough peers is used.
_BAND_WIDTHS = (0.25, 0.5, 1, 2)
# Minimum standard deviation as a fraction of the median, so very uniform groups keep some margin.
_MIN_SPREAD = 0.015
_NORMAL_IQR = 1.349
_MIN_SCRIPT_FRACTION = 0.01
_ASCII = bytes(range(0x80))
_ZSTD_LEVEL = 3
_SYMBOLS = b"#*$%&|<>"
# Whitespace and UTF-8 continuation bytes.
_UNCOUNTED_BYTES = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))
_COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def judge_quality(docs: DataFrame) -> DataFrame:
    """Add or replace the word count and compression columns, and ``kept`` (both checks pass).

    Null text is treated as empty and fails as too short. Texts are read twice but never shuffled.
    """
    checked_docs = with_compression_verdict(with_word_counts(docs))
    return checked_docs.withColumn(
        "kept", ~F.col("base_failed") & F.isnull("compression_fault")
    )


def with_word_counts(docs: DataFrame) -> DataFrame:
    """Add word statistics for the whole text, splitting on ASCII whitespace.

    - ``n_words``: number of words.
    - ``word_chars``: code points in words.
    - ``n_symbols``: occurrences of the characters ``#*$%&|<>``.
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: words covered by a repeated 8-gram.
    - ``base_failed``: whether the text is too short or too repetitive.
    """
    counts = map_values(
        _word_counts,
        to_utf8_bytes(),
        ", ".join(f"{name} long" for name in _COUNT_COLUMNS),
    )
    n_words = counts["n_words"]
    failed = (n_words < MIN_WORDS) | (
        100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * n_words
    )
    return docs.withColumns(
        {name: counts[name] for name in _COUNT_COLUMNS} | {"base_failed": failed}
    )


def with_compression_verdict(docs: DataFrame) -> DataFrame:
    """Add the ``compression_ratio``, ``odd_chunk_share`` and ``compression_fault`` columns.

    The fault is ``repetitive`` or ``incompressible`` if the overall ratio is out of range for the
    text's length, ``odd_chunks`` if too many chunks are outliers, and null otherwise. Ranges are
    inclusive and come from ``RATIO_BANDS``, narrowed by ``fit_compression_limits`` where there are
    enough peers. Empty text has a null ratio, and text shorter than a chunk has no outlier chunks.
    """
    fields = {
        "compression_ratio": "double",
        "odd_chunk_share": "double",
        "compression_fault": "string",
    }
    schema = ", ".join(f"{name} {dtype}" for name, dtype in fields.items())
    verdict = map_values(
        partial(_evaluate_compression, fit_compression_limits(docs)),
        to_utf8_bytes(),
        schema,
    )
    return docs.withColumns({name: verdict[name] for name in fields})


def fit_compression_limits(docs: DataFrame) -> Limits:
    """Fit ratio limits for each peer group with at least ``MIN_GROUP_SIZE`` distinct texts.

    Uses the deduplicated texts that pass the word rules and ``RATIO_BANDS``. The standard deviation
    is estimated from the interquartile range, which is robust to a minority of junk texts.
    """
    ratios = map_values(
        _compute_group_ratios,
        to_utf8_bytes(),
        "array<struct<peers string, ratios array<double>>>",
    )
    text_metrics = with_word_counts(docs.select("text")).select(
        text_key(), "base_failed", ratios.alias("found")
    )
    with scratch_scope(docs.sparkSession):
        group_stats = (
            stage(text_metrics)
            .filter(~F.col("base_failed"))
            .distinct()
            .select(F.inline("found"))
            .select("peers", F.posexplode("ratios").alias("place", "ratio"))
            .groupBy("peers")
            .agg(
                F.percentile("ratio", [0.25, 0.5, 0.75]).alias("quartiles"),
                F.count_if(F.col("place") == 0).alias("texts"),
            )
            .filter(F.col("texts") >= MIN_GROUP_SIZE)
            .collect()
        )
    return {row.peers: _limits_from_quartiles(*row.quartiles) for row in group_stats}


def _limits_from_quartiles(q1: float, median: float, q3: float) -> tuple[float, float]:
    stddev = max((q3 - q1) / _NORMAL_IQR, _MIN_SPREAD * median)
    return median - SPREADS_BELOW * stddev, median + SPREADS_ABOVE * stddev


def _compute_group_ratios(text: bytes) -> list[tuple[str, list[float]]]:
    """Return the compression ratios that a text contributes to each of its peer groups.

    Ratios are rounded so that computing quartiles takes little memory regardless of group size.
    """
    if not text:
        return []
    ratio, chunk_ratios = _chunk_ratios(text)
    min_ratio, max_ratio = _acceptable_range(len(text), [], {})
    if not min_ratio <= ratio <= max_ratio:
        return []
    length_groups, chunk_group = _peer_groups(text)
    group_ratios = [(group, [round(ratio, 3)]) for group in length_groups]
    return [*group_ratios, (chunk_group, chunk_ratios)]


def _evaluate_compression(
    limits: Limits, text: bytes
) -> tuple[float | None, float, str | None]:
    """Return a text's compression ratio, outlier chunk fraction and fault.

    Lines that occur exactly twice, such as a matching header and footer, do not by themselves make
    a text an outlier in its peer group.
    """
    if not text:
        return None, 0.0, None
    verdict = _check_compression_limits(limits, text)
    if (
        verdict[-1]
        and not _check_compression_limits(limits, _deduplicate_line_pairs(text))[-1]
    ):
        return _check_compression_limits({}, text)
    return verdict


def _deduplicate_line_pairs(text: bytes) -> bytes:
    """Remove the second occurrence of each non-blank line that appears exactly twice."""
    lines = text.split(b"\n")
    last_index = {line: i for i, line in enumerate(lines)}
    duplicate_indices = {
        last_index[line]
        for line, count in Counter(lines).items()
        if count == 2 and line.strip()
    }
    return b"\n".join(
        line for i, line in enumerate(lines) if i not in duplicate_indices
    )


def _check_compression_limits(
    limits: Limits, text: bytes
) -> tuple[float, float, str | None]:
    ratio, chunk_ratios = _chunk_ratios(text)
    length_groups, chunk_group = _peer_groups(text)
    min_ratio, max_ratio = _acceptable_range(CHUNK_BYTES, [chunk_group], limits)
    outlier_fraction = sum(not min_ratio <= r <= max_ratio for r in chunk_ratios) / max(
        len(chunk_ratios), 1
    )
    min_ratio, max_ratio = _acceptable_range(len(text), length_groups, limits)
    if not min_ratio <= ratio <= max_ratio:
        return (
            ratio,
            outlier_fraction,
            "repetitive" if ratio < min_ratio else "incompressible",
        )
    return (
        ratio,
        outlier_fraction,
        "odd_chunks" if outlier_fraction > MAX_OUTLIER_CHUNK_FRACTION else None,
    )


def _acceptable_range(
    length: int, groups: list[str], limits: Limits
) -> tuple[float, float]:
    default_min, default_max = (
        float(np.interp(math.log2(length), np.log2(list(RATIO_BANDS)), bounds))
        for bounds in zip(*RATIO_BANDS.values())
    )
    fitted_min, fitted_max = next(
        (limits[group] for group in groups if group in limits),
        (default_min, default_max),
    )
    return max(default_min, fitted_min), min(default_max, fitted_max)


def _peer_groups(text: bytes) -> tuple[list[str], str]:
    """Return a text's length group keys, narrowest band first, and its chunk group key."""
    script = _dominant_script(text)
    log_length = math.log2(len(text))
    return [
        f"{script} {width} {log_length // width}" for width in _BAND_WIDTHS
    ], f"{script} chunks"


def _dominant_script(text: bytes) -> str:
    """Return the most common script of non-ASCII letters (e.g. ``LATIN``), or ``ASCII`` if rare."""
    script_counts = Counter({"ASCII": _MIN_SCRIPT_FRACTION * len(text)})
    for character, count in Counter(text.translate(None, _ASCII).decode()).items():
        if character.isalpha():
            script_counts[unicodedata.name(character, "UNNAMED").split()[0]] += count
    return max(script_counts, key=script_counts.get)


def _word_counts(text: bytes) -> tuple[int, ...]:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    shingle_hashes = hash_shingles(hash_words(words), REPEAT_WINDOW_WORDS)
    _, inverse, counts = np.unique(
        shingle_hashes, return_inverse=True, return_counts=True
    )
    repeat_mask = coverage_mask(
        np.flatnonzero(counts[inverse] > 1), REPEAT_WINDOW_WORDS, len(words)
    )
    return (
        len(words),
        len(text.translate(None, _UNCOUNTED_BYTES)),
        len(text) - len(text.translate(None, _SYMBOLS)),
        len(lines) - len(set(lines)),
        repeat_mask.sum(),
    )


def _chunk_ratios(text: bytes) -> tuple[float, list[float]]:
    """Return the compression ratio of the whole text and of each chunk.

    The last chunk may overlap the previous one, so that it is full-sized and no bytes are skipped.
    """
    compress = zstandard.ZstdCompressor(_ZSTD_LEVEL, write_content_size=False).compress
    last_start = len(text) - CHUNK_BYTES
    starts = [*range(0, last_start, CHUNK_BYTES), last_start] if last_start >= 0 else []
    compressed_sizes = [
        len(compress(text[start : start + CHUNK_BYTES])) for start in starts
    ]
    return len(compress(text)) / len(text), [
        size / CHUNK_BYTES for size in compressed_sizes
    ]
