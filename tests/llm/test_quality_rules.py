import base64
import random
import re
from collections import Counter

import zstandard

from spudcast.llm.quality_rules import judge_quality
from tests.llm.corpus import (
    collect_sorted_by_id,
    documents,
    create_numbered_documents,
    generate_text,
    with_conflicting_columns,
    words,
)

# Synthetic English prose, to check that the compression ratio bounds also fit natural language.
ENGLISH_TEXT = (
    "The ferry left shortly after dawn, while the harbour was still grey and the gulls were quiet. "
    "Most of the passengers stayed inside, but an old woman stood at the rail and watched the town "
    "shrink behind them. She had made this crossing every spring for forty years, first with her "
    "father, later with her own children, and now alone. When the island came into view she took a "
    "notebook from her coat, wrote down the date and the weather, and put it away again."
)


def plain_counts(text: str) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        n + k
        for n, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        sum(line in lines[:index] for index, line in enumerate(lines)),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


def test_quality_metrics_match_reference_implementation(spark):
    rng = random.Random(0)
    fragments = [
        "a ",
        "a ",
        "a ",
        "b\n",
        "A ",
        "é😀 ",
        "#<",
        "\r\n",
        "\x0b",
        "\xa0",
        "\x1c",
        "a a a a ",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(150))) for _ in range(300)]
    texts += [
        f"{generate_text(1, 9)} {generate_text(2, filler_size)} {generate_text(1, 9)}"
        for filler_size in (41, 42)
    ]
    metric_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    ]
    rows = collect_sorted_by_id(
        judge_quality(create_numbered_documents(spark, texts)).select(
            "doc_id", *metric_columns
        )
    )
    assert [row[1:] for row in rows] == list(map(plain_counts, texts))
    assert [row.base_failed for row in rows[-2:]] == [True, False]


def test_compression_bounds_accept_prose_of_any_length_and_reject_outliers(spark):
    noise = base64.encodebytes(random.Random(0).randbytes(30_000)).decode()
    repetitive_text = " ".join(
        f"the very same entry once more, number {number}" for number in range(400)
    )
    expected_faults = {
        **dict.fromkeys(
            [
                ENGLISH_TEXT,
                *(generate_text(1, size) for size in (20, 300, 5000, 300_000)),
            ]
        ),
        repetitive_text: "repetitive",
        noise: "incompressible",
        f"{generate_text(2, 5000)} {repetitive_text}": "odd_chunks",
        f"{generate_text(3, 10_000)} {noise}": "odd_chunks",
    }
    rows = collect_sorted_by_id(
        judge_quality(create_numbered_documents(spark, expected_faults))
    )
    assert [row.compression_fault for row in rows] == list(expected_faults.values())
    assert [row.kept for row in rows] == [
        fault is None for fault in expected_faults.values()
    ]
    assert not any(row.base_failed for row in rows)
    compressed = zstandard.compress(ENGLISH_TEXT.encode())
    assert abs(rows[0].compression_ratio * len(ENGLISH_TEXT) - len(compressed)) < 3


def test_compression_bounds_are_calibrated_per_peer_group(spark):
    # The low-quality text and the Greek-script prose are synthetic.
    def generate_low_quality_text(seed: int, n_words: int) -> str:
        return "### ".join(words(seed, n_words))

    latin_to_greek = str.maketrans("bdfgkmnprstvzaeoué", "βδφγκμνπρστξζαεουη")
    valid_texts = [generate_text(seed, 900 + seed) for seed in range(80)]
    valid_texts += [
        generate_text(seed, 500).translate(latin_to_greek) for seed in range(5)
    ]
    texts = [
        *valid_texts,
        f"{generate_text(90, 5000)} {generate_low_quality_text(91, 3000)}",
        *[generate_low_quality_text(92, 600)] * 200,
    ]
    faults = [
        row.compression_fault
        for row in collect_sorted_by_id(
            judge_quality(create_numbered_documents(spark, texts))
        )
    ]
    assert faults == [*[None] * len(valid_texts), "odd_chunks", *["repetitive"] * 200]


def test_allows_one_duplicate_line_but_rejects_frequent_repeats(spark):
    repeated_once = (
        f"{generate_text(100, 12)}\n{generate_text(101, 76)}\n{generate_text(100, 12)}"
    )
    repeated_often = "\n".join(
        f"{generate_text(102, 5)}\n{generate_text(seed, 5)}" for seed in range(10)
    )
    texts = [
        repeated_once,
        repeated_often,
        *(generate_text(seed, 100) for seed in range(60)),
    ]
    rows = collect_sorted_by_id(judge_quality(create_numbered_documents(spark, texts)))
    assert [(row.base_failed, row.kept) for row in rows[:2]] == [
        (False, True),
        (False, False),
    ]


def test_rejects_null_and_empty_text(spark):
    docs = with_conflicting_columns(
        documents(spark, [(1, None), (1, None), (None, "")]), "kept", "n_words"
    )
    quality_df = judge_quality(docs).select(
        "n_words", "compression_ratio", "kept", "row"
    )
    assert quality_df.collect() == [(0, None, False, "mine")] * 3
    assert judge_quality(docs.limit(0)).collect() == []
