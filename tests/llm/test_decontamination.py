import math
import random
from collections import Counter

import pytest

from spudcast.llm import bloom
from spudcast.llm.decontamination import (
    MatchSettings,
    contamination_report,
    drop_contaminated,
    find_leaks,
)
from tests.llm.corpus import (
    documents,
    create_numbered_documents,
    generate_text,
    with_conflicting_columns,
    words,
)

ITEMS_SCHEMA = "item_id bigint, text string"


def find_leaks_brute_force(
    texts: list, items: list, matching: MatchSettings
) -> dict[tuple, float]:
    leaks = {}
    for item_id, item in enumerate(items):
        width = min(len(item), matching.window_words)
        shingle_size = min(width, matching.shingle_words)
        offsets = range(width - shingle_size + 1)
        for item_window in (item[i : i + width] for i in range(len(item) - width + 1)):
            for doc_id, text in enumerate(texts):
                for start in range(len(text) - width + 1):
                    doc_window = text[start : start + width]
                    matches = sum(
                        doc_window[n : n + shingle_size]
                        == item_window[n : n + shingle_size]
                        for n in offsets
                    )
                    if matches >= math.ceil(matching.containment * len(offsets)):
                        key = doc_id, item_id, start, width
                        leaks[key] = max(leaks.get(key, 0), matches / len(offsets))
    return leaks


@pytest.mark.parametrize(
    ("matching", "filter_words"),
    [
        (MatchSettings(), bloom.MAX_WORDS),
        (MatchSettings(), 1),
        (MatchSettings(12, 2, 0.75), bloom.MAX_WORDS),
    ],
)
def test_find_leaks_matches_brute_force(spark, matching, filter_words, monkeypatch):
    monkeypatch.setattr(bloom, "MAX_WORDS", filter_words)
    rng = random.Random(2)
    items = [rng.choices("abc", k=size) for size in (4, 5, 7, 9, 10, 11, 25, 25)]
    items += [["d"], ["a", "b"] * 8, items[-1][3:18], words(1, 30)]
    texts = []
    for _ in range(80):
        excerpt = rng.choice(items)[rng.randrange(3) :]
        excerpt = [word if rng.random() < 0.95 else "x" for word in excerpt]
        prefix, suffix = (
            rng.choices("abc", k=rng.choice([0, 1, 30])) for _ in range(2)
        )
        texts.append(prefix + excerpt + suffix)
    benchmark = documents(spark, enumerate(map(" ".join, items)), ITEMS_SCHEMA)
    leaks = find_leaks(
        create_numbered_documents(spark, map(" ".join, texts)), benchmark, matching
    ).collect()
    actual = {
        (row.doc_id, row.item_id, row.start, row.width): row.containment
        for row in leaks
    }
    assert len(actual) == len(leaks) > 100
    assert actual == pytest.approx(find_leaks_brute_force(texts, items, matching))


def test_decontamination_handles_edge_case_rows(spark, without_broadcasts):
    question = generate_text(1, 12)
    items = [
        (1, question),
        (1, question),
        (2, "É, b_C"),
        (3, None),
        (4, "?!"),
        (None, "orphan"),
    ]
    benchmark = with_conflicting_columns(
        documents(spark, [*items, (10, question)], ITEMS_SCHEMA), "doc_id"
    )
    expected = {
        (1, None): (0, 0, ()),
        (2, "..."): (0, 0, ()),
        (3, "x É\nB c"): (4, 3, (2,)),
        (3, "x é b c"): (4, 0, ()),
        (None, "an orphan"): (2, 1, ()),
        (None, " ".join(question.split()[:9])): (9, 0, ()),
        (4, f"{generate_text(2, 200_000)} {question}"): (200_012, 12, (1, 10)),
    }
    rows = [*expected, (3, "x É\nB c"), (1, None)]
    docs = with_conflicting_columns(documents(spark, rows), "item_id", "width")
    report = contamination_report(docs, benchmark).collect()
    actual = Counter((*row[:3], tuple(row.item_ids)) for row in report)
    assert actual == Counter((row[0], *expected[row]) for row in rows)

    decontaminated_df = drop_contaminated(docs, benchmark)
    assert decontaminated_df.columns == docs.columns
    expected_rows = [row for row in rows if not expected[row][1]]
    assert Counter(row[:2] for row in decontaminated_df.collect()) == Counter(
        expected_rows
    )


def test_empty_benchmark_drops_no_documents(spark):
    assert (
        drop_contaminated(
            create_numbered_documents(spark, ["a b"]),
            documents(spark, [], ITEMS_SCHEMA),
        ).count()
        == 1
    )
