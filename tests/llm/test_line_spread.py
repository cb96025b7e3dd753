from collections import Counter

from spudcast.llm.line_spread import (
    remove_boilerplate,
    strip_boilerplate,
    find_boilerplate_lines,
)
from tests.llm.corpus import (
    collect_sorted_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)

SCHEMA = "doc_id bigint, text string, source string"


def test_site_counts_are_exact_near_threshold(spark):
    site_counts = [10, *range(1990, 2011), 3000]
    rows = [
        (
            site,
            "\n".join(
                f"on {n} sites" for n in site_counts if (site + 37 * n) % 3000 < n
            ),
            str(site),
        )
        for site in range(3000)
    ]
    actual = find_boilerplate_lines(
        documents(spark, rows * 2, SCHEMA), min_sites=2000
    ).collect()
    assert sorted(row.sites for row in actual if row.is_exact) == list(
        range(2000, 2011)
    )
    [estimate] = [row.sites for row in actual if not row.is_exact]
    assert abs(estimate - 3000) < 150


def test_removes_only_lines_meeting_distinct_site_threshold(spark, without_broadcasts):
    long_text = "\n".join(generate_text(seed, 4) for seed in range(30_000))
    cases = [
        ((1, "Notice\nown\n\nMenu\nNotice", "a"), ("own\n\nMenu", 2)),
        ((2, " Notice\r\n\nMenu\nnotice", "b"), ("\nMenu\nnotice", 1)),
        ((3, "\nNotice", ""), ("", 1)),
        ((3, "Menu", None), ("Menu", 0)),
        ((None, "Notice", None), ("", 1)),
        ((4, None, "c"), (None, 0)),
        ((5, "", "c"), ("", 0)),
        ((6, f"{long_text}\nNotice", "a"), (long_text, 1)),
        *[((7, "Menu\nNotice", "a"), ("Menu", 1))] * 50,
    ]
    docs = with_conflicting_columns(
        documents(spark, [row for row, _ in cases], SCHEMA), "n_removed", "line"
    )
    cleaned_df = remove_boilerplate(docs, min_sites=3)
    assert cleaned_df.columns == docs.columns
    actual = cleaned_df.select("doc_id", "text", "n_removed").collect()
    assert Counter(actual) == Counter((row[0], *expected) for row, expected in cases)


def test_mirrored_article_is_retained_in_lowest_id_document(spark):
    rows = [(n, "Shared\nstory", str(n), 12) for n in (4, 2, 3)]
    rows += [(5, "Shared\nown", "5", 10), (6, None, None, 7), (7, "", "7", None)]
    docs = with_conflicting_columns(
        documents(spark, rows, f"{SCHEMA}, n_chars bigint"), "n_removed"
    )
    cleaned_df = strip_boilerplate(docs, min_sites=3)
    assert cleaned_df.dtypes == docs.dtypes
    expected = [(2, "Shared\nstory", 12), (5, "own", 3), (6, None, 7), (7, "", None)]
    assert (
        collect_sorted_by_id(cleaned_df.select("doc_id", "text", "n_chars")) == expected
    )
