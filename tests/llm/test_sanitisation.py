"""Tests for PII redaction. All names, addresses, card numbers and phone numbers are synthetic."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from spudcast.llm.identifiers import find_identifier_spans
from spudcast.llm.sanitisation import Policy, sanitise, term_disclosures
from tests.llm.corpus import (
    collect_sorted_by_id,
    documents,
    create_numbered_documents,
    generate_text,
    with_conflicting_columns,
    words,
)

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
CARD_NUMBER = "4111 1111 1111 1111"


def is_valid(kind: str, value: str) -> bool:
    digits = [int(digit) for digit in re.findall("[0-9]", value)]
    luhn_sum = sum(
        sum(divmod(digit * (1 + n % 2), 10)) for n, digit in enumerate(reversed(digits))
    )
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    if kind == "card":
        return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def find_reference_spans(text: str) -> list[tuple]:
    return [
        (kind, *match.span())
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(kind, match[0])
    ]


def test_identifier_spans_match_reference_patterns(spark):
    rng = random.Random(0)
    fragments = [
        *"+-. @(x😀é\n",
        "a@b.c",
        "1.2.",
        "255",
        "256",
        "007",
        "9" * 11,
        "+1 (20) 5",
        CARD_NUMBER,
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(1500)]
    spans_df = create_numbered_documents(spark, texts).select(
        "doc_id", find_identifier_spans(F.col("text")).alias("spans")
    )
    kinds = set()
    for row, text in zip(collect_sorted_by_id(spans_df), texts, strict=True):
        spans = [(span.kind, span.start, span.end) for span in row.spans]
        assert sorted(spans) == sorted(find_reference_spans(text)), text
        kinds |= {kind for kind, *_ in spans}
    assert kinds == set(REFERENCE_PATTERNS)


@pytest.fixture(scope="module")
def letters():
    """Return a corpus where three texts share an email address, a name unique to it, a rare town and a common word."""
    texts = [
        f"{generate_text(n, 30)} Quillon of Yarrowby: write q@example.org"
        for n in range(2)
    ]
    texts += [
        f"😀 Quillon {generate_text(2, 30)} write Q@Example.org (quillon, Yarrowby)"
    ]
    texts += [f"Yarrowby {generate_text(n, 9)}" for n in range(3, 7)]
    return texts + [f"write of {generate_text(n, 9)}" for n in range(7, 300)]


def test_disclosure_is_mutual_information_over_information_content(spark, letters):
    disclosures_df = term_disclosures(
        create_numbered_documents(spark, letters),
        Policy(generalise_at=0.5, min_texts=2),
    )
    town_disclosure = math.log((3 / 7) / (3 / 300)) / math.log(300 / 3)
    assert dict(disclosures_df.drop("entity").collect()) == pytest.approx(
        {"quillon": 1, "yarrowby": town_disclosure}
    )


def test_redacts_rare_names_at_any_distance_from_single_mention(spark):
    texts = [
        f"Faraway {'so ' * 9}call Quillon on +1 (202) 555-0100",
        *["so call on"] * 20,
    ]
    sanitised = collect_sorted_by_id(sanitise(create_numbered_documents(spark, texts)))[
        0
    ].text
    assert sanitised == f"[removed] {'so ' * 9}call [removed] on [phone]"


def test_min_support_preserves_one_off_terms_but_redacts_recurring_name(spark):
    body = "so " * 200
    texts = [f"Dear Quillon, {body}once{n} quillon@example.org" for n in range(3)]
    rows = collect_sorted_by_id(
        sanitise(
            create_numbered_documents(spark, [*texts, *["dear so"] * 50]),
            Policy(min_texts=2),
        )
    )
    expected = [f"Dear [removed], {body}once{n} [email]" for n in range(3)]
    assert [row.text for row in rows[:3]] == expected


@pytest.mark.parametrize("policy", [Policy(), Policy(generalise_at=0.4, min_texts=2)])
def test_disclosures_match_brute_force(spark, policy):
    rng = random.Random(0)
    person_ids_by_doc = [
        set(rng.sample(range(25), rng.choice([0, 0, 1, 3]))) for _ in range(120)
    ]
    contents = [
        (
            {*words(seed, 25), *(f"name{n}" for n in person_ids if rng.random() < 0.7)},
            person_ids,
        )
        for seed, person_ids in enumerate(person_ids_by_doc)
    ]
    contents += contents[:11]
    texts = [
        " ".join([*terms, *(f"name{n}@example.org 10.0.0.{n}" for n in person_ids)])
        for terms, person_ids in contents
    ]
    term_counts = Counter(term for terms, _ in contents for term in terms)
    person_counts = Counter(n for _, person_ids in contents for n in person_ids)
    joint_counts = Counter(
        (n, term)
        for terms, person_ids in contents
        for n in person_ids
        for term in terms
    )
    expected = []
    for (n, term), joint_count in joint_counts.items():
        prior = person_counts[n] / len(texts)
        disclosure = math.log(joint_count / term_counts[term] / prior) / -math.log(
            prior
        )
        if disclosure >= policy.generalise_at:
            support = sum(
                n in person_ids and term in terms
                for terms, person_ids in contents[:120]
            )
            expected += (
                [(term, round(disclosure, 9))] * 2 * (support >= policy.min_texts)
            )
    actual = term_disclosures(create_numbered_documents(spark, texts), policy).collect()
    assert expected
    assert sorted((row.term, round(row.disclosure, 9)) for row in actual) == sorted(
        expected
    )


@pytest.mark.parametrize(
    ("broader", "town"), [({}, "[name]"), ({"Yarrowby": "a town"}, "a town")]
)
def test_redacts_quasi_identifiers_only_in_documents_containing_entity(
    spark, letters, broader, town
):
    rows = collect_sorted_by_id(
        sanitise(
            create_numbered_documents(spark, letters),
            Policy(min_texts=2, broader_terms=broader),
        )
    )
    assert rows[0].text == f"{generate_text(0, 30)} [removed] of {town}: write [email]"
    assert (
        rows[2].text
        == f"😀 [removed] {generate_text(2, 30)} write [email] ([removed], {town})"
    )
    redacted_terms = [letters[2][span.start : span.end] for span in rows[2].spans]
    assert redacted_terms == ["Quillon", "Q@Example.org", "quillon", "Yarrowby"]
    assert [(row.text, row.spans) for row in rows[3:]] == [
        (text, []) for text in letters[3:]
    ]


def test_protected_terms_are_redacted_like_identifiers(spark):
    texts = [
        "Has Grey Pox, takes zentrax",
        "zentrax for grey pox",
        "grey poxes",
        *["other"] * 20,
    ]
    policy = Policy(min_texts=2, protected_terms=["grey pox"])
    rows = collect_sorted_by_id(
        sanitise(create_numbered_documents(spark, texts), policy)
    )
    expected = [
        "Has [protected], takes [removed]",
        "[removed] for [protected]",
        "grey poxes",
    ]
    assert [row.text for row in rows[:3]] == expected


def test_redacts_every_name_in_large_contact_list(spark):
    contact_list = "".join(
        f"Name{number} at n{number}@example.org\n" for number in range(30_000)
    )
    sanitised = collect_sorted_by_id(
        sanitise(create_numbered_documents(spark, [contact_list, *["at"] * 20])).drop(
            "spans"
        )
    )
    assert sanitised[0].text == "[removed] at [email]\n" * 30_000


def test_sanitise_handles_edge_case_and_very_long_rows(spark, without_broadcasts):
    long_runs = f"{'a' * 200_000} {'1' * 200_000} {'1.' * 5}x {'1 ' * 100_000}@ "
    expected = {
        (1, None): None,
        (2, ""): "",
        (3, "+4222222222222 then"): "[phone][card] then",
        (4, long_runs + "x@" + "y." * 50_000 + "z"): long_runs.replace(
            "1.1.1.1", "[ip]", 1
        )
        + "[email]",
        (5, "é😀 a@b.co, " * 20_000): "é😀 [email], " * 20_000,
        (None, f"pay {CARD_NUMBER}."): "pay [card].",
    }
    docs = with_conflicting_columns(
        documents(spark, [*expected, (None, f"pay {CARD_NUMBER}.")]), "hide", "term"
    )
    sanitised_df = sanitise(docs, Policy(min_texts=2))
    assert sanitised_df.columns == docs.columns
    assert [row.text for row in collect_sorted_by_id(sanitised_df)] == [
        *expected.values(),
        "pay [card].",
    ]
