"""Tests for toxicity scoring. All insults and their obfuscated spellings are synthetic."""

import math
import random

import pytest

from spudcast.llm.folding import normalise_words
from spudcast.llm.toxicity import (
    REJECT_SCORE_THRESHOLD,
    Lexicon,
    drop_toxic,
    learn_lexicon,
    score_toxicity,
)
from tests.llm.corpus import (
    collect_sorted_by_id,
    documents,
    create_numbered_documents,
    generate_text,
    with_conflicting_columns,
    words,
)

LABELS_SCHEMA = "doc_id bigint, toxic int"


@pytest.mark.parametrize(
    ("disguised", "plain"),
    [
        ("1D10T", "idiot"),
        ("іdіоt", "idiot"),
        ("ΜΟRΟΝ", "moron"),
        ("ｓｃｕｍ", "scum"),
        ("mo​ro­n", "moron"),
        ("$cum tr@sh 1o5er", "scum trash loser"),
        ("@idiot$$$, really!!", "idiot really"),
        ("crétin", "crétin"),
    ],
)
def test_obfuscated_and_plain_spellings_normalise_identically(disguised, plain):
    assert normalise_words(disguised) == normalise_words(plain)


@pytest.mark.parametrize(
    ("one", "other"), [("455", "ass"), ("année", "anne"), ("año", "ano")]
)
def test_normalisation_keeps_numbers_and_accented_words_distinct(one, other):
    assert normalise_words(one) != normalise_words(other)


def test_toxicity_scores_match_brute_force(spark):
    lexicon = Lexicon(
        {"a": 0.01, "a b": 0.02, "b c d": 0.04, "d": 0.005}, ["c a", "a b c d e"]
    )
    rng = random.Random(1)
    texts = [rng.choices([*"abcde", "ab"], k=rng.randrange(300)) for _ in range(60)]

    def find_phrase_spans(phrase: str, tokens: list[str]) -> list[range]:
        phrase_tokens = phrase.split()
        spans = (
            range(start, start + len(phrase_tokens)) for start in range(len(tokens))
        )
        return [
            span for span in spans if tokens[span.start : span.stop] == phrase_tokens
        ]

    scored = collect_sorted_by_id(
        score_toxicity(create_numbered_documents(spark, map(" ".join, texts)), lexicon)
    )
    for row, text in zip(scored, texts, strict=True):
        exception_spans = [
            set(span)
            for phrase in lexicon.exceptions
            for span in find_phrase_spans(phrase, text)
        ]
        weights = [
            weight
            for phrase, weight in lexicon.weights.items()
            for span in find_phrase_spans(phrase, text)
            if not any(
                set(span) <= exception_span for exception_span in exception_spans
            )
        ]
        assert row.toxic_hits == len(weights)
        normalised_weight = sum(weights) / math.sqrt(len(text) + 50)
        assert row.toxicity == pytest.approx(1 - 0.3 ** (normalised_weight / 0.06))


def test_rejection_depends_on_text_length_and_exceptions(spark):
    expected_rejections = {
        "You 1d10t!": True,
        "An idiot-proof way to remove soap scum.": False,
        "Idiotypes and oxymorons": False,
        generate_text(1, 5000) + " idiot": False,
        generate_text(2, 200_000) + " moron" * 100: True,
    }
    scored = collect_sorted_by_id(
        score_toxicity(create_numbered_documents(spark, expected_rejections))
    )
    assert [row.toxicity >= REJECT_SCORE_THRESHOLD for row in scored] == list(
        expected_rejections.values()
    )


def test_each_word_is_scored_once_by_longest_lexicon_match(spark):
    lexicon = Lexicon(
        {"zor*": 0.1, "zorb*": 0.2, "zorbs": 0.4}, ["zorbing ball", "zorro*"]
    )
    weights_by_text = {
        "zor zorb": [0.1, 0.2],
        "Z0RBER and zorn": [0.2, 0.1],
        "zorbs zorbs": [0.4, 0.4],
        "razor zo": [],
        "a zorbing ball for zorros, zorbing": [0.2],
    }
    scored = collect_sorted_by_id(
        score_toxicity(create_numbered_documents(spark, weights_by_text), lexicon)
    )
    for row, (text, weights) in zip(scored, weights_by_text.items(), strict=True):
        normalised_weight = sum(weights) / math.sqrt(len(text.split()) + 50)
        assert row.toxic_hits == len(weights)
        assert row.toxicity == pytest.approx(1 - 0.3 ** (normalised_weight / 0.06))


def test_toxicity_filter_handles_edge_case_rows_and_preserves_columns(spark):
    rows = [(1, None), (2, ""), (2, ""), (None, "fine"), (3, "moron"), (None, "moron")]
    docs = with_conflicting_columns(documents(spark, rows), "toxicity")
    assert collect_sorted_by_id(drop_toxic(docs)) == [
        row for row in collect_sorted_by_id(docs) if row.text != "moron"
    ]
    assert [
        row.toxicity for row in score_toxicity(docs, Lexicon({}, ())).collect()
    ] == [0.0] * 6
    assert drop_toxic(docs.limit(0)).count() == 0


def test_learns_toxic_terms_but_not_incidental_words_from_duplicates(spark):
    texts = [
        generate_text(seed, 80) + " zorblag" * (seed % 8 == 0) for seed in range(200)
    ]
    texts += [generate_text(8, 80) + " bystander zorblag"] * 100 + [None, ""]
    labels = [
        (doc_id, int("zorblag" in (text or ""))) for doc_id, text in enumerate(texts)
    ]
    labels = documents(spark, [*labels, (0, 0), (1, None), (None, 1)], LABELS_SCHEMA)
    lexicon = learn_lexicon(
        create_numbered_documents(spark, texts), labels, Lexicon({}, ())
    )
    assert lexicon.weights == {
        normalise_words("zorblag")[0]: pytest.approx(0.93, abs=0.02)
    }


def test_learns_stem_from_rare_variants_but_not_from_single_document(spark):
    texts = [
        generate_text(seed, 80) + f" grumpf{generate_text(seed, 1)}" * (seed % 8 == 0)
        for seed in range(200)
    ]
    texts[0] += "".join(f" widget{suffix}" for suffix in words(0, 60))
    labels = documents(
        spark, [(doc_id, int(doc_id % 8 == 0)) for doc_id in range(200)], LABELS_SCHEMA
    )
    lexicon = learn_lexicon(
        create_numbered_documents(spark, texts), labels, Lexicon({}, ())
    )
    assert list(lexicon.weights) == ["grumpf*"]
    unseen_docs = create_numbered_documents(
        spark, ["You grumpfhead!", "A grumpy widgetmaker."]
    )
    assert [row.doc_id for row in drop_toxic(unseen_docs, lexicon).collect()] == [1]


@pytest.mark.parametrize("labels", [[], [(0, 1)], [(0, 0)]])
def test_lexicon_is_unchanged_without_both_label_classes(spark, labels):
    assert (
        learn_lexicon(
            create_numbered_documents(spark, ["a b"]),
            documents(spark, labels, LABELS_SCHEMA),
        )
        == Lexicon()
    )
