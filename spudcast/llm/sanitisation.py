"""Redaction of personal data and of terms that allow re-identification.

Masking a phone number is not enough if a rare name next to it can re-identify it. Following
Sánchez and Batet (2016), a term's disclosure score for an entity is their pointwise mutual
information divided by the entity's information content, both estimated from corpus-wide document
frequencies:

    log(p(entity | term) / p(entity)) / log(1 / p(entity))

The score is 0 for a term independent of the entity, and 1 for a term that only occurs with it.
A text's terms are all its words outside identifier spans, and each co-occurs with every entity in
that text. Two optimisations reduce the number of pairs without affecting results: entities that
occur in exactly the same texts are scored once, as a cohort, and terms too frequent to reach the
threshold are pruned. No Python code runs on the executors.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spudcast.llm.batches import text_or_empty
from spudcast.llm.documents import text_key, with_findings
from spudcast.llm.identifiers import find_identifier_spans
from spudcast.llm.spans import (
    find_gaps,
    sorted_array_contains,
    let,
    find_match_spans,
    replace_spans,
)
from spudcast.operators.sizes import broadcast_if_fits, spread
from spudcast.sources.scratch import stage, stage_result

TERM = "term"
REMOVED = "[removed]"

_WORD = r"[\p{L}\p{M}\p{N}]+"


@dataclass(frozen=True)
class Policy:
    """Disclosure thresholds and terms to protect in addition to the identifiers.

    A term scoring at least ``generalise_at`` is replaced with its ``broader_terms`` entry, falling
    back to a class placeholder such as ``[name]``. At ``remove_at`` or above it is fully redacted.
    A term must co-occur with an entity in at least ``min_texts`` distinct texts; values above 1
    preserve rare words but also leave one-off names unredacted.
    """

    generalise_at: float = 0.7
    remove_at: float = 0.9
    min_texts: int = 1
    protected_terms: Sequence[str] = ()
    broader_terms: Mapping[str, str] = field(default_factory=dict)


def sanitise(docs: DataFrame, policy: Policy = Policy()) -> DataFrame:
    """Redact the identifiers in each ``text`` and any terms in it that disclose them.

    Adds or replaces ``spans``, sorted by start. Each span has ``start`` and ``end`` (code point
    offsets in the original text), ``kind`` (an identifier kind or ``term``) and ``replacement``.
    Texts without identifiers, including null and empty ones, are unchanged and have no spans. All
    rows are returned, and duplicates count towards frequencies. Results depend only on the text,
    so IDs may be null.
    """
    texts = spread(docs.select("text"))

    def compute_findings() -> DataFrame:
        _, pairs, disclosing_pairs = _score_terms(texts, policy)
        return _terms_per_text(pairs, disclosing_pairs, policy)

    text = text_or_empty("doc.text")
    spans = let(
        find_identifier_spans(text, policy.protected_terms),
        lambda identifiers: _redaction_spans(text, identifiers, policy),
    )
    annotated_docs = with_findings(
        docs, stage_result(docs.sparkSession, compute_findings), {"spans": spans}
    )
    return annotated_docs.withColumn(
        "text", replace_spans(F.col("text"), F.col("spans"))
    )


def term_disclosures(docs: DataFrame, policy: Policy = Policy()) -> DataFrame:
    """Return hashed ``entity`` and lowercase ``term`` pairs whose ``disclosure`` is too high."""
    texts = spread(docs.select("text"))

    def compute_disclosures() -> DataFrame:
        cohorts, _, disclosing_pairs = _score_terms(texts, policy)
        return cohorts.join(disclosing_pairs, "cohort").select(
            "entity", "term", "disclosure"
        )

    return stage_result(docs.sparkSession, compute_disclosures)


def _score_terms(
    texts: DataFrame, policy: Policy
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return entity cohorts, candidate (cohort, term) pairs per text, and the disclosing pairs."""
    n_texts = texts.count()
    distinct_texts = stage(_distinct_texts_with_entities(texts, policy))
    mentions = distinct_texts.select(
        "text_key", "copies", F.explode("entities").alias("entity")
    )
    cohorts = stage(
        _entity_cohorts(mentions).filter(F.col("cohort.texts") >= policy.min_texts)
    )
    text_cohorts = stage(
        mentions.join(broadcast_if_fits(cohorts), "entity").drop("entity", "copies")
    )
    text_terms = distinct_texts.select(
        "text_key", "copies", F.explode("terms").alias("term")
    )
    text_terms = text_terms.join(
        stage(_term_counts(texts, policy)).hint("merge"), "term"
    )

    # Prune on the score's upper bound, reached when the term is in every document with the entity.
    can_reach_threshold = (
        _disclosure_score(F.col("with_entity"), n_texts) >= policy.generalise_at
    )
    pairs = stage(
        stage(text_terms)
        .join(stage(text_cohorts.distinct()), "text_key")
        .filter(can_reach_threshold)
    )
    disclosing_pairs = (
        pairs.groupBy("cohort", "term", "with_entity", "with_term")
        .agg(F.sum("copies").alias("with_both"), F.count("*").alias("texts"))
        .filter(F.col("texts") >= policy.min_texts)
        .select(
            "cohort",
            "term",
            _disclosure_score(F.col("with_both"), n_texts).alias("disclosure"),
        )
        .filter(F.col("disclosure") >= policy.generalise_at)
    )
    return cohorts, pairs, stage(disclosing_pairs)


def _disclosure_score(n_cooccurrences: Column, n_texts: int) -> Column:
    prior = F.col("with_entity") / n_texts
    return F.try_divide(
        F.log(n_cooccurrences / F.col("with_term") / prior), -F.log(prior)
    )


def _extract_terms(text: Column, identifiers: Column) -> Column:
    """Return the distinct lowercased words outside the identifier spans."""
    gap_text = F.array_join(find_gaps(text, identifiers)["value"], " ")
    remaining_text = F.when(F.size(identifiers) > 0, gap_text).otherwise(text)
    words = F.regexp_extract_all(remaining_text, F.lit(_WORD), 0)
    return F.array_distinct(F.transform(words, lambda word: F.lower(word)))


def _distinct_texts_with_entities(texts: DataFrame, policy: Policy) -> DataFrame:
    """Return ``copies``, ``entities`` and ``terms`` for each distinct text with identifiers."""
    text = text_or_empty()

    def extract_entities_and_terms(identifiers: Column) -> Column:
        entities = F.array_distinct(identifiers["entity"]).alias("entities")
        terms = _extract_terms(text, identifiers).alias("terms")
        return F.when(F.size(identifiers) > 0, F.array(F.struct(entities, terms)))

    extracted = let(
        find_identifier_spans(text, policy.protected_terms), extract_entities_and_terms
    )
    return (
        texts.select(text_key(), F.inline_outer(extracted))
        .filter(F.isnotnull("entities"))
        .groupBy("text_key")
        .agg(
            F.count("*").alias("copies"),
            F.first("entities").alias("entities"),
            F.first("terms").alias("terms"),
        )
    )


def _entity_cohorts(mentions: DataFrame) -> DataFrame:
    """Return each entity's document frequency and ``cohort`` (the count and hash of its texts)."""
    cohort = F.struct(F.count("*").alias("texts"), F.bit_xor("text_key").alias("key"))
    return mentions.groupBy("entity").agg(
        cohort.alias("cohort"), F.sum("copies").alias("with_entity")
    )


def _term_counts(texts: DataFrame, policy: Policy) -> DataFrame:
    text = text_or_empty()
    terms = let(
        find_identifier_spans(text, policy.protected_terms),
        lambda spans: _extract_terms(text, spans),
    )
    vocabulary = texts.select(F.explode(terms).alias("term"))
    counts = vocabulary.groupBy("term").agg(F.count("*").alias("with_term"))
    return counts.filter(F.col("with_term") >= policy.min_texts)


def _terms_per_text(
    pairs: DataFrame, disclosing_pairs: DataFrame, policy: Policy
) -> DataFrame:
    """Return the terms to ``hide`` for each ``text_key``, and the subset to ``remove`` entirely."""
    term_to_remove = F.when(F.col("disclosure") >= policy.remove_at, F.col("term"))
    return (
        pairs.join(disclosing_pairs.hint("merge"), ["cohort", "term"])
        .groupBy("text_key")
        .agg(
            F.sort_array(F.collect_set("term")).alias("hide"),
            F.sort_array(F.collect_set(term_to_remove)).alias("remove"),
        )
    )


def _redaction_spans(text: Column, identifiers: Column, policy: Policy) -> Column:
    terms_to_hide = F.col("finding.hide")
    terms_to_remove = F.col("finding.remove")

    def make_span(
        start: Column, end: Column, kind: Column, replacement: Column
    ) -> Column:
        fields = {"start": start, "end": end, "kind": kind, "replacement": replacement}
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    def mask_identifier(span: Column) -> Column:
        return make_span(
            span.start, span.end, span.kind, F.format_string("[%s]", span.kind)
        )

    def find_term_spans(gap: Column) -> Column:
        def redact_term(word: Column) -> Column:
            should_remove = sorted_array_contains(F.lower(word.value), terms_to_remove)
            replacement = F.when(should_remove, REMOVED).otherwise(
                _generalise_term(word.value, policy)
            )
            return make_span(
                gap.start + word.start, gap.start + word.end, F.lit(TERM), replacement
            )

        words = find_match_spans(gap.value, _WORD)
        disclosing_words = F.filter(
            words,
            lambda word: sorted_array_contains(F.lower(word.value), terms_to_hide),
        )
        return F.transform(disclosing_words, redact_term)

    term_spans = F.flatten(F.transform(find_gaps(text, identifiers), find_term_spans))
    term_spans = F.when(F.isnotnull(terms_to_hide), term_spans).otherwise(F.array())
    return F.sort_array(F.concat(F.transform(identifiers, mask_identifier), term_spans))


def _generalise_term(word: Column, policy: Policy) -> Column:
    word_class = (
        F.when(word.rlike(r"^\p{N}+$"), "[number]")
        .when(word.rlike(r"^\p{Lu}"), "[name]")
        .otherwise("[word]")
    )
    if not policy.broader_terms:
        return word_class
    entries = {term.lower(): broader for term, broader in policy.broader_terms.items()}
    broader_terms = F.create_map(*map(F.lit, chain.from_iterable(entries.items())))
    return F.coalesce(broader_terms[F.lower(word)], word_class)
