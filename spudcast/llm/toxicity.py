"""Score toxicity by matching a weighted lexicon against normalised text with Aho-Corasick."""

import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

import ahocorasick
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spudcast.llm.batches import map_values, sanitise_text
from spudcast.llm.folding import normalise_words
from spudcast.llm.labels import sample_labelled_texts
from spudcast.llm.shingles import hash_shingles, hash_words
from spudcast.operators.sizes import spread
from spudcast.sources.scratch import scratch_scope, stage

# Seed lexicon of common English insults. Terms that are rarely harmless have higher weights.
INSULTS = {
    "asshole": 1.0,
    "bastard": 0.7,
    "bitch": 0.8,
    "cretin": 0.9,
    "dickhead": 1.0,
    "dumbass": 1.0,
    "fuck off": 1.0,
    "fuck you": 1.0,
    "go to hell": 0.8,
    "idiot": 0.9,
    "imbecile": 0.9,
    "kill yourself": 1.0,
    "loser": 0.4,
    "moron": 0.9,
    "piece of shit": 1.0,
    "scum": 0.7,
    "shut up": 0.4,
    "stupid": 0.4,
}
# Harmless phrases that contain a word which is otherwise an insult.
HARMLESS_PHRASES = (
    "bastard file",
    "circus clown",
    "clown fish",
    "idiot proof",
    "loser pays",
    "pond scum",
    "shut up shop",
    "soap scum",
    "trash bag",
    "trash can",
    "trash collection",
)

REJECT_SCORE_THRESHOLD = 0.7
# The match density at which a text reaches that score, and a smoothing term added to the word
# count to stabilise scores for very short texts.
REJECT_DENSITY_THRESHOLD = 0.06
PADDING_WORDS = 50

STEM_WILDCARD = "*"

_SHINGLE_WIDTH = 5
_STEM_LENGTHS = range(3, 13)
# Subtracted from a stem's log-likelihood ratio, because stems also match unseen words.
_STEM_PENALTY = 2.0


@dataclass(frozen=True)
class Lexicon:
    """Weighted words and phrases, plus exception phrases that suppress matches inside them.

    An entry ending in ``*`` is a stem and matches any suffix. It counts only when no longer entry
    starts at the same word, so a whole word's weight overrides that of its stem.
    """

    weights: Mapping[str, float] = field(default_factory=INSULTS.copy)
    exceptions: Sequence[str] = HARMLESS_PHRASES

    def automaton(self) -> ahocorasick.Automaton:
        """Build an automaton that matches entries preceded by a space.

        Each match carries ``(pattern, weight)``, where the weight is None for exceptions.
        """
        automaton = ahocorasick.Automaton()
        sorted_entries = sorted(self.weights.items(), key=lambda entry: entry[1])
        for phrase, weight in [
            *sorted_entries,
            *((phrase, None) for phrase in self.exceptions),
        ]:
            if words := normalise_words(phrase):
                pattern = (
                    _join_padded(words).rstrip()
                    if phrase.endswith(STEM_WILDCARD)
                    else _join_padded(words)
                )
                automaton.add_word(pattern, (pattern, weight))
        automaton.make_automaton()
        return automaton


def score_toxicity(docs: DataFrame, lexicon: Lexicon = Lexicon()) -> DataFrame:
    """Add or replace ``toxic_hits`` (match count over the full text) and ``toxicity`` (0 to 1).

    The score is based on match density: total match weight over the square root of the word count.
    This keeps an isolated match from flagging a long text, and filler from masking heavy abuse.
    Null and empty texts score 0. Rows are scored independently, without a shuffle.
    """
    match_stats = map_values(
        partial(_score_matches, lexicon.automaton()),
        sanitise_text(),
        "words int, hits int, weight double",
    )
    density = match_stats["weight"] / F.sqrt(match_stats["words"] + PADDING_WORDS)
    score = 1 - F.pow(1 - REJECT_SCORE_THRESHOLD, density / REJECT_DENSITY_THRESHOLD)
    return docs.withColumns({"toxic_hits": match_stats["hits"], "toxicity": score})


def drop_toxic(docs: DataFrame, lexicon: Lexicon = Lexicon()) -> DataFrame:
    """Return the rows scoring below ``REJECT_SCORE_THRESHOLD``, with their columns unchanged."""
    scored = score_toxicity(docs.select("text", F.struct("*").alias("row")), lexicon)
    return scored.filter(F.col("toxicity") < REJECT_SCORE_THRESHOLD).select("row.*")


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    base_lexicon: Lexicon = Lexicon(),
    *,
    max_examples: int = 50_000,
    max_terms: int = 20_000,
    min_precision: float = 0.75,
    min_evidence: float = 8.0,
) -> Lexicon:
    """Extend ``base_lexicon`` with the words and stems that predict ``labels.toxic == 1``.

    Trains on at most ``max_examples`` labelled documents, counting duplicates once. A term
    qualifies if at least ``min_precision`` of its documents are toxic and its log-likelihood ratio
    against the base rate reaches ``min_evidence``. The top ``max_terms`` by evidence are weighted
    by how far their precision exceeds the base rate. A stem replaces the words it matches only if
    it has stronger evidence than each of them. Nothing is added unless both classes have examples.
    """
    examples = spread(sample_labelled_texts(docs, labels, "toxic", max_examples))
    features = map_values(
        _minhash_and_vocabulary, sanitise_text(), "resemblance bigint, words string"
    )
    examples = examples.select(
        (F.col("label").cast("int") == 1).alias("toxic"), features.alias("read")
    )
    duplicate_groups = examples.groupBy("toxic", "read.resemblance")
    deduplicated = duplicate_groups.agg(F.min("read.words").alias("words"))
    doc_terms = deduplicated.select(
        "toxic", F.explode(_words_and_stems(F.col("words"))).alias("term")
    )
    with scratch_scope(docs.sparkSession):
        term_counts = stage(
            doc_terms.groupBy("term").agg(
                F.count_if("toxic").alias("toxic"),
                F.count_if(~F.col("toxic")).alias("clean"),
            )
        )
        total_toxic, total_clean = term_counts.agg(
            F.sum("toxic"), F.sum("clean")
        ).first()
        if not (total_toxic and total_clean):
            return base_lexicon
        base_rate = total_toxic / (total_toxic + total_clean)
        n_toxic, n_clean = F.col("toxic"), F.col("clean")
        precision = n_toxic / (n_toxic + n_clean)
        clean_llr = F.when(
            n_clean > 0, n_clean * F.log((1 - precision) / (1 - base_rate))
        ).otherwise(0)
        penalty = F.when(
            F.col("term").endswith(STEM_WILDCARD), _STEM_PENALTY
        ).otherwise(0)
        evidence = n_toxic * F.log(precision / base_rate) + clean_llr - penalty
        # Smooth with two pseudo-documents at the base rate to shrink the weights of rare terms.
        weight = ((n_toxic + 2 * base_rate) / (n_toxic + n_clean + 2) - base_rate) / (
            1 - base_rate
        )
        candidates = term_counts.filter(
            (precision >= max(min_precision, base_rate)) & (evidence >= min_evidence)
        )
        top_terms = candidates.orderBy(
            evidence.desc(), F.length("term").desc(), "term"
        ).limit(max_terms)
        learned_weights = _drop_overlapping_terms(
            top_terms.select("term", weight).collect()
        )
        return Lexicon(
            {**base_lexicon.weights, **learned_weights}, base_lexicon.exceptions
        )


def _words_and_stems(words: Column) -> Column:
    """Expand space-separated distinct words into an array of the words and their distinct stems."""

    def extract_stems(length: int) -> Column:
        prefixes = F.regexp_extract_all(
            words, F.lit(f"(?<![^ ])([^ ]{{{length}}})[^ ]*+")
        )
        return F.transform(
            F.array_distinct(prefixes),
            lambda prefix: F.concat(prefix, F.lit(STEM_WILDCARD)),
        )

    return F.concat(F.split(words, " "), *map(extract_stems, _STEM_LENGTHS))


def _drop_overlapping_terms(
    ranked_terms: Iterable[tuple[str, float]],
) -> dict[str, float]:
    """Drop terms that match any of the same words as an earlier, higher-ranked selected term."""
    selected, covering_stems = {}, set()
    for term, weight in ranked_terms:
        stems = {term[:length] + STEM_WILDCARD for length in _STEM_LENGTHS}
        if term not in covering_stems and selected.keys().isdisjoint(stems):
            selected[term] = weight
            covering_stems |= stems
    return selected


def _join_padded(words: Sequence[str]) -> str:
    return f" {' '.join(words)} "


def _score_matches(
    automaton: ahocorasick.Automaton, text: str
) -> tuple[int, int, float]:
    """Return the word count, match count and total weight, ignoring matches inside exceptions."""
    words = normalise_words(text)
    raw_matches = automaton.iter(_join_padded(words)) if len(automaton) else ()
    # Sort leftmost-longest so that an exception precedes every match it contains.
    matches = sorted(
        (end - len(pattern), -end, pattern, weight)
        for end, (pattern, weight) in raw_matches
    )
    weights, exception_end, prev_start = [], -1, None
    for start, negated_end, pattern, weight in matches:
        is_overridden_stem = start == prev_start and not pattern.endswith(" ")
        if weight is None:
            exception_end = max(exception_end, -negated_end)
        elif -negated_end > exception_end and not is_overridden_stem:
            weights.append(weight)
        prev_start = start
    return len(words), len(weights), math.fsum(weights)


def _minhash_and_vocabulary(text: str) -> tuple[int, str]:
    """Return the text's MinHash, which near-duplicates tend to share, and its distinct words."""
    hashes = hash_words(text.encode().split())
    minhash = (
        hash_shingles(hashes, min(_SHINGLE_WIDTH, len(hashes))).view("int64").min()
    )
    return minhash, " ".join(dict.fromkeys(normalise_words(text)))
