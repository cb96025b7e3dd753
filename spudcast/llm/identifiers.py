"""Detect direct identifiers (PII) in text: email and IP addresses, card and phone numbers."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from spudcast.llm.spans import find_match_spans

# The patterns are possessive and start only where a match can begin, so that a very long run of
# letters or digits neither takes quadratic time nor overflows the stack.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?+[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
PROTECTED = "protected"

# Prefilter: texts without the required character skip the regex search.
_REQUIRED_SUBSTRINGS = {"email": "@", "phone": "+"}


def find_identifier_spans(text: Column, protected_terms: Sequence[str] = ()) -> Column:
    """Return identifier spans (``start``, ``end``, ``kind``, ``entity``), sorted by start.

    Within a kind, matches are leftmost and do not overlap; a match that fails validation is dropped
    without a retry. Spans of different kinds may overlap. ``protected_terms`` are additional terms
    matched as whole words, case-insensitively. ``entity`` is a hash of the normalised value, so it
    is the same however the identifier is formatted.
    """
    patterns = dict(PATTERNS)
    if terms := sorted(filter(None, protected_terms), key=len, reverse=True):
        alternation = "|".join(map(re.escape, terms))
        patterns[PROTECTED] = (
            rf"(?iu)(?<![\p{{L}}\p{{N}}])(?:{alternation})(?![\p{{L}}\p{{N}}])"
        )
    return F.sort_array(
        F.concat(*(_find_spans(text, *entry) for entry in patterns.items()))
    )


def _find_spans(text: Column, kind: str, pattern: str) -> Column:
    if kind in _REQUIRED_SUBSTRINGS:
        text = F.when(text.contains(_REQUIRED_SUBSTRINGS[kind]), text).otherwise("")

    def to_span(match: Column) -> Column:
        normalised = (
            _extract_digits(match.value)
            if kind in ("card", "phone")
            else F.lower(match.value)
        )
        return F.struct(
            match.start.alias("start"),
            match.end.alias("end"),
            F.lit(kind).alias("kind"),
            F.xxhash64(F.lit(kind), normalised).alias("entity"),
        )

    valid_matches = F.filter(
        find_match_spans(text, pattern),
        lambda match: _is_valid_identifier(kind, match.value),
    )
    return F.transform(valid_matches, to_span)


def _is_valid_identifier(kind: str, value: Column) -> Column:
    digits = _extract_digits(value)
    match kind:
        case "ip":
            return F.forall(
                F.split(value, r"\."), lambda octet: octet.try_cast("int") <= 255
            )
        case "card":
            return F.length(digits).between(13, 19) & F.call_function(
                "luhn_check", digits
            )
        case "phone":
            return F.length(digits).between(9, 15)
    return F.lit(True)


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")
