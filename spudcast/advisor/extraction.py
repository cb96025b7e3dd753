"""Extract well parameters from user messages with regular expressions instead of an LLM.

The whole message is searched. A parameter with conflicting values is set to null.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spudcast.advisor import quantities, replies, routing
from spudcast.advisor.glossary import DEFAULT_GLOSSARY, Glossary
from spudcast.advisor.quantities import any_term
from spudcast.columns import GEOLOGY
from spudcast.functions.numeric import any_of, percent
from spudcast.operators.reshape import aggregate_per_label, with_column_evaluated_once
from spudcast.operators.sizes import spread

_NOT_STOP_WORD = r"(?!(?i:and|with|at|in|of|for|using)\b)"
# Capitalised words, as in "Lower Alder", "Alder A, B" or "Alder (North Pool)".
_PROPER_WORD = rf"{_NOT_STOP_WORD}\p{{Lu}}[\p{{L}}\d-]*+"
_PROPER_NAME = (
    rf"{_PROPER_WORD}(?: {_PROPER_WORD})*+(?:, \p{{Lu}}(?=[,.]|$))?(?: \([^()]*+\))?"
)
# Words in any case, up to punctuation or a stop word, as in "upper bench 2".
_CONTINUATION_WORD = rf" {_NOT_STOP_WORD}\p{{L}}++"
_LOOSE_NAME = rf"\p{{L}}[\p{{L}}\d-]*+(?:{_CONTINUATION_WORD})*+(?: \d\b(?![,. ]\d))?"
_RESERVOIR_PREFIX = r"\b(?:(?:reservoir|formation)(?: is|:)|targeting)(?: the)? "
_ZONE_PREFIX = r"\b(?:land(?:ed|ing) in|landing zone(?: is|:)?)(?: the)? "
_LOCATION_PATTERN = rf"(?i:\bin the(?<!landed in the|landing in the)) ({_PROPER_NAME})"

FROM_REPLY, FROM_MESSAGE = "reply", "message"

# Maximum relative difference between reply and message values that is treated as rounding.
_ROUNDING_TOLERANCE = 0.001


def extract_parameters(
    requests: DataFrame, glossary: Glossary = DEFAULT_GLOSSARY
) -> DataFrame:
    """Return one row per request with ``message_kind`` and parameters in feet, pounds and barrels.

    Geology labels in the glossary match anywhere, case-insensitively. Other labels need a prefix
    such as "reservoir: ...", or "in the ..." if they are capitalised and the message also contains
    a quantity.
    """
    kind = F.when(routing.is_skipped(), routing.SKIPPED).otherwise(
        _classify_message(glossary)
    )
    extracted = _with_extracted_parameters(
        spread(requests), F.col("user_message"), glossary
    )
    return extracted.select(
        "request_id", kind.alias("message_kind"), "extracted.*"
    ).distinct()


def with_fallback_replies(
    requests: DataFrame, glossary: Glossary = DEFAULT_GLOSSARY
) -> DataFrame:
    """Replace each missing or malformed ``parser_reply`` with one extracted from the message.

    ``raw_reply`` preserves a malformed reply, and ``parameter_source`` records the source used.
    """
    fallback_message = F.when(~replies.is_valid_reply(), F.col("user_message"))
    parameters = [
        F.col("extracted")[name].alias(key) for name, key in replies.REPLY_KEYS.items()
    ]
    kind = _classify_message(glossary)
    flags = [
        (kind == flag).alias(flag) for flag in (replies.GREETING, replies.OFF_TOPIC)
    ]
    fallback_reply = F.to_json(F.struct(*parameters, *flags))
    use_fallback = F.isnotnull("_message")
    original_reply = F.col("parser_reply")
    updates = {
        "parser_reply": F.when(use_fallback, fallback_reply).otherwise(original_reply),
        "raw_reply": F.when(use_fallback, original_reply),
        "parameter_source": F.when(use_fallback, FROM_MESSAGE).otherwise(FROM_REPLY),
    }
    extracted = _with_extracted_parameters(
        spread(requests), fallback_message, glossary
    ).withColumns(updates)
    return extracted.select(*requests.columns, "raw_reply", "parameter_source")


def audit_replies(
    requests: DataFrame, glossary: Glossary = DEFAULT_GLOSSARY
) -> DataFrame:
    """Compute per-parameter agreement between LLM replies and regex-extracted values."""
    parsed = replies.with_parsed_reply(requests).filter(
        F.col("reply_kind") == replies.HAS_FEATURES
    )
    extracted = _with_extracted_parameters(parsed, F.col("user_message"), glossary)

    def build_metrics(name: str) -> list[Column]:
        message_value = F.col("extracted")[name]
        reply_value = F.col(name)
        if name in GEOLOGY:
            agrees = message_value == reply_value
        else:
            agrees = F.abs(message_value - reply_value) <= _ROUNDING_TOLERANCE * F.abs(
                message_value
            )
        return [
            F.count_if(agrees).alias("agreed"),
            F.count_if(~agrees).alias("differed"),
            F.count_if(message_value.isNotNull() & reply_value.isNull()).alias(
                "only_in_message"
            ),
            F.count_if(message_value.isNull() & reply_value.isNotNull()).alias(
                "only_in_reply"
            ),
            percent(
                F.count_if(agrees), F.count(F.coalesce(message_value, reply_value))
            ).alias("agreed_pct"),
        ]

    deduplicated = extracted.select(
        "request_id", "extracted", *replies.PARAMETERS
    ).distinct()
    return aggregate_per_label(
        deduplicated, "parameter_name", replies.PARAMETERS, build_metrics
    )


def _classify_message(glossary: Glossary) -> Column:
    has_features = any_of(
        F.col("extracted")[name].isNotNull() for name in replies.PARAMETERS
    )
    is_greeting = F.col("_lowered").rlike(rf"\A\W*+{any_term(glossary.greetings)}")
    kind = F.when(has_features, replies.HAS_FEATURES).when(
        is_greeting, replies.GREETING
    )
    return kind.otherwise(replies.OFF_TOPIC)


def _with_extracted_parameters(
    requests: DataFrame, text: Column, glossary: Glossary
) -> DataFrame:
    def get_quantity(name: str) -> Column:
        return _single_distinct_value(
            F.filter("_stated", lambda quantity: quantity.parameter == name)["value"]
        )

    geology = _extract_geology(glossary)
    values = [
        (geology[n] if n in geology else get_quantity(n)).alias(n)
        for n in replies.PARAMETERS
    ]
    # Treat tabs and newlines as list separators; collapse other whitespace to a single space.
    delimited_text = F.regexp_replace(text, r"[\t\n\r]++", "; ")
    label_pattern = any_term(glossary.labels)
    derived_cols = {
        "_message": F.regexp_replace(delimited_text, r"\p{IsWhite_Space}++", " "),
        "_lowered": F.lower("_message"),
        "_labels": F.regexp_extract_all(
            "_lowered", F.lit(f"{_ZONE_PREFIX}{label_pattern}|({label_pattern})")
        ),
        "_stated": quantities.extract_quantities(F.col("_lowered"), glossary),
        "extracted": F.struct(*values),
    }
    for name, expr in derived_cols.items():
        requests = with_column_evaluated_once(requests, name, expr)
    return requests


def _extract_geology(glossary: Glossary) -> dict[str, Column]:
    """Extract the reservoir and landing zone, preferring glossary labels to prefix matches."""

    def find_known_labels(name: str) -> Column:
        labels = [
            label for label, feature in glossary.labels.items() if feature == name
        ]
        return F.filter("_labels", lambda label: label.isin(labels))

    def extract_after(prefix: str, pattern: str) -> Column:
        return F.regexp_extract_all("_lowered", F.lit(f"{prefix}({pattern})"))

    locations = F.when(
        F.size("_stated") > 0,
        F.regexp_extract_all("_message", F.lit(_LOCATION_PATTERN)),
    )
    zones = F.concat(
        find_known_labels("landing_zone"),
        extract_after(_ZONE_PREFIX, any_term(glossary.labels)),
    )
    candidates = {
        "reservoir": [
            find_known_labels("reservoir"),
            extract_after(_RESERVOIR_PREFIX, _LOOSE_NAME),
            locations,
        ],
        "landing_zone": [zones, extract_after(_ZONE_PREFIX, _LOOSE_NAME)],
    }
    return {
        name: F.upper(_single_distinct_value(_first_match(matches)))
        for name, matches in candidates.items()
    }


def _first_match(candidates: list[Column]) -> Column:
    """Return the first non-empty array of matches."""
    return F.get(F.filter(F.array(*candidates), lambda matches: F.size(matches) > 0), 0)


def _single_distinct_value(values: Column) -> Column:
    """Return the array's distinct non-null value if there is exactly one, otherwise null."""
    # Bind the array to a lambda variable so it is evaluated once despite multiple references.
    return F.get(F.transform(F.array(values), _shared_value), 0)


def _shared_value(values: Column) -> Column:
    return F.when(F.array_min(values) == F.array_max(values), F.array_min(values))
