"""Parse raw LLM replies into typed well parameters."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spudcast.columns import COMPLETION, EARLY_OIL, GEOLOGY
from spudcast.functions import strict_json
from spudcast.functions.text import normalise, strip
from spudcast.operators.reshape import with_column_evaluated_once
from spudcast.operators.sizes import spread
from spudcast.sources.schemas import REPORT_TITLES

PARAMETERS = (*COMPLETION, *GEOLOGY, *EARLY_OIL)
HAS_FEATURES = "features"
GREETING = "greeting"
OFF_TOPIC = "off_topic"
PARSE_ERROR = "parse_error"

# Replies key design parameters by their export headers and monthly oil by its column name.
REPLY_KEYS = {name: REPORT_TITLES.get(name, name) for name in PARAMETERS}

_CODE_FENCE = "```(?:json)?"


def with_parsed_reply(requests: DataFrame) -> DataFrame:
    """Add ``reply_kind`` and parameter columns, null if there is no reply. Supports streaming."""
    reply = F.col("_reply")
    kind = (
        F.when(F.col("parser_reply").isNull(), None)
        .when(~strict_json.is_object(reply), PARSE_ERROR)
        .when(strict_json.get_flag_field(reply, OFF_TOPIC), OFF_TOPIC)
        .when(strict_json.get_flag_field(reply, GREETING), GREETING)
        .otherwise(HAS_FEATURES)
    )
    parsed = with_column_evaluated_once(spread(requests), "_reply", _parse_reply_json())
    has_features = F.col("reply_kind") == HAS_FEATURES
    values = {
        name: F.when(has_features, _extract_parameter(reply, name))
        for name in PARAMETERS
    }
    return (
        with_column_evaluated_once(parsed, "reply_kind", kind)
        .withColumns(values)
        .drop("_reply")
    )


def parse_replies(requests: DataFrame) -> DataFrame:
    """Return one parsed row per request with a reply, keeping malformed text in ``raw_reply``."""
    parsed = with_parsed_reply(requests.filter(F.col("parser_reply").isNotNull()))
    return parsed.select(
        "request_id", "reply_kind", *PARAMETERS, raw_reply()
    ).distinct()


def raw_reply() -> Column:
    """Return the reply text if parsing failed, otherwise null."""
    return F.when(F.col("reply_kind") == PARSE_ERROR, F.col("parser_reply")).alias(
        "raw_reply"
    )


def get_unparsed_replies(parsed: DataFrame) -> DataFrame:
    """Return the request id and raw text of each reply that is not a single JSON object."""
    return parsed.filter(F.col("raw_reply").isNotNull()).select(
        "request_id", "raw_reply"
    )


def is_valid_reply() -> Column:
    """Check whether the reply is present and is a single JSON object."""
    return strict_json.is_object(_parse_reply_json())


def _parse_reply_json() -> Column:
    text = strip(F.regexp_replace("parser_reply", _CODE_FENCE, ""))
    return strict_json.parse(text, [OFF_TOPIC, GREETING, *REPLY_KEYS.values()])


def _extract_parameter(reply: Column, name: str) -> Column:
    if name in GEOLOGY:
        return normalise(strict_json.get_string_field(reply, REPLY_KEYS[name]))
    return strict_json.get_number_field(reply, REPLY_KEYS[name])
