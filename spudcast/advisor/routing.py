"""Route each request to a response type. Routing is stateless and ignores earlier requests."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spudcast.advisor import replies
from spudcast.functions.numeric import any_of
from spudcast.functions.text import PADDING, regex_alternation
from spudcast.sources.schemas import REPORT_TITLES

SKIPPED = "skipped"
ERROR = "error"
GREETING = "greeting"
CLARIFY = "clarify"
ASK_MISSING = "ask_missing"
PREDICT = "predict"

# Commands that end or restart a conversation.
COMMANDS = ("reset", "quit", "exit", "q")

# Parameters required for a forecast and their units, in the order the user is prompted for them.
REQUIRED_PARAMETERS = {
    "lateral_length": "ft",
    "total_proppant": "lbs",
    "reservoir": "category",
}


def is_command() -> Column:
    """Check whether the message is a command, ignoring case and surrounding whitespace."""
    return _message_matches(COMMANDS)


def is_skipped() -> Column:
    """Check whether the message is blank or a command, and so needs no answer."""
    return _message_matches(["", *COMMANDS])


def with_route(requests: DataFrame) -> DataFrame:
    """Add the parsed reply, ``route`` and ``missing_fields``. Supports streaming."""
    kind = F.col("reply_kind")
    route = (
        F.when(is_skipped(), SKIPPED)
        .when(kind.isNull(), ERROR)
        .when(kind == replies.GREETING, GREETING)
        .when(kind != replies.HAS_FEATURES, CLARIFY)
        .when(any_of(F.isnull(name) for name in REQUIRED_PARAMETERS), ASK_MISSING)
        .otherwise(PREDICT)
    )
    missing_labels = [
        F.when(F.isnull(name), f"{REPORT_TITLES[name]} ({unit})")
        for name, unit in REQUIRED_PARAMETERS.items()
    ]
    missing_fields = F.when(
        F.col("route") == ASK_MISSING, F.concat_ws(", ", *missing_labels)
    )
    routed = replies.with_parsed_reply(requests).withColumn("route", route)
    return routed.withColumn("missing_fields", missing_fields)


def route_requests(requests: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Return one row per request with its route and any ``extra_cols`` from ``with_route``.

    Retries are deduplicated after the projection to avoid shuffling message text.
    """
    columns = ["request_id", "session_id", "route", "missing_fields", *extra_cols]
    return with_route(requests).select(*columns).distinct()


def _message_matches(words: Sequence[str]) -> Column:
    return F.col("user_message").rlike(
        rf"(?i)\A{PADDING}(?:{regex_alternation(words)}){PADDING}\z"
    )
