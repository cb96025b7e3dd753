"""Track each session's conversation history: the turns since it was last cleared.

An event has a timestamp and counts of ``clears``, ``user_turns`` and ``assistant_turns``. A history
can therefore be compacted into two events (clears and turns) and updated incrementally.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spudcast.advisor import routing
from spudcast.operators.joins import lookup_join, semi_join
from spudcast.sources.scratch import stage

_COUNT_COLUMNS = ("clears", "user_turns", "assistant_turns")


def extract_session_events(requests: DataFrame) -> DataFrame:
    """Convert each request to a session event, dropping the text columns. Supports streaming."""
    is_turn = ~routing.is_skipped()
    flags = (routing.is_command(), is_turn, is_turn & F.col("parser_reply").isNotNull())
    counts = [
        flag.cast("bigint").alias(name) for name, flag in zip(_COUNT_COLUMNS, flags)
    ]
    return requests.select("session_id", "sent_at", "request_id", *counts)


def build_session_histories(events: DataFrame) -> DataFrame:
    """Aggregate deduplicated events per session, counting clears and turns since the last clear.

    ``cleared`` and ``last_turn`` hold the ordering keys of the latest clear and turn. Uses two
    aggregations instead of a window to handle arbitrarily long automated sessions.
    """
    order_key = F.struct("sent_at", "request_id")
    last_clears = (
        events.filter("clears > 0")
        .groupBy("session_id")
        .agg(F.max(order_key).alias("cleared"))
    )
    is_active_turn = (F.col("user_turns") > 0) & (
        F.isnull("cleared") | (order_key > F.col("cleared"))
    )
    turn_counts = [
        F.sum(F.when(is_active_turn, F.col(n)).otherwise(0)).alias(n)
        for n in _COUNT_COLUMNS[1:]
    ]
    last_turn = F.max(F.when(is_active_turn, order_key)).alias("last_turn")
    sessions = lookup_join(events, last_clears, ["session_id"]).groupBy(
        "session_id", "cleared"
    )
    return sessions.agg(F.sum("clears").alias("clears"), *turn_counts, last_turn)


def update_session_histories(
    histories: DataFrame,
    new_events: DataFrame,
    load_all_events: Callable[[], DataFrame],
) -> DataFrame:
    """Return updated histories for the sessions in ``new_events``.

    Historical events are read only when a late-arriving clear precedes turns already counted, and
    only from the earliest such clear onward. Session id and time range filters allow file skipping.
    """
    min_id, max_id = new_events.agg(F.min("session_id"), F.max("session_id")).first()
    histories_in_range = histories.filter(F.col("session_id").between(min_id, max_id))
    prior_state = stage(semi_join(histories_in_range, new_events.select("session_id")))
    clear_events = prior_state.selectExpr("session_id", "cleared.*", "clears", "0", "0")
    turn_events = prior_state.selectExpr(
        "session_id", "last_turn.*", "0", *_COUNT_COLUMNS[1:]
    )
    events = new_events.union(clear_events).union(turn_events)

    order_key = F.struct("sent_at", "request_id")
    last_clears = (
        new_events.filter("clears > 0")
        .groupBy("session_id")
        .agg(F.max(order_key).alias("late"))
    )
    late_clears = stage(
        last_clears.join(prior_state, "session_id")
        .filter("late < last_turn")
        .select(last_clears.columns)
    )
    if not late_clears.isEmpty():
        time_filter = (
            F.col("sent_at") >= late_clears.agg(F.min("late.sent_at")).scalar()
        )
        recent_turns = load_all_events().filter(time_filter).filter("clears = 0")
        replayed_turns = semi_join(recent_turns, late_clears.select("session_id"))
        unaffected_events = lookup_join(events, late_clears, ["session_id"]).filter(
            "clears > 0 OR late IS NULL"
        )
        events = unaffected_events.drop("late").union(replayed_turns)
    return build_session_histories(events)


def summary(histories: DataFrame) -> DataFrame:
    """Return each session's counts and the request id of its latest turn since the last clear."""
    last_request = F.col("last_turn.request_id").alias("last_request_id")
    return histories.select("session_id", *_COUNT_COLUMNS, last_request)
