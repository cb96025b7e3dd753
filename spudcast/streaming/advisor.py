"""Streaming jobs for advisor requests: forecasting, route counts and session tracking."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spudcast.advisor import forecasts, history, replies, routing
from spudcast.config import Benchmarks
from spudcast.evaluation.forecaster import Forecaster
from spudcast.evaluation.metrics import PREDICTED
from spudcast.sources.scratch import stage
from spudcast.streaming.feed import StreamRunner, write_stateful_batch, once

_REQUEST_COLUMNS = ("request_id", "session_id", "sent_at")


def forecast_requests(
    feed: StreamRunner, forecaster: Forecaster | None, benchmarks: Benchmarks
) -> DataFrame:
    """Append one row to ``forecasts`` per complete request, deduplicated by request ID."""
    table = feed.append_table("forecasts")

    def process_batch(batch_name: str, batch_df: DataFrame) -> None:
        # Stage the batch: without a model, Spark would skip it as empty and never update its state.
        forecast_df = forecasts.with_forecast(stage(batch_df), forecaster, benchmarks)
        columns = [*_REQUEST_COLUMNS, "run_id", PREDICTED, "benchmark_band"]
        table.add(batch_name, forecast_df.dropna(subset="run_id").select(columns))

    routed_df = routing.with_route(feed.rows("advisor_requests", spread=True))
    complete_df = routed_df.filter(F.col("route") == routing.PREDICT)
    feed.run(
        once(
            complete_df.select(*_REQUEST_COLUMNS, "route", *replies.PARAMETERS),
            ["request_id"],
        ),
        process_batch,
    )
    return table.read()


def count_routes(feed: StreamRunner) -> DataFrame:
    """Upsert ``route_counts`` with distinct request and session counts per hourly window and route.

    Each request is exploded into a request ID row and a session ID row. Deduplicating these rows
    gives exact distinct counts without storing a set of IDs in each window's state.
    """
    keys = ["window_start", "route"]
    routed_df = routing.with_route(feed.rows("advisor_requests", spread=True))
    hourly_df = routed_df.withColumn(
        "window_start", F.window("sent_at", "1 hour")["start"]
    )
    id_map = F.create_map(
        F.lit("requests"), "request_id", F.lit("sessions"), "session_id"
    )
    ids_df = hourly_df.select(*keys, F.explode(id_map).alias("kind", "id"))
    counts = [
        F.count_if(F.col("kind") == kind).alias(kind)
        for kind in ("requests", "sessions")
    ]
    return feed.upsert(
        once(ids_df, ids_df.columns).groupBy(*keys).agg(*counts), "route_counts", keys
    )


def track_sessions(feed: StreamRunner) -> DataFrame:
    """Upsert ``histories`` for the sessions in each micro-batch.

    A late-arriving reset can fall between any two earlier turns, so all turns must be retained.
    They are stored in the ``events`` table rather than the state store, which allows sessions of
    any length. The full table is read only when a late reset arrives.
    """
    events = feed.append_table("events")
    histories = feed.keyed_table("histories", ["session_id"])

    def process_batch(batch_name: str, batch_df: DataFrame) -> None:
        write_stateful_batch(events, batch_name, batch_df)
        new_events_df = events.read_batch(batch_name)
        if histories.batches():
            histories.add(
                batch_name,
                history.update_session_histories(
                    histories.read(), new_events_df, events.read
                ),
            )
        else:
            histories.add(batch_name, history.build_session_histories(new_events_df))
        histories.compact()

    feed.run(
        once(
            history.extract_session_events(feed.rows("advisor_requests")),
            ["request_id"],
        ),
        process_batch,
    )
    return history.summary(histories.read())
