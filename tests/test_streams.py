"""Test streaming jobs with multiple micro-batches, out-of-order input, a failure and restarts."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from spudcast.config import Benchmarks
from spudcast.evaluation.forecaster import Forecaster
from spudcast.queries import streams_sql
from spudcast.queries.inputs import scoring_config
from spudcast.sources.batch_tables import AppendTable
from spudcast.sources.csv_export import open_export
from spudcast.streaming import advisor, backtests, production
from spudcast.streaming.feed import StreamRunner
from tests.oilfield import HEADER, csv_line, report
from tests.support import create_arrow_table, assert_same_rows, connect_duckdb

STREAMS = {
    "STREAM_PRODUCTION_INGEST": ("production_files", production.ingest_files),
    "STREAM_FIRST_YEAR_TOTALS": ("monthly_production", production.track_first_years),
    "STREAM_ADVISOR_FORECASTS": ("advisor_requests", advisor.forecast_requests),
    "STREAM_ADVISOR_ROUTE_COUNTS": ("advisor_requests", advisor.count_routes),
    "STREAM_SESSION_HISTORY": ("advisor_requests", advisor.track_sessions),
    "STREAM_PREDICTION_ERRORS": ("run_predictions", backtests.track_daily_errors),
}


@pytest.mark.parametrize("name", STREAMS)
def test_stream_resumes_without_data_loss_or_duplicates(
    spark, tmp_path, odd_folder, odd_tables, name
):
    table, job = STREAMS[name]
    model_args = ()
    if job is advisor.forecast_requests:
        model_args = (
            Forecaster.chosen(spark, scoring_config(spark, odd_folder)),
            Benchmarks(),
        )
    source = tmp_path / "arriving"
    source.mkdir()
    runner = StreamRunner(spark, str(source), str(tmp_path / "out"), batch_bytes=1)
    rows = odd_tables[table]
    original_add = AppendTable.add

    def write_then_fail(*args):
        original_add(*args)
        raise OSError("stopped between writing a batch and committing it")

    pq.write_table(create_arrow_table(table, rows[0::3]), source / "first.parquet")
    job(runner, *model_args)
    pq.write_table(create_arrow_table(table, rows[1::3]), source / "second.parquet")
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(AppendTable, "add", write_then_fail)
        with pytest.raises(StreamingQueryException, match="stopped between"):
            job(runner, *model_args)
    pq.write_table(create_arrow_table(table, rows[2::3]), source / "third.parquet")

    assert_same_rows(
        job(runner, *model_args),
        connect_duckdb(odd_folder).sql(getattr(streams_sql, name)),
    )
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_forecast_stream_is_empty_without_model(spark, tmp_path, odd_folder):
    runner = StreamRunner(
        spark, f"{odd_folder}/advisor_requests.parquet", str(tmp_path)
    )
    assert advisor.forecast_requests(runner, None, Benchmarks()).isEmpty()


def test_csv_files_are_ingested_incrementally(spark, tmp_path):
    source = tmp_path / "arriving"
    source.mkdir()
    runner = StreamRunner(spark, str(source), str(tmp_path / "out"))
    valid_line = csv_line(report())
    negative_oil_line = csv_line(report(oil=-1.0))
    for name, lines in {
        "a.csv": [valid_line, valid_line, "note"],
        "b.csv": [negative_oil_line],
    }.items():
        (source / name).write_text("\n".join([HEADER, *lines]))
        log = production.ingest_files(runner)

    assert sorted(log.collect()) == [
        ("a.csv", 1, 1, 0, 2, 200.0),
        ("b.csv", 1, 0, 1, 0, 0.0),
    ]
    assert runner.append_table("reports").read().count() == 2
    quarantined = (
        runner.append_table("quarantine").read().select("verdict", "csv_line").collect()
    )
    assert sorted(quarantined) == [
        ("malformed", "note"),
        ("monthly_oil", negative_oil_line),
    ]


def test_stream_header_mapping_matches_batch_reader(spark, tmp_path):
    source = tmp_path / "arriving"
    source.mkdir()
    swapped_header = HEADER.replace(
        "Monthly Oil,Monthly Gas", "Monthly Gas,Monthly Oil"
    )
    line = csv_line(report(oil=999.0, monthly_gas=100.0))
    for name, header in {"a.csv": HEADER, "b.csv": swapped_header}.items():
        (source / name).write_text(f"{header}\n{line}")
    runner = StreamRunner(spark, str(source), str(tmp_path / "out"))
    log = production.ingest_files(runner).select("file_name", "accepted_oil")
    assert dict(log.collect()) == {"a.csv": 999.0, "b.csv": 100.0}
    assert_same_rows(
        runner.append_table("reports").read(), open_export(spark, str(source)).reports()
    )
