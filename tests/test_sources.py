import gzip
import random
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from spudcast.plans.ingest import audit_export, ingest
from spudcast.production import export_audit
from spudcast.session import run_concurrently
from spudcast.sources import files, scratch, tables
from spudcast.sources.batch_tables import KeyedTable
from spudcast.sources.csv_export import (
    LINES_PER_FILE,
    open_export,
    read_lines_with_position,
)
from spudcast.sources.run_store import Run, RunStore
from tests.oilfield import HEADER, csv_line, report
from tests.support import measure_shuffle_bytes

KEY_VALUE_SCHEMA = "key string, x int"


def test_lines_are_numbered_in_file_order_across_splits(spark, tmp_path, setting):
    setting("spark.sql.files.maxPartitionBytes", 2000)
    lines = [HEADER, *[csv_line(report(month=month)) for month in range(1, 80)]]
    (tmp_path / "a b+c.csv").write_text("\ufeff" + "\r\n".join(lines))
    (tmp_path / "z.csv.gz").write_bytes(gzip.compress("\n".join(lines[:3]).encode()))

    expected = [
        (file_no * LINES_PER_FILE + month + 1, name, month)
        for file_no, name, month_count in [(1, "a b+c.csv", 79), (2, "z.csv.gz", 2)]
        for month in range(1, month_count + 1)
    ]
    export = open_export(spark, str(tmp_path))
    reports = export.reports().select("line_id", "file_name", "producing_month_number")
    assert sorted(reports.collect()) == expected
    assert {row.csv_line for row in export.parsed.collect()} == {HEADER, None}


def test_columns_are_resolved_by_header_name(spark, tmp_path):
    lines = [
        '"County","Producing Month Number","Monthly Oil","API/UWI"',
        "Vale,3,12.5,007",
    ]
    (tmp_path / "export.csv").write_text("\n".join(lines))
    [row] = open_export(spark, str(tmp_path)).reports().collect()
    assert (row.api_uwi, row.producing_month_number, row.monthly_oil) == (
        "007",
        3,
        12.5,
    )
    assert row.reservoir is None

    (tmp_path / "other.csv").write_text(f"{HEADER}\n{csv_line(report('008', 4, 7.0))}")
    (tmp_path / "untitled.csv").write_text(csv_line(report("009", 5, 8.0)))
    reports = open_export(spark, str(tmp_path)).reports().orderBy("line_id")
    actual = reports.select(
        "api_uwi", "producing_month_number", "monthly_oil"
    ).collect()
    assert actual == [("007", 3, 12.5), ("008", 4, 7.0), ("009", 5, 8.0)]


def test_audit_covers_columns_from_all_headers(spark, tmp_path):
    contents = {
        "a.csv": [
            "API/UWI,Oil,County,Oil",
            '1,10,"Vale ""B""",99',
            '2,"20","",99',
            "1,2",
            "",
        ],
        "b.csv": [
            'API/UWI,"cut',
            'API/UWI,"Depth",Oil',
            "2,,20",
            "3,,n/a",
            "API/UWI,Other",
        ],
        "c.csv": ["no,header"],
    }
    (tmp_path / "csv").mkdir()
    for name, lines in contents.items():
        (tmp_path / "csv" / name).write_text("\n".join(lines) + "\n")
    audit = audit_export(spark, str(tmp_path / "csv"), str(tmp_path / "out")).collect()
    assert {row[1:3] for row in audit} == {(4, 1)}
    assert {row.column_name: row[3:] for row in audit} == {
        "API/UWI": pytest.approx((4, 0, 3, 4, 2, (2 / 3) ** 0.5, 1, 1.75, 2, 2.25, 3)),
        "Oil": pytest.approx(
            (4, 0, 3, 3, 50 / 3, (100 / 3) ** 0.5, 10, 15, 20, 20, 20)
        ),
        "County": (1, 75, 1, 0, *[None] * 7),
        "Depth": (0, 100, 0, 0, *[None] * 7),
    }
    quarantined = spark.read.parquet(str(tmp_path / "out" / "quarantine")).collect()
    assert sorted(quarantined) == [
        ("a.csv", ""),
        ("a.csv", "1,2"),
        ("c.csv", "no,header"),
    ]


def test_duplicates_are_counted_without_shuffling_full_records(spark, tmp_path):
    # Synthetic data: wide records, plus two that differ only in their field boundaries.
    remark = random.Random(1).randbytes(40_000).hex()
    wide_lines = [f"{well % 90},{remark}" for well in range(100)]
    (tmp_path / "a.csv").write_text(
        "\n".join(["API/UWI,Remark", *wide_lines, '"1,2",3', '1,"2,3"'])
    )
    lines = read_lines_with_position(spark, str(tmp_path))
    headers = scratch.stage(export_audit.file_headers(lines))
    parsed_df = scratch.stage(export_audit.read_cells(lines, headers).coalesce(1))
    audit = []

    def run_audit():
        audit.extend(export_audit.audit_columns(parsed_df, headers).collect())

    assert measure_shuffle_bytes(spark, run_audit) < sum(map(len, wide_lines)) / 10
    assert {(row.records, row.duplicate_records) for row in audit} == {(102, 10)}


def test_ingest_is_idempotent_and_accounts_for_every_line(spark, tmp_path):
    valid_line = csv_line(report(operator_name=' "Big" Oil, Inc '))
    (tmp_path / "in.csv").write_text(
        "\n".join([HEADER, valid_line, "", valid_line[:30], valid_line])
    )
    paths = [str(tmp_path / name) for name in ("in.csv", "table", "quarantine")]
    for _ in range(2):
        table = ingest(spark, *paths)
    assert [row.operator_name for row in table.collect()] == [' "Big" Oil, Inc '] * 2
    quarantined = spark.read.parquet(paths[2]).select("file_name", "csv_line").collect()
    assert sorted(quarantined) == [("in.csv", ""), ("in.csv", valid_line[:30])]


def test_output_does_not_overwrite_unrelated_or_input_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    for path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError):
            tables.write_table(spark.range(1), str(path))
    with pytest.raises(ValueError, match="overlap"):
        ingest(
            spark,
            str(tmp_path / "notes.txt"),
            str(tmp_path),
            str(tmp_path) + "_quarantine",
        )
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_keyed_table_upserts_each_batch_exactly_once(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"])
    batches = [
        ("one", [("a", 1), ("b", 1), (None, 1)]),
        ("two", [("b", 2), (None, 2)]),
        ("three", [("b", 3), ("c", 3)]),
        ("two", [("b", 2), (None, 2)]),
    ]
    for name, rows in batches:
        table.add(name, tables.create_small_dataframe(spark, rows, KEY_VALUE_SCHEMA))
    expected = [(None, 2), ("a", 1), ("b", 3), ("c", 3)]
    assert table.read().orderBy("key").collect() == expected

    table.compact(beyond=2)
    table.add("one", tables.create_small_dataframe(spark, [("a", 9)], KEY_VALUE_SCHEMA))
    assert table.read().orderBy("key").collect() == expected
    assert table.names() == ["one", "two", "three"]
    assert all("snapshot" in path for path in table.read().inputFiles())


def test_failed_batch_write_is_not_visible(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"])
    with pytest.raises(PySparkException):
        table.add(
            "one", spark.range(9).filter(F.isnull(F.assert_true(F.col("id") < 8)))
        )
    assert not table.has("one")
    table.add("one", spark.range(3))
    assert table.read().count() == 3


def test_reader_discovers_new_batches_incrementally(spark, tmp_path, monkeypatch):
    writer, reader = (KeyedTable(spark, str(tmp_path), ["id"]) for _ in range(2))
    assert reader.names() == []
    writer.add("one", spark.range(1))
    assert reader.names() == ["one"]
    writer.add("two", spark.range(2))
    writer.add("three", spark.range(3))

    listed_paths = []
    original_matching = files.matching

    def record_matches(*args) -> list[str]:
        listed_paths.extend(paths := original_matching(*args))
        return paths

    monkeypatch.setattr(files, "matching", record_matches)
    assert reader.names() == ["one", "two", "three"] and reader.read().count() == 3
    assert len(listed_paths) == 2


def test_staged_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    with scratch.scratch_scope(spark):
        [uri] = scratch.stage(spark.range(1).coalesce(1)).inputFiles()
        path = Path(uri.removeprefix("file://"))
        assert (
            path.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
            and path.exists()
        )
    assert not path.exists()


def test_stage_result_deletes_intermediate_tables(spark):
    intermediates = []

    def compute():
        intermediates.extend(
            run_concurrently(spark, [lambda: scratch.stage(spark.range(3))])
        )
        return intermediates[0].filter("id > 0")

    assert scratch.stage_result(spark, compute).count() == 2
    assert not any(
        Path(uri.removeprefix("file://")).exists()
        for uri in intermediates[0].inputFiles()
    )


def test_cluster_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={}, sparkContext=SimpleNamespace(master="yarn")
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_root(cluster_session)


def test_run_is_logged_as_failed_on_exception(spark, tmp_path):
    store = RunStore(spark, str(tmp_path))
    run = Run("trial", "stump", "forest", {"depth": 3}, {})
    with pytest.raises(ZeroDivisionError), store.logging(run):
        run.metrics["train_time_sec"] = 1.5
        run.metrics["test_r2"] = 1 / 0
    [logged] = store.runs().collect()
    assert (logged.run_status, logged.run_params) == ("FAILED", [("depth", "3")])
    assert store.metrics().select("run_id", "metric_value").collect() == [
        (run.run_id, 1.5)
    ]
