"""Helpers for building test tables and comparing results."""

import math
import os
import uuid
from collections.abc import Callable
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spudcast.sources.schemas import SCHEMAS

# Disable AQE partition coalescing so a group spans multiple tasks, as it would in a large table.
NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": False}


@contextmanager
def changed_settings(spark: SparkSession, settings: dict):
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in settings:
            spark.conf.unset(name)


def create_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    )


def create_dataframe(
    spark: SparkSession, table_name: str, rows: list[dict]
) -> DataFrame:
    return spark.createDataFrame(
        create_arrow_table(table_name, rows), StructType.fromDDL(SCHEMAS[table_name])
    )


def write_data_folder(folder: Path, tables: dict[str, list[dict]]) -> str:
    """Write a data folder with one Parquet file per table."""
    folder.mkdir(parents=True, exist_ok=True)
    for table_name, rows in tables.items():
        pq.write_table(
            create_arrow_table(table_name, rows), folder / f"{table_name}.parquet"
        )
    return str(folder)


def get_executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan, where reused exchanges add no scan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def measure_shuffle_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the shuffle bytes written by the jobs that ``action`` triggers."""
    return sum(
        stage.shuffleWriteBytes() for stage in _run_and_get_stages(spark, action)
    )


def count_input_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the number of rows read from files by the jobs that ``action`` triggers."""
    return sum(stage.inputRecords() for stage in _run_and_get_stages(spark, action))


def _run_and_get_stages(spark: SparkSession, action: Callable[[], object]) -> list:
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty(30_000)
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    # Long sessions evict skipped stages first; these wrote nothing, so they are safe to ignore.
    retained_ids = filter(tracker.getStageInfo, stage_ids)
    return [status_store.lastStageAttempt(stage_id) for stage_id in retained_ids]


def r_squared(actual, predicted) -> float:
    actual = np.asarray(actual)
    predicted = np.asarray(predicted)
    return 1 - np.mean((predicted - actual) ** 2) / actual.var()


def assert_near_quantile(estimate: float, values, probability: float) -> None:
    """Assert that the estimate's rank error is at most ``0.001 * len(values) + 1``."""
    values = np.asarray(values)
    assert (values < estimate).sum() <= (probability + 0.001) * len(values) + 1
    assert (values <= estimate).sum() >= (probability - 0.001) * len(values) - 1


def get_data_folder(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale))


def connect_duckdb(folder) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in the data folder."""
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
    return connection


def collect_rows(result) -> list[dict]:
    """Collect a Spark, DuckDB or Arrow result as a list of dicts."""
    if isinstance(result, list):
        return result
    return (
        result.toArrow() if isinstance(result, DataFrame) else pa.table(result)
    ).to_pylist()


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that columns and rows match, ignoring row order, with floats within ``tolerance``."""
    actual, expected = (
        sorted(collect_rows(result), key=_sort_key) for result in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for row, expected_row in zip(actual, expected, strict=True):
        assert list(row) == list(
            expected_row
        ), f"{list(row)} instead of {list(expected_row)}"
        mismatches = {
            n: (row[n], expected_row[n])
            for n in row
            if not _values_match(row[n], expected_row[n], tolerance)
        }
        assert not mismatches, f"{mismatches} in {row}"


def _sort_key(row: dict) -> tuple:
    exact_values = [
        repr(value) for value in row.values() if not isinstance(value, float | None)
    ]
    return exact_values, [
        f"{value:.6g}" if isinstance(value, float) else "" for value in row.values()
    ]


def _values_match(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return type(actual) is type(expected) and actual == expected
