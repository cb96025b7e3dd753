from contextlib import ExitStack

import pytest
from pyspark.sql import DataFrameWriter

from spudcast.operators.sizes import BROADCAST_LIMIT_SETTING
from spudcast.session import build_session
from tests import oilfield
from tests.support import (
    NO_COALESCE_SETTINGS,
    changed_settings,
    get_executed_plan,
    write_data_folder,
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        # Retry failed tasks, as a cluster would.
        "spark.master": "local[*,2]",
        "spark.driver.memory": "4g",
        # Short queries finish before the optimising JIT compiler would pay off.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "4",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        # Results must not depend on the time zone, so test in one with daylight saving time.
        "spark.sql.session.timeZone": "America/Denver",
        "spark.log.level": "OFF",
    }
    session = build_session("tests", settings)
    yield session
    session.stop()


@pytest.fixture
def setting(spark):
    """Yield a function that overrides a session setting for the duration of one test."""
    with ExitStack() as stack:
        yield lambda name, value: stack.enter_context(
            changed_settings(spark, {name: value})
        )


@pytest.fixture
def as_if_large(spark):
    with changed_settings(spark, NO_COALESCE_SETTINGS):
        yield


@pytest.fixture
def without_broadcasts(as_if_large, setting):
    setting(BROADCAST_LIMIT_SETTING, 0)
    setting("spark.sql.autoBroadcastJoinThreshold", -1)


@pytest.fixture(params=["broadcast", "shuffled"])
def either_layout(request):
    if request.param == "shuffled":
        request.getfixturevalue("without_broadcasts")


@pytest.fixture
def written_plans(monkeypatch, setting):
    """Capture the executed plan of every Parquet write that reads the monthly reports."""
    setting("spark.sql.maxMetadataStringLength", 10_000)
    plans = []
    original_parquet = DataFrameWriter.parquet

    def record_plan_and_write(writer: DataFrameWriter, path: str) -> None:
        if any("monthly_production" in file for file in writer._df.inputFiles()):
            plans.append(get_executed_plan(writer._df))
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
    return plans


@pytest.fixture(scope="session")
def odd_tables():
    return oilfield.make_edge_case_tables()


@pytest.fixture(scope="session")
def odd_folder(spark, odd_tables, tmp_path_factory):
    return write_data_folder(tmp_path_factory.mktemp("odd"), odd_tables)
