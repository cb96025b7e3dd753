"""Stage intermediate tables on storage shared by all executors.

A staged table survives executor loss, supports column pruning, and gives Spark accurate size
statistics for query planning. All data is written to a per-process folder under
``spark.checkpoint.dir``, which is deleted when the process exits.
"""

import atexit
import logging
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession

from spudcast.sources.files import join_path, resolve_hadoop_path

log = logging.getLogger(__name__)

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_process_folders: dict[str, str] = {}
_process_folders_lock = threading.Lock()
_scope: ContextVar[list[str] | None] = ContextVar("scratch_scope", default=None)


def stage(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to a scratch table and read it back to truncate the lineage."""
    return _written(rows, scratch_path(rows.sparkSession, "stage"))


def stage_result(spark: SparkSession, compute: Callable[[], DataFrame]) -> DataFrame:
    """Stage the result of a multi-step computation and clean up its intermediate data.

    Each step's shuffle files are deleted as soon as that step is staged. The intermediate tables
    are deleted as soon as the final result is staged.
    """
    path = scratch_path(spark, "stage")
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        with scratch_scope(spark):
            return _written(compute(), path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_setting)


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a new, unique path in this process's scratch folder."""
    path = join_path(_get_process_folder(spark), f"{purpose}-{uuid.uuid4().hex}")
    if (scoped_paths := _scope.get()) is not None:
        scoped_paths.append(path)
    return path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete data staged in the block on exit, so long-running streams do not accumulate it."""
    scoped_paths: list[str] = []
    token = _scope.set(scoped_paths)
    try:
        yield
    finally:
        _scope.reset(token)
        for path in scoped_paths:
            _delete_scratch_folder(*resolve_hadoop_path(spark, path))


def enable_checkpoints(spark: SparkSession) -> None:
    """Set a reliable checkpoint folder, if unset, so iterative algorithms can truncate lineage."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(
            join_path(_get_process_folder(spark), "checkpoints")
        )


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return ``spark.checkpoint.dir``, falling back to the temp folder in local mode only."""
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if configured_dir:
        return configured_dir
    if spark.sparkContext.master.startswith("local"):
        return tempfile.gettempdir()
    raise ValueError(
        "Set spark.checkpoint.dir to a folder that all executors can reach"
    )


def _written(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _get_process_folder(spark: SparkSession) -> str:
    root = get_checkpoint_root(spark)
    with _process_folders_lock:
        if root not in _process_folders:
            _process_folders[root] = join_path(root, f"spudcast-{uuid.uuid4().hex}")
            atexit.register(
                _delete_scratch_folder,
                *resolve_hadoop_path(spark, _process_folders[root]),
            )
        return _process_folders[root]


def _delete_scratch_folder(system, own_path) -> None:
    try:
        system.delete(own_path, True)
    except (Py4JError, ConnectionError) as error:
        log.warning("A scratch folder was left behind: %s", error)
