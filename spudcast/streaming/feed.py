"""Shared streaming utilities: file sources and exactly-once micro-batch processing.

No stream sets a watermark, because a report may arrive years late and must still be counted. State
is therefore stored in RocksDB rather than on the heap, unless the session configures another store.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from spudcast.operators.sizes import is_small
from spudcast.sources import files
from spudcast.sources.batch_tables import AppendTable, KeyedTable
from spudcast.sources.schemas import SCHEMAS
from spudcast.sources.scratch import scratch_scope
from spudcast.sources.tables import read_with_schema

_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_BATCH_BYTES_PER_CORE = 256 * 2**20


@dataclass(frozen=True)
class StreamRunner:
    """Runs a streaming query over ``source``, storing its tables and checkpoint in ``folder``.

    ``every`` is the trigger interval, such as ``"1 minute"``. If unset, the query processes all
    available data and stops. Rerunning with the same folder resumes from the checkpoint.
    """

    spark: SparkSession
    source: str
    folder: str
    every: str | None = None
    batch_bytes: int | None = None

    def __post_init__(self):
        files.require_disjoint_paths(self.spark, self.source, self.folder)

    def rows(self, table_name: str, *, spread: bool = False) -> DataFrame:
        """Read the Parquet source as a stream, using the named table's declared schema.

        With ``spread``, repartition a source too small to split, to parallelise expensive parsing.
        """
        stream_df = self._reader().schema(SCHEMAS[table_name]).parquet(self._watched())
        if spread and is_small(read_with_schema(self.spark, self.source, table_name)):
            return stream_df.repartition(self.spark.sparkContext.defaultParallelism)
        return stream_df

    def text(self) -> DataFrame:
        """Read the source's text files as a stream of lines."""
        return self._reader().text(self._watched())

    def append_table(self, name: str) -> AppendTable:
        """Return the named append-only output table."""
        return AppendTable(self.spark, files.join_path(self.folder, name))

    def keyed_table(self, name: str, keys: Sequence[str]) -> KeyedTable:
        """Return the named output table with one row per key."""
        return KeyedTable(self.spark, files.join_path(self.folder, name), keys)

    def run(
        self, stream_df: DataFrame, process_batch: Callable[[str, DataFrame], None]
    ) -> None:
        """Call ``process_batch`` with each micro-batch's name and its new or updated rows.

        An interrupted batch is replayed with the same name and the same rows.
        """

        def run_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(self.spark):
                process_batch(f"batch{batch_id}", batch_df)

        trigger_options = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        writer = (
            stream_df.writeStream.outputMode("update")
            .foreachBatch(run_batch)
            .trigger(**trigger_options)
        )
        with _use_rocksdb_state_store(self.spark):
            query = writer.start(
                checkpointLocation=files.join_path(self.folder, "checkpoint")
            )
        query.awaitTermination()

    def upsert(
        self, aggregated_df: DataFrame, name: str, keys: Sequence[str]
    ) -> DataFrame:
        """Upsert a streaming aggregation into a keyed table and return its final contents."""
        table = self.keyed_table(name, keys)

        def upsert_batch(batch_name: str, batch_df: DataFrame) -> None:
            write_stateful_batch(table, batch_name, batch_df)
            table.compact()

        self.run(aggregated_df, upsert_batch)
        return table.read()

    def _reader(self) -> DataStreamReader:
        cores = self.spark.sparkContext.defaultParallelism
        max_bytes = self.batch_bytes or cores * _BATCH_BYTES_PER_CORE
        return self.spark.readStream.option("maxBytesPerTrigger", max_bytes)

    def _watched(self) -> str:
        """Return the source path, as a glob if it is a file: Spark needs a directory or glob."""
        if not files.is_file(self.spark, self.source):
            return self.source
        parent_dir, separator, file_name = self.source.rpartition("/")
        return f"{parent_dir}{separator}{{{file_name}}}"


def write_stateful_batch(
    table: AppendTable, batch_name: str, batch_df: DataFrame
) -> None:
    """Write a stateful micro-batch. If already written, run it to a no-op sink to restore state."""
    if table.has(batch_name):
        batch_df.write.format("noop").mode("append").save()
    else:
        table.add(batch_name, batch_df)


def once(stream_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate a stream by ``keys``, assuming rows with the same key are identical.

    Spark shuffles every duplicate to its key's partition, so deduplicate map-side first.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grouped = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from grouped.aggregate([]).to_batches()

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        list(keys)
    )


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Apply RocksDB defaults only temporarily, as a query copies the session config at startup."""
    unset_keys = [
        key for key in _STATE_STORE_SETTINGS if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, _STATE_STORE_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
