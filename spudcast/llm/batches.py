"""Helpers for running Python functions on executors over size-limited Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 * 2**20
_VALUES_PER_SLICE = 256


def map_values(func: Callable, column: Column, return_type: str) -> Column:
    """Apply ``func`` to each value, including nulls. ``return_type`` is a DDL type string."""
    _limit_arrow_batch_size(SparkSession.active())
    data_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(data_type)

    def map_batch(batch: pa.Array) -> pa.Array:
        chunks = [
            pa.array([func(value) for value in chunk.to_pylist()], arrow_type)
            for chunk in _slice_batch(batch)
        ]
        return pa.chunked_array(chunks, arrow_type).combine_chunks()

    return F.arrow_udf(map_batch, data_type)(column)


def expand_rows(
    df: DataFrame, func: Callable[..., Iterable[Sequence]], schema: str
) -> DataFrame:
    """Flat-map each row to the blocks of rows that ``func`` yields for its values.

    A block is a sequence of equal-length lists or arrays, one per column of ``schema``. Buffered
    blocks are flushed every few megabytes, regardless of how much a single row expands.
    """
    _limit_arrow_batch_size(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def expand_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for row in _rows(batches):
            for block in func(*row):
                buffer.append(pa.record_batch(list(block), schema=arrow_schema))
                buffered_bytes += buffer[-1].get_total_buffer_size()
                if buffered_bytes >= _BATCH_BYTES or len(buffer) >= _VALUES_PER_SLICE:
                    yield pa.concat_batches(buffer)
                    buffer, buffered_bytes = [], 0
        if buffer:
            yield pa.concat_batches(buffer)

    return df.mapInArrow(expand_partition, schema)


def text_or_empty(column: str = "text") -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def sanitise_text(column: str = "text") -> Column:
    """Replace nulls with the empty string and invalid UTF-8 with U+FFFD.

    Spark allows invalid UTF-8 in strings, but Python fails to decode it.
    """
    return F.make_valid_utf8(text_or_empty(column))


def to_utf8_bytes(column: str = "text") -> Column:
    """Return the sanitised text as UTF-8 bytes to avoid decoding it in Python."""
    return sanitise_text(column).cast("binary")


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size if unset. With text, Spark's default strains executor memory."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)


def _slice_batch(batch: pa.Array | pa.RecordBatch) -> Iterator:
    """Yield slices of a batch to limit how many values are held as Python objects at once."""
    for start in range(0, len(batch), _VALUES_PER_SLICE):
        yield batch.slice(start, _VALUES_PER_SLICE)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for chunk in _slice_batch(batch):
            yield from zip(*(column.to_pylist() for column in chunk.columns))
