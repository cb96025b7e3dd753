"""Size checks for repartitioning and broadcast decisions. None of them affects query results.

``spark.spudcast.smallInputBytes`` is the size below which an input is too small for Spark to split.
``spark.spudcast.broadcastLimitBytes`` is the maximum size of a single broadcast.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

SMALL_INPUT_SETTING = "spark.spudcast.smallInputBytes"
BROADCAST_LIMIT_SETTING = "spark.spudcast.broadcastLimitBytes"

_DEFAULTS = {SMALL_INPUT_SETTING: 16 * 2**20, BROADCAST_LIMIT_SETTING: 64 * 2**20}
_BYTES_PER_FIELD = 16


def is_small(df: DataFrame) -> bool:
    """Return whether the source files total less than the small-input limit; False if unknown."""
    if df.isStreaming:
        return False
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    input_bytes = sum(
        int(str(sources.apply(i).stats().sizeInBytes())) for i in range(sources.size())
    )
    return input_bytes < _get_byte_limit(df.sparkSession, SMALL_INPUT_SETTING)


def spread(df: DataFrame) -> DataFrame:
    """Repartition a small input across all cores so expensive parsing does not run in one task."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(parallelism) if is_small(df) else df


def is_auto_broadcast(df: DataFrame) -> bool:
    """Return whether Spark's size estimate for ``df`` is within its auto-broadcast threshold."""
    estimated_bytes = int(
        str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    return estimated_bytes <= df.sparkSession._jconf.autoBroadcastJoinThreshold()


def fits_broadcast(df: DataFrame) -> bool:
    """Scan ``df`` and return whether its size is within the broadcast limit."""
    row_bytes = sum(
        _estimate_bytes(df[field.name], field.dataType) for field in df.schema
    )
    total_bytes = df.agg(F.sum(row_bytes)).first()[0] or 0
    return total_bytes <= _get_byte_limit(df.sparkSession, BROADCAST_LIMIT_SETTING)


def broadcast_if_fits(df: DataFrame) -> DataFrame:
    """Hint a broadcast join for a materialised table if it fits, otherwise a sort-merge join.

    Adaptive query execution splits the skewed partitions of a sort-merge join across tasks.
    """
    return F.broadcast(df) if fits_broadcast(df) else df.hint("merge")


def max_broadcast_rows(spark: SparkSession, fields: int) -> int:
    """Return how many rows with ``fields`` numeric columns fit in one broadcast."""
    return _get_byte_limit(spark, BROADCAST_LIMIT_SETTING) // (
        fields * _BYTES_PER_FIELD
    )


def split_into_broadcast_batches(
    spark: SparkSession, sizes: Sequence[int]
) -> list[range]:
    """Batch items, given their byte sizes, into index ranges that each fit in one broadcast."""
    limit = _get_byte_limit(spark, BROADCAST_LIMIT_SETTING)
    batches, start, batch_bytes = [], 0, 0
    for index, size in enumerate(sizes):
        if index > start and batch_bytes + size > limit:
            batches.append(range(start, index))
            start, batch_bytes = index, 0
        batch_bytes += size
    return [*batches, range(start, len(sizes))]


def _estimate_bytes(value: Column, data_type: DataType) -> Column:
    match data_type:
        case StringType() | BinaryType():
            content_bytes = F.octet_length(value)
        case StructType():
            content_bytes = sum(
                _estimate_bytes(value[field.name], field.dataType)
                for field in data_type
            )
        case ArrayType(elementType=element_type):
            zero = F.lit(0).cast("bigint")
            content_bytes = F.aggregate(
                value, zero, lambda acc, x: acc + _estimate_bytes(x, element_type)
            )
        case _:
            return F.lit(_BYTES_PER_FIELD)
    return F.coalesce(content_bytes, F.lit(0)) + _BYTES_PER_FIELD


def _get_byte_limit(spark: SparkSession, setting: str) -> int:
    return int(spark.conf.get(setting, str(_DEFAULTS[setting])))
