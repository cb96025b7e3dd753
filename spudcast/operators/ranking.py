"""Exact ranks for groups of any size, avoiding a window function's single task per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spudcast.operators.joins import null_safe_join
from spudcast.sources.scratch import stage
from spudcast.sources.tables import create_small_dataframe


def with_rank(
    df: DataFrame,
    order_by: Sequence[Column | str],
    *,
    rank: str,
    within: Sequence[str] = (),
    size: str | None = None,
) -> DataFrame:
    """Rank each group's rows from 1 by ``order_by``, which must not produce ties.

    The sort range-partitions the rows evenly, so a large group spans many partitions. A row's rank
    is its position within its group in that partition plus the group's row count in preceding
    partitions. The sorted data is staged because partition boundaries are sampled and must not
    change between computing the counts and applying them.

    ``rank`` names the output column, and ``size`` an optional column with the group's row count.
    """
    position_cols = {
        "_slice": F.spark_partition_id(),
        "_place": F.monotonically_increasing_id(),
    }
    sorted_df = stage(df.orderBy(*within, *order_by).withColumns(position_cols))
    partition_stats = sorted_df.groupBy(*within, "_slice").agg(
        F.min("_place").alias("_first"), F.count("*").alias("_rows")
    )
    offsets = (
        _rank_offsets_by_group(partition_stats, within)
        if within
        else _global_rank_offsets(partition_stats)
    )
    ranked = null_safe_join(sorted_df, offsets, [*within, "_slice"])
    size_cols = [F.col("_size").alias(size)] if size else []
    return ranked.select(
        *df.columns, (F.col("_place") + F.col("_shift")).alias(rank), *size_cols
    )


def _rank_offsets_by_group(
    partition_stats: DataFrame, within: Sequence[str]
) -> DataFrame:
    """Compute offsets from row id to rank. The window has only one row per group and partition."""
    group_window = Window.partitionBy(*within)
    preceding_count = F.sum("_rows").over(group_window.orderBy("_slice")) - F.col(
        "_rows"
    )
    offset = preceding_count + 1 - F.col("_first")
    return partition_stats.select(
        *within,
        "_slice",
        offset.alias("_shift"),
        F.sum("_rows").over(group_window).alias("_size"),
    )


def _global_rank_offsets(partition_stats: DataFrame) -> DataFrame:
    """Compute ungrouped rank offsets: one row per partition, small enough to broadcast."""
    partitions = sorted(partition_stats.collect())
    total = sum(count for _, _, count in partitions)
    offsets, preceding_count = [], 0
    for partition_id, first_row_id, count in partitions:
        offsets.append((partition_id, preceding_count + 1 - first_row_id, total))
        preceding_count += count
    schema = "_slice int, _shift bigint, _size bigint"
    return F.broadcast(
        create_small_dataframe(partition_stats.sparkSession, offsets, schema)
    )


def top_rows(
    df: DataFrame, n: int, by: str, tiebreaker: str, *, rank: str
) -> DataFrame:
    """Return the ``n`` rows with the highest ``by`` (nulls last), numbered from 1 in ``rank``.

    Each task keeps only its local top rows, so at most ``n`` rows are ever collected.
    """
    top_n = df.orderBy(F.desc_nulls_last(by), tiebreaker).limit(n)
    sort_struct = F.struct(
        F.isnull(by), -F.col(by), F.col(tiebreaker), F.struct("*").alias("row")
    )
    collected = top_n.agg(F.sort_array(F.collect_list(sort_struct)).alias("rows"))
    return collected.select(F.posexplode("rows")).select(
        "col.row.*", (F.col("pos") + 1).alias(rank)
    )
