"""Many-to-one joins that tolerate heavily skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spudcast.operators.sizes import broadcast_if_fits
from spudcast.sources.scratch import stage


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on shared key columns, treating nulls as equal just as ``groupBy`` does."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``lookup_df``, which has one row per key, without sending a hot key to a single task.

    The lookup table is staged and broadcast if its measured size fits. Otherwise a sort-merge join
    reads it from storage, which lets adaptive query execution split skewed partitions.
    """
    return null_safe_join(df, broadcast_if_fits(stage(lookup_df)), keys, how)


def semi_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows with a match in ``keys_df``, using all of its columns as the join key."""
    return lookup_join(df, keys_df.distinct(), keys_df.columns, "left_semi")
