"""Shuffle-free Bloom filtering to isolate the few rows that a keyed join or window can affect.

The filter is a table of 64-bit words in which each key sets three bits of one word. Its size is
capped at the broadcast limit regardless of the number of keys. A row whose bits are not all set
is a definite non-match. The rest are candidates that need an exact check.
"""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spudcast.operators.joins import null_safe_join
from spudcast.operators.reshape import first_per_key
from spudcast.operators.sizes import max_broadcast_rows, is_auto_broadcast
from spudcast.sources.scratch import stage

_HASH = "_hash"
_KEYS_PER_FILTER_WORD = 4

# Approximate broadcast bytes per filter word, and per key excluding the two copies of its text.
_WORD_BYTES, _KEY_BYTES = 64, 128


def anti_join(df: DataFrame, exclude_df: DataFrame, *, few: bool = False) -> DataFrame:
    """Return the rows with no match in ``exclude_df``, using a null-safe join on all its columns.

    Both inputs are scanned more than once, so they should be materialised. Set ``few`` only if the
    keys are small enough to broadcast directly. This skips the Bloom filter and scans each once.
    """
    keys = exclude_df.columns
    if few:
        return null_safe_join(df, F.broadcast(exclude_df), keys, "left_anti")
    # Cast to a common schema, since equal values only hash the same if their types match.
    key_schema = df.select(*keys).unionByName(exclude_df).schema
    key_hash = F.xxhash64(
        *[F.col(field.name).cast(field.dataType) for field in key_schema]
    )
    candidates, unmatched = _split_by_bloom_filter(
        df, key_hash, exclude_df.select(key_hash.alias(_HASH))
    )
    return unmatched.unionByName(
        null_safe_join(candidates, exclude_df, keys, "left_anti")
    )


def should_broadcast_keys(
    df: DataFrame, keys: Sequence[str], predicate: Column
) -> bool:
    """Return whether to broadcast the keys of the rows matching ``predicate`` directly.

    True if Spark would auto-broadcast all keys, or if the matching keys are no larger than a Bloom
    filter over all keys.
    """
    if is_auto_broadcast(df.select(*keys)):
        return True
    key_text = F.concat_ws("", *[F.col(key).cast("string") for key in keys])
    key_bytes = F.when(predicate, _KEY_BYTES + 2 * F.octet_length(key_text))
    row_count, broadcast_bytes = df.agg(F.count("*"), F.sum(key_bytes)).first()
    return (broadcast_bytes or 0) <= _WORD_BYTES * _filter_word_count(
        df.sparkSession, row_count
    )


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Apply ``first_per_key``, optimised for a wide, materialised table with mostly unique keys."""
    key_hash = F.xxhash64(*keys)
    candidates, unique_rows = _split_by_bloom_filter(
        df, key_hash, _duplicate_hashes(df, key_hash)
    )
    return unique_rows.unionByName(first_per_key(candidates, keys, order_by))


def flag_possible_duplicates(
    df: DataFrame, keys: Sequence[str], flag_col: str
) -> DataFrame:
    """Flag every row with a duplicate key, allowing a small number of false positives.

    ``df`` is scanned twice, so it should be materialised.
    """
    key_hash = F.xxhash64(*keys)
    bloom_filter, might_contain = _build_bloom_filter(
        key_hash, _duplicate_hashes(df, key_hash)
    )
    return df.join(bloom_filter, might_contain, "left").select(
        *df.columns, F.isnotnull("_word").alias(flag_col)
    )


def _duplicate_hashes(df: DataFrame, key_hash: Column) -> DataFrame:
    """Return a staged table of the key hashes that occur more than once."""
    duplicates = df.groupBy(key_hash.alias(_HASH)).count().filter(F.col("count") > 1)
    return stage(duplicates.select(_HASH))


def _split_by_bloom_filter(
    df: DataFrame, key_hash: Column, hashes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose ``key_hash`` may be in ``hashes`` and definite non-matches."""
    bloom_filter, might_contain = _build_bloom_filter(key_hash, hashes)
    return df.join(bloom_filter, might_contain, "left_semi"), df.join(
        bloom_filter, might_contain, "left_anti"
    )


def _build_bloom_filter(
    key_hash: Column, hashes: DataFrame
) -> tuple[DataFrame, Column]:
    """Return a Bloom filter over ``hashes`` and the join condition that tests membership."""
    num_words = _filter_word_count(hashes.sparkSession, hashes.count())
    word_index, mask = _place(F.col(_HASH), num_words)
    bloom_filter = F.broadcast(
        hashes.groupBy(word_index.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
    )

    word_index, mask = _place(key_hash, num_words)
    return bloom_filter, (word_index == F.col("_word")) & (
        mask.bitwiseAND(F.bitwise_not("_bits")) == 0
    )


def _filter_word_count(spark: SparkSession, num_keys: int) -> int:
    """Return the Bloom filter size in words for ``num_keys``, capped at the broadcast limit."""
    return max(
        1,
        min(
            math.ceil(num_keys / _KEYS_PER_FILTER_WORD),
            max_broadcast_rows(spark, fields=2),
        ),
    )


def _place(key_hash: Column, num_words: int) -> tuple[Column, Column]:
    """Return a key's word index and bit mask. Only the low six bits of a shift count are used."""
    one = F.lit(1).cast("bigint")
    shifts = [
        F.shiftrightunsigned(key_hash, offset).cast("int") for offset in (46, 52, 58)
    ]
    masks = [F.call_function("shiftleft", one, shift) for shift in shifts]
    return F.pmod(key_hash, F.lit(num_words)), reduce(
        lambda a, b: a.bitwiseOR(b), masks
    )
