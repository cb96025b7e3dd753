"""Reproducible sampling and splitting based only on row keys and a seed."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spudcast.operators.ranking import with_rank

TRAIN, TEST = "train", "test"


def seeded_hash(key: str, seed: int, salt: str) -> Column:
    """Return a pseudo-random 64-bit hash per key; different salts give independent values."""
    return F.xxhash64(F.lit(f"{salt}:{seed}"), key)


def is_sampled(key: str, fraction: float, seed: int, salt: str) -> Column:
    """Return a predicate that is true for approximately ``fraction`` of the keys."""
    return seeded_hash(key, seed, salt) < (2 * fraction - 1) * 2**63


def bounded_sample(df: DataFrame, key: str, size: int, seed: int) -> DataFrame:
    """Sample exactly ``size`` rows uniformly without replacement, or all if there are fewer."""
    return df.orderBy(seeded_hash(key, seed, "sample"), key).limit(size)


def with_split(
    df: DataFrame,
    key: str,
    test_fraction: float,
    seed: int,
    *,
    name: str,
    strata: Sequence[str] = (),
) -> DataFrame:
    """Add a train/test split with exactly ``ceil(test_fraction * n)`` test rows per n-row stratum."""
    ratio = Fraction(test_fraction).limit_denominator(10**6)
    order_by = [seeded_hash(key, seed, "split"), key]
    ranked = with_rank(df, order_by, within=strata, rank="_turn", size="_stratum")
    is_test = (F.col("_turn") - 1) * ratio.denominator < F.col(
        "_stratum"
    ) * ratio.numerator
    return ranked.select(
        *df.columns, F.when(is_test, TEST).otherwise(TRAIN).alias(name)
    )


def with_fold(
    df: DataFrame, key: str, num_folds: int, seed: int, *, name: str
) -> DataFrame:
    """Assign rows to folds 0 to ``num_folds - 1``, whose sizes differ by at most one."""
    ranked = with_rank(df, [seeded_hash(key, seed, "fold"), key], rank="_turn")
    return ranked.select(
        *df.columns, ((F.col("_turn") - 1) % num_folds).cast("int").alias(name)
    )
