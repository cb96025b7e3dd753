import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from spudcast.operators import sampling, sieve, sizes, summaries
from spudcast.operators.joins import lookup_join, semi_join
from spudcast.operators.quantiles import exact_quantiles, overall_quantiles
from spudcast.operators.ranking import top_rows, with_rank
from spudcast.sources.scratch import stage
from spudcast.sources.tables import create_small_dataframe

QUANTILE_LEVELS = {"least": 0.0, "p05": 0.05, "p50": 0.5, "p99": 0.99, "most": 1.0}


@pytest.fixture(scope="module")
def groups():
    rng = random.Random(5)
    return {
        "hot": [rng.lognormvariate(8, 2) for _ in range(3000)],
        "ties": [float(rng.randrange(3)) for _ in range(500)],
        "signed": [
            rng.uniform(-1, 1) * 10 ** rng.randrange(-200, 200) for _ in range(301)
        ],
        "crowded": [1 + step * 2.0**-52 for step in range(400)],
        "zeros": [-0.0, 0.0, 5e-324, -5e-324],
        "lone": [7.0],
        None: [1.0, 2.0, 4.0, 9.0],
    }


@pytest.fixture(scope="module")
def values(spark, groups):
    rows = [
        (key, value) for key, group_values in groups.items() for value in group_values
    ]
    random.Random(6).shuffle(rows)
    rows_with_ids = [(row_id, *row) for row_id, row in enumerate(rows)]
    return stage(
        create_small_dataframe(spark, rows_with_ids, "id bigint, key string, x double")
    )


def test_quantiles_match_numpy(spark, values, groups, either_layout):
    nulls_df = create_small_dataframe(
        spark, [(-1, "hot", None), (-2, "empty", None)], values.schema.toDDL()
    )
    actual = exact_quantiles(
        values.union(nulls_df), ["key"], "x", QUANTILE_LEVELS
    ).collect()
    assert {row.key: row.value_count for row in actual} == {
        k: len(v) for k, v in groups.items()
    }
    for row in actual:
        expected = np.quantile(groups[row.key], list(QUANTILE_LEVELS.values()))
        assert [row[name] for name in QUANTILE_LEVELS] == pytest.approx(
            expected, rel=1e-14, abs=1e-300
        )


def test_quantiles_are_null_for_empty_input(values, either_layout):
    assert overall_quantiles(values.where("id < 0"), "x", {"p50": 0.5}) == {"p50": None}


@pytest.mark.parametrize("within", [[], ["key"]])
def test_ranks_match_sort_order(values, within, either_layout):
    ranked = with_rank(
        values, [F.desc("x"), "id"], within=within, rank="rank", size="n"
    ).collect()
    group_sizes = Counter(row.key if within else "all" for row in ranked)
    running_counts = Counter()
    for row in sorted(ranked, key=lambda row: (-row.x, row.id)):
        group = row.key if within else "all"
        running_counts[group] += 1
        assert (row.rank, row.n) == (running_counts[group], group_sizes[group])
    assert len(ranked) == values.count()


def test_top_rows_sorts_nulls_last_and_breaks_ties(spark):
    rows = [("a", None), ("c", 2.0), ("b", 2.0), ("d", -1.0)]
    df = create_small_dataframe(spark, rows, "k string, x double")
    actual = top_rows(df, 9, "x", "k", rank="rank").select("rank", "k").collect()
    assert sorted(actual) == [(1, "b"), (2, "c"), (3, "d"), (4, "a")]


@pytest.mark.parametrize("way", [None, "as_if_large", "without_broadcasts"])
def test_lookup_join_does_not_drop_or_duplicate_rows(request, values, groups, way):
    if way:
        request.getfixturevalue(way)
    counts = values.where(~F.col("key").eqNullSafe("ties")).groupBy("key").count()
    actual = Counter(
        lookup_join(values, counts, ["key"]).select("key", "count").collect()
    )
    assert actual == {
        (k, None if k == "ties" else len(v)): len(v) for k, v in groups.items()
    }


def test_semi_join_returns_each_matching_row_once(spark, values, without_broadcasts):
    keys_df = create_small_dataframe(
        spark, zip(["lone", "lone", None, "absent"]), "key string"
    )
    assert Counter(row.key for row in semi_join(values, keys_df).collect()) == {
        "lone": 1,
        None: 4,
    }


def test_lookup_join_spreads_identical_hot_key_rows_across_partitions(
    spark, without_broadcasts, setting
):
    setting("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", 100)
    setting("spark.sql.adaptive.advisoryPartitionSizeInBytes", 100)
    skewed_df = stage(spark.range(0, 4000, 1, 8).select(F.lit("hot").alias("key")))
    joined = lookup_join(
        skewed_df,
        create_small_dataframe(spark, [("hot", 1)], "key string, x int"),
        ["key"],
    )
    partition_sizes = [
        count for _, count in joined.groupBy(F.spark_partition_id()).sum("x").collect()
    ]
    assert sum(partition_sizes) == 4000 and len(partition_sizes) > 1


def test_is_small_uses_input_size_and_ignores_filters(values, setting):
    assert sizes.is_small(values)
    assert not sizes.is_small(values.sparkSession.range(10**10).where("id < 5"))
    setting(sizes.SMALL_INPUT_SETTING, 1000)
    assert not sizes.is_small(values.limit(1))


def test_broadcast_batches_stay_within_size_limit(spark, setting):
    setting(sizes.BROADCAST_LIMIT_SETTING, 10)
    assert sizes.split_into_broadcast_batches(spark, [4, 6, 1, 10, 3]) == [
        range(0, 2),
        range(2, 3),
        range(3, 4),
        range(4, 5),
    ]


def test_split_is_exact_per_stratum_and_ignores_partitioning(
    values, groups, either_layout
):
    def collect_holdout(df, seed=42):
        split_df = sampling.with_split(df, "id", 0.2, seed, name="side", strata=["key"])
        return set(
            split_df.where(F.col("side") == "test").select("key", "id").collect()
        )

    holdout = collect_holdout(values)
    expected_counts = {
        key: math.ceil(len(group_values) / 5) for key, group_values in groups.items()
    }
    assert Counter(key for key, _ in holdout) == expected_counts
    assert (
        holdout
        == collect_holdout(values.repartition(3, "x"))
        != collect_holdout(values, seed=1)
    )


def test_fold_sizes_are_balanced(values):
    counts = dict(
        sampling.with_fold(values, "id", 3, 42, name="f").groupBy("f").count().collect()
    )
    assert set(counts) == {0, 1, 2} and max(counts.values()) - min(counts.values()) <= 1


def test_sample_is_bounded_deterministic_and_unbiased(values):
    def sample_ids(df):
        return sorted(
            row.id for row in sampling.bounded_sample(df, "id", 400, 42).collect()
        )

    ids, total = sample_ids(values), values.count()
    assert len(set(ids)) == 400 and ids == sample_ids(values.repartition(5))
    assert abs(np.mean(ids) - total / 2) < 4 * total / math.sqrt(12 * 400)
    assert sample_ids(values.where("id < 3")) == [0, 1, 2]


def test_histograms_match_numpy(spark):
    columns = {"spread": [0.0, 1.0, 2.5, 10.0, 10.0], "constant": [3.0] * 5}
    df = create_small_dataframe(
        spark, zip(*columns.values(), strict=True), "spread double, constant double"
    )
    df = df.withColumn("absent", F.lit(None).cast("double"))
    actual = summaries.histograms(df, df.columns, "name", 4, count="n").toPandas()
    assert set(actual.name) == set(columns)
    for name, bins in actual.sort_values("bin_no").groupby("name"):
        counts, edges = np.histogram(columns[name], 4)
        assert (list(bins.n), list(bins.bin_low)) == (list(counts), list(edges[:-1]))


def test_deduplication_and_anti_join_are_exact_regardless_of_filter_saturation(
    spark, either_layout
):
    keys = [None, *range(400), None, *range(100)]
    df = create_small_dataframe(spark, enumerate(keys), "turn int, key int")
    deduplicated_df = sieve.deduplicate_by_key(df, ["key"], ["turn"])
    assert sorted(deduplicated_df.collect()) == list(enumerate(keys[:401]))

    excluded_df = create_small_dataframe(
        spark, [[key] for key in (None, *range(0, 900, 2))], "key bigint"
    )
    odd_key_rows = [(index, key) for index, key in enumerate(keys) if key and key % 2]
    assert sorted(sieve.anti_join(df, excluded_df).collect()) == odd_key_rows
    assert sieve.anti_join(df, excluded_df.limit(0)).count() == len(keys)
