"""Frequency encoding and out-of-fold target encoding for categorical features.

To prevent target leakage, each training well is encoded with the mean label from the other
training folds. Test wells use the mean from all training folds.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spudcast.columns import CATEGORICAL_FEATURES, LABEL, OPERATOR, SPLIT, TARGET, WELL
from spudcast.config import DataSettings
from spudcast.functions.text import category_label
from spudcast.operators.joins import lookup_join
from spudcast.operators.reshape import VALUE, melt
from spudcast.operators.sampling import TEST, TRAIN, with_fold, with_split
from spudcast.production.wells import filter_oil_producers
from spudcast.sources.scratch import stage

ENCODED_FEATURES = (*CATEGORICAL_FEATURES, OPERATOR)
NUM_FOLDS = 5

_CLASS_KEY = ["feature_name", "class_label"]


def encode_out_of_fold(
    wells: DataFrame, settings: DataSettings
) -> tuple[DataFrame, DataFrame]:
    """Return encodings per oil-producing well and feature, and a per-class lookup for new wells.

    A class absent from the eligible training folds falls back to the global mean of those folds.
    """
    labelled = filter_oil_producers(wells).select(
        WELL, *ENCODED_FEATURES, F.log1p(TARGET).alias(LABEL)
    )
    split = with_split(labelled, WELL, settings.test_share, settings.seed, name=SPLIT)
    train = with_fold(
        split.filter(F.col(SPLIT) == TRAIN), WELL, NUM_FOLDS, settings.seed, name="fold"
    )
    train = train.withColumn("fold", F.col("fold") + 1)
    folds_df = stage(
        train.unionByName(split.filter(F.col(SPLIT) == TEST), allowMissingColumns=True)
    )
    long_df = melt(
        folds_df, ENCODED_FEATURES, "feature_name", keep=[WELL, LABEL, SPLIT, "fold"]
    ).select(
        WELL,
        "feature_name",
        category_label(VALUE).alias("class_label"),
        LABEL,
        SPLIT,
        "fold",
    )

    # Folds are numbered from 1, so index 0 excludes no fold and is used for test wells.
    means = F.array(
        *[F.avg(F.when(F.col("fold") != n, F.col(LABEL))) for n in range(NUM_FOLDS + 1)]
    )
    train_count, global_means = folds_df.agg(F.count("fold"), means).first()
    frequency = F.try_divide(F.count("*"), F.lit(train_count)).alias("class_frequency")
    class_stats = (
        long_df.dropna(subset="fold")
        .groupBy(_CLASS_KEY)
        .agg(frequency, means.alias("means"))
    )

    held_out_fold = F.coalesce("fold", F.lit(0))
    fallback_mean = F.lit(global_means).cast("array<double>")[held_out_fold]
    encoded = lookup_join(long_df, class_stats, _CLASS_KEY).select(
        *long_df.columns,
        F.coalesce("class_frequency", F.lit(0.0)).alias("class_frequency"),
        F.coalesce(F.col("means")[held_out_fold], fallback_mean).alias("target_mean"),
    )
    return encoded, class_stats.select(
        *_CLASS_KEY,
        "class_frequency",
        F.col("means")[0].alias("target_mean"),
        F.lit(global_means[0]).cast("double").alias("unseen_target_mean"),
    )
