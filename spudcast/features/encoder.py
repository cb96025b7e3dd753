"""Label encoding for categorical features."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spudcast.columns import CATEGORICAL_FEATURES
from spudcast.functions.text import UNKNOWN, category_label, lookup_value
from spudcast.operators.joins import lookup_join
from spudcast.operators.ranking import with_rank
from spudcast.operators.reshape import VALUE, melt
from spudcast.sources.scratch import stage

_CODE_COLUMNS = ("feature_name", "class_label", "class_code")

# Spark map lookups are linear scans, so a join is faster above this many classes.
_MAX_INLINED_CLASSES = 256


class Encoder:
    """Label encoder backed by a table of ``feature_name``, ``class_label`` and ``class_code``.

    Dirty text can make a mapping as large as the well table. Small mappings are inlined as
    literals, while large ones stay in a DataFrame and are joined.
    """

    def __init__(self, classes: DataFrame):
        self.classes = classes

    @classmethod
    def fit(
        cls, wells: DataFrame, features: Sequence[str] = CATEGORICAL_FEATURES
    ) -> "Encoder":
        """Index each feature's labels from 0 in code point order, and count the wells per label."""
        label = category_label(VALUE).alias("class_label")
        counts = (
            melt(wells, features, "feature_name").groupBy("feature_name", label).count()
        )
        ranked = with_rank(
            counts, ["class_label"], within=["feature_name"], rank="rank"
        )
        indexed = ranked.withColumn("class_code", (F.col("rank") - 1).cast("int"))
        return cls(stage(indexed.select(*_CODE_COLUMNS, F.col("count").alias("wells"))))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Encoder":
        """Load mappings saved as one row per class or as a ``classes`` array per feature."""
        saved_df = spark.read.parquet(path)
        if "classes" not in saved_df.columns:
            return cls(saved_df)
        indexed_classes = F.posexplode("classes").alias("class_code", "class_label")
        return cls(saved_df.select("feature_name", indexed_classes))

    def transform(self, df: DataFrame) -> DataFrame:
        """Encode the features in ``df``. Unseen labels get UNKNOWN's code, or 0 if it has none."""
        if self._inlined is None:
            return self._join_codes(df)
        encoded_columns = {
            name: lookup_value(
                category_label(name), codes, default=codes.get(UNKNOWN, 0)
            )
            for name, codes in self._inlined.items()
            if name in df.columns
        }
        return df.withColumns(encoded_columns)

    @cached_property
    def _inlined(self) -> dict[str, dict[str, int]] | None:
        class_rows = self.classes.select(*_CODE_COLUMNS).take(_MAX_INLINED_CLASSES + 1)
        if len(class_rows) > _MAX_INLINED_CLASSES:
            return None
        mappings = {name: {} for name in CATEGORICAL_FEATURES}
        for name, label, code in class_rows:
            mappings.setdefault(name, {})[label] = code
        return mappings

    def _join_codes(self, df: DataFrame) -> DataFrame:
        unknown_code = F.when(
            F.col("class_label") == UNKNOWN, F.col("class_code")
        ).otherwise(0)
        for name, fallback in (
            self.classes.groupBy("feature_name").agg(F.max(unknown_code)).collect()
        ):
            if name in df.columns:
                codes = self.classes.filter(F.col("feature_name") == name).select(
                    *_CODE_COLUMNS[1:]
                )
                labelled = df.withColumn("class_label", category_label(name))
                encoded = lookup_join(labelled, codes, ["class_label"]).fillna(
                    {"class_code": fallback}
                )
                df = encoded.withColumn(name, F.col("class_code")).select(*df.columns)
        return df
