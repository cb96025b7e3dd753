"""Delivery job: incrementally update the production table and well features."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spudcast.columns import RECORD, WELL
from spudcast.operators.sizes import is_auto_broadcast
from spudcast.production import deliveries
from spudcast.production.wells import production_features
from spudcast.sources.batch_tables import AppendTable, KeyedTable
from spudcast.sources.csv_export import Export
from spudcast.sources.files import join_path
from spudcast.sources.schemas import REPORT_COLUMNS
from spudcast.sources.scratch import scratch_scope, stage

FEATURE_INPUTS = (
    *deliveries.WELL_MONTH,
    "monthly_oil",
    "monthly_gas",
    "oil_per_perf_ft",
)

_FIRST_LOAD = "stored"


class ProductionStore:
    """Directory of clean reports (one per well and month), well features and quarantined lines.

    Each delivery gets a content-based batch ID and is applied to each table once, so every step is
    idempotent, can be retried after an interruption and writes only what the delivery changes.
    If the store only serves features, ``columns`` can be limited to ``FEATURE_INPUTS``.
    """

    def __init__(
        self, spark: SparkSession, path: str, columns: Sequence[str] = REPORT_COLUMNS
    ):
        self.spark = spark
        self.columns = [*columns, "change_kind"]
        is_update = F.col("change_kind") == "updated"
        self.reports = KeyedTable(
            spark, join_path(path, "reports"), deliveries.WELL_MONTH, is_update
        )
        self.features = KeyedTable(spark, join_path(path, "features"), [WELL])
        self.quarantine = AppendTable(spark, join_path(path, "quarantine"))

    def load(self, reports_df: DataFrame) -> None:
        """Run the initial load from a full export, unless it has already been applied."""
        if self.reports.has(_FIRST_LOAD):
            return
        with scratch_scope(self.spark):
            self.reports.add(
                _FIRST_LOAD,
                deliveries.deduplicate_well_months(reports_df).select(self.columns),
            )

    def merge(self, delivery: Export) -> None:
        """Upsert a delivery's clean reports, and quarantine its malformed and rejected lines."""
        batch_id = f"delivery_{delivery.fingerprint()}"
        if self.reports.has(batch_id):
            return
        existing_df = self.reports.read()
        with scratch_scope(self.spark):
            validated_df = stage(deliveries.validate_lines(delivery, require_well=True))
            self.quarantine.add(
                batch_id, deliveries.get_quarantined_lines(validated_df)
            )
            self.reports.add(
                batch_id,
                deliveries.build_upserts(validated_df, existing_df).select(
                    self.columns
                ),
            )

    def refresh_features(self) -> None:
        """Compute features for the wells in each unprocessed batch, including the initial load."""
        for batch_id in self.reports.names():
            if not self.features.has(batch_id):
                self.features.add(batch_id, self._features_after(batch_id))

    def compact(self) -> None:
        """Compact accumulated delivery batches into snapshots to keep reads fast."""
        self.reports.compact()
        self.features.compact()

    def _features_after(self, batch_id: str) -> DataFrame:
        batch_df = self.reports.read_batch(batch_id)
        if batch_id == _FIRST_LOAD:
            return _compute_well_features(batch_df).withColumn(
                "refresh_kind", F.lit("untouched")
            )
        changed_wells_df = batch_df.select(WELL).distinct()
        existing_df = self.features.read()
        if is_auto_broadcast(changed_wells_df):
            existing_df = existing_df.join(changed_wells_df, WELL, "left_semi")
        else:
            # Hash the changed well IDs in each task to avoid sorting all its monthly reports.
            changed_wells_df = changed_wells_df.hint("shuffle_hash")
        # Spark would repeat a semi join for each part of the table and reshuffle the result.
        # An inner join runs once and leaves the rows partitioned for the feature aggregation.
        features_df = _compute_well_features(
            self.reports.read().join(changed_wells_df, WELL)
        )
        recomputed_df = existing_df.select(
            WELL, F.lit("recomputed").alias("refresh_kind")
        )
        return features_df.join(recomputed_df, WELL, "left").fillna(
            {"refresh_kind": "added"}
        )


def _compute_well_features(reports_df: DataFrame) -> DataFrame:
    """Compute production features from deduplicated monthly reports.

    Well-months are unique, so each well has few rows and no record ID is needed as a tiebreaker.
    A well's rows are spread across files, so shuffling them is cheaper than shuffling a partial
    pivot of each.
    """
    return production_features(
        reports_df.repartition(WELL).withColumn(RECORD, F.lit(0))
    )
