"""Append-only Parquet tables made up of named batches, each applied exactly once.

Each batch is a folder that is committed once Spark writes its success marker. Partial writes are
therefore invisible to readers, and replaying a committed batch is a no-op. Folders are immutable,
so the cost of an update scales with the batch size rather than the table size. Only one writer
per table is supported at a time.
"""

import re
import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spudcast.operators.reshape import last_per_key
from spudcast.operators.sieve import should_broadcast_keys, anti_join
from spudcast.sources import files
from spudcast.sources.tables import SUCCESS_MARKER, SUCCESS_MARKER_OPTIONS

_BATCH_FOLDER_PATTERN = r"/(\d{10})-(\w+)-[0-9a-f]{8}/[^/]+$"
_SNAPSHOT = "snapshot"


class Batch(NamedTuple):
    """The sequence number, name and folder path of a committed batch."""

    number: int
    name: str
    path: str


class AppendTable:
    """An append-only table containing the union of all its batches."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._known: tuple[Batch, ...] = ()

    def batches(self) -> Sequence[Batch]:
        """Return the committed batches, oldest first.

        Batches are immutable, so known ones are cached and only new ones are looked up.
        """
        batches = self._known or self._complete("*")
        while batches and (
            next_batches := self._complete(f"{batches[-1].number + 1:010d}-*")
        ):
            batches += next_batches
        self._known = batches
        return batches

    def names(self) -> list[str]:
        """Return the names of committed batches, oldest first, excluding snapshots."""
        return [
            batch.name
            for batch in self.batches()
            if not batch.name.startswith(_SNAPSHOT)
        ]

    def has(self, name: str) -> bool:
        """Return whether the named batch has been committed."""
        return name in self.names()

    def add(self, name: str, df: DataFrame) -> None:
        """Write ``df`` as the next batch, unless a batch with this name already exists."""
        if not re.fullmatch(r"\w+", name, re.ASCII):
            raise ValueError(
                f"A batch name takes letters, digits and underscores, not {name!r}"
            )
        batches = self.batches()
        if all(batch.name != name for batch in batches):
            batch_number = batches[-1].number + 1 if batches else 0
            folder = f"{batch_number:010d}-{name}-{uuid.uuid4().hex[:8]}"
            df.write.options(**SUCCESS_MARKER_OPTIONS).parquet(
                files.join_path(self.path, folder)
            )

    def read(self) -> DataFrame:
        """Read all committed batches."""
        return self._scan(self.batches())

    def read_batch(self, name: str) -> DataFrame:
        """Read a single batch by name."""
        return self._scan([batch for batch in self.batches() if batch.name == name])

    def _complete(self, folder_glob: str) -> tuple[Batch, ...]:
        markers = files.matching(
            self.spark, files.join_path(self.path, folder_glob, SUCCESS_MARKER)
        )
        return tuple(
            Batch(int(match[1]), match[2], marker.rsplit("/", 1)[0])
            for marker in markers
            if (match := re.search(_BATCH_FOLDER_PATTERN, marker))
        )

    def _scan(self, batches: Sequence[Batch]) -> DataFrame:
        if not batches:
            raise FileNotFoundError(f"No such batch has been written to {self.path}")
        return self.spark.read.parquet(*[batch.path for batch in batches])


class KeyedTable(AppendTable):
    """A merge-on-read table with one row per key, where each batch is an upsert.

    Insert-heavy tables can pass an ``is_update`` predicate, which must be true for every row whose
    key already exists. Only those keys are then used in the anti-join against the base batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        is_update: Column | None = None,
    ):
        super().__init__(spark, path)
        self.keys = tuple(keys)
        self.is_update = is_update

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        batches = self._since_snapshot()
        base_df = self._scan(batches[:1])
        if len(batches) == 1:
            return base_df
        changes_df = self._scan(batches[1:])
        unchanged_df = self._unchanged(base_df, changes_df)
        if len(batches) > 2:
            batch_number = F.regexp_extract(
                "_metadata.file_path", _BATCH_FOLDER_PATTERN, 1
            )
            versioned_df = changes_df.withColumn("_batch", batch_number)
            changes_df = last_per_key(versioned_df, self.keys, ["_batch"]).drop(
                "_batch"
            )
        return unchanged_df.unionByName(changes_df)

    def compact(self, beyond: int = 32) -> None:
        """Write a new base snapshot if a read would span more than ``beyond`` batches."""
        batches = self._since_snapshot()
        if len(batches) > beyond:
            self.add(f"{_SNAPSHOT}{batches[-1].number}", self.read())

    def _unchanged(self, base_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        if self.is_update is None:
            return anti_join(base_df, changes_df.select(*self.keys))
        updated_keys_df = changes_df.filter(self.is_update).select(*self.keys)
        return anti_join(
            base_df,
            updated_keys_df,
            few=should_broadcast_keys(changes_df, self.keys, self.is_update),
        )

    def _since_snapshot(self) -> Sequence[Batch]:
        batches = self.batches()
        snapshot_indices = [
            i for i, b in enumerate(batches) if b.name.startswith(_SNAPSHOT)
        ]
        return batches[max(snapshot_indices, default=0) :]
