"""File-based tracking store for training runs, metrics and models."""

import threading
import time
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spudcast.sources import files
from spudcast.sources.schemas import SCHEMAS
from spudcast.sources.tables import read_table, create_small_dataframe, table_path

FINISHED, FAILED = "FINISHED", "FAILED"
BEST_TAG = "best_model"

# Tag set on runs that saved their model as an artifact.
MODEL_TAG = "model_format"


@dataclass
class Run:
    """An active training run. Its ``metrics`` are logged when the run ends."""

    experiment: str
    model_name: str
    algorithm: str
    params: Mapping[str, object]
    tags: Mapping[str, object]
    metrics: dict[str, float | None] = field(default_factory=dict)
    run_id: str = field(default_factory=lambda: uuid.uuid4().hex)


class RunStore:
    """Append-only tables of runs and metrics, plus an artifact folder per run.

    A model is stored either as a run's ``model`` artifact, with its own ``encoders`` and
    ``scaler``, or as a row in ``saved_models``, sharing ``saved_encoders`` and ``saved_scaler``.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._appending = threading.Lock()

    def has_table(self, name: str) -> bool:
        """Return whether the named table exists."""
        return files.exists(self.spark, table_path(self.folder, name))

    def table(self, name: str) -> DataFrame:
        """Read the named table, or return an empty DataFrame if it does not exist."""
        if self.has_table(name):
            return read_table(self.spark, self.folder, name)
        return create_small_dataframe(self.spark, [], SCHEMAS[name])

    def runs(self) -> DataFrame:
        """Return all runs, including tags added later by ``tag_best``."""
        runs_df = self.table("training_runs")
        return (
            with_best_tag(runs_df, self.table("best_runs"))
            if self.has_table("best_runs")
            else runs_df
        )

    def metrics(self) -> DataFrame:
        """Return the metrics logged for all runs."""
        return self.table("run_metrics")

    def artifact(self, run_id: str, name: str) -> str:
        """Return the path of a run's named artifact."""
        return files.join_path(self.folder, "artifacts", run_id, name)

    @contextmanager
    def logging(self, run: Run) -> Iterator[Run]:
        """Log the run on exit as FINISHED, or as FAILED if the block raises."""
        started_at, status = _utc_now(), FAILED
        try:
            yield run
            status = FINISHED
        finally:
            self._log(run, status, started_at)

    def tag_best(self, run_id: str) -> None:
        """Tag a run as the best in its experiment without rewriting the runs table."""
        self._append("best_runs", [(run_id,)])

    def _log(self, run: Run, status: str, started_at: datetime) -> None:
        """Write the metrics before the run record, so any visible run has all its metrics."""
        ended_at = _utc_now()
        metric_rows = [
            (entry_id, run.run_id, name, value, ended_at)
            for entry_id, (name, value) in enumerate(
                run.metrics.items(), start=time.time_ns()
            )
            if value is not None
        ]
        run_info = (run.run_id, run.experiment, status, run.model_name, run.algorithm)
        params, tags = (
            [(k, str(v)) for k, v in pairs.items()] for pairs in (run.params, run.tags)
        )
        self._append("run_metrics", metric_rows)
        self._append("training_runs", [(*run_info, started_at, ended_at, params, tags)])

    def _append(self, name: str, rows: Sequence[tuple]) -> None:
        df = create_small_dataframe(self.spark, rows, SCHEMAS[name]).coalesce(1)
        with self._appending:
            df.write.mode("append").parquet(table_path(self.folder, name))


def with_best_tag(runs_df: DataFrame, best_runs_df: DataFrame) -> DataFrame:
    """Upsert the ``best_model=true`` tag for the runs in ``best_runs_df``, keeping other tags."""
    best_tag = F.array(
        F.struct(F.lit(BEST_TAG).alias("tag_name"), F.lit("true").alias("tag_value"))
    )
    other_tags = F.filter("run_tags", lambda tag: ~tag["tag_name"].eqNullSafe(BEST_TAG))
    updated_tags = F.when(
        F.col("_won"), F.coalesce(F.concat(other_tags, best_tag), best_tag)
    )
    best_ids_df = (
        best_runs_df.select("run_id").distinct().withColumn("_won", F.lit(True))
    )
    tagged_df = runs_df.join(best_ids_df, "run_id", "left").withColumn(
        "run_tags", F.coalesce(updated_tags, "run_tags")
    )
    return tagged_df.select(*runs_df.columns)


def _utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)
