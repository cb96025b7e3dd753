"""Load a run's model and transformers, and use them to score current wells."""

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from spudcast.columns import TARGET, WELL
from spudcast.config import Config
from spudcast.evaluation import runs
from spudcast.evaluation.metrics import ACTUAL, PREDICTED, error_metrics, residual
from spudcast.evaluation.tree_table import TreeTable
from spudcast.features.transformers import Transformers
from spudcast.session import run_concurrently
from spudcast.sources import files
from spudcast.sources.run_store import MODEL_TAG, RunStore
from spudcast.sources.tables import create_small_dataframe, table_path

log = logging.getLogger(__name__)

SCORES_SCHEMA = """
    api_uwi string, run_id string, actual_bbl double, predicted_bbl double, residual_bbl double"""
_COMPARISON_SCHEMA = """
    algorithm_name string, run_id string, logged_r2 double, wells bigint,
    mae double, rmse double, r2 double, mape double"""


@dataclass(frozen=True)
class Forecaster:
    """A run's model and the fitted transformers that preprocess its inputs."""

    run_id: str
    model: TreeTable
    transformers: Transformers

    @classmethod
    def load(cls, store: RunStore, run_id: str) -> "Forecaster":
        """Load a run's model and transformers; raise ``NoModelError`` if it has no saved model."""
        loaders = [
            partial(_load_model, store, run_id),
            partial(Transformers.load, store.spark, *_transformer_paths(store, run_id)),
        ]
        return cls(run_id, *run_concurrently(store.spark, loaders))

    @classmethod
    def chosen(
        cls, spark: SparkSession, config: Config, run_id: str | None = None
    ) -> "Forecaster | None":
        """Load the given run, defaulting to the experiment's best (None if that is unavailable)."""
        store = RunStore(spark, config.run_store)
        if run_id:
            return cls.load(store, run_id)
        try:
            return cls.load(store, runs.get_best_run_id(store, config.experiment))
        except runs.NoModelError as error:
            log.warning("Nothing will be forecast. %s", error)
            return None

    def score_wells(self, wells: DataFrame) -> DataFrame:
        """Return predictions and actuals for the oil-producing wells in a stored well table."""
        return self.score_table(self.transformers.prepare_wells(wells))

    def score_table(self, features_df: DataFrame) -> DataFrame:
        """Return predictions and actuals for a feature table, without applying the transformers."""
        required_columns = [*self.model.features, TARGET]
        if missing := [
            name for name in required_columns if name not in features_df.columns
        ]:
            raise ValueError(
                f"Run {self.run_id} needs {missing}, which the feature table lacks"
            )
        well_id = (
            F.col(WELL) if WELL in features_df.columns else F.lit(None).cast("string")
        )
        scored = self.model.predict(
            features_df.select(well_id.alias(WELL), *required_columns)
        )
        run_id = F.lit(self.run_id).alias("run_id")
        predictions = scored.select(
            WELL, run_id, F.col(TARGET).alias(ACTUAL), PREDICTED
        )
        return predictions.withColumn("residual_bbl", residual())


def load_shared_transformers(store: RunStore) -> Transformers:
    """Load the encoders and scaler used to train all models in the ``saved_models`` table."""
    return Transformers.load(store.spark, *_shared_transformer_paths(store))


def compare_algorithms(wells: DataFrame, store: RunStore, experiment: str) -> DataFrame:
    """Evaluate each algorithm's best saved model on a stored well table.

    The wells are preprocessed once per distinct set of transformers.
    """
    best_runs = _get_best_run_per_algorithm(store, experiment).collect()
    paths_by_run = {
        run.run_id: _transformer_paths(store, run.run_id) for run in best_runs
    }
    inputs = {
        paths: Transformers.load(store.spark, *paths).prepare_wells(wells)
        for paths in set(paths_by_run.values())
    }

    def evaluate_run(run: Row) -> tuple:
        scored = _load_model(store, run.run_id).predict(
            inputs[paths_by_run[run.run_id]]
        )
        metrics = scored.withColumnRenamed(TARGET, ACTUAL).agg(
            F.count("*"), *error_metrics()
        )
        return (*run, *metrics.first())

    results = run_concurrently(
        store.spark, [partial(evaluate_run, run) for run in best_runs]
    )
    return create_small_dataframe(store.spark, results, _COMPARISON_SCHEMA).filter(
        F.col("wells") > 0
    )


def _get_best_run_per_algorithm(store: RunStore, experiment: str) -> DataFrame:
    """Return each algorithm's best finished run among those with a saved model."""
    saved_run_ids = store.table("saved_models").select(
        "run_id", F.lit(True).alias("in_table")
    )
    has_artifact = F.array_contains("run_tags.tag_name", MODEL_TAG)
    candidates = (
        runs.get_experiment_runs(store, experiment)
        .join(saved_run_ids, "run_id", "left")
        .filter(
            F.col("algorithm_name").isNotNull() & (F.col("in_table") | has_artifact)
        )
    )
    best_runs = runs.best_runs(candidates, store.metrics(), per="algorithm_name")
    return best_runs.select("algorithm_name", "run_id", runs.SELECTION_METRIC)


def _load_model(store: RunStore, run_id: str) -> TreeTable:
    if _has_artifact(store, run_id):
        return TreeTable.load(store.spark, store.artifact(run_id, "model"))
    model = TreeTable.find(store.table("saved_models"), run_id)
    if model is None:
        raise runs.NoModelError(f"Run {run_id} has no saved model in {store.folder}")
    return model


def _transformer_paths(store: RunStore, run_id: str) -> tuple[str, str]:
    if _has_artifact(store, run_id):
        return store.artifact(run_id, "encoders"), store.artifact(run_id, "scaler")
    return _shared_transformer_paths(store)


def _shared_transformer_paths(store: RunStore) -> tuple[str, str]:
    return table_path(store.folder, "saved_encoders"), table_path(
        store.folder, "saved_scaler"
    )


def _has_artifact(store: RunStore, run_id: str) -> bool:
    return files.exists(store.spark, store.artifact(run_id, "model"))
