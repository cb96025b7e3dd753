"""Grade texts using ordinal regression with a cumulative logit link.

A linear model over hashed text features scores each text, and ordered thresholds map the score to
grades: the probability of a grade above the k-th is ``sigmoid(score - threshold[k])``. Spark sums
the log likelihood and its gradient, so only fixed-size vectors are collected to the driver.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spudcast.llm.batches import map_values, to_utf8_bytes
from spudcast.llm.labels import sample_labelled_texts
from spudcast.llm.minimise import minimise
from spudcast.llm.text_features import FEATURES, text_features
from spudcast.operators.sizes import spread
from spudcast.sources.scratch import scratch_scope, stage
from spudcast.sources.tables import create_small_dataframe, write_table

_EXAMPLES_PER_TASK = 4000
_MODEL_SCHEMA = "grades array<double>, thresholds array<double>, weights array<double>"


@dataclass(frozen=True)
class OrdinalModel:
    """A fitted model: ascending grades, the thresholds between them, and feature weights."""

    grades: list[float]
    thresholds: list[float]
    weights: np.ndarray

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as a single-row table."""
        row = self.grades, self.thresholds, self.weights
        write_table(create_small_dataframe(spark, [row], _MODEL_SCHEMA), path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "OrdinalModel":
        """Load a model written by ``save``."""
        grades, thresholds, weights = (
            spark.read.schema(_MODEL_SCHEMA).parquet(path).first()
        )
        return cls(grades, thresholds, np.array(weights))


def fit_ordinal(
    docs: DataFrame,
    ratings: DataFrame,
    *,
    max_examples: int = 24_000,
    penalty: float = 0.02,
    max_steps: int = 60,
) -> OrdinalModel:
    """Fit by maximum likelihood with an L2 ``penalty``, on at most ``max_examples`` documents.

    ``ratings`` has ``doc_id`` and a numeric ``grade`` with few distinct values. The model covers
    only the grades present in the examples; with fewer than two, an untrained model is returned.
    """
    examples = spread(sample_labelled_texts(docs, ratings, "grade", max_examples))
    features = map_values(
        _pack_features, to_utf8_bytes(), "places binary, values binary"
    )
    grade = F.col("label").cast("double").alias("grade")
    with scratch_scope(docs.sparkSession):
        examples = stage(
            examples.select(grade, features.alias("x")).select("grade", "x.*")
        )
        counts = dict(examples.groupBy("grade").count().collect())
        grades = sorted(counts)
        if len(grades) < 2:
            return OrdinalModel(grades, [], np.zeros(FEATURES))
        examples = examples.coalesce(
            math.ceil(sum(counts.values()) / _EXAMPLES_PER_TASK)
        )
        initial_params = np.zeros(FEATURES + len(grades) - 1)
        fitted_params = minimise(
            partial(_objective, examples, grades, penalty), initial_params, max_steps
        )
    return OrdinalModel(
        grades, _unpack_thresholds(fitted_params).tolist(), fitted_params[:FEATURES]
    )


def grade_texts(
    docs: DataFrame, model: OrdinalModel, min_grade: float, min_probability: float = 0.5
) -> DataFrame:
    """Add or replace ``expected_grade``, ``tail_probability`` (of ``min_grade`` or more), ``kept``.

    ``kept`` is true if that probability is at least ``min_probability``. A null text is treated as
    empty and scores 0. A model fitted on no examples returns nulls and keeps every row. Rows are
    graded independently, without a shuffle.
    """
    expected_grade = tail_prob = F.lit(None).cast("double")
    if model.grades:
        score = map_values(partial(_score, model.weights), to_utf8_bytes(), "double")
        tail_probs = [
            F.lit(1.0),
            *(_probability_above(score, threshold) for threshold in model.thresholds),
        ]
        grade_deltas = np.diff(model.grades, prepend=0).tolist()
        expected_grade = sum(
            delta * prob for delta, prob in zip(grade_deltas, tail_probs)
        )
        passing_probs = (
            prob for grade, prob in zip(model.grades, tail_probs) if grade >= min_grade
        )
        tail_prob = next(passing_probs, F.lit(0.0))
    should_keep = F.coalesce(tail_prob >= min_probability, F.lit(True))
    return docs.withColumns(
        {
            "expected_grade": expected_grade,
            "tail_probability": tail_prob,
            "kept": should_keep,
        }
    )


def _probability_above(score: Column, threshold: float) -> Column:
    return 1 / (1 + F.exp(threshold - score))


def _score(weights: np.ndarray, text: bytes) -> float:
    indices, values = text_features(text)
    return (weights[indices] * values).sum()


def _pack_features(text: bytes) -> tuple[bytes, bytes]:
    indices, values = text_features(text)
    return indices.astype("<i4").tobytes(), values.astype("<f4").tobytes()


def _unpack_thresholds(parameters: np.ndarray) -> np.ndarray:
    """Decode the thresholds from the parameter vector.

    The weights are followed by the first threshold and the log gaps, which keeps thresholds ordered.
    """
    return np.cumsum([parameters[FEATURES], *np.exp(parameters[FEATURES + 1 :])])


def _objective(
    examples: DataFrame, grades: list[float], penalty: float, parameters: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the penalised negative log likelihood over all examples, and its gradient."""
    weights = parameters[:FEATURES]
    sum_partition = partial(
        _partition_loss_and_gradient, grades, weights, _unpack_thresholds(parameters)
    )
    partition_sums = examples.mapInArrow(sum_partition, "sums binary").collect()
    sums = sum(np.frombuffer(row.sums) for row in partition_sums)
    loss = sums[0]
    weight_grad = sums[1 : FEATURES + 1]
    threshold_grad = sums[FEATURES + 1 :]
    gap_grad = np.cumsum(threshold_grad[::-1])[::-1] * [
        1,
        *np.exp(parameters[FEATURES + 1 :]),
    ]
    gradient = np.concatenate([weight_grad + penalty * weights, gap_grad])
    return loss + penalty / 2 * np.square(weights).sum(), gradient


def _partition_loss_and_gradient(
    grades: list[float],
    weights: np.ndarray,
    cuts: np.ndarray,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    sums = np.zeros(1 + FEATURES + len(cuts))
    for batch in batches:
        sums += _batch_loss_and_gradient(grades, weights, cuts, batch)
    yield pa.record_batch({"sums": [sums.tobytes()]})


def _batch_loss_and_gradient(
    grades: list[float], weights: np.ndarray, cuts: np.ndarray, batch: pa.RecordBatch
) -> np.ndarray:
    """Return the batch loss, weight gradients and threshold gradients as a single vector."""
    packed = batch["places"].to_pylist()
    indices = np.frombuffer(b"".join(packed), "<i4")
    values = np.frombuffer(b"".join(batch["values"].to_pylist()), "<f4")
    row_indices = np.repeat(
        np.arange(len(batch)), [len(row) // indices.itemsize for row in packed]
    )
    scores = np.bincount(row_indices, weights[indices] * values, len(batch))

    level = np.searchsorted(grades, batch["grade"].to_numpy())
    edges = np.array([-np.inf, *cuts, np.inf])
    lower = edges[level] - scores
    upper = edges[level + 1] - scores
    # Compute log(sigmoid(upper) - sigmoid(lower)) in a form that is numerically stable in the tails.
    gap_factor = -np.expm1(lower - upper)
    loss = np.logaddexp(0, lower) + np.logaddexp(0, -upper) - np.log(gap_factor)
    lower_grad = np.exp(-np.logaddexp(0, -lower)) + (1 / gap_factor - 1)
    upper_grad = -np.exp(-np.logaddexp(0, upper)) - (1 / gap_factor - 1)

    weight_grad = np.bincount(
        indices, -(lower_grad + upper_grad)[row_indices] * values, FEATURES
    )
    edge_grad = np.bincount(
        np.append(level, level + 1), np.append(lower_grad, upper_grad), len(edges)
    )
    return np.concatenate([[loss.sum()], weight_grad, edge_grad[1:-1]])
