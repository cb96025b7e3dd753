import random

import numpy as np
import pyarrow as pa
import pytest

from spudcast.llm import ordinal
from spudcast.llm.minimise import minimise
from spudcast.llm.ordinal import OrdinalModel, fit_ordinal, grade_texts
from spudcast.llm.text_features import FEATURES, text_features
from tests.llm.corpus import (
    documents,
    create_numbered_documents,
    with_conflicting_columns,
    words,
)

RATINGS_SCHEMA = "doc_id bigint, grade int"
# Synthetic ratings: a text's grade increases with its marker word count.
MARKER_COUNT_BY_GRADE = {1: 0, 2: 4, 4: 14, 5: 40}


def test_minimise_converges_on_rosenbrock_function():
    def rosenbrock(point: np.ndarray) -> tuple:
        x, y = point
        gradient = [2 * (x - 1) - 400 * x * (y - x * x), 200 * (y - x * x)]
        return (1 - x) ** 2 + 100 * (y - x * x) ** 2, np.array(gradient)

    assert minimise(rosenbrock, np.array([-0.5, 2.0]), 200) == pytest.approx(
        [1, 1], abs=1e-4
    )


def test_loss_and_gradient_match_cumulative_logit_reference():
    texts = [b"a b b", b"b c!", b"", b"c c a"]
    levels = [0, 1, 1, 2]
    packed_indices, packed_values = zip(*map(ordinal._pack_features, texts))
    batch = pa.record_batch(
        {"grade": levels, "places": packed_indices, "values": packed_values}
    )

    def compute_reference_loss(params: np.ndarray) -> float:
        scores = [
            params[indices] @ values for indices, values in map(text_features, texts)
        ]
        cdfs = [
            [0, *1 / (1 + np.exp(score - params[FEATURES:])), 1] for score in scores
        ]
        return -sum(np.log(np.diff(cdf)[level]) for cdf, level in zip(cdfs, levels))

    rng = np.random.default_rng(0)
    params = np.append(rng.normal(size=FEATURES), [-0.5, 1.0])
    delta = 1e-6 * rng.normal(size=len(params))
    loss, *gradient = ordinal._batch_loss_and_gradient(
        [0, 1, 2], params[:FEATURES], params[FEATURES:], batch
    )
    assert loss == pytest.approx(compute_reference_loss(params), rel=1e-6)
    central_difference = (
        compute_reference_loss(params + delta) - compute_reference_loss(params - delta)
    ) / 2
    assert gradient @ delta == pytest.approx(central_difference, rel=1e-4)


def test_predicts_grades_for_held_out_texts(spark, tmp_path):
    grades = random.Random(0).choices(list(MARKER_COUNT_BY_GRADE), k=600)
    texts = [
        words(n, 40) + ["lucid"] * MARKER_COUNT_BY_GRADE[grade]
        for n, grade in enumerate(grades)
    ]
    docs = create_numbered_documents(spark, map(" ".join, texts))
    ratings = documents(
        spark, [*enumerate(grades[:400]), (None, 3), (401, None)], RATINGS_SCHEMA
    )
    fit_ordinal(docs, ratings, max_steps=20).save(spark, str(tmp_path / "model"))
    model = OrdinalModel.load(spark, str(tmp_path / "model"))
    assert model.grades == [1, 2, 4, 5] and model.thresholds == sorted(
        set(model.thresholds)
    )

    predictions = (
        grade_texts(docs, model, min_grade=3).orderBy("doc_id").toPandas()[400:]
    )
    assert np.abs(predictions.expected_grade - grades[400:]).mean() < 0.15
    assert list(predictions.kept) == [grade >= 3 for grade in grades[400:]]
    assert predictions.sort_values(
        "expected_grade"
    ).tail_probability.is_monotonic_increasing


def test_zero_weight_model_grades_edge_case_rows_from_thresholds(spark):
    model = OrdinalModel([0, 1, 3], [0.0, float(np.log(3))], np.zeros(FEATURES))
    rows = [(1, None), (1, None), (None, ""), (2, "word " * 300_000)]
    graded_df = grade_texts(
        with_conflicting_columns(documents(spark, rows), "kept"), model, min_grade=1
    )
    actual = graded_df.select("expected_grade", "tail_probability", "kept").collect()
    assert actual == [(pytest.approx(1.0), 0.5, True)] * 4


@pytest.mark.parametrize(
    ("ratings", "expected"), [([], (None, None, True)), ([(0, 2)], (2.0, 0.0, False))]
)
def test_fit_handles_fewer_than_two_distinct_grades(spark, ratings, expected):
    docs = create_numbered_documents(spark, ["text"])
    model = fit_ordinal(docs, documents(spark, ratings, RATINGS_SCHEMA))
    assert grade_texts(docs, model, min_grade=3).first()[2:] == expected
