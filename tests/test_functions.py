import json
import math
import random
import sys
from statistics import NormalDist

import pandas as pd
import pytest
from pyspark.sql import functions as F

from spudcast.functions import numeric, statistics, strict_json, text
from spudcast.operators.reshape import with_column_evaluated_once
from spudcast.sources.tables import create_small_dataframe
from tests.oilfield import INF, NAN


def apply_column_function(spark, function, values, data_type="string") -> list:
    df = create_small_dataframe(spark, enumerate(values), f"place int, x {data_type}")
    return [
        result
        for _, result in sorted(df.select("place", function(F.col("x"))).collect())
    ]


def test_strip_removes_exactly_unicode_whitespace(spark):
    separators = "\x1c\x1d\x1e\x1f"
    spaces = [
        c
        for c in map(chr, range(sys.maxunicode))
        if c.isspace() and c not in separators
    ]
    assert set(
        apply_column_function(spark, text.strip, [f"{c}a b{c}{c}" for c in spaces])
    ) == {"a b"}
    assert apply_column_function(spark, text.strip, ["\u200ba", "à", None]) == [
        "\u200ba",
        "à",
        None,
    ]


def test_to_number_parses_only_finite_decimals(spark):
    valid = {" +77 ": 77.0, "340.": 340.0, ".5": 0.5, "-1.2E3": -1200.0, "1e308": 1e308}
    invalid = [
        "1,234",
        "5d",
        "5f",
        "nan",
        "inf",
        "Infinity",
        "0x1F",
        "1e999",
        "\t5",
        ".",
        "",
        None,
    ]
    assert apply_column_function(spark, text.to_number, valid) == list(valid.values())
    assert apply_column_function(spark, text.to_number, invalid) == [None] * len(
        invalid
    )


def test_to_whole_number_parses_only_32_bit_integers(spark):
    cases = {
        "3.0": 3,
        "-2147483648": -(2**31),
        "1e2": 100,
        "2147483648": None,
        "1.5": None,
    }
    assert apply_column_function(spark, text.to_whole_number, cases) == list(
        cases.values()
    )


def test_non_finite_values_become_null_and_clip_preserves_null(spark):
    clipped = numeric.clip(numeric.finite_or_null("x"), -1.0, 1.0)
    values = [-3.0, 0.5, 3.0, None, NAN, INF]
    assert apply_column_function(spark, lambda _: clipped, values, "double") == [
        -1.0,
        0.5,
        1.0,
        None,
        None,
        None,
    ]


@pytest.mark.parametrize(
    ("values", "expected"),
    [
        ([1.0, 2.0, 4.0, 9.0], pd.Series([1, 2, 4, 9]).skew()),
        ([0.1] * 7, 0.0),
        ([1.0, 5.0], None),
    ],
)
def test_skewness_is_bias_corrected(spark, values, expected):
    df = create_small_dataframe(spark, zip(values), "x double")
    assert df.agg(statistics.sample_skewness("x")).first()[0] == pytest.approx(expected)


def test_correlation_and_regression_are_null_for_constant_column(spark):
    df = create_small_dataframe(
        spark, [(0.1, y) for y in (1.0, 2.0, 7.0)], "x double, y double"
    )
    actual = df.agg(
        statistics.pearson("x", "y"), *statistics.least_squares("x", "y")
    ).first()
    assert list(actual) == [None, None, None]


def test_p_values_match_students_t_closed_forms(spark):
    t_values = [0.0, -0.7, 2.5, 40.0]
    closed_forms = {
        1: [1 - 2 * math.atan(abs(t)) / math.pi for t in t_values],
        2: [1 - abs(t) / math.sqrt(2 + t * t) for t in t_values],
    }
    for degrees_of_freedom, expected in closed_forms.items():
        p_value = statistics.two_sided_p_value(F.col("x"), F.lit(degrees_of_freedom))
        assert apply_column_function(
            spark, lambda _: p_value, t_values, "double"
        ) == pytest.approx(expected)


def test_normal_order_statistics(spark):
    last_position = 0.5 ** (1 / 5)
    positions = [
        1 - last_position,
        *[(rank - 0.3175) / 5.365 for rank in (2, 3, 4)],
        last_position,
    ]
    statistic = statistics.normal_order_statistic(F.col("x"), F.lit(5))
    actual = apply_column_function(spark, lambda _: statistic, range(1, 6), "bigint")
    assert actual == pytest.approx([NormalDist().inv_cdf(p) for p in positions])
    assert actual[2] == 0


def _parse_strict_json(source: str) -> tuple | None:
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        value = json.loads(source, parse_constant=reject_constant)
    except ValueError:
        return None
    if not isinstance(value, dict):
        return None
    field_value = value.get("a")
    return bool(field_value), field_value if isinstance(field_value, str) else None


def test_strict_json_matches_python_parser_on_fuzzed_input(spark):
    # Seed documents, randomly mutated below to generate the fuzz inputs.
    seeds = [
        '{"a": "x\\"y", "b": [1, {"a": 2}], "c": null}',
        '{"a": 1, "b": {"c": [true, -0.5e3]}, "a": 0.0}',
        '{"\\u0061": "", "b": "\\\\"}',
        '{"a": [ ], "end": 0}',
        '{"a": {"b": {}}}, {"end": 0}',
    ]
    tokens = [*"{}[],:\"\\' 0-e.\n", "", "", "NaN", "null", '"a":', "//", "false"]
    rng = random.Random(3)
    documents = list(seeds)
    while len(documents) < 20_000:
        source = rng.choice(documents if rng.random() < 0.3 else seeds)
        offset = rng.randrange(len(source) + 1)
        documents.append(
            source[:offset] + rng.choice(tokens) + source[offset + rng.randrange(3) :]
        )

    df = create_small_dataframe(spark, zip(set(documents)), "source string")
    parsed = F.col("parsed")
    fields = F.struct(
        strict_json.get_flag_field(parsed, "a"),
        strict_json.get_string_field(parsed, "a"),
    )
    results = with_column_evaluated_once(
        df, "parsed", strict_json.parse(F.col("source"), ["a"])
    ).select("source", F.when(strict_json.is_object(parsed), fields))
    assert [
        (s, actual)
        for s, actual in results.collect()
        if actual != _parse_strict_json(s)
    ] == []
