"""Test queries on small inputs against hand-calculated results."""

import math
from datetime import date, timedelta

import pytest

from spudcast.queries.catalog import QUERIES
from tests.oilfield import START, assign_row_ids, report
from tests.support import write_data_folder

LATER = START + timedelta(days=1)


@pytest.fixture
def run(spark, tmp_path):
    def run_query(name: str, **tables: list[dict]) -> list:
        return sorted(
            QUERIES[name](spark, write_data_folder(tmp_path, tables)).collect()
        )

    return run_query


@pytest.fixture
def predictions():
    volumes = [
        ("good", 100, 110),
        ("good", 200, 180),
        ("good", 300, 300),
        ("lone", 1000, 3000),
    ]
    rows = [
        {"run_id": run_id, "data_split": "test"}
        | {"actual_log": math.log1p(actual), "predicted_log": math.log1p(predicted)}
        for run_id, actual, predicted in [*volumes, ("good", 5, math.inf)]
    ]
    rows = assign_row_ids(rows, "prediction_id")
    return rows + rows[:1]


def make_first_year_reports(well: str, total_oil: float, **overrides) -> list[dict]:
    return [
        report(well, month, total_oil * (month == 1), **overrides)
        for month in range(1, 13)
    ]


def test_regression_metrics(run, predictions):
    assert run("regression_metrics", run_predictions=predictions) == [
        pytest.approx(
            ("good", "test", 3, 10, math.sqrt(500 / 3), 1 - 500 / 20_000, 20 / 3)
        ),
        pytest.approx(("lone", "test", 1, 2000, 2000, None, 200)),
    ]


def test_quality_gate(run, predictions):
    assert run("quality_gate", run_predictions=predictions) == [
        pytest.approx(("good", 3, 0.975, math.sqrt(500 / 3) / 200, True, True, True)),
        pytest.approx(("lone", 1, None, 2, False, False, False)),
    ]


def test_residual_table(run, predictions):
    good_run_rows = [
        (0.1, 0.11, 0.01, 0.315),
        (0.2, 0.18, -0.02, 0.315),
        (0.3, 0.3, 0, 0.315),
    ]
    result = run("residual_table", run_predictions=predictions)
    assert [row[3:] for row in result] == list(
        map(pytest.approx, [*good_run_rows, (1, 3, 2, 3.15)])
    )


def test_runs_rank_by_latest_score_then_latest_start_then_run_id(run):
    start_times = {"a": START, "b": START, "c": LATER, "silent": LATER, "worse": LATER}
    runs = [
        {
            "run_id": run_id,
            "experiment_name": "e",
            "run_status": "FINISHED",
            "started_at": started_at,
        }
        for run_id, started_at in start_times.items()
    ]
    entries = [("a", 0.1, START), *((run_id, 0.8, START) for run_id in "abc")]
    entries += [("worse", 0.5, LATER), ("worse", 0.9, START)]
    metrics = [
        {
            "run_id": run_id,
            "metric_name": "test_r2",
            "metric_value": value,
            "logged_at": logged_at,
        }
        for run_id, value, logged_at in entries
    ]
    result = run(
        "compare_runs",
        training_runs=runs,
        run_metrics=assign_row_ids(metrics, "entry_id"),
    )
    expected = [(2, 0.8), (3, 0.8), (1, 0.8), (5, None), (4, 0.5)]
    assert [(row.run_rank, row.test_r2) for row in result] == expected


def test_merge_fills_only_missing_values_from_latest_header(run):
    completion_fields = {
        "total_proppant": None,
        "total_fluid": math.nan,
        "lateral_length": 9000.0,
    }
    header_versions = [(LATER, 1.0, 1.0), (LATER, 2.0, None), (START, 3.0, 3.0)]
    headers = [
        {
            "api_uwi": "A",
            "updated_at": updated_at,
            "total_proppant": proppant,
            "total_fluid": fluid,
        }
        | {"lateral_length": 1.0}
        for updated_at, proppant, fluid in header_versions
    ]
    result = run(
        "merge_well_headers",
        monthly_production=assign_row_ids(
            [report("A", 12, **completion_fields), report("B", 12, **completion_fields)]
        ),
        well_headers=assign_row_ids(headers, "header_id"),
    )
    assert [
        (*map(row.__getitem__, completion_fields), row.has_header, row.filled_fields)
        for row in result
    ] == [
        (2.0, None, 9000.0, True, 1),
        (None, None, 9000.0, False, 0),
    ]


def test_benchmark_bands(run):
    totals = {"A": 10.0, "B": 20.0, "C": 20.0, "D": 40.0, "E": 90.0}
    rows = assign_row_ids(
        [
            row
            for well, total in totals.items()
            for row in make_first_year_reports(well, total)
        ]
    )
    result = run("benchmark_bands", monthly_production=rows)
    assert result[0][4:] == pytest.approx((20, 20, 40, 70))
    bands = ["below_p25", "p50_p75", "p50_p75", "p75_p90", "top_10"]
    assert [row[2:4] for row in result] == list(zip(bands, [0, 0.25, 0.25, 0.75, 1]))


def test_producing_sequence(run):
    date_month_pairs = [
        (date(2020, 4, 9), 4),
        (date(2020, 1, 31), None),
        (date(2020, 1, 2), 1),
        (None, 7),
    ]
    rows = assign_row_ids(
        [
            report(production_date=d, producing_month_number=n)
            for d, n in date_month_pairs
        ]
    )
    assert run("producing_sequence", monthly_production=rows) == [
        ("W", date(2020, 1, 1), 1, 1, False),
        ("W", date(2020, 4, 1), 2, 4, True),
    ]


def test_operator_data_quality(run):
    row_overrides = [
        {},
        {"monthly_gas": -1.0, "producing_days": 0},
        {"monthly_oil": -math.inf},
    ]
    rows = assign_row_ids(
        [{**report(operator_name=None), **overrides} for overrides in row_overrides]
    )
    result = run("operator_data_quality", monthly_production=rows + rows[:1])
    assert result == [("UNKNOWN", 4, 1, 1, 1, 1, 1, 0, 50.0)]


def test_vintage_trend(run):
    wells = [("A", 10.0, 2005), ("B", 40.0, 2005), ("C", 7.0, 2024), ("D", 9.0, 2004)]
    rows = [
        row
        for well, oil, year in wells
        for row in make_first_year_reports(well, oil, production_date=date(year, 6, 1))
    ]
    assert run("vintage_trend", monthly_production=assign_row_ids(rows)) == [
        (2005, 2, 25),
        (2024, 1, 7),
    ]


def test_boxplot_whiskers_end_at_last_value_within_iqr_fences(run):
    totals = [*range(1, 20), 31, 32]
    rows = [
        row
        for total in totals
        for row in make_first_year_reports(f"W{total}", float(total), landing_zone=None)
    ]
    rows += make_first_year_reports("ALONE", 5.0, landing_zone="RARE")
    result = run("landing_zone_boxplots", monthly_production=assign_row_ids(rows))
    assert result == [("UNKNOWN", 21, 6, 11, 16, 1, 31)]
