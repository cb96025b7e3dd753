import random
from collections import Counter
from datetime import date

import numpy as np
import pandas as pd
import pytest

from spudcast.production import audits, cleaning, hyperbolic, wells
from spudcast.queries import audits as audit_queries
from spudcast.queries import study as study_queries
from tests.oilfield import INF, NAN, assign_row_ids, report
from tests.support import (
    assert_near_quantile,
    assert_same_rows,
    create_dataframe,
    measure_shuffle_bytes,
)


def create_reports_df(spark, rows):
    return create_dataframe(spark, "monthly_production", assign_row_ids(rows))


def test_production_features_match_hand_calculated_values(spark):
    rows = [
        report(month=1, oil=NAN),
        report(month=1, oil=400.0, oil_per_perf_ft=INF),
        report(month=1, oil=999.0),
        report(month=3, oil=500.0),
        report(month=6, oil=100.0),
        report(month=13, oil=9000.0),
        *[report("SHORT", month) for month in range(1, 12)],
        *[report("GAS", month, production_type="GAS") for month in range(1, 13)],
    ]
    expected = {
        "api_uwi": "W",
        "oil_month_1": 400.0,
        "oil_month_2": None,
        "oil_month_3": 500.0,
        "cum_oil_3mo": 900.0,
        "cum_oil_6mo": 1000.0,
        "peak_monthly_oil": 500.0,
        "decline_rate_m1_to_m6": 0.75,
        "avg_gor_12mo": 0.15,
        "oil_per_perf_ft_m1": None,
        "cum_oil_12mo": 1000.0,
    }
    assert_same_rows(
        wells.production_features(cleaning.clean(create_reports_df(spark, rows))),
        [expected],
    )


def test_static_attributes_use_earliest_non_missing_value(spark):
    first_production_date = date(2009, 5, 1)
    rows = [
        report(month=14, total_fluid=3.0, reservoir="LATE"),
        report(month=2, total_proppant=2.0, total_fluid=NAN),
        report(
            total_proppant=None,
            total_fluid=None,
            reservoir=" ",
            production_date=first_production_date,
        ),
    ]
    [well] = wells.static_attributes(
        cleaning.clean(create_reports_df(spark, rows))
    ).collect()
    actual = (well.total_proppant, well.total_fluid, well.reservoir, well.vintage_year)
    assert actual == (2.0, 3.0, " ", 2009)


def test_cleaning_is_idempotent_and_accounts_for_every_row(spark, odd_tables):
    reports = create_dataframe(
        spark, "monthly_production", odd_tables["monthly_production"]
    )
    cleaned_df = cleaning.clean(reports)
    assert_same_rows(cleaning.clean(cleaned_df), cleaned_df)
    assert (
        sum(cleaning.log_removals(reports).values())
        == reports.count() - cleaned_df.count()
    )


def test_well_table_and_filter_report_from_aggregates_match_separate_passes(
    spark, odd_tables
):
    reports = create_dataframe(
        spark, "monthly_production", odd_tables["monthly_production"]
    )
    aggregates = wells.aggregate_well_reports(reports)
    assert_same_rows(
        wells.well_table_from_aggregates(aggregates),
        wells.well_table(cleaning.clean(reports)),
    )
    assert_same_rows(
        cleaning.filter_report_of_wells(aggregates), cleaning.filter_report(reports)
    )


def test_well_attributes_ignore_rejected_reports(spark):
    rows = [
        report(month=12, reservoir=None, total_fluid=None),
        report(month=1, producing_days=0),
    ]
    [well] = wells.well_table_from_aggregates(
        wells.aggregate_well_reports(create_reports_df(spark, rows))
    ).collect()
    assert (well.reservoir, well.total_fluid, well.vintage_year) == (None, None, None)


def test_rejected_report_does_not_affect_attribute_precedence(spark):
    rows = [
        report(month=1, reservoir="LATER", producing_days=0),
        report(month=2, reservoir="FIRST"),
        report(month=12, reservoir="LATER"),
    ]
    [well] = wells.well_table_from_aggregates(
        wells.aggregate_well_reports(create_reports_df(spark, rows))
    ).collect()
    assert (well.reservoir, well.oil_month_1, well.vintage_year) == (
        "FIRST",
        None,
        None,
    )


def test_counting_rejected_reports_does_not_inflate_shuffle(spark):
    def measure_aggregation_shuffle(*overrides: dict) -> int:
        rows = [
            report(api_uwi=str(well), **override)
            for well in range(300)
            for override in overrides
        ]
        return measure_shuffle_bytes(
            spark, wells.aggregate_well_reports(create_reports_df(spark, rows)).collect
        )

    violations = [{name: -1} for name in cleaning.ROW_RULES[1:]]
    assert measure_aggregation_shuffle(
        {}, *violations
    ) < 1.2 * measure_aggregation_shuffle({}, *[{} for _ in violations])


def test_duplicate_audit_avoids_shuffling_reports_with_unique_well_month(spark):
    # Synthetic names are long and random, so shuffling them would show up even after compression.
    names = [random.Random(well).randbytes(20_000).hex() for well in range(4)]
    rows = [
        report(f"W{well}", month, operator_name=name)
        for month in range(1, 201)
        for well, name in enumerate(names)
    ]
    reports = create_reports_df(spark, [*rows, rows[0]]).coalesce(2)
    actual = []
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: actual.extend(audits.duplicate_audit(reports).collect())
    )
    assert shuffle_bytes < sum(len(row["operator_name"]) for row in rows) / 10
    assert actual == [(801, 1, pytest.approx(100 / 801), 1)]


def test_duplicate_audit_handles_nulls_nan_and_signed_zero(spark, either_layout):
    duplicate_rows = [
        *[report(None, 1)] * 2,
        *[report("NO MONTH", None)] * 3,
        *[dict.fromkeys(report())] * 2,
        *[report("MISSING", oil=oil) for oil in (NAN, None)],
        *[report("ZERO", oil=oil) for oil in (0.0, -0.0)],
    ]
    distinct_rows = [
        report(None, 1, oil=5.0),
        *[report("STEADY", month) for month in range(1, 6)],
        *[report("TEXT", reservoir=name) for name in ("", None, " ")],
        report("SWAPPED", oil=None, monthly_gas=7.0),
        report("SWAPPED", oil=7.0, monthly_gas=None),
    ]
    rows = assign_row_ids([*duplicate_rows, *distinct_rows])
    reports = create_dataframe(spark, "monthly_production", [*rows, rows[-1]])
    assert audits.duplicate_audit(reports).collect() == [
        (23, 7, pytest.approx(700 / 23), 6)
    ]
    assert audits.duplicate_audit(reports.limit(0)).collect() == [(0, 0, None, 0)]


def test_text_combinations_match_for_preaggregated_and_raw_reports(spark, odd_tables):
    reports = create_dataframe(
        spark, "monthly_production", odd_tables["monthly_production"]
    )
    actual = audits.text_combinations(audits.count_reports(reports), tallied=True)
    assert Counter(actual.collect()) == Counter(
        audits.text_combinations(reports).collect()
    )


def test_approx_quantiles_are_within_rank_tolerance(spark, odd_folder, odd_tables):
    reports = pd.DataFrame(odd_tables["monthly_production"])
    actual = audit_queries.approx_production_quantiles(spark, odd_folder).collect()
    assert len(actual) == 11
    for row in actual:
        values = reports[row.column_name][np.isfinite(reports[row.column_name])]
        expected = (len(values), values.min(), values.max())
        assert (row.value_count, row.min_value, row.max_value) == expected
        for percent in (5, 25, 50, 75, 95):
            assert_near_quantile(row[f"p{percent:02}"], values, percent / 100)


def test_approx_decline_curves_are_within_rank_tolerance(spark, odd_folder, odd_tables):
    reports = cleaning.oil_rows(
        create_dataframe(spark, "monthly_production", odd_tables["monthly_production"])
    )
    reports = reports.where("producing_month_number BETWEEN 1 AND 36").toPandas()
    reservoir = reports.reservoir.fillna("UNKNOWN").str.strip().str.upper()
    expected = dict(
        list(reports.groupby([reservoir, "producing_month_number"]).monthly_oil)
    )
    actual = study_queries.approx_reservoir_decline_curves(spark, odd_folder).collect()
    assert len(actual) == len(expected)
    for row in actual:
        oil = expected[row.reservoir, row.producing_month_number]
        assert (row.report_count, row.mean_oil) == (len(oil), pytest.approx(oil.mean()))
        for estimate, level in zip(row[-3:], (0.25, 0.5, 0.75), strict=True):
            assert_near_quantile(estimate, oil, level)


def test_well_counts_are_estimated_within_five_percent(spark):
    reports = spark.range(400_000).selectExpr(
        "CASE WHEN id >= 10 THEN string(id % 150000) END AS api_uwi",
        "CASE WHEN id >= 40 THEN 'BIG' WHEN id >= 10 THEN 'SMALL' END AS operator_name",
    )
    actual = audits.estimate_wells_per_operator(reports).select(
        "operator_name", "wells_estimate"
    )
    approx_total = pytest.approx(150_000, rel=0.05)
    assert dict(actual.collect()) == {
        "ALL": approx_total,
        "BIG": approx_total,
        "SMALL": 30,
        "UNKNOWN": 0,
    }


def _log_decline_curve(decline, b, months):
    return -np.log1p(b * decline * (months - 2)) / b


def test_hyperbolic_fits_are_as_accurate_as_grid_search(spark):
    rng = random.Random(2)
    histories = {}
    for well_index in range(120):
        months = np.sort(
            rng.sample(range(rng.choice([2, 20]), 37), rng.choice([6, 16]))
        )
        trend = _log_decline_curve(
            10 ** rng.uniform(-4, 1), rng.uniform(0.005, 3), months
        )
        noise = [rng.gauss(0, [0, 0.1, 1.5][well_index % 3]) for _ in months]
        histories[f"W{well_index}"] = months, np.exp(
            8 + rng.choice([1, 1, 1, -1]) * trend + noise
        )
    rows = [
        report(well, int(month), oil)
        for well, history in histories.items()
        for month, oil in zip(*history, strict=True)
    ]
    rows += [report("FEW", month, float(month < 7)) for month in range(1, 13)]
    rows += [report("W0", month, 1e9) for month in (1, int(histories["W0"][0][0]), 37)]

    fits = hyperbolic.fit_declines(
        cleaning.clean(create_reports_df(spark, rows))
    ).collect()
    assert {fit.api_uwi for fit in fits} == set(histories)
    decline_grid, b_grid = np.meshgrid(
        np.geomspace(0.001, 2, 400), np.linspace(0.01, 2, 100)
    )
    for fit in fits:
        months, oil = histories[fit.api_uwi]
        curve = _log_decline_curve(fit.initial_decline, fit.b_factor, months)
        residuals = np.log(oil / fit.initial_rate) - curve
        assert (fit.points, fit.squared_error) == (
            len(oil),
            pytest.approx((residuals**2).sum()),
        )
        assert 0.001 <= fit.initial_decline <= 2 and 0.01 <= fit.b_factor <= 2
        grid_residuals = np.log(oil) - _log_decline_curve(
            decline_grid[..., None], b_grid[..., None], months
        )
        assert (
            fit.squared_error
            <= 1.001 * grid_residuals.var(axis=-1).min() * len(oil) + 1e-4
        )
