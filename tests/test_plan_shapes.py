"""Check the physical plan properties that the jobs need in order to scale."""

import re

import pytest

from spudcast.advisor.forecasts import with_forecast
from spudcast.advisor.replies import PARAMETERS
from spudcast.advisor.routing import route_requests
from spudcast.evaluation.forecaster import Forecaster
from spudcast.operators.reshape import first_per_key
from spudcast.production import deliveries
from spudcast.queries.catalog import QUERIES
from spudcast.queries.inputs import reports, scoring_config
from spudcast.sources.csv_export import open_export
from spudcast.sources.scratch import stage
from spudcast.sources.tables import read_table, table_path


@pytest.fixture
def plan_of(spark, odd_folder, as_if_large, setting, capsys):
    setting("spark.sql.maxMetadataStringLength", 10_000)

    def explain(query) -> str:
        query(spark, odd_folder).explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("well_features", 1),
        ("well_static_attributes", 2),
        ("eda_well_table", 2),
        ("target_rule_comparison", 1),
        ("fit_hyperbolic_decline", 1),
    ],
)
def test_well_queries_use_single_scan_and_partial_aggregation(plan_of, name, shuffles):
    plan = plan_of(QUERIES[name])
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, shuffles)
    assert "partial_min_by" in plan and "Window" not in plan


@pytest.mark.parametrize("name", ["well_static_attributes", "eda_well_table"])
def test_well_attributes_hash_aggregate_raw_reports_without_sorting(plan_of, name):
    pre_shuffle_plan = plan_of(QUERIES[name]).rpartition("Exchange")[2]
    assert "HashAggregate" in pre_shuffle_plan and "Sort" not in pre_shuffle_plan


def test_scan_uses_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of(QUERIES["top_wells"])
    [pushed_filters] = re.findall(r"PushedFilters: \[(.*?)\]", plan)
    [read_schema] = re.findall(r"ReadSchema: (.*)", plan)
    assert "LessThanOrEqual(producing_month_number,12)" in pushed_filters
    assert "GreaterThanOrEqual(monthly_oil,0.0)" in pushed_filters
    assert "operator_name" not in read_schema and "total_proppant" not in read_schema


@pytest.mark.parametrize(
    "name", ["decline_curve", "describe_production", "reservoir_ranking"]
)
def test_exact_quantiles_avoid_percentile_aggregate_on_large_input(plan_of, name):
    assert "percentile(" not in plan_of(QUERIES[name])


@pytest.mark.parametrize(
    "name", ["decline_curve", "describe_production", "operator_decline_curves"]
)
def test_values_are_filtered_to_quantile_buckets_before_shuffle(
    plan_of, written_plans, name
):
    scans_for_moments = int(name == "describe_production")
    assert (
        plan_of(QUERIES[name]).count("monthly_production.parquet") == scans_for_moments
    )
    shuffles = [
        subplan for plan in written_plans for subplan in plan.split("- Exchange ")[1:]
    ]
    value_shuffles = [
        subplan
        for subplan in shuffles
        if re.match(r"hashpartitioning.*\bvalue#", subplan)
    ]
    assert value_shuffles and all(
        "BroadcastHashJoin" in subplan.split("FileScan")[0]
        for subplan in value_shuffles
    )


def test_drop_short_wells_uses_anti_join_without_staging_reports(
    plan_of, without_broadcasts
):
    plan = plan_of(QUERIES["drop_short_wells"])
    assert (plan.count("LeftAnti"), plan.count("Exchange")) == (1, 2)
    assert "monthly_production.parquet" in plan


def test_delivery_is_deduplicated_before_joining_stored_reports(plan_of):
    def build_delivery_upserts(spark, folder):
        export = open_export(spark, table_path(folder, "production_files"))
        validated_df = stage(deliveries.validate_lines(export))
        return deliveries.build_upserts(validated_df, reports(spark, folder))

    assert re.search(
        r"LeftSemi.*WindowGroupLimit[^\n]*Partial",
        plan_of(build_delivery_upserts),
        re.DOTALL,
    )


def test_only_complete_requests_are_scored(plan_of):
    def score_requests(spark, folder):
        routed_df = stage(
            route_requests(read_table(spark, folder, "advisor_requests"), *PARAMETERS)
        )
        config = scoring_config(spark, folder)
        return with_forecast(
            routed_df, Forecaster.chosen(spark, config), config.benchmarks
        )

    assert (
        "EqualTo(route,predict)"
        in plan_of(score_requests).partition("ArrowEvalPython")[2]
    )


def test_first_per_key_applies_partial_group_limit_before_shuffle(plan_of):
    plan = plan_of(
        lambda *args: first_per_key(reports(*args), ["api_uwi"], ["record_id"])
    )
    assert re.search(r"Exchange.*WindowGroupLimit[^\n]*Partial", plan, re.DOTALL)


def test_reply_is_parsed_once_in_jvm(plan_of):
    plan = plan_of(QUERIES["build_request_vectors"])
    assert plan.count("from_json") == 1 and "Python" not in plan and "Join" not in plan
