import random
import re

import pytest

from spudcast.plans.deliver import ProductionStore
from spudcast.production import deliveries
from spudcast.production.wells import production_features
from spudcast.sources.csv_export import Export
from spudcast.sources.scratch import stage
from tests.oilfield import START, csv_line, assign_row_ids, report
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    create_dataframe,
    count_input_rows,
    measure_shuffle_bytes,
)


def make_export(spark, *lines: str) -> Export:
    rows = [
        {"file_name": "d.csv", "delivered_at": START, "csv_line": line}
        for line in lines
    ]
    return Export.of_table(
        create_dataframe(spark, "production_files", assign_row_ids(rows, "line_id"))
    )


@pytest.fixture
def store(spark, tmp_path):
    months_by_well = {"STEADY": 12, "CORRECTED": 12, "YOUNG": 11}
    rows = [
        report(well, month + 1)
        for well, months in months_by_well.items()
        for month in range(months)
    ]
    store = ProductionStore(spark, str(tmp_path))
    store.load(create_dataframe(spark, "monthly_production", assign_row_ids(rows)))
    return store


def test_merges_are_ordered_idempotent_and_refresh_only_affected_wells(spark, store):
    first = make_export(
        spark, csv_line(report("CORRECTED", 1, 500.0)), csv_line(report("YOUNG", 12))
    )
    second = make_export(
        spark, *[csv_line(report("CORRECTED", 1, oil)) for oil in (7.0, 300.0, -1.0)]
    )
    for export in (first, second, first):
        store.merge(export)
        store.refresh_features()

    features_df = store.features.read().select(
        "api_uwi", "cum_oil_12mo", "refresh_kind"
    )
    assert sorted(features_df.collect()) == [
        ("CORRECTED", 1400.0, "recomputed"),
        ("STEADY", 1200.0, "untouched"),
        ("YOUNG", 1200.0, "added"),
    ]
    assert [
        store.features.read_batch(name).count() for name in store.features.names()
    ] == [2, 2, 1]


def test_merge_can_be_retried_after_partial_failure(spark, store):
    def fail_write(*_):
        raise OSError("stopped after writing the quarantine")

    export = make_export(spark, csv_line(report("NEW")), csv_line(report(None)), "note")
    with pytest.MonkeyPatch.context() as patch, pytest.raises(OSError):
        patch.setattr(store.reports, "add", fail_write)
        store.merge(export)
    store.merge(export)

    change_counts = dict(store.reports.read().groupBy("change_kind").count().collect())
    assert change_counts == {"kept": 35, "inserted": 1}
    rejection_reasons = [row.verdict for row in store.quarantine.read().collect()]
    assert sorted(rejection_reasons) == ["api_uwi", "malformed"]


def test_rows_without_duplicates_or_updates_are_not_shuffled(spark, setting, tmp_path):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    # Long, random synthetic names compress poorly, so shuffling them would show in the metrics.
    operator_names = [random.Random(well).randbytes(2000).hex() for well in range(300)]
    rows = [
        report(f"W{well}", operator_name=name)
        for well, name in enumerate(operator_names)
    ]
    reports_df = create_dataframe(
        spark, "monthly_production", assign_row_ids([*rows, report("W0")])
    )
    store = ProductionStore(spark, str(tmp_path))
    operator_by_well = {}

    def load_and_merge():
        store.load(reports_df)
        store.merge(make_export(spark, csv_line(report("W1", operator_name="NEW"))))
        operator_by_well.update(
            (row.api_uwi, row.operator_name) for row in store.reports.read().collect()
        )

    assert (
        measure_shuffle_bytes(spark, load_and_merge)
        < sum(map(len, operator_names)) / 10
    )
    assert operator_by_well == {
        row["api_uwi"]: row["operator_name"] for row in rows
    } | {"W1": "NEW"}


def test_read_after_upsert_scans_stored_reports_once(spark, setting, store):
    setting("spark.sql.maxMetadataStringLength", 10_000)
    store.merge(
        make_export(
            spark, csv_line(report("CORRECTED", 1, 500.0)), csv_line(report("NEW"))
        )
    )
    assert get_executed_plan(store.reports.read()).count("-stored-") == 1


@pytest.mark.parametrize(("months", "scans"), [(range(11, 51), 1), (range(1, 12), 2)])
def test_updated_keys_replace_filter_only_if_smaller(
    spark, setting, store, months, scans
):
    setting("spark.sql.maxMetadataStringLength", 10_000)
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    store.merge(
        make_export(spark, *[csv_line(report("YOUNG", month)) for month in months])
    )
    merged_df = store.reports.read()
    assert get_executed_plan(merged_df).count("-stored-") == scans
    assert merged_df.count() == 24 + months[-1]


def test_build_upserts_scans_delivery_once_without_broadcast(spark, setting, store):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    export = make_export(
        spark, *[csv_line(report("YOUNG", month)) for month in range(11, 31)]
    )
    upserts_df = deliveries.build_upserts(
        stage(deliveries.validate_lines(export)), store.reports.read()
    )
    assert count_input_rows(spark, upserts_df.collect) == 20 + 35
    assert dict(upserts_df.groupBy("change_kind").count().collect()) == {
        "updated": 1,
        "inserted": 19,
    }


def test_merge_deduplicates_edge_case_rows_across_compaction(
    spark, tmp_path, either_layout
):
    rows = [
        report("A"),
        report("A", oil=2.0),
        report("B"),
        report(None),
        report("C", None),
    ]
    store = ProductionStore(spark, str(tmp_path))
    store.load(create_dataframe(spark, "monthly_production", assign_row_ids(rows) * 2))

    def merge_and_collect(*reports: dict) -> list[tuple]:
        store.merge(make_export(spark, *map(csv_line, reports)))
        return sorted(
            store.reports.read().select("api_uwi", "reservoir", "change_kind").collect()
        )

    row_a = ("A", "ALDER", "kept")
    row_b = ("B", None, "updated")
    assert merge_and_collect() == [row_a, ("B", "ALDER", "kept")]
    first_batch = [report("B"), report("B", reservoir=None), report(None), report("N")]
    assert merge_and_collect(*first_batch, report("A", oil=-1.0)) == [
        row_a,
        row_b,
        ("N", "ALDER", "inserted"),
    ]
    assert merge_and_collect(report("N", reservoir="ELM")) == [
        row_a,
        row_b,
        ("N", "ELM", "updated"),
    ]
    store.reports.compact(beyond=1)
    assert merge_and_collect(report("N", reservoir="OAK")) == [
        row_a,
        row_b,
        ("N", "OAK", "updated"),
    ]


def test_refresh_joins_and_shuffles_reports_by_well_once(
    spark, setting, store, monkeypatch
):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    store.refresh_features()
    store.merge(
        make_export(spark, *[csv_line(report("YOUNG", month)) for month in (12, 13)])
    )
    plans = []
    monkeypatch.setattr(
        store.features, "add", lambda _, df: plans.append(get_executed_plan(df))
    )
    store.refresh_features()

    [plan] = plans
    # One shuffle each for the monthly reports, affected wells and wells with existing features.
    assert len(re.findall(r"Exchange hashpartitioning", plan)) == 3
    assert plan.count("Join ") == 2


def test_incremental_refresh_matches_full_rebuild_on_edge_cases(
    spark, store, either_layout
):
    corrected = report("CORRECTED", 1, 0.0, oil_per_perf_ft=None)
    rows = [
        corrected,
        corrected,
        report("CORRECTED", 2),
        report("YOUNG", 40),
        report("LATE", 13),
    ]
    store.merge(
        make_export(
            spark, *map(csv_line, [*rows, report(None), report("STEADY", None)])
        )
    )
    store.merge(make_export(spark))
    store.refresh_features()

    features_df = store.features.read()
    refresh_kinds = dict(features_df.select("api_uwi", "refresh_kind").collect())
    assert refresh_kinds == {
        "CORRECTED": "recomputed",
        "STEADY": "untouched",
        "YOUNG": "added",
    }
    rebuilt_df = production_features(
        store.reports.read().selectExpr("*", "0 AS record_id")
    )
    assert_same_rows(features_df.drop("refresh_kind"), rebuilt_df)
