import math
import random
from statistics import NormalDist

import numpy as np
import pandas as pd
import pytest

from spudcast.plans.study import WELL_SECTIONS, write_report
from spudcast.queries import audits_sql, study, study_sql
from spudcast.sources.tables import create_small_dataframe, table_path
from spudcast.study import completion
from spudcast.study.wells import study_wells
from tests.oilfield import assign_row_ids, report
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    create_dataframe,
    collect_rows,
    write_data_folder,
)

REPORT_SECTIONS = {
    "numeric_summary": audits_sql.DESCRIBE_PRODUCTION,
    "duplicates": audits_sql.DUPLICATE_ROW_AUDIT,
    "decline_curve": study_sql.DECLINE_CURVE,
    "overview": audits_sql.PRODUCTION_OVERVIEW,
    "schema_and_missing_values": audits_sql.NULL_PROFILE,
    "negative_volumes": audits_sql.NEGATIVE_VOLUME_AUDIT,
    "producing_days": audits_sql.PRODUCING_DAYS_AUDIT,
    "category_summary": audits_sql.CATEGORICAL_SUMMARY,
    "category_counts": audits_sql.CATEGORY_VALUE_COUNTS,
}


@pytest.fixture(scope="module")
def wells(odd_folder):
    return pd.DataFrame(
        collect_rows(connect_duckdb(odd_folder).sql(study_sql.EDA_WELL_TABLE))
    )


def test_qq_points_match_a_direct_computation(spark, odd_folder, wells):
    sorted_wells = wells.sort_values(["cum_oil_12mo", "api_uwi"])
    n = len(wells)
    interior_probs = [(rank - 0.3175) / (n + 0.365) for rank in range(2, n)]
    x = [
        NormalDist().inv_cdf(p)
        for p in (1 - 0.5 ** (1 / n), *interior_probs, 0.5 ** (1 / n))
    ]
    y = np.log1p(sorted_wells.cum_oil_12mo)

    result = (
        study.target_qq_points(spark, odd_folder).toPandas().sort_values("well_rank")
    )
    assert list(result.api_uwi) == list(sorted_wells.api_uwi)
    assert np.allclose(result[["normal_quantile", "log_target"]], np.transpose([x, y]))
    expected_fit = [*np.polyfit(x, y, 1), np.corrcoef(x, y)[0, 1]]
    assert np.allclose(result[["fit_slope", "fit_intercept", "fit_r"]], expected_fit)


@pytest.mark.parametrize(
    ("oil", "expected"),
    [
        ([1.0, 3.0, 2.0, 4.0], (4, 0.8, 0.8 * math.sqrt(2 / 0.36), 0.2)),
        ([0.1, 0.2, 0.3, 0.4], (4, 1.0, None, None)),
        ([5.0, 5.0, 5.0, 5.0], (4, None, None, None)),
    ],
)
def test_lateral_significance(spark, oil, expected):
    rows = [
        *zip([1000.0, 2000.0, 3000.0, 4000.0], oil, strict=True),
        (999.0, 9.0),
        (None, 9.0),
    ]
    wells_df = create_small_dataframe(
        spark, rows, "lateral_length double, cum_oil_12mo double"
    )
    assert tuple(completion.lateral_significance(wells_df).first()) == pytest.approx(
        expected
    )


def test_scatter_samples_include_all_eligible_wells_for_small_input(
    spark, odd_folder, wells
):
    proppant = wells[["api_uwi", "total_proppant", "cum_oil_12mo"]].dropna()
    assert_same_rows(
        study.scatter_sample(spark, odd_folder), proppant.to_dict("records")
    )
    lateral = wells[["api_uwi", "lateral_length", "cum_oil_12mo"]].query(
        "lateral_length >= 1000"
    )
    assert_same_rows(
        study.lateral_scatter_sample(spark, odd_folder), lateral.to_dict("records")
    )


def test_stratified_split_holds_out_20_percent_per_reservoir(spark, odd_folder, wells):
    result = study.stratified_well_split(spark, odd_folder).toPandas()
    well_counts = (
        wells.reservoir.fillna("UNKNOWN").str.strip().str.upper().value_counts()
    )
    assert sorted(result.api_uwi) == sorted(wells.api_uwi)
    holdout_counts = result[result.data_split == "test"].reservoir.value_counts()
    assert holdout_counts.to_dict() == np.ceil(well_counts / 5).to_dict()


@pytest.mark.parametrize(("months", "target"), [(0, None), (12, 1200.0)])
def test_report_writes_all_sections_for_zero_or_one_well(
    spark, tmp_path, months, target
):
    rows = assign_row_ids([report(month=month + 1) for month in range(months)])
    source = table_path(
        write_data_folder(tmp_path, {"monthly_production": rows}), "monthly_production"
    )
    [headline] = write_report(spark, source, str(tmp_path / "report")).collect()
    well_count = int(months > 0)
    assert headline == (months, well_count, months, months, well_count, *[target] * 5)
    written_sections = {
        marker.parent.name for marker in tmp_path.glob("report/*/_SUCCESS")
    }
    assert written_sections == {*REPORT_SECTIONS, *WELL_SECTIONS, "wells", "headline"}


def test_report_sections_use_six_scans_and_match_sql(
    spark, odd_folder, tmp_path, written_plans
):
    write_report(spark, table_path(odd_folder, "monthly_production"), str(tmp_path))
    assert sum(plan.count("monthly_production.parquet") for plan in written_plans) == 6
    for section, sql in REPORT_SECTIONS.items():
        section_df = spark.read.parquet(str(tmp_path / section))
        assert_same_rows(section_df, connect_duckdb(odd_folder).sql(sql))


def test_equal_volumes_tie_regardless_of_summation_order(spark, tmp_path, as_if_large):
    rng = random.Random(3)
    volumes = [round(rng.uniform(0, 9000), 3) for _ in range(15)]
    rows = [
        report(f"W{well:02}", month, oil)
        for well in range(20)
        for month, oil in zip([*range(1, 13), 5, 5, 5], rng.sample(volumes, 15))
    ]
    production_df = create_dataframe(
        spark, "monthly_production", assign_row_ids(rng.sample(rows, len(rows)))
    )
    production_df.repartition(5).write.parquet(
        table_path(str(tmp_path), "monthly_production")
    )
    bands_df = study.benchmark_bands(spark, str(tmp_path)).select(
        "benchmark_band", "share_below"
    )
    assert bands_df.collect() == [("p75_p90", 0.0)] * 20
    top_wells = sorted(study.top_wells(spark, str(tmp_path)).collect())
    assert [row.api_uwi for row in top_wells] == [f"W{well:02}" for well in range(10)]


def test_sums_volumes_exceeding_decimal_range(spark):
    rows = assign_row_ids([report(month=month, oil=2.0**100) for month in range(1, 13)])
    assert study_wells(
        create_dataframe(spark, "monthly_production", rows)
    ).collect() == [("W", 12 * 2.0**100)]
