import math

import numpy as np
import pytest
from spudcast.config import DataSettings, FeaturePaths
from spudcast.features.encoder import Encoder
from spudcast.features.scaler import Scaler
from spudcast.features.target_encoding import encode_out_of_fold
from spudcast.plans.preprocess import load_features, preprocess
from spudcast.queries.inputs import raw_wells
from spudcast.sources.tables import create_small_dataframe, table_path
from tests.oilfield import HEADER, make_clean_reports, csv_line, assign_row_ids, report
from tests.support import assert_same_rows, write_data_folder


def test_scaler_imputes_exact_median_and_handles_degenerate_columns(
    spark, either_layout
):
    rows = [(100.0, 0.1, None), (200.0, 0.1, None), (None, None, None)]
    wells = create_small_dataframe(
        spark, rows, "varied double, constant double, absent double"
    )
    scaler = Scaler.fit(wells, wells.columns)
    assert scaler.scalings == {
        "varied": (1, 150.0, 150.0, pytest.approx(np.std([100, 150, 200]))),
        "constant": (1, 0.1, 0.1, 1.0),
        "absent": (3, None, None, None),
    }
    assert scaler.transform(wells).collect()[2] == (0.0, 0.0, None)


@pytest.mark.parametrize("extra_classes", [0, 300], ids=["inlined", "joined"])
def test_encoder_maps_unseen_labels_to_unknown_or_zero(
    spark, without_broadcasts, extra_classes
):
    schema = "reservoir string, well_status string"
    train_rows = [
        (" b", "y"),
        ("A", "X"),
        (None, "x"),
        *[(f"Z{n}", "x") for n in range(extra_classes)],
    ]
    encoder = Encoder.fit(
        create_small_dataframe(spark, train_rows, schema), ["reservoir", "well_status"]
    )
    test_df = create_small_dataframe(
        spark, [("a\u00a0", "Y"), ("B", "new"), ("new", None)], schema
    )
    assert sorted(encoder.transform(test_df).collect()) == [(0, 1), (1, 0), (2, 0)]


def test_csv_and_table_inputs_produce_same_saved_features(spark, tmp_path):
    rows = make_clean_reports(9)
    rows = assign_row_ids(
        [*rows, {**rows[0], "monthly_oil": 1.0}, report("DRY", 12, 0.0)]
    )
    folder = write_data_folder(tmp_path / "data", {"monthly_production": rows})
    (tmp_path / "csv").mkdir()
    for name, file_rows in {"a.csv": rows[:50], "b.csv": rows[50:]}.items():
        (tmp_path / "csv" / name).write_text(
            "\n".join([HEADER, *map(csv_line, file_rows), "end"])
        )
    paths = FeaturePaths.under(str(tmp_path / "out"))
    assert load_features(spark, paths) is None

    expected = preprocess(
        spark, table_path(folder, "monthly_production"), paths
    ).table.toArrow()
    assert sorted(spark.read.parquet(paths.report).collect())[-3:] == [
        (8, "short_well", 110, 10, None),
        (9, "pivot", 10, 10, None),
        (10, "feature_table", 9, 9, 0),
    ]
    preprocess(spark, str(tmp_path / "csv"), paths)

    saved = load_features(spark, paths)
    assert expected.num_rows == 9
    assert_same_rows(saved.table, expected)
    assert_same_rows(
        saved.transformers.prepare_wells(raw_wells(spark, folder)), expected
    )
    quarantined = (
        spark.read.parquet(paths.quarantine).select("file_name", "csv_line").collect()
    )
    assert sorted(quarantined) == [("a.csv", "end"), ("b.csv", "end")]


def test_preprocess_returns_empty_table_without_full_first_year(spark, tmp_path):
    folder = write_data_folder(
        tmp_path / "data", {"monthly_production": assign_row_ids([report()])}
    )
    paths = FeaturePaths.under(str(tmp_path / "out"))
    table = preprocess(spark, table_path(folder, "monthly_production"), paths).table
    assert table.isEmpty() and dict(table.dtypes)["reservoir"] == "int"


def test_target_encoding_excludes_own_fold(spark, odd_folder):
    encoded, classes = encode_out_of_fold(raw_wells(spark, odd_folder), DataSettings())
    pdf = encoded.toPandas()
    wells = pdf.drop_duplicates("api_uwi")
    assert len(pdf) == 5 * len(wells) and wells.fold.isna().sum() == -(-len(wells) // 5)
    assert wells.fold.isna().eq(wells.data_split == "test").all()
    fold_sizes = wells.fold.value_counts()
    assert (
        set(fold_sizes.index) == {1, 2, 3, 4, 5}
        and fold_sizes.max() - fold_sizes.min() <= 1
    )

    class_means = {
        (row.feature_name, row.class_label): row.target_mean
        for row in classes.collect()
    }
    for row in pdf.itertuples():
        train = pdf[(pdf.feature_name == row.feature_name) & pdf.fold.notna()]
        same_class = train.class_label == row.class_label
        out_of_fold = train.fold != row.fold
        labels = train.label[
            (
                same_class & out_of_fold
                if (same_class & out_of_fold).any()
                else out_of_fold
            )
        ]
        assert row.class_frequency == pytest.approx(same_class.mean())
        assert row.target_mean == pytest.approx(labels.mean())
        if row.data_split == "test" and same_class.any():
            assert class_means[row.feature_name, row.class_label] == pytest.approx(
                row.target_mean
            )
