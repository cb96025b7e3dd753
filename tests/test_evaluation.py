from dataclasses import replace

import pytest

from spudcast.evaluation.runs import NoModelError
from spudcast.operators.sizes import BROADCAST_LIMIT_SETTING
from spudcast.plans.evaluate import evaluate, tag_best_runs
from spudcast.queries import evaluation, evaluation_sql
from spudcast.queries.deliveries import preprocess_csv_export
from spudcast.queries.inputs import scoring_config
from spudcast.queries.preprocessing import preprocess_with_saved_transformers
from spudcast.sources.run_store import RunStore
from spudcast.sources.tables import table_path, write_csv
from tests.oilfield import START, assign_row_ids
from tests.support import (
    assert_same_rows,
    get_data_folder,
    connect_duckdb,
    write_data_folder,
)


def make_run_tables(status: str = "FINISHED") -> dict[str, list[dict]]:
    tags = [
        {"tag_name": "owner", "tag_value": "me"},
        {"tag_name": "best_model", "tag_value": "no"},
    ]
    run = {
        "experiment_name": "first_year_oil",
        "run_status": status,
        "started_at": START,
    }
    metric = {"metric_name": "test_mae", "logged_at": START}
    mae_by_run = {"rough": 9.0, "close": 2.0}
    metric_rows = [
        {**metric, "run_id": run_id, "metric_value": mae}
        for run_id, mae in mae_by_run.items()
    ]
    return {
        "training_runs": [
            {**run, "run_id": run_id, "run_tags": tags} for run_id in mae_by_run
        ],
        "run_metrics": assign_row_ids(metric_rows, "entry_id"),
    }


def test_tag_best_runs_is_idempotent_and_preserves_other_tags(spark, tmp_path):
    first = write_data_folder(tmp_path / "first", make_run_tables())
    second = write_data_folder(
        tmp_path / "second", {"run_metrics": make_run_tables()["run_metrics"]}
    )
    for source, target in ((first, second), (second, str(tmp_path / "third"))):
        output_path = table_path(target, "training_runs")
        best_runs_df = tag_best_runs(
            RunStore(spark, source), output_path, "test_mae", higher_is_better=False
        )

    assert best_runs_df.select("run_id", "test_mae").collect() == [("close", 2.0)]
    assert dict(
        spark.read.parquet(output_path).select("run_id", "run_tags").collect()
    ) == {
        "close": [("owner", "me"), ("best_model", "true")],
        "rough": [("owner", "me"), ("best_model", "no")],
    }


def test_evaluation_reports_reason_for_missing_model(spark, tmp_path, caplog):
    folder = write_data_folder(
        tmp_path / "data", {**make_run_tables("FAILED"), "monthly_production": []}
    )
    config = scoring_config(spark, folder)
    output_path = str(tmp_path / "out")
    with pytest.raises(NoModelError, match="has no finished run"):
        evaluate(spark, config, output_path)
    with pytest.raises(NoModelError, match="is unknown"):
        evaluate(spark, replace(config, experiment="typo"), output_path)
    with pytest.raises(NoModelError, match="has no saved model"):
        evaluate(spark, config, output_path, run_id="close")

    assert evaluation.evaluate_best_run(spark, folder).isEmpty()
    assert "has no finished run" in caplog.text
    assert evaluation.score_wells_best_model(spark, folder).isEmpty()
    assert evaluation.compare_saved_models(spark, folder).isEmpty()


def test_scores_in_multiple_passes_when_model_exceeds_broadcast_limit(
    spark, odd_folder, setting
):
    setting(BROADCAST_LIMIT_SETTING, 2000)
    expected = connect_duckdb(odd_folder).sql(evaluation_sql.SCORE_WELLS_BEST_MODEL)
    assert_same_rows(evaluation.score_wells_best_model(spark, odd_folder), expected)


def test_evaluates_preprocessed_test_data_without_reports(spark, odd_folder, tmp_path):
    config = replace(scoring_config(spark, odd_folder), reports="gone")
    features_df = preprocess_with_saved_transformers(spark, odd_folder)
    test_data_path = str(tmp_path / "table")
    output_path = str(tmp_path / "out")
    write_csv(features_df.select(*reversed(features_df.columns)), test_data_path)
    expected = connect_duckdb(odd_folder).sql(evaluation_sql.EVALUATE_BEST_RUN)
    assert_same_rows(
        evaluate(spark, config, output_path, test_data=test_data_path), expected
    )

    write_csv(features_df.drop("total_fluid", "cum_oil_12mo"), test_data_path)
    with pytest.raises(ValueError, match="total_fluid.*cum_oil_12mo"):
        evaluate(spark, config, output_path, test_data=test_data_path)


def test_evaluates_csv_export_as_test_data(spark):
    folder = get_data_folder("sf0.001")
    [metrics] = evaluation.evaluate_feature_table(spark, folder).collect()
    assert metrics.wells == preprocess_csv_export(spark, folder).count()
    assert 0 < metrics.mae <= metrics.rmse
