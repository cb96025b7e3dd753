from pathlib import Path

import pytest

from spudcast.cli import main
from spudcast.config import Config, load_config
from spudcast.sources.run_store import RunStore
from tests.oilfield import HEADER, csv_line, report

MODELS_TOML = """
[data]
log_target = false

[[models]]
name = "stump"
algorithm = "random_forest"
trees = 2
depth = 1

[[models]]
name = "boosted"
algorithm = "regularized_boosting"
trees = 6
depth = 3
learning_rate = 0.2
row_share = 0.8
"""


def write_config(folder: Path, reports_path: str, extra_toml: str) -> Path:
    paths = {
        "reports": reports_path,
        "feature_folder": folder / "wells",
        "run_store": folder / "runs",
    }
    config = folder / "config.toml"
    config.write_text(
        "".join(f'{name} = "{path}"\n' for name, path in paths.items()) + extra_toml
    )
    return config


def run(*command: str) -> None:
    main(" ".join(command).split())


def test_example_config_matches_defaults():
    config = load_config(Path(__file__).parents[1] / "configs" / "first_year_oil.toml")
    paths = (config.reports, config.feature_folder, config.run_store)
    assert config == Config(*paths, known_reservoirs=[])


@pytest.mark.parametrize(
    ("mistake", "message"),
    [
        (
            MODELS_TOML.replace("random_forest", "neural_net"),
            "Unknown algorithm 'neural_net'",
        ),
        (MODELS_TOML.replace("depth", "deepth"), "deepth"),
        ("[data]\ntest_share = 2", "test_share"),
    ],
    ids=["algorithm", "misspelt", "range"],
)
def test_train_fails_fast_on_invalid_config(tmp_path, mistake, message):
    with pytest.raises(SystemExit, match=message):
        run(f"train --config {write_config(tmp_path, 'unread', mistake)}")


def test_train_evaluate_and_advise_end_to_end(spark, odd_folder, tmp_path):
    config = write_config(
        tmp_path, f"{odd_folder}/monthly_production.parquet", MODELS_TOML
    )
    with pytest.raises(SystemExit, match="is unknown"):
        run(f"evaluate --config {config} --output {tmp_path}/evaluation")

    run(f"train --config {config}")
    runs = RunStore(spark, f"{tmp_path}/runs").runs().collect()
    [best_run] = [row for row in runs if ("best_model", "true") in row.run_tags]
    assert len(runs) == 2 and best_run.model_name == "boosted"

    run(f"evaluate --config {config} --output {tmp_path}/evaluation")
    outputs = {
        path.name: spark.read.parquet(str(path))
        for path in tmp_path.glob("evaluation/*")
    }
    [metrics] = outputs.pop("errors").collect()
    assert (metrics.run_id, metrics.model_name) == (best_run.run_id, "boosted")
    assert {name: df.count() for name, df in outputs.items()} == {
        "well_scores": metrics.wells,
        "release_gate": 1,
        "importances": 15,
        "run_comparison": 2,
    }

    advise_args = f"--config {config} --input {odd_folder}/advisor_requests.parquet"
    run(f"advise {advise_args} --output {tmp_path}/advice --run-id {best_run.run_id}")
    answers = (
        spark.read.parquet(f"{tmp_path}/advice/answers")
        .filter("route = 'predict'")
        .collect()
    )
    assert {row.run_id for row in answers} == {best_run.run_id}
    assert all(0 < row.predicted_bbl < 200_000 for row in answers)


def test_screen_ranks_planned_wells_using_design_features(spark, odd_folder, tmp_path):
    design_toml = MODELS_TOML.replace(
        "log_target = false", 'features = ["total_proppant", "reservoir"]'
    )
    config = write_config(
        tmp_path, f"{odd_folder}/monthly_production.parquet", design_toml
    )
    run(f"train --config {config}")
    run(
        f"screen --config {config} --input {odd_folder}/well_headers.parquet --output {tmp_path}/s"
    )
    ranked = (
        spark.read.parquet(f"{tmp_path}/s").dropna().orderBy("screen_rank").collect()
    )
    assert ranked[0].total_proppant > ranked[-1].total_proppant


def test_preprocess_applies_saved_transformers_to_ingested_table(
    spark, odd_folder, tmp_path
):
    lines = [
        csv_line(report(month=m, oil=oil)) for m, oil in ((1, 7e3), (1, 5.0), (12, 1e3))
    ]
    (tmp_path / "in.csv").write_text("\n".join(lines))
    run(
        f"ingest --input {tmp_path}/in.csv --output {tmp_path}/typed --quarantine {tmp_path}/bad"
    )
    transformer_args = [
        f"--{name} {odd_folder}/saved_{name}.parquet" for name in ("encoders", "scaler")
    ]
    run(
        f"preprocess --input {tmp_path}/typed --output {tmp_path}/out --apply-saved",
        *transformer_args,
    )
    [well] = spark.read.parquet(f"{tmp_path}/out").collect()
    assert (well.oil_month_1, well.reservoir, well.cum_oil_12mo) == (1.0, 1, 8000.0)


def test_deliver_initializes_store(spark, odd_folder, tmp_path, capsys):
    (tmp_path / "new.csv").write_text(f"{HEADER}\n{csv_line(report('NEW', 12))}")
    reports_path = f"{odd_folder}/monthly_production.parquet"
    run(
        f"deliver --input {tmp_path}/new.csv --store {tmp_path}/store --start-from {reports_path}"
    )
    assert "|added|1|" in capsys.readouterr().out.replace(" ", "")


def test_runs_query_by_name(spark, odd_folder, tmp_path):
    run(f"query top_wells --data {odd_folder} --output {tmp_path}/top")
    assert (
        spark.read.parquet(f"{tmp_path}/top").orderBy("well_rank").first().api_uwi
        == "GUSHER"
    )


@pytest.mark.parametrize(
    ("command", "shown"),
    [
        ("tag-best --run-store {data} --metric test_mae --lower-is-better", "test_mae"),
        ("stream errors --input {data}/run_predictions.parquet", "score_date"),
        (
            "advise-stream --config {config} --input {data}/advisor_requests.parquet",
            "run_id",
        ),
    ],
    ids=["tag-best", "stream", "advise-stream"],
)
def test_command_writes_and_prints_result(odd_folder, tmp_path, capsys, command, shown):
    config = write_config(tmp_path, "unread", "")
    run(command.format(data=odd_folder, config=config), f"--output {tmp_path}/out")
    assert shown in capsys.readouterr().out and any(tmp_path.glob("out/**/_SUCCESS"))
