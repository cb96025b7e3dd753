"""DuckDB reference SQL for the queries over runs, models and backtests."""

from spudcast.queries.inputs_sql import (
    CATEGORIES,
    NUMERIC_FEATURES,
    expand_template,
    finite,
    label,
)
from spudcast.queries.preprocessing_sql import PREPROCESS_WITH_SAVED_TRANSFORMERS

_METRICS = [
    prefix + metric
    for prefix in ("train_", "test_")
    for metric in ("mae", "rmse", "r2", "mape")
]
_RUN_RANKING_ORDER = "ORDER BY test_r2 DESC NULLS LAST, started_at DESC, run_id"

# Error metrics over columns p (predicted barrels) and a (actual barrels).
MAE_AND_RMSE = "avg(abs(p - a)) AS mae, sqrt(avg((p - a) ** 2)) AS rmse"
MAPE = "100 * avg(abs(p - a) / a) FILTER (a > 0) AS mape"
_R2 = """
CASE WHEN count(*) = 1 THEN NULL WHEN min(a) = max(a) THEN bool_and(p = a)::DOUBLE
    ELSE 1 - sum((p - a) ** 2) / (count(*) * var_pop(a)) END AS r2"""

PREDICTIONS_IN_BARRELS = """
SELECT DISTINCT *, exp(actual_log) - 1 AS a, exp(predicted_log) - 1 AS p FROM run_predictions
WHERE isfinite(actual_log) AND isfinite(predicted_log)"""


def model_forecasts(inputs_sql: str, key_column: str, run_ids_sql: str) -> str:
    """Build SQL that predicts barrels (``p``) for each input row with each run's saved model."""
    feature_cases = expand_template(
        "WHEN '@' THEN @", (*NUMERIC_FEATURES, *CATEGORIES), " "
    )
    return f"""
        WITH RECURSIVE inputs AS MATERIALIZED ({inputs_sql}),
        nodes AS MATERIALIZED (
            SELECT run_id, base_value, tree_no, generate_subscripts(tree, 1) - 1 AS node_no,
                unnest(tree, recursive := true)
            FROM (
                SELECT run_id, base_value, generate_subscripts(trees, 1) AS tree_no,
                    unnest(trees) AS tree
                FROM saved_models WHERE run_id IN ({run_ids_sql}))),
        paths AS (
            SELECT {key_column}, unnest(
                (SELECT list(struct_pack(run_id, tree_no, node_no)) FROM nodes WHERE node_no = 0),
                recursive := true)
            FROM inputs
            UNION ALL
            SELECT {key_column}, run_id, tree_no,
                if(CASE feature_name {feature_cases} END <= threshold, left_node, right_node)
            FROM paths JOIN nodes USING (run_id, tree_no, node_no) JOIN inputs USING ({key_column})
            WHERE leaf_value IS NULL)
        SELECT {key_column}, run_id, exp(max(base_value) + sum(leaf_value)) - 1 AS p
        FROM paths JOIN nodes USING (run_id, tree_no, node_no) GROUP BY 1, 2"""


def _scored_wells(run_ids_sql: str) -> str:
    return f"""
        WITH wells AS MATERIALIZED ({PREPROCESS_WITH_SAVED_TRANSFORMERS})
        SELECT api_uwi, run_id, cum_oil_12mo AS a, p
        FROM wells JOIN ({model_forecasts("FROM wells", "api_uwi", run_ids_sql)}) USING (api_uwi)"""


COMPARE_RUNS = f"""
WITH latest AS (
    SELECT run_id, metric_name, {finite("metric_value")} AS x FROM run_metrics
    QUALIFY row_number() OVER (
        PARTITION BY run_id, metric_name ORDER BY logged_at DESC, entry_id DESC) = 1),
logged AS (
    SELECT run_id, {expand_template("max(x) FILTER (metric_name = '@') AS @", ("train_time_sec", *_METRICS))}
    FROM latest GROUP BY 1)
SELECT run_id, experiment_name, model_name, algorithm_name,
    row_number() OVER (PARTITION BY experiment_name {_RUN_RANKING_ORDER})::INT AS run_rank,
    logged.* EXCLUDE (run_id)
FROM training_runs LEFT JOIN logged USING (run_id) WHERE run_status = 'FINISHED'"""

SELECT_BEST_RUN = f"""
SELECT experiment_name, run_id, coalesce(model_name, 'unknown') AS model_name, test_r2,
    count(*) OVER (PARTITION BY experiment_name) AS finished_runs
FROM ({COMPARE_RUNS}) QUALIFY run_rank = 1"""

BEST_RUN_ID = (
    f"SELECT run_id FROM ({SELECT_BEST_RUN}) WHERE experiment_name = 'first_year_oil'"
)

SCORE_WELLS_BEST_MODEL = f"""
SELECT api_uwi, run_id, a AS actual_bbl, p AS predicted_bbl, p - a AS residual_bbl
FROM ({_scored_wells(BEST_RUN_ID)})"""

EVALUATE_BEST_RUN = f"""
SELECT run_id, coalesce(model_name, 'unknown') AS model_name, count(*) AS wells,
    {MAE_AND_RMSE}, {_R2}, {MAPE}
FROM ({_scored_wells(BEST_RUN_ID)}) JOIN training_runs USING (run_id) GROUP BY 1, 2"""

COMPARE_SAVED_MODELS = f"""
WITH leaders AS MATERIALIZED (
    FROM ({COMPARE_RUNS}) SEMI JOIN saved_models USING (run_id)
    WHERE experiment_name = 'first_year_oil' AND algorithm_name IS NOT NULL
    QUALIFY run_rank = min(run_rank) OVER (PARTITION BY algorithm_name))
SELECT algorithm_name, run_id, test_r2 AS logged_r2, count(*) AS wells,
    {MAE_AND_RMSE}, {_R2}, {MAPE}
FROM ({_scored_wells("SELECT run_id FROM leaders")}) JOIN leaders USING (run_id) GROUP BY 1, 2, 3"""

RANK_FEATURE_IMPORTANCES = """
SELECT run_id,
    row_number() OVER (PARTITION BY run_id ORDER BY importance DESC, feature_name)::INT
        AS importance_rank,
    feature_name, importance,
    CASE WHEN importance_rank <= 10 THEN 'fi_' || regexp_replace(feature_name, '[ /]', '_', 'g')
    END AS metric_name
FROM (SELECT run_id, unnest(importances, recursive := true) FROM saved_models)
QUALIFY importance_rank <= 15"""

REGRESSION_METRICS = f"""
SELECT run_id, data_split, count(*) AS predictions, {MAE_AND_RMSE}, {_R2}, {MAPE}
FROM ({PREDICTIONS_IN_BARRELS}) GROUP BY 1, 2"""

QUALITY_GATE = f"""
SELECT run_id, count(*) AS predictions, {_R2},
    CASE WHEN avg(a) > 0 THEN sqrt(avg((p - a) ** 2)) / avg(a) END AS rmse_share,
    (r2 >= 0.6) IS TRUE AS r2_ok, (rmse_share <= 0.4) IS TRUE AS rmse_ok,
    r2_ok AND rmse_ok AS passed
FROM ({PREDICTIONS_IN_BARRELS}) WHERE data_split = 'test' GROUP BY 1"""

RESIDUAL_TABLE = f"""
SELECT prediction_id, run_id, data_split, a / 1000 AS actual_kbbl, p / 1000 AS predicted_kbbl,
    (p - a) / 1000 AS residual_kbbl,
    1.05 * max(greatest(a, p)) OVER (PARTITION BY run_id, data_split) / 1000 AS axis_limit_kbbl
FROM ({PREDICTIONS_IN_BARRELS})"""

PREDICTION_ERRORS_BY_RESERVOIR = f"""
SELECT run_id, {label("reservoir")} AS reservoir, count(*) AS predictions, avg(p - a) AS bias,
    {MAE_AND_RMSE}, {MAPE}
FROM ({PREDICTIONS_IN_BARRELS}) WHERE data_split = 'test' GROUP BY 1, 2"""
