"""DuckDB reference SQL for each stream's output after processing all available data."""

from spudcast.queries.advisor_sql import ADVISOR_FORECASTS, MESSAGE, ROUTED_REQUESTS
from spudcast.queries.deliveries_sql import INGEST_PRODUCTION_CSV
from spudcast.queries.evaluation_sql import PREDICTIONS_IN_BARRELS, MAE_AND_RMSE, MAPE
from spudcast.queries.inputs_sql import IS_CLEAN
from spudcast.queries.preprocessing_sql import CLEAN_PRODUCTION

STREAM_PRODUCTION_INGEST = f"""
WITH parsed AS (
    SELECT line_id, monthly_oil, ({IS_CLEAN}) IS TRUE AS accepted FROM ({INGEST_PRODUCTION_CSV}))
SELECT file_name, count(*) FILTER (starts_with(csv_line, 'API/UWI,')) AS header_lines,
    count(*) - count(accepted) - header_lines AS malformed_lines,
    count(*) FILTER (NOT accepted) AS rejected_lines, count(*) FILTER (accepted) AS accepted_lines,
    coalesce(sum(monthly_oil) FILTER (accepted), 0) AS accepted_oil
FROM production_files LEFT JOIN parsed USING (line_id) GROUP BY 1"""

STREAM_FIRST_YEAR_TOTALS = f"""
WITH months AS (
    SELECT api_uwi, producing_month_number AS m, arg_min(monthly_oil, record_id) AS oil
    FROM ({CLEAN_PRODUCTION}) WHERE api_uwi IS NOT NULL GROUP BY 1, 2)
SELECT api_uwi, (count(*) FILTER (m <= 12))::INT AS months_reported, max(m) AS last_month,
    sum(oil) FILTER (m <= 12) AS cum_oil_12mo, max(oil) FILTER (m <= 12) AS peak_monthly_oil,
    last_month >= 12 AND cum_oil_12mo > 0 AS ready
FROM months GROUP BY 1 HAVING min(m) <= 12"""

STREAM_ADVISOR_FORECASTS = f"""
SELECT DISTINCT request_id, session_id, sent_at, run_id, predicted_bbl, benchmark_band
FROM ({ADVISOR_FORECASTS}) JOIN advisor_requests USING (request_id) WHERE run_id IS NOT NULL"""

STREAM_ADVISOR_ROUTE_COUNTS = f"""
SELECT date_trunc('hour', sent_at) AS window_start, route, count(*) AS requests,
    count(DISTINCT session_id) AS sessions
FROM ({ROUTED_REQUESTS}) GROUP BY 1, 2"""

STREAM_SESSION_HISTORY = f"""
WITH messages AS (
    SELECT DISTINCT *, {MESSAGE} IN ('reset', 'quit', 'exit', 'q') AS is_clear
    FROM advisor_requests),
judged AS (
    SELECT *, {MESSAGE} <> '' AND NOT bool_or(is_clear) OVER (
        PARTITION BY session_id ORDER BY sent_at DESC, request_id DESC) AS remembered
    FROM messages)
SELECT session_id, count(*) FILTER (is_clear) AS clears,
    count(*) FILTER (remembered) AS user_turns,
    count(parser_reply) FILTER (remembered) AS assistant_turns,
    last(request_id ORDER BY sent_at, request_id) FILTER (remembered) AS last_request_id
FROM judged GROUP BY 1"""

STREAM_PREDICTION_ERRORS = f"""
SELECT run_id, data_split, scored_at::DATE AS score_date, count(*) AS predictions,
    {MAE_AND_RMSE}, {MAPE}
FROM ({PREDICTIONS_IN_BARRELS}) GROUP BY 1, 2, 3"""
