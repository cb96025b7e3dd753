"""DuckDB SQL reference implementations of the advisor queries."""

from spudcast.queries.evaluation_sql import (
    BEST_RUN_ID,
    RANK_FEATURE_IMPORTANCES,
    model_forecasts,
)
from spudcast.queries.inputs_sql import (
    NUMERIC_FEATURES,
    expand_template,
    finite,
    strip_whitespace,
    union,
)
from spudcast.queries.preprocessing_sql import SAVED_TRANSFORMS, WELL_FEATURES

MESSAGE = f"lower({strip_whitespace('user_message')})"

_JSON_NUMBER = r"-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?"
_JSON_STRING = r'"([^"\\]|\\.)*"'

# Syntax that DuckDB's parser accepts outside of strings but strict JSON rejects.
_NONSTANDARD_JSON_PATTERN = r"(?i)nan|inf|,\s*[}\]]"


def _json_member(key: str, column: str) -> str:
    return f"last({column} ORDER BY id) FILTER (key = '{key}')"


def _parameter(key: str, column: str) -> str:
    return f"CASE WHEN reply_kind = 'features' THEN {_json_member(key, column)} END"


def _estimate_features(source_sql: str) -> str:
    return f"""
        SELECT *, m1 + m2 + m3 + m4 + m5 + m6 AS estimated_cum_oil_6mo,
            greatest(m1, m2, m3) AS estimated_peak_monthly_oil,
            least(greatest(1 - (m4 + m5 + m6) / 3 / m1, 0), 1) AS estimated_decline_rate_m1_to_m6
        FROM (
            SELECT *, {expand_template("coalesce(oil_month_@, 0) AS m@", (1, 2, 3))},
                if(m3 > 0, 0.85 * m3, 0.7225 * m2) AS m4, 0.85 * m4 AS m5, 0.85 * m5 AS m6
            FROM ({source_sql}))
        WHERE m1 > 0"""


PARSE_ADVISOR_REPLIES = f"""
WITH texts AS (
    SELECT DISTINCT request_id,
        {strip_whitespace("regexp_replace(parser_reply, '```(json)?', '', 'g')")} AS body
    FROM advisor_requests WHERE parser_reply IS NOT NULL),
objects AS MATERIALIZED (
    FROM texts WHERE body LIKE '{{%' AND json_valid(body)
        AND NOT regexp_matches(regexp_replace(body, '{_JSON_STRING}', '0', 'g'), '{_NONSTANDARD_JSON_PATTERN}')),
members AS (
    SELECT request_id, id, key, {strip_whitespace("(value ->> '$')")} AS plain,
        CASE WHEN type = 'VARCHAR' THEN upper(plain) END AS category,
        CASE WHEN regexp_full_match(plain, '{_JSON_NUMBER}')
            THEN {finite("try_cast(plain AS DOUBLE)")} END AS number,
        value::VARCHAR NOT IN ('false', 'null', '0', '0.0', '-0.0', '""', '[]', '{{}}') AS is_set
    FROM objects, json_each(body))
SELECT request_id,
    CASE WHEN count(objects.body) = 0 THEN 'parse_error'
        WHEN {_json_member("off_topic", "is_set")} THEN 'off_topic'
        WHEN {_json_member("greeting", "is_set")} THEN 'greeting' ELSE 'features' END AS reply_kind,
    {_parameter("Total Proppant", "number")} AS total_proppant,
    {_parameter("Total Fluid", "number")} AS total_fluid,
    {_parameter("Gross Perforated Interval", "number")} AS perforated_interval,
    {_parameter("DI Lateral Length", "number")} AS lateral_length,
    {_parameter("Reservoir", "category")} AS reservoir,
    {_parameter("DI Landing Zone", "category")} AS landing_zone,
    {expand_template(_parameter("oil_month_@", "number") + " AS oil_month_@", (1, 2, 3))}
FROM texts LEFT JOIN objects USING (request_id) LEFT JOIN members USING (request_id) GROUP BY 1"""

ROUTED_REQUESTS = f"""
SELECT *,
    CASE WHEN {MESSAGE} IN ('', 'reset', 'quit', 'exit', 'q') THEN 'skipped'
        WHEN parser_reply IS NULL THEN 'error' WHEN reply_kind = 'greeting' THEN 'greeting'
        WHEN reply_kind IN ('off_topic', 'parse_error') THEN 'clarify'
        WHEN lateral_length IS NULL OR total_proppant IS NULL OR reservoir IS NULL
            THEN 'ask_missing'
        ELSE 'predict' END AS route,
    CASE WHEN route = 'ask_missing' THEN concat_ws(', ',
        CASE WHEN lateral_length IS NULL THEN 'DI Lateral Length (ft)' END,
        CASE WHEN total_proppant IS NULL THEN 'Total Proppant (lbs)' END,
        CASE WHEN reservoir IS NULL THEN 'Reservoir (category)' END) END AS missing_fields
FROM (SELECT DISTINCT * FROM advisor_requests)
LEFT JOIN ({PARSE_ADVISOR_REPLIES}) USING (request_id)"""

ROUTE_ADVISOR_REQUESTS = f"""
SELECT request_id, session_id, route, missing_fields FROM ({ROUTED_REQUESTS})"""

_EXTRAPOLATED = ("cum_oil_6mo", "peak_monthly_oil", "decline_rate_m1_to_m6")

DERIVE_REQUEST_FEATURES = f"""
WITH stated AS (FROM ({PARSE_ADVISOR_REPLIES}) WHERE reply_kind = 'features')
SELECT request_id, m1 + m2 + m3 AS cum_oil_3mo, {expand_template("estimated_@ AS @", _EXTRAPOLATED)},
    CASE WHEN stated.perforated_interval > 0 THEN m1 / stated.perforated_interval
    END AS oil_per_perf_ft_m1
FROM stated LEFT JOIN ({_estimate_features("FROM stated")}) USING (request_id)"""

BUILD_REQUEST_VECTORS = f"""
WITH complete AS (
    SELECT *, 0 AS avg_gor_12mo, 0 AS vintage_year
    FROM ({ROUTED_REQUESTS}) JOIN ({DERIVE_REQUEST_FEATURES}) USING (request_id)
    WHERE route = 'predict'),
raw AS MATERIALIZED (
    SELECT request_id, {expand_template("coalesce(@, 0) AS @", NUMERIC_FEATURES)},
        reservoir, landing_zone, 'UNKNOWN' AS production_type, 'UNKNOWN' AS well_status
    FROM complete)
SELECT request_id, {SAVED_TRANSFORMS} FROM raw"""

ADVISOR_FORECASTS = f"""
WITH leading_features AS (
    SELECT run_id, string_agg(feature_name, ',' ORDER BY importance_rank) AS top_features
    FROM ({RANK_FEATURE_IMPORTANCES}) WHERE importance_rank <= 3 GROUP BY 1)
SELECT request_id, route, missing_fields, run_id, p AS predicted_bbl,
    CASE WHEN p < 41500 THEN 'below_p25' WHEN p < 83000 THEN 'p25_p50'
        WHEN p < 144900 THEN 'p50_p75' WHEN p <= 200000 THEN 'p75_p90'
        WHEN p > 200000 THEN 'top_10' END AS benchmark_band,
    top_features
FROM ({ROUTE_ADVISOR_REQUESTS})
LEFT JOIN ({model_forecasts(BUILD_REQUEST_VECTORS, "request_id", BEST_RUN_ID)}) USING (request_id)
LEFT JOIN leading_features USING (run_id)"""

_ESTIMATE_ERRORS = """
SELECT '@' AS feature_name, count(*) AS wells, avg(@) AS mean_true,
    avg(estimated_@) AS mean_estimate, avg(estimated_@ - @) AS mean_error,
    avg(abs(estimated_@ - @)) AS mean_abs_error
FROM paired WHERE @ IS NOT NULL"""

SERVING_ESTIMATE_BACKTEST = f"""
WITH paired AS ({_estimate_features(WELL_FEATURES)}) {union(_ESTIMATE_ERRORS, _EXTRAPOLATED)}"""
