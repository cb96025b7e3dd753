"""DuckDB reference SQL for the queries over delivered CSV files."""

from spudcast.queries.inputs_sql import apply_cleaning_rules, finite
from spudcast.queries.preprocessing_sql import (
    CLEAN_PRODUCTION,
    WELL_FEATURES,
    build_feature_table_sql,
    build_features_sql,
)

_CSV_FIELD_PATTERN = r'("(?:[^"]|"")*"|[^",\r\n]*),'
_DECIMAL_PATTERN = r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *"


def _parse_number(field_index: int) -> str:
    value_expr = finite(f"try_cast(f[{field_index}] AS DOUBLE)")
    return f"CASE WHEN regexp_full_match(f[{field_index}], '{_DECIMAL_PATTERN}') THEN {value_expr} END"


def _parse_integer(field_index: int) -> str:
    return f"CASE WHEN {_parse_number(field_index)} % 1 = 0 THEN try_cast({_parse_number(field_index)} AS INT) END"


INGEST_PRODUCTION_CSV = rf"""
WITH split AS (
    SELECT line_id, file_name, [
        nullif(CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
        FOR field IN regexp_extract_all(csv_line || ',', '{_CSV_FIELD_PATTERN}', 1)] AS f
    FROM production_files
    WHERE NOT starts_with(csv_line, 'API/UWI,')
        AND regexp_full_match(csv_line || ',', '({_CSV_FIELD_PATTERN}){{18}}'))
SELECT line_id, file_name, f[1] AS api_uwi,
    CASE WHEN regexp_full_match(f[2], '\d{{4}}-\d\d-\d\d') AND f[2] >= '0001'
        THEN try_cast(f[2] AS DATE) END AS production_date,
    {_parse_number(3)} AS monthly_oil, {_parse_number(4)} AS monthly_gas, {_parse_number(5)} AS monthly_water,
    {_parse_number(6)} AS monthly_boe, {_parse_integer(7)} AS producing_days,
    {_parse_integer(8)} AS producing_month_number, {_parse_number(9)} AS oil_per_perf_ft,
    f[10] AS production_type, f[11] AS well_status, f[12] AS reservoir, f[13] AS landing_zone,
    {_parse_number(14)} AS total_proppant, {_parse_number(15)} AS total_fluid,
    {_parse_number(16)} AS perforated_interval, {_parse_number(17)} AS lateral_length, f[18] AS operator_name
FROM split"""

_CLEAN_LINES = apply_cleaning_rules(
    f"(SELECT * RENAME (line_id AS record_id) FROM ({INGEST_PRODUCTION_CSV}))"
)

PREPROCESS_CSV_EXPORT = f"""
WITH clean_lines AS MATERIALIZED ({_CLEAN_LINES}) {build_feature_table_sql("FROM clean_lines")}"""

MERGE_PRODUCTION_DELIVERIES = f"""
WITH versions AS (
    SELECT * EXCLUDE (received_at), false AS delivered FROM ({CLEAN_PRODUCTION})
    UNION ALL SELECT * EXCLUDE (file_name), true FROM ({_CLEAN_LINES}))
SELECT * EXCLUDE (record_id, delivered),
    CASE WHEN NOT delivered THEN 'kept'
        WHEN bool_and(delivered) OVER well_month THEN 'inserted' ELSE 'updated' END AS change_kind
FROM versions WHERE api_uwi IS NOT NULL
WINDOW well_month AS (PARTITION BY api_uwi, producing_month_number)
QUALIFY row_number() OVER (
    well_month ORDER BY delivered DESC, if(delivered, -record_id, record_id)) = 1"""

REFRESH_WELL_FEATURES = f"""
WITH merged AS MATERIALIZED ({MERGE_PRODUCTION_DELIVERIES})
SELECT *, CASE
    WHEN api_uwi NOT IN (SELECT api_uwi FROM ({WELL_FEATURES})) THEN 'added'
    WHEN api_uwi IN (SELECT api_uwi FROM merged WHERE change_kind <> 'kept') THEN 'recomputed'
    ELSE 'untouched' END AS refresh_kind
FROM ({build_features_sql("SELECT *, 0 AS record_id FROM merged")})"""
