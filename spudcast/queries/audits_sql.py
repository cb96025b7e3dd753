"""DuckDB SQL reference implementations of the audit queries."""

from spudcast.queries.inputs_sql import (
    CATEGORIES,
    COMPLETION,
    HAS_VOLUMES,
    IS_VALID,
    VOLUMES,
    summary_statistics,
    expand_template,
    union,
)

_DOUBLE_COLUMNS = (*VOLUMES, "oil_per_perf_ft", *COMPLETION)
_INTEGER_COLUMNS = ("producing_days", "producing_month_number")
_TEXT_COLUMNS = ("api_uwi", *CATEGORIES, "operator_name")
_NON_DOUBLE_COLUMNS = ("production_date", *_INTEGER_COLUMNS, *_TEXT_COLUMNS)

_FIELDS = f"""
SELECT {expand_template("@", _NON_DOUBLE_COLUMNS)}, {expand_template("CASE WHEN NOT isnan(@) THEN @ END AS @", _DOUBLE_COLUMNS)}
FROM monthly_production"""

PRODUCTION_OVERVIEW = """
SELECT count(*) AS row_count, count(DISTINCT api_uwi) AS well_count,
    min(production_date) AS first_date, max(production_date) AS last_date
FROM monthly_production"""

_NON_NULL_COUNTS = """
SELECT '@' AS column_name, typeof(min(@)) AS kind, count(@) AS present, count(*) AS n
FROM fields"""

NULL_PROFILE = f"""
WITH fields AS ({_FIELDS})
SELECT column_name,
    CASE kind WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' ELSE lower(kind) END
        AS data_type,
    present AS non_null_rows, 100.0 * (n - present) / nullif(n, 0) AS null_pct,
    row_number() OVER (ORDER BY present, column_name)::INT AS missing_rank,
    present < n AS has_missing, (null_pct > 50) IS TRUE AS above_half
FROM ({union(_NON_NULL_COUNTS, (*_NON_DOUBLE_COLUMNS, *_DOUBLE_COLUMNS))})"""

DUPLICATE_ROW_AUDIT = f"""
WITH fields AS ({_FIELDS})
SELECT count(*) AS total_rows,
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM fields)) AS duplicate_rows,
    100.0 - 100.0 * (SELECT count(*) FROM (SELECT DISTINCT * FROM fields)) / nullif(count(*), 0)
        AS duplicate_pct,
    (SELECT count(*) - count(DISTINCT (api_uwi, producing_month_number)) FROM fields
     WHERE api_uwi IS NOT NULL AND producing_month_number IS NOT NULL) AS repeated_well_months
FROM fields"""

NEGATIVE_VOLUME_AUDIT = union(
    """SELECT '@' AS column_name, count(*) FILTER (@ < 0) AS negative_rows,
        100.0 * negative_rows / nullif(count(*), 0) AS negative_pct
    FROM monthly_production""",
    VOLUMES,
)

PRODUCING_DAYS_AUDIT = f"""
SELECT count(*) AS rows_before,
    count(*) FILTER (producing_days = 0) AS zero_days,
    count(*) FILTER (producing_days < 0) AS negative_days,
    count(*) FILTER (producing_days IS NULL) AS null_days,
    zero_days + negative_days + null_days AS rows_removed,
    rows_before - rows_removed AS rows_after,
    100.0 * zero_days / nullif(rows_before, 0) AS zero_pct,
    100.0 * rows_removed / nullif(rows_before, 0) AS removed_pct
FROM monthly_production WHERE {HAS_VOLUMES}"""

DESCRIBE_PRODUCTION = summary_statistics(
    "monthly_production", (*_DOUBLE_COLUMNS, *_INTEGER_COLUMNS)
)

CATEGORICAL_SUMMARY = union(
    f"""SELECT '@' AS column_name, count(DISTINCT @) AS distinct_values,
        100.0 * (count(*) - count(@)) / nullif(count(*), 0) AS missing_pct
    FROM monthly_production WHERE {IS_VALID}""",
    _TEXT_COLUMNS,
)

CATEGORY_VALUE_COUNTS = f"""
WITH valid AS (FROM monthly_production WHERE {IS_VALID}),
listed AS (
    SELECT 'reservoir' AS column_name, reservoir AS category_value FROM valid
    WHERE reservoir IS NOT NULL
    UNION ALL SELECT 'landing_zone', coalesce(landing_zone, 'UNKNOWN') FROM valid)
SELECT column_name, category_value, count(*) AS row_count,
    row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, category_value)::INT
        AS value_rank
FROM listed GROUP BY 1, 2 QUALIFY column_name = 'landing_zone' OR value_rank <= 15"""

PRODUCING_SEQUENCE = """
WITH months AS (
    SELECT api_uwi, date_trunc('month', production_date)::DATE AS production_month,
        first(producing_month_number ORDER BY record_id)
            FILTER (producing_month_number IS NOT NULL) AS reported_no
    FROM monthly_production WHERE api_uwi IS NOT NULL AND production_date IS NOT NULL
    GROUP BY 1, 2)
SELECT api_uwi, production_month,
    row_number() OVER (PARTITION BY api_uwi ORDER BY production_month)::INT AS sequence_no,
    reported_no, reported_no IS DISTINCT FROM sequence_no AS differs
FROM months"""

OPERATOR_DATA_QUALITY = f"""
WITH judged AS (
    SELECT coalesce(operator_name, 'UNKNOWN') AS operator_name, api_uwi, record_id,
        {expand_template("(isfinite(@) AND @ < 0)", VOLUMES, " OR ")} AS negative,
        {expand_template("isfinite(@) IS NOT TRUE", VOLUMES, " OR ")} AS missing,
        coalesce(producing_days, 0) <= 0 AS bad_days,
        coalesce(producing_month_number, 0) < 1 AS bad_month
    FROM monthly_production)
SELECT operator_name, count(*) AS row_count, count(DISTINCT api_uwi) AS wells,
    count(*) - count(DISTINCT record_id) AS resent_rows,
    count(*) FILTER (negative) AS negative_volume_rows,
    count(*) FILTER (missing) AS missing_volume_rows,
    count(*) FILTER (bad_days) AS bad_days_rows, count(*) FILTER (bad_month) AS bad_month_rows,
    100.0 * count(*) FILTER (negative OR missing OR bad_days OR bad_month) / count(*) AS faulty_pct
FROM judged GROUP BY 1"""
