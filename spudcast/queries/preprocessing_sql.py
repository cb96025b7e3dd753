"""DuckDB reference SQL for the preprocessing queries."""

from spudcast.queries.inputs_sql import (
    CATEGORIES,
    COMPLETION,
    IS_OIL_TYPE,
    NUMERIC_FEATURES,
    apply_cleaning_rules,
    expand_template,
    finite,
    label,
    union,
)

_FIRST_YEAR_MONTH_NUMBERS = range(1, 13)
_DESIGN_COLUMNS = (*COMPLETION, "reservoir", "landing_zone")
_HAS_FIRST_YEAR = "api_uwi IS NOT NULL AND max(m) >= 12 AND min(m) <= 12"


def _deduplicate_months_sql(clean_reports_sql: str) -> str:
    return f"""
        SELECT *, producing_month_number AS m FROM ({clean_reports_sql})
        QUALIFY row_number() OVER (PARTITION BY api_uwi, m ORDER BY record_id) = 1"""


def build_features_sql(clean_reports_sql: str) -> str:
    """Build SQL that aggregates cleaned reports into per-well production features."""
    return f"""
        SELECT api_uwi, {expand_template("max(monthly_oil) FILTER (m = @) AS oil_month_@", (1, 2, 3))},
            {expand_template("sum(monthly_oil) FILTER (m <= @) AS cum_oil_@mo", (3, 6))},
            max(monthly_oil) FILTER (m <= 12) AS peak_monthly_oil,
            CASE WHEN oil_month_1 > 0 AND bool_or(m = 6)
                THEN greatest(-1, 1 - max(monthly_oil) FILTER (m = 6) / oil_month_1)
            END AS decline_rate_m1_to_m6,
            CASE WHEN peak_monthly_oil > 0 THEN least(
                50000, sum(monthly_gas) FILTER (m <= 12) / sum(monthly_oil) FILTER (m <= 12))
            END AS avg_gor_12mo,
            max(oil_per_perf_ft) FILTER (m = 1) AS oil_per_perf_ft_m1,
            sum(monthly_oil) FILTER (m <= 12) AS cum_oil_12mo
        FROM ({_deduplicate_months_sql(clean_reports_sql)}) GROUP BY api_uwi HAVING {_HAS_FIRST_YEAR}"""


def _build_attributes_sql(clean_reports_sql: str) -> str:
    first_non_null_template = (
        "first(@ ORDER BY m, record_id) FILTER (@ IS NOT NULL) AS @"
    )
    return f"""
        SELECT api_uwi, {expand_template(first_non_null_template, (*COMPLETION, *CATEGORIES, "operator_name"))},
            year(min(production_date) FILTER (m = 1))::INT AS vintage_year
        FROM (SELECT *, producing_month_number AS m FROM ({clean_reports_sql}))
        GROUP BY api_uwi HAVING {_HAS_FIRST_YEAR}"""


def _build_wells_sql(clean_reports_sql: str) -> str:
    return f"FROM ({build_features_sql(clean_reports_sql)}) JOIN ({_build_attributes_sql(clean_reports_sql)}) USING (api_uwi)"


def _build_imputation_sql(clean_reports_sql: str) -> str:
    return f"""
        SELECT api_uwi, {expand_template("coalesce(@, median(@::DOUBLE) OVER ()) AS @", NUMERIC_FEATURES)},
            {expand_template(label("@") + " AS @", CATEGORIES)}, cum_oil_12mo, operator_name
        {_build_wells_sql(clean_reports_sql)}"""


def build_feature_table_sql(clean_reports_sql: str) -> str:
    """Build SQL that derives imputed, encoded and scaled well features from cleaned reports."""
    scaling_template = """
        (@ - avg(@) OVER ())
        / CASE WHEN min(@) OVER () = max(@) OVER () THEN 1 ELSE stddev_pop(@) OVER () END AS @"""
    encoding_template = "(dense_rank() OVER (ORDER BY @) - 1)::INT AS @"
    return f"""
        FROM (
            SELECT api_uwi, {expand_template(scaling_template, NUMERIC_FEATURES)}, {expand_template(encoding_template, CATEGORIES)},
                cum_oil_12mo, operator_name
            FROM ({_build_imputation_sql(clean_reports_sql)}))
        WHERE cum_oil_12mo > 0"""


_SAVED_SCALER_TEMPLATE = """
(SELECT (raw.@ - feature_mean) / feature_scale FROM saved_scaler WHERE feature_name = '@') AS @"""
_SAVED_ENCODER_TEMPLATE = """
(SELECT coalesce(list_position(classes, raw.@), list_position(classes, 'UNKNOWN'), 1) - 1
 FROM saved_encoders WHERE feature_name = '@') AS @"""
SAVED_TRANSFORMS = f"{expand_template(_SAVED_SCALER_TEMPLATE, NUMERIC_FEATURES)}, {expand_template(_SAVED_ENCODER_TEMPLATE, CATEGORIES)}"

CLEAN_PRODUCTION = apply_cleaning_rules("monthly_production")
WELL_FEATURES = build_features_sql(CLEAN_PRODUCTION)
WELL_STATIC_ATTRIBUTES = _build_attributes_sql(CLEAN_PRODUCTION)
PREPROCESS_ML_READY = build_feature_table_sql(CLEAN_PRODUCTION)

PREPROCESS_WITH_SAVED_TRANSFORMERS = f"""
SELECT api_uwi, {SAVED_TRANSFORMS}, cum_oil_12mo, operator_name
FROM ({_build_imputation_sql(CLEAN_PRODUCTION)}) AS raw WHERE cum_oil_12mo > 0"""

DROP_SHORT_WELLS = f"""
FROM ({CLEAN_PRODUCTION}) WHERE api_uwi IS NOT NULL
QUALIFY max(producing_month_number) OVER (PARTITION BY api_uwi) >= 12"""

MONTHLY_PIVOT = f"""
SELECT api_uwi, {expand_template("max(monthly_oil) FILTER (m = @) AS oil_month_@", _FIRST_YEAR_MONTH_NUMBERS)},
    {expand_template("max(monthly_gas) FILTER (m = @) AS gas_month_@", _FIRST_YEAR_MONTH_NUMBERS)},
    max(oil_per_perf_ft) FILTER (m = 1) AS oil_per_perf_ft_m1
FROM ({_deduplicate_months_sql(CLEAN_PRODUCTION)}) GROUP BY api_uwi HAVING {_HAS_FIRST_YEAR}"""

CLEANING_FILTER_REPORT = f"""
WITH by_row AS (
    SELECT api_uwi, producing_month_number, CASE
        WHEN NOT {IS_OIL_TYPE} THEN 1
        WHEN ({finite("monthly_oil")} >= 0) IS NOT TRUE THEN 2
        WHEN ({finite("monthly_gas")} >= 0) IS NOT TRUE THEN 3
        WHEN ({finite("monthly_water")} >= 0) IS NOT TRUE THEN 4
        WHEN ({finite("monthly_boe")} >= 0) IS NOT TRUE THEN 5
        WHEN (producing_days > 0) IS NOT TRUE THEN 6
        WHEN (producing_month_number >= 1) IS NOT TRUE THEN 7
    END AS failed
    FROM monthly_production),
judged AS (
    SELECT api_uwi, coalesce(failed, CASE WHEN api_uwi IS NOT NULL
        AND max(producing_month_number) FILTER (failed IS NULL) OVER (PARTITION BY api_uwi) >= 12
        THEN 9 ELSE 8 END) AS stopped_by
    FROM by_row),
rules (rule_no, rule_name) AS (VALUES
    (1, 'production_type'), (2, 'monthly_oil'), (3, 'monthly_gas'), (4, 'monthly_water'),
    (5, 'monthly_boe'), (6, 'producing_days'), (7, 'producing_month_number'), (8, 'short_well'))
SELECT rule_no, rule_name, count(stopped_by) AS rows_before,
    count(*) FILTER (stopped_by = rule_no) AS rows_removed,
    100.0 * rows_removed / nullif(rows_before, 0) AS removed_pct,
    count(DISTINCT api_uwi) FILTER (stopped_by > rule_no) AS wells_after
FROM rules LEFT JOIN judged ON stopped_by >= rule_no GROUP BY 1, 2"""

_ENCODER_CLASSES_TEMPLATE = f"""
SELECT '@' AS feature_name, {label("@")} AS class_label,
    (row_number() OVER (ORDER BY class_label) - 1)::INT AS class_code, count(*) AS wells
FROM attributes GROUP BY class_label"""

FIT_LABEL_ENCODERS = f"WITH attributes AS ({WELL_STATIC_ATTRIBUTES}) {union(_ENCODER_CLASSES_TEMPLATE, CATEGORIES)}"

_SCALER_STATS_TEMPLATE = """
SELECT '@' AS feature_name, count(*) - count(@) AS missing_wells,
    median(@::DOUBLE) AS feature_median, avg(filled) AS feature_mean,
    CASE WHEN min(@) = max(@) THEN 1 ELSE stddev_pop(filled) END AS feature_scale
FROM (SELECT @, coalesce(@, median(@::DOUBLE) OVER ()) AS filled FROM wells)"""

FIT_NUMERIC_TRANSFORMERS = f"""
WITH wells AS ({_build_wells_sql(CLEAN_PRODUCTION)}) {union(_SCALER_STATS_TEMPLATE, NUMERIC_FEATURES)}"""

MERGE_WELL_HEADERS = f"""
WITH filed AS (
    SELECT * REPLACE ({expand_template(finite("@") + " AS @", COMPLETION)}) FROM well_headers
    QUALIFY row_number() OVER (PARTITION BY api_uwi ORDER BY updated_at DESC, header_id DESC) = 1)
SELECT api_uwi, {expand_template("coalesce(own.@, filed.@) AS @", _DESIGN_COLUMNS)},
    header_id IS NOT NULL AS has_header,
    {expand_template("(own.@ IS NULL AND filed.@ IS NOT NULL)::INT", _DESIGN_COLUMNS, " + ")} AS filled_fields
FROM ({WELL_STATIC_ATTRIBUTES}) AS own LEFT JOIN filed USING (api_uwi)"""
