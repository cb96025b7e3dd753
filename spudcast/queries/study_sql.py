"""DuckDB SQL that defines the expected results of the exploratory analysis queries."""

from spudcast.queries.inputs_sql import (
    COMPLETION,
    IS_OIL_TYPE,
    IS_VALID,
    summary_statistics,
    expand_template,
    finite,
    quantiles,
    union,
)
from spudcast.queries.preprocessing_sql import WELL_FEATURES

_ORDER_BY_MONTH = "ORDER BY m NULLS LAST, record_id"
_STRING_COLUMNS = ("reservoir", "production_type", "well_status", "operator_name")
_NUMERIC_COLUMNS = (*COMPLETION, "cum_oil_12mo")

_STUDY_CTES = f"""
WITH oil_rows AS (
    SELECT *, producing_month_number AS m FROM monthly_production
    WHERE {IS_VALID} AND {IS_OIL_TYPE}),
study AS (
    SELECT api_uwi, sum(monthly_oil) FILTER (m BETWEEN 1 AND 12) AS cum_oil_12mo,
        {expand_template(f"first(@ {_ORDER_BY_MONTH}) FILTER (isfinite(@)) AS @", COMPLETION)},
        {expand_template(f"first(@ {_ORDER_BY_MONTH}) FILTER (@ IS NOT NULL) AS @", _STRING_COLUMNS)},
        first(coalesce(landing_zone, 'UNKNOWN') {_ORDER_BY_MONTH}) AS landing_zone
    FROM oil_rows WHERE api_uwi IS NOT NULL
    GROUP BY 1 HAVING count(*) FILTER (m BETWEEN 1 AND 12) >= 12),
complete AS (FROM study WHERE {expand_template("@ IS NOT NULL", COMPLETION, " AND ")}),
measures AS (
    SELECT feature_name, x, cum_oil_12mo
    FROM study UNPIVOT (x FOR feature_name IN ({expand_template("@", COMPLETION)})))"""

_DECLINE_CURVE_AGGREGATES = f"""
count(*) AS report_count, avg(monthly_oil) AS mean_oil,
{quantiles("monthly_oil", p25_oil=0.25, median_oil=0.5, p75_oil=0.75)}"""


def _build_histogram_sql(source_sql: str, key: str, bins: int) -> str:
    return f"""{_STUDY_CTES}, series AS ({source_sql}),
        ranges AS (
            SELECT {key}, if(min(x) = max(x), 0.5, 0) AS pad,
                min(x) - pad AS lo, max(x) + pad AS hi, unnest(range({bins}))::INT AS bin_no
            FROM series GROUP BY 1)
        SELECT ranges.{key}, bin_no, lo + bin_no * (hi - lo) / {bins} AS bin_low,
            lo + (bin_no + 1) * (hi - lo) / {bins} AS bin_high, count(x) AS wells
        FROM ranges LEFT JOIN series ON series.{key} = ranges.{key}
            AND bin_no = least(floor({bins} * (x - lo) / (hi - lo)), {bins - 1})
        GROUP BY ALL"""


def _build_boxplot_sql(source_sql: str, key: str) -> str:
    is_inlier = "x BETWEEN p25 - 1.5 * (p75 - p25) AND p75 + 1.5 * (p75 - p25)"
    return f"""
        SELECT boxes.*, min(x) FILTER ({is_inlier}) AS whisker_low,
            max(x) FILTER ({is_inlier}) AS whisker_high, count(*) FILTER (NOT {is_inlier}) AS outliers
        FROM (
            SELECT {key}, count(*) AS wells,
                {quantiles("x", p05=0.05, p25=0.25, p50=0.5, p75=0.75, p95=0.95)}
            FROM ({source_sql}) GROUP BY 1) AS boxes
        JOIN ({source_sql}) USING ({key}) GROUP BY ALL"""


EDA_WELL_TABLE = f"""{_STUDY_CTES}
SELECT api_uwi, cum_oil_12mo, {expand_template("@", COMPLETION)},
    reservoir, landing_zone, production_type, well_status
FROM study"""

EDA_REPORT = f"""{_STUDY_CTES}
SELECT (SELECT count(*) FROM monthly_production) AS raw_rows,
    (SELECT count(DISTINCT api_uwi) FROM monthly_production) AS raw_wells,
    (SELECT count(*) FROM monthly_production WHERE {IS_VALID}) AS valid_rows,
    (SELECT count(*) FROM oil_rows) AS oil_rows,
    count(*) AS study_wells, avg(cum_oil_12mo) AS target_mean,
    {quantiles("cum_oil_12mo", target_p25=0.25, target_median=0.5, target_p75=0.75)},
    max(cum_oil_12mo) AS target_max
FROM study"""

TARGET_RULE_COMPARISON = f"""{_STUDY_CTES},
months AS (
    SELECT api_uwi, count(DISTINCT m)::INT AS distinct_months FROM oil_rows
    WHERE m BETWEEN 1 AND 12 GROUP BY 1)
SELECT api_uwi, training.cum_oil_12mo AS training_oil, study.cum_oil_12mo AS study_oil,
    distinct_months,
    CASE WHEN study_oil IS NULL THEN 'training_only' WHEN training_oil IS NULL THEN 'study_only'
        WHEN abs(training_oil - study_oil) < 0.001 THEN 'same' ELSE 'different' END AS agreement
FROM study FULL JOIN ({WELL_FEATURES}) AS training USING (api_uwi) JOIN months USING (api_uwi)"""

WELL_SUMMARY_STATISTICS = (
    f"{_STUDY_CTES} {summary_statistics('study', _NUMERIC_COLUMNS)}"
)

TARGET_HISTOGRAMS = _build_histogram_sql(
    """SELECT 'raw' AS value_scale, cum_oil_12mo AS x FROM study
    UNION ALL SELECT 'log', ln(1 + cum_oil_12mo) FROM study""",
    "value_scale",
    80,
)

COMPLETION_HISTOGRAMS = _build_histogram_sql("FROM measures", "feature_name", 60)

_SKEWNESS_TEMPLATE = (
    "CASE WHEN count(*) >= 3 THEN if(min(@) = max(@), 0, skewness(@)) END AS @_skew"
)

TARGET_SKEWNESS = f"""{_STUDY_CTES}
SELECT count(*) AS wells, {expand_template(_SKEWNESS_TEMPLATE, ("raw", "log"))},
    (abs(raw_skew) > 1) IS TRUE AS log_recommended, (abs(log_skew) < 0.5) IS TRUE AS log_near_normal
FROM (SELECT cum_oil_12mo AS raw, ln(1 + cum_oil_12mo) AS log FROM study)"""

TARGET_IQR_OUTLIERS = f"""{_STUDY_CTES},
fenced AS (
    SELECT api_uwi, cum_oil_12mo, count(*) OVER () AS wells,
        quantile_cont(cum_oil_12mo, [0.25, 0.75]) OVER () AS q,
        q[1] - 1.5 * (q[2] - q[1]) AS lower_fence, q[2] + 1.5 * (q[2] - q[1]) AS upper_fence
    FROM study)
SELECT api_uwi, cum_oil_12mo, if(cum_oil_12mo < lower_fence, 'low', 'high') AS side,
    lower_fence, upper_fence, 100.0 * count(*) OVER () / wells AS outlier_pct
FROM fenced WHERE cum_oil_12mo NOT BETWEEN lower_fence AND upper_fence"""

TOP_WELLS = f"""{_STUDY_CTES}
SELECT row_number() OVER (ORDER BY cum_oil_12mo DESC, api_uwi)::INT AS well_rank,
    api_uwi, cum_oil_12mo
FROM study QUALIFY well_rank <= 10"""

BENCHMARK_BANDS = f"""{_STUDY_CTES}
SELECT api_uwi, cum_oil_12mo,
    CASE WHEN cum_oil_12mo < p25 THEN 'below_p25' WHEN cum_oil_12mo < p50 THEN 'p25_p50'
        WHEN cum_oil_12mo < p75 THEN 'p50_p75' WHEN cum_oil_12mo <= p90 THEN 'p75_p90'
        ELSE 'top_10' END AS benchmark_band,
    percent_rank() OVER (ORDER BY cum_oil_12mo) AS share_below, p25, p50, p75, p90
FROM (
    SELECT *, {expand_template("quantile_cont(cum_oil_12mo, 0.@::DOUBLE) OVER () AS p@", (25, 50, 75, 90))}
    FROM study)"""

COMPLETION_BOXPLOTS = (
    f"{_STUDY_CTES} {_build_boxplot_sql('FROM measures', 'feature_name')}"
)

_TARGET_CORRELATION_TEMPLATE = f"""
SELECT '@' AS feature_name, count(*) AS wells, {finite("corr(@, cum_oil_12mo)")} AS pearson_r
FROM complete"""

COMPLETION_TARGET_CORRELATION = f"""{_STUDY_CTES}
SELECT *, row_number() OVER (ORDER BY pearson_r DESC NULLS LAST, feature_name)::INT AS feature_rank
FROM ({union(_TARGET_CORRELATION_TEMPLATE, COMPLETION)})"""

CORRELATION_MATRIX = _STUDY_CTES + " UNION ALL ".join(
    f"""
    SELECT '{row}' AS row_name, '{column}' AS column_name, count(*) AS wells,
        {finite(f"corr({row}, {column})")} AS pearson_r,
        (abs(pearson_r) > 0.85) IS TRUE AS collinear
    FROM complete"""
    for i, row in enumerate(_NUMERIC_COLUMNS)
    for column in _NUMERIC_COLUMNS[:i]
)

PROPPANT_QUARTILE_UPLIFT = f"""{_STUDY_CTES},
binned AS (
    SELECT cum_oil_12mo AS x, quantile_cont(total_proppant, [0.25, 0.5, 0.75]) OVER () AS edges,
        1 + {expand_template("(edges[@] < total_proppant)::INT", (1, 2, 3), " + ")} AS quartile_no
    FROM study WHERE total_proppant IS NOT NULL)
SELECT * EXCLUDE (p05, p95, outliers),
    p50 / nullif(max(p50) FILTER (quartile_no = 1) OVER (), 0) AS uplift
FROM ({_build_boxplot_sql("FROM binned", "quartile_no")})"""

COMPLETION_TREND_LINES = f"""{_STUDY_CTES},
lines AS (
    SELECT feature_name, count(*) AS wells, regr_slope(cum_oil_12mo, x) AS slope,
        regr_intercept(cum_oil_12mo, x) AS intercept, min(x) AS lo, max(x) AS hi,
        unnest(range(100))::INT AS point_no
    FROM measures
    WHERE feature_name = 'total_proppant'
        OR feature_name = 'lateral_length' AND x BETWEEN 1000 AND 25000
    GROUP BY 1 HAVING lo < hi)
SELECT feature_name, point_no, wells, slope, intercept,
    lo + (hi - lo) * point_no / 99 AS x_value, intercept + slope * x_value AS fitted_oil
FROM lines"""

RESERVOIR_RANKING = f"""{_STUDY_CTES}
SELECT reservoir,
    row_number() OVER (ORDER BY median(cum_oil_12mo) DESC, reservoir)::INT AS reservoir_rank,
    count(*) AS wells, median(cum_oil_12mo) AS median_oil
FROM study WHERE reservoir IS NOT NULL
GROUP BY 1 HAVING count(*) >= 30 QUALIFY reservoir_rank <= 15"""

LANDING_ZONE_BOXPLOTS = f"""{_STUDY_CTES}
SELECT * EXCLUDE (p05, p95, outliers)
FROM ({_build_boxplot_sql("SELECT landing_zone, cum_oil_12mo AS x FROM study", "landing_zone")})
WHERE wells >= 20"""

VINTAGE_TREND = f"""{_STUDY_CTES},
years AS (
    SELECT DISTINCT api_uwi, year(production_date)::INT AS vintage_year FROM oil_rows WHERE m = 1)
SELECT vintage_year, count(*) AS wells, median(cum_oil_12mo) AS median_oil
FROM study JOIN years USING (api_uwi) WHERE vintage_year BETWEEN 2005 AND 2024 GROUP BY 1"""

OPERATOR_WELL_RANKING = f"""{_STUDY_CTES}
SELECT api_uwi, operator_name, cum_oil_12mo,
    row_number() OVER (company ORDER BY cum_oil_12mo DESC, api_uwi) AS well_rank,
    count(*) OVER company AS operator_wells, median(cum_oil_12mo) OVER company AS operator_median
FROM study WHERE operator_name IS NOT NULL WINDOW company AS (PARTITION BY operator_name)"""

DECLINE_CURVE = f"""{_STUDY_CTES}
SELECT producing_month_number, {_DECLINE_CURVE_AGGREGATES} FROM oil_rows WHERE m BETWEEN 1 AND 36 GROUP BY 1"""

OPERATOR_DECLINE_CURVES = f"""{_STUDY_CTES}
SELECT coalesce(operator_name, 'UNKNOWN') AS operator_name, producing_month_number, {_DECLINE_CURVE_AGGREGATES},
    median_oil / nullif(max(field_median), 0) AS ratio_to_field
FROM (SELECT *, median(monthly_oil) OVER (PARTITION BY m) AS field_median FROM oil_rows)
WHERE m BETWEEN 1 AND 36 GROUP BY 1, 2"""
