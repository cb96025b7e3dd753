"""Shared helpers for the ``*_sql`` modules, which define expected query results in DuckDB SQL.

The SQL shares no code with the Spark jobs, so tests can use it as an independent reference.
"""

VOLUMES = ("monthly_oil", "monthly_gas", "monthly_water", "monthly_boe")
COMPLETION = ("total_proppant", "total_fluid", "perforated_interval", "lateral_length")
CATEGORIES = ("reservoir", "landing_zone", "production_type", "well_status")
NUMERIC_FEATURES = (
    *COMPLETION,
    "oil_month_1",
    "oil_month_2",
    "oil_month_3",
    "cum_oil_3mo",
    "cum_oil_6mo",
    "peak_monthly_oil",
    "decline_rate_m1_to_m6",
    "avg_gor_12mo",
    "oil_per_perf_ft_m1",
    "vintage_year",
)


def expand_template(template: str, names, separator: str = ", ") -> str:
    """Render the template once per name, substituting it for every ``@``, and join the results."""
    return separator.join(template.replace("@", str(name)) for name in names)


def union(template: str, names) -> str:
    """Render the query template once per name and combine the queries with UNION ALL."""
    return expand_template(f"({template})", names, " UNION ALL ")


def strip_whitespace(expr: str) -> str:
    """Build an expression that trims leading and trailing Unicode whitespace."""
    return rf"regexp_replace({expr}, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')"


def label(expr: str) -> str:
    """Build an expression that trims and uppercases a string, replacing null with UNKNOWN."""
    return f"coalesce(upper({strip_whitespace(expr)}), 'UNKNOWN')"


def finite(expr: str) -> str:
    """Build an expression that replaces NaN and infinite values with null."""
    return f"CASE WHEN isfinite({expr}) THEN {expr} END"


def quantiles(expr: str, **probabilities: float) -> str:
    """Build one exact, interpolated quantile expression per ``alias=probability`` argument."""
    return ", ".join(
        f"quantile_cont({expr}, {p}::DOUBLE) AS {alias}"
        for alias, p in probabilities.items()
    )


def summary_statistics(table: str, columns) -> str:
    """Build SQL that returns one row of summary statistics per column."""
    summary_template = f"""
        SELECT '@' AS column_name, count(x) AS value_count, avg(x) AS mean_value,
            stddev_samp(x) AS std_value, min(x) AS min_value,
            {quantiles("x", p25=0.25, p50=0.5, p75=0.75)}, max(x) AS max_value
        FROM (SELECT @::DOUBLE AS x FROM {table}) WHERE isfinite(x)"""
    return union(summary_template, columns)


def apply_cleaning_rules(table: str) -> str:
    """Build SQL that filters reports by the cleaning rules and normalizes their values."""
    return f"""
        SELECT * REPLACE (
            {label("production_type")} AS production_type,
            {expand_template(finite("@") + " AS @", ("oil_per_perf_ft", *COMPLETION))})
        FROM {table} WHERE {IS_CLEAN}"""


HAS_VOLUMES = expand_template("isfinite(@) AND @ >= 0", VOLUMES, " AND ")
IS_OIL_TYPE = f"{label('production_type')} IN ('OIL', 'O&G', 'OIL & GAS')"
IS_VALID = f"{HAS_VOLUMES} AND producing_days > 0"
IS_CLEAN = f"{IS_VALID} AND {IS_OIL_TYPE} AND producing_month_number >= 1"
