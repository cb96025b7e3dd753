"""Validation rules for monthly reports, and statistics on the rows each rule removes."""

import logging
import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spudcast.columns import COMPLETION, FIRST_YEAR_MONTHS, MONTH, VOLUMES, WELL
from spudcast.functions.numeric import finite_or_null, percent
from spudcast.functions.text import normalise
from spudcast.operators.joins import lookup_join

log = logging.getLogger(__name__)

# Production types that identify oil wells.
OIL_TYPES = ("OIL", "O&G", "OIL & GAS")

# Rules in evaluation order. The last one, short_well, applies per well rather than per row.
ROW_RULES = ("production_type", *VOLUMES, "producing_days", MONTH)
RULES = (*ROW_RULES, "short_well")
RULES_PASSED = "rules_passed"


def _normalise_production_type() -> Column:
    raw_type = F.col("production_type")
    # Most values are already normalised, and comparing is much cheaper than normalising.
    return F.when(raw_type.isin(*OIL_TYPES), raw_type).otherwise(normalise(raw_type))


def _rule_condition(rule: str) -> Column:
    if rule == "production_type":
        return _normalise_production_type().isin(*OIL_TYPES)
    if rule in VOLUMES:
        return F.expr(f"{rule} >= 0 AND {rule} < double('inf')")
    return F.expr(f"{rule} > 0")


def passes_rules(*rules: str) -> Column:
    """Return whether a report passes all the given rules. A null result counts as a failure."""
    return reduce(operator.and_, map(_rule_condition, rules))


def fails_rule(rule: str) -> Column:
    """Return whether a report fails the rule. Null inputs fail, and the result is never null."""
    return ~F.coalesce(_rule_condition(rule), F.lit(False))


def valid_rows(df: DataFrame) -> DataFrame:
    """Return reports of any production type with valid volumes and producing days, unmodified."""
    return df.filter(passes_rules(*VOLUMES, "producing_days"))


def oil_rows(df: DataFrame) -> DataFrame:
    """Return valid oil well reports unmodified, without checking the month number."""
    return valid_rows(df).filter(passes_rules("production_type"))


def normalise_reports(df: DataFrame) -> DataFrame:
    """Normalise the production type and replace non-finite optional measures with nulls."""
    measures = {name: finite_or_null(name) for name in ("oil_per_perf_ft", *COMPLETION)}
    return df.withColumns({"production_type": _normalise_production_type(), **measures})


def clean(df: DataFrame) -> DataFrame:
    """Filter to reports that pass every row-level rule and normalise them."""
    return normalise_reports(oil_rows(df).filter(passes_rules(MONTH)))


def drop_short_wells(
    clean_df: DataFrame, min_months: int = FIRST_YEAR_MONTHS
) -> DataFrame:
    """Keep clean reports for wells whose last month is at least ``min_months``, allowing gaps."""
    non_null_df = clean_df.dropna(subset=WELL)
    last_months_df = non_null_df.groupBy(WELL).agg(F.max(MONTH).alias("last_month"))
    short_wells_df = last_months_df.filter(F.col("last_month") < min_months).select(
        WELL
    )
    return lookup_join(non_null_df, short_wells_df, [WELL], "left_anti")


def rules_passed() -> Column:
    """Return the number of row-level rules a report passes before its first failure."""
    failures = [F.when(fails_rule(rule), index) for index, rule in enumerate(ROW_RULES)]
    return F.coalesce(*failures, F.lit(len(ROW_RULES)))


def first_failed_rule() -> Column:
    """Return the name of the first row-level rule a report fails, or null if it passes all."""
    return F.get(F.lit(list(ROW_RULES)), rules_passed())


def log_removals(df: DataFrame) -> dict[str, int]:
    """Log and return the number of reports each row-level rule removes."""
    counts = dict(df.groupBy(rules_passed()).count().collect())
    removed_counts = {
        rule: counts.get(index, 0) for index, rule in enumerate(ROW_RULES)
    }
    for rule, row_count in removed_counts.items():
        log.info("Rule %s removed %d reports", rule, row_count)
    return removed_counts


def remaining_row_counts() -> dict[str, Column]:
    """Build named aggregates counting a well's reports initially and after each row-level rule."""
    return {
        _rows_after_rule_column(rule_no): F.count_if(F.col(RULES_PASSED) >= rule_no)
        for rule_no in range(len(ROW_RULES) + 1)
    }


def filter_report(df: DataFrame) -> DataFrame:
    """Count the input rows, removed rows and remaining wells for each rule in order."""
    validated_df = df.withColumn(RULES_PASSED, rules_passed())
    count_exprs = [expr.alias(name) for name, expr in remaining_row_counts().items()]
    last_month = F.max(clean_month()).alias("last_month")
    return filter_report_of_wells(
        validated_df.groupBy(WELL).agg(*count_exprs, last_month)
    )


def clean_month() -> Column:
    """Return the month number if ``rules_passed`` covers every row-level rule, otherwise null."""
    return F.when(F.col(RULES_PASSED) == len(ROW_RULES), F.col(MONTH))


def has_full_first_year() -> Column:
    """Return whether the well ID is non-null and ``last_month`` reaches the end of year one."""
    return F.col(WELL).isNotNull() & (F.col("last_month") >= FIRST_YEAR_MONTHS)


def filter_report_of_wells(wells_df: DataFrame) -> DataFrame:
    """Build ``filter_report`` from per-well ``remaining_row_counts`` and ``last_month``."""
    remaining = [
        F.col(_rows_after_rule_column(rule_no)) for rule_no in range(len(ROW_RULES) + 1)
    ]
    remaining.append(F.when(has_full_first_year(), remaining[-1]).otherwise(0))
    totals = [F.coalesce(F.sum(row_count), F.lit(0)) for row_count in remaining]
    rule_stats = [
        F.struct(
            F.lit(rule_no).alias("rule_no"),
            F.lit(rule).alias("rule_name"),
            totals[rule_no - 1].alias("rows_before"),
            (totals[rule_no - 1] - totals[rule_no]).alias("rows_removed"),
            percent(totals[rule_no - 1] - totals[rule_no], totals[rule_no - 1]).alias(
                "removed_pct"
            ),
            F.count_if(F.col(WELL).isNotNull() & (remaining[rule_no] > 0)).alias(
                "wells_after"
            ),
        )
        for rule_no, rule in enumerate(RULES, start=1)
    ]
    return wells_df.agg(F.array(*rule_stats).alias("lines")).select(F.inline("lines"))


def _rows_after_rule_column(rule_no: int) -> str:
    return f"rows_after_rule_{rule_no}"
