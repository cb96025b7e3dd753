"""Audit a CSV export as raw text, taking the columns from each file's own header."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spudcast.functions.numeric import percent
from spudcast.functions.text import to_number
from spudcast.operators.joins import lookup_join
from spudcast.operators.quantiles import QUARTILES, exact_quantiles
from spudcast.operators.reshape import VALUE, with_column_evaluated_once
from spudcast.operators.sizes import spread
from spudcast.sources.csv_export import split_fields


def file_headers(lines: DataFrame) -> DataFrame:
    """Return the column names (``titles``) in the first well-formed header of each ``path``.

    Expects the output of ``read_lines_with_position``.
    """
    headers = lines.filter("is_header").withColumn(
        "titles", split_fields(F.col("csv_line"))
    )
    first_header = F.min_by("titles", "place").alias("titles")
    return headers.dropna(subset="titles").groupBy("path").agg(first_header)


def read_cells(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Parse each data line into its non-empty ``cells``; malformed lines keep raw text instead.

    Cells are sorted by column name, so records compare equal regardless of a file's column order.
    """

    def build_cell(column_name: Column, index: Column) -> Column:
        is_first_occurrence = F.array_position("titles", column_name) == index + 1
        value = F.when(is_first_occurrence, F.col("fields")[index])
        return F.struct(column_name.alias("column_name"), value.alias(VALUE))

    with_headers = lookup_join(
        spread(lines.filter(~F.col("is_header"))), headers, ["path"]
    )
    with_fields = with_column_evaluated_once(
        with_headers, "fields", split_fields(F.col("csv_line"))
    )
    is_well_formed = F.coalesce(
        F.array_size("fields") == F.array_size("titles"), F.lit(False)
    )
    cells = F.sort_array(
        F.filter(F.transform("titles", build_cell), lambda cell: cell[VALUE] != "")
    )
    return with_fields.select(
        "file_name",
        F.when(~is_well_formed, F.col("csv_line")).alias("csv_line"),
        F.when(is_well_formed, cells).alias("cells"),
    )


def audit_columns(parsed_lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Profile the missing, distinct and numeric values of each column.

    Expects the materialised output of ``read_cells``. Every output row also includes the total
    and duplicate record counts.
    """
    records = parsed_lines.dropna(subset="cells")
    total_count, distinct_count = records.agg(
        F.count("*"), F.count_distinct(_record_digest("cells"))
    ).first()
    cells = records.select(F.inline("cells"))
    cells = with_column_evaluated_once(cells, "number", to_number(F.col(VALUE)))
    column_stats = cells.groupBy("column_name").agg(
        F.count("*").alias("present_values"),
        F.count_distinct(VALUE).alias("distinct_values"),
        F.count("number").alias("number_values"),
        F.stddev_samp("number").alias("std_value"),
        F.min("number").alias("min_value"),
        F.max("number").alias("max_value"),
    )
    columns = headers.select(F.explode("titles").alias("column_name")).distinct()
    profile = (
        columns.join(column_stats, "column_name", "left")
        .join(
            exact_quantiles(cells, ["column_name"], "number", QUARTILES),
            "column_name",
            "left",
        )
        .fillna(0, ["present_values", "distinct_values", "number_values"])
    )
    return profile.select(
        "column_name",
        F.lit(total_count).cast("bigint").alias("records"),
        F.lit(total_count - distinct_count).cast("bigint").alias("duplicate_records"),
        "present_values",
        percent(total_count - F.col("present_values"), F.lit(total_count)).alias(
            "missing_pct"
        ),
        *("distinct_values", "number_values", "mean_value", "std_value", "min_value"),
        *(*QUARTILES, "max_value"),
    )


def _record_digest(cells_column: str) -> Column:
    """Hash a record with SHA-256, so a task holds 32 bytes per record regardless of its width.

    Serialising to JSON keeps cell boundaries unambiguous, whatever characters the cells contain.
    """
    return F.unhex(F.sha2(F.to_json(cells_column), 256))
