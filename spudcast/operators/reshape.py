"""Helpers to deduplicate by key, unpivot and add columns."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

VALUE = "value"


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row for each key according to ``order_by``.

    Spark pushes the row number limit below the shuffle, so each task shuffles only one row for a
    hot key.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_turn", row_number).filter(F.col("_turn") == 1).drop("_turn")


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row for each key according to ``order_by``."""
    return first_per_key(df, keys, [F.desc(name) for name in order_by])


def melt(
    df: DataFrame, columns: Sequence[str], variable_col: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` into rows, with names in ``variable_col`` and values in ``value``."""
    return df.unpivot(list(keep), list(columns), variable_col, VALUE)


def aggregate_per_label(
    df: DataFrame,
    label_col: str,
    labels: Sequence[str],
    build_aggs: Callable[[str], Sequence[Column]],
) -> DataFrame:
    """Compute the aggregates ``build_aggs(label)`` for every label in a single pass.

    Returns one row per label, even if the input is empty.
    """
    return aggregate_and_explode(
        df, aggregate_array_per_label(label_col, labels, build_aggs)
    )


def aggregate_array_per_label(
    label_col: str, labels: Sequence[str], build_aggs: Callable[[str], Sequence[Column]]
) -> Column:
    """Express ``aggregate_per_label`` as one array aggregate that can share a pass with others."""
    return F.array(
        *[
            F.struct(F.lit(label).alias(label_col), *build_aggs(label))
            for label in labels
        ]
    )


def aggregate_and_explode(df: DataFrame, agg_expr: Column) -> DataFrame:
    """Evaluate an aggregate that returns an array of structs and explode it into rows."""
    return df.agg(agg_expr.alias("table")).select(F.inline("table"))


def with_constants(df: DataFrame, constants: Mapping[str, float | None]) -> DataFrame:
    """Add table-level statistics to every row as literal double columns."""
    return df.withColumns(
        {name: F.lit(value).cast("double") for name, value in constants.items()}
    )


def with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column whose expensive expression is evaluated only once per row.

    Spark inlines an ordinary column's expression into every downstream filter that references it,
    but never pushes a filter below the generator that produces the column.
    """
    return df.select("*", F.explode(F.array(expr)).alias(name))
