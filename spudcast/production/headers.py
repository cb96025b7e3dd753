"""Use the supplementary well header file to fill missing values and find planned wells."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spudcast.columns import COMPLETION, GEOLOGY, WELL
from spudcast.functions.numeric import finite_or_null
from spudcast.functions.text import normalise
from spudcast.operators.reshape import last_per_key

DESIGN_COLUMNS = (*COMPLETION, *GEOLOGY)


def current_headers(headers: DataFrame) -> DataFrame:
    """Return each well's design and status from its latest header, ignoring earlier versions."""
    order_columns = ["updated_at", "header_id"]
    measures = [finite_or_null(name).alias(name) for name in COMPLETION]
    versions = headers.select(WELL, *measures, *GEOLOGY, "well_status", *order_columns)
    return last_per_key(
        versions.filter(F.col(WELL).isNotNull()), [WELL], order_columns
    ).drop(*order_columns)


def planned_wells(headers: DataFrame) -> DataFrame:
    """Return the design of every well that is currently permitted but not yet drilled."""
    is_permitted = normalise("well_status") == "PERMITTED"
    return current_headers(headers).filter(is_permitted).select(WELL, *DESIGN_COLUMNS)


def fill_from_headers(wells: DataFrame, headers: DataFrame) -> DataFrame:
    """Fill null design columns from each well's latest header; reported values take precedence."""
    latest_headers = current_headers(headers).select(
        WELL, F.struct(*DESIGN_COLUMNS).alias("header")
    )
    header = F.col("header")
    filled_flags = [
        (F.col(name).isNull() & header[name].isNotNull()).cast("int")
        for name in DESIGN_COLUMNS
    ]
    return wells.join(latest_headers, WELL, "left").select(
        WELL,
        *[F.coalesce(name, header[name]).alias(name) for name in DESIGN_COLUMNS],
        header.isNotNull().alias("has_header"),
        sum(filled_flags).alias("filled_fields"),
    )
