"""Document keys and helpers for joining findings back to documents.

A document table has ``doc_id`` and ``text`` columns. Either may be null or duplicated, so row-level
findings use a composite key of the ID and a hash of the text.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spudcast.operators.sizes import broadcast_if_fits

ROW_KEY = ("doc_id", "text_key")


def text_key(column: str = "text") -> Column:
    """Hash the text column. Null and the empty string hash to different values."""
    return F.xxhash64(column).alias("text_key")


def join_findings(
    docs_df: DataFrame, findings_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Join a materialised findings table on whichever of ``doc_id`` and ``text_key`` it has.

    The two sides are aliased ``doc`` and ``finding`` to avoid column name collisions. Document
    texts are shuffled only if the findings are too large to broadcast.
    """
    join_keys = {"doc_id": F.col("doc.doc_id"), "text_key": text_key("doc.text")}
    join_conditions = [
        key.eqNullSafe(F.col(f"finding.{name}"))
        for name, key in join_keys.items()
        if name in findings_df.columns
    ]
    return docs_df.alias("doc").join(
        broadcast_if_fits(findings_df).alias("finding"), join_conditions, how
    )


def with_findings(
    docs_df: DataFrame, findings_df: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Add or replace ``columns``, given as expressions over the ``doc`` and ``finding`` aliases."""
    new_cols = {name.lower(): expr.alias(name) for name, expr in columns.items()}
    doc_cols = [
        new_cols.pop(name.lower(), F.col(f"doc.{_quoted(name)}"))
        for name in docs_df.columns
    ]
    return join_findings(docs_df, findings_df).select(*doc_cols, *new_cols.values())


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
