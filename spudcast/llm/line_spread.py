"""Remove boilerplate, defined as lines that occur on many different sites.

Repetition within one site does not count, but a line shared by many sites is typically a notice,
licence or menu. Distinct sites per line are estimated with HyperLogLog sketches, built per task and
merged in the aggregation, so even a line on every site costs only a few kilobytes per task. Only
lines whose estimate is within the error margin of the threshold are counted exactly. No Python runs
on the executors.

Lines are split on line feeds, trimmed of whitespace and compared by a 64-bit hash. A blank line is
never boilerplate.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spudcast.llm.documents import ROW_KEY, text_key, with_findings
from spudcast.llm.spans import let
from spudcast.operators.sizes import broadcast_if_fits
from spudcast.sources.scratch import stage, stage_result

MIN_SITES = 10

_SKETCH_BITS = 12
# Six standard errors of an estimate from a sketch of that size.
_SKETCH_ERROR_MARGIN = 6 * 1.04 / math.sqrt(2**_SKETCH_BITS)
_WHITE_SPACE = " \t\n\v\f\r"


def find_boilerplate_lines(
    docs: DataFrame, min_sites: int = MIN_SITES, site: str = "source"
) -> DataFrame:
    """Return one row per line that occurs on at least ``min_sites`` distinct non-null sites.

    The columns are ``line_key``, ``sites``, ``is_exact`` (whether ``sites`` is an exact count rather
    than an estimate) and ``first_doc_id``, the smallest id of a document containing the line.
    """
    return stage_result(
        docs.sparkSession,
        lambda: _filter_by_site_count(stage(_explode_lines(docs, site)), min_sites),
    )


def remove_boilerplate(
    docs: DataFrame,
    min_sites: int = MIN_SITES,
    site: str = "source",
    *,
    keep_first: bool = False
) -> DataFrame:
    """Remove boilerplate lines from each ``text``, and add or replace ``n_removed``.

    With ``keep_first``, each line is retained in the document with the smallest id, so an article
    mirrored on many sites is not lost entirely. All rows are returned, including duplicates. A null
    text stays null, and a text with all of its lines removed becomes empty.
    """

    def find_lines_to_remove() -> DataFrame:
        lines = stage(_explode_lines(docs, site))
        boilerplate = stage(_filter_by_site_count(lines, min_sites))
        matches = lines.join(broadcast_if_fits(boilerplate), "line_key")
        if keep_first:
            matches = matches.filter(~F.col("doc_id").eqNullSafe(F.col("first_doc_id")))
        return matches.groupBy(*ROW_KEY).agg(F.collect_set("line_no").alias("line_nos"))

    removed_line_nos = F.col("finding.line_nos")
    columns = {
        "text": F.when(F.isnull(removed_line_nos), F.col("doc.text")).otherwise(
            _remove_lines(F.col("doc.text"), removed_line_nos)
        ),
        "n_removed": F.coalesce(F.array_size(removed_line_nos), F.lit(0)).cast(
            "bigint"
        ),
    }
    return with_findings(
        docs, stage_result(docs.sparkSession, find_lines_to_remove), columns
    )


def strip_boilerplate(
    docs: DataFrame, min_sites: int = MIN_SITES, site: str = "source"
) -> DataFrame:
    """Keep each boilerplate line only in its first document, and drop documents that become blank.

    The input columns are preserved. ``n_chars``, if present, is recomputed for modified texts.
    """
    packed = docs.select(
        "doc_id", "text", F.col(site).alias("site"), F.struct("*").alias("row")
    )
    cleaned = remove_boilerplate(packed, min_sites, "site", keep_first=True)
    is_modified = F.col("n_removed") > 0
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        length = F.when(is_modified, F.length("text")).otherwise(F.col("row.n_chars"))
        row = row.withField("n_chars", length)
    became_blank = is_modified & (F.btrim("text", F.lit(_WHITE_SPACE)) == "")
    return cleaned.filter(~became_blank).select(row.alias("row")).select("row.*")


def _explode_lines(docs: DataFrame, site: str) -> DataFrame:
    """Return one row per non-blank line, with its hash in place of the text."""
    site_key = F.when(F.isnotnull(site), F.xxhash64(site)).alias("site_key")
    lines = docs.select(
        "doc_id", text_key(), site_key, F.split("text", "\n").alias("lines")
    )
    lines = lines.select(
        *ROW_KEY, "site_key", F.posexplode("lines").alias("line_no", "line")
    )
    trimmed = F.btrim("line", F.lit(_WHITE_SPACE))
    return (
        lines.filter(trimmed != "")
        .withColumn("line_key", F.xxhash64(trimmed))
        .drop("line")
    )


def _filter_by_site_count(lines: DataFrame, min_sites: int) -> DataFrame:
    margin = math.ceil(_SKETCH_ERROR_MARGIN * min_sites)
    n_sites = F.col("sites")
    approx_counts = lines.groupBy("line_key").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site_key", _SKETCH_BITS)).alias(
            "sites"
        ),
        F.min("doc_id").alias("first_doc_id"),
    )
    candidates = stage(approx_counts.filter(n_sites >= min_sites - margin))
    borderline = candidates.filter(n_sites <= min_sites + margin).drop("sites")
    exact_counts = (
        lines.join(broadcast_if_fits(borderline), "line_key")
        .groupBy("line_key", "first_doc_id")
        .agg(F.count_distinct("site_key").alias("sites"), F.lit(True).alias("is_exact"))
    )
    above_margin = candidates.filter(n_sites > min_sites + margin).withColumn(
        "is_exact", F.lit(False)
    )
    return above_margin.unionByName(exact_counts.filter(n_sites >= min_sites))


def _remove_lines(text: Column, line_nos: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_nos
        )
        return F.array_join(
            F.transform(remaining_indices, lambda index: lines[index]), "\n"
        )

    return let(F.split(text, "\n"), join_remaining_lines)
