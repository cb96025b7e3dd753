"""Read production CSV exports, assign line IDs and parse the lines with the declared schema.

Files are read line by line and validated against RFC 4180 before parsing, because Spark's CSV
reader silently repairs stray quotes and does not track line order. Each file is parsed using
its own header, in both batch and streaming jobs.
"""

import csv
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spudcast.columns import MONTH, WELL
from spudcast.functions.text import to_iso_date, to_number, to_whole_number
from spudcast.operators.joins import lookup_join
from spudcast.operators.ranking import with_rank
from spudcast.operators.reshape import with_column_evaluated_once
from spudcast.operators.sizes import spread
from spudcast.sources import tables
from spudcast.sources.schemas import REPORT_FIELDS, REPORT_TITLES
from spudcast.sources.scratch import stage

LINE_COLUMNS = ("line_id", "file_name", "csv_line")
HEADER = "header"
MALFORMED = "malformed"
REPORT = "report"

# line_id = file number * LINES_PER_FILE + line number within the file.
LINES_PER_FILE = 10**11

_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",\r\n]*+)'
_PARSERS_BY_TYPE = {"double": to_number, "int": to_whole_number, "date": to_iso_date}


@dataclass(frozen=True)
class Layout:
    """The column headers of an export, in file order.

    Unknown headers are ignored, and report columns missing from the file are null.
    """

    titles: Sequence[str] = tuple(REPORT_TITLES.values())
    header_start: str = f"{REPORT_TITLES[WELL]},"

    @classmethod
    def announced_by(cls, line: str) -> "Layout":
        """Infer the layout from a file's first line, or use the default if it is not a header."""
        if not (
            REPORT_TITLES[WELL] in line
            and REPORT_TITLES[MONTH] in line
            and "," in line[1:]
        ):
            return cls()
        return cls(tuple(next(csv.reader([line]))), line[: line.index(",", 1) + 1])

    def line_kind(self) -> Column:
        """Classify ``csv_line`` as a header, a well-formed report or malformed."""
        line = F.col("csv_line")
        record_pattern = (
            rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{len(self.titles) - 1}}}\z"
        )
        return (
            F.when(line.startswith(self.header_start), HEADER)
            .when(line.rlike(record_pattern), REPORT)
            .otherwise(MALFORMED)
        )

    def parse(self, lines_df: DataFrame) -> DataFrame:
        """Add ``line_kind`` and the typed report columns. Unparseable values become null."""
        schema = ", ".join(f"field_{i} string" for i in range(len(self.titles)))
        fields = F.from_csv("csv_line", F.lit(schema), {"escape": '"', "lineSep": "\n"})
        classified_df = with_column_evaluated_once(
            lines_df, "line_kind", self.line_kind()
        )
        fields_df = with_column_evaluated_once(
            classified_df, "_fields", F.when(F.col("line_kind") == REPORT, fields)
        )
        typed_cols = [
            self._typed(header, dtype).alias(name)
            for name, dtype, header in REPORT_FIELDS
        ]
        return fields_df.select(*classified_df.columns, *typed_cols)

    def _typed(self, header: str, data_type: str) -> Column:
        if header not in self.titles:
            return F.lit(None).cast(data_type)
        raw_value = F.col(f"_fields.field_{self.titles.index(header)}")
        return (
            raw_value
            if data_type == "string"
            else _PARSERS_BY_TYPE[data_type](raw_value)
        )


STANDARD_LAYOUT = Layout()


@dataclass(frozen=True)
class Export:
    """A CSV export, holding its ``lines`` (each with a ``line_hash``) and their ``parsed`` form.

    ``parsed`` has ``line_id``, ``file_name``, ``csv_line``, ``line_kind`` and the typed columns.
    """

    lines: DataFrame
    parsed: DataFrame

    @classmethod
    def of_table(cls, lines_df: DataFrame) -> "Export":
        """Build an export from a table with one numbered, standard-layout line per row."""
        lines_df = lines_df.select(*LINE_COLUMNS)
        hashed_df = lines_df.withColumn("line_hash", F.xxhash64("csv_line"))
        return cls(hashed_df, STANDARD_LAYOUT.parse(spread(lines_df)))

    @classmethod
    def of_files(cls, lines_df: DataFrame, keep_text: Column | None = None) -> "Export":
        """Build an export by parsing ``with_file_metadata`` output and staging the typed rows.

        The raw text of a well-formed report is dropped unless it matches ``keep_text``. All files
        are initially parsed with the first file's header, and only those with a different layout
        are re-read. Files without a header use the standard layout.
        """
        first_row = lines_df.select("csv_line").first()
        assumed_layout = Layout.announced_by(first_row.csv_line if first_row else "")
        parsed_df = _stage_lines(
            spread(_with_read_order(lines_df)), assumed_layout, keep_text
        )
        paths_by_layout = defaultdict(list)
        for path, header in _get_file_headers(parsed_df).collect():
            if (layout := Layout.announced_by(header or "")) != assumed_layout:
                paths_by_layout[layout].append(path)
        for layout, paths in paths_by_layout.items():
            needs_reparse = F.col("path").isin(paths)
            reparsed_df = _stage_lines(
                _with_read_order(lines_df.filter(needs_reparse)), layout, keep_text
            )
            parsed_df = parsed_df.filter(~needs_reparse).union(reparsed_df)
        numbered_df = _assign_line_ids(parsed_df)
        return cls(
            numbered_df, numbered_df.select(*LINE_COLUMNS, "line_kind", *REPORT_TITLES)
        )

    def reports(self) -> DataFrame:
        """Return one typed row per well-formed line, with its ``line_id`` and ``file_name``."""
        return self.parsed.filter(F.col("line_kind") == REPORT).drop(
            "csv_line", "line_kind"
        )

    def malformed(self) -> DataFrame:
        """Return the lines that are neither a header nor a well-formed report."""
        return self.parsed.filter(F.col("line_kind") == MALFORMED).select(*LINE_COLUMNS)

    def fingerprint(self) -> str:
        """Return a deterministic fingerprint of the lines. Collisions are very unlikely."""
        checksum = F.bit_xor(F.xxhash64("line_id", "file_name", "line_hash"))
        line_count, checksum = self.lines.agg(F.count("*"), checksum).first()
        return f"{line_count}_{(checksum or 0) % 2**64:016x}"


def open_export(
    spark: SparkSession, path: str, keep_text: Column | None = None
) -> Export:
    """Load an export from CSV files or from a Parquet table with one CSV line per row."""
    if tables.is_parquet(spark, path):
        return Export.of_table(tables.read_with_schema(spark, path, "production_files"))
    return Export.of_files(with_file_metadata(spark.read.text(path)), keep_text)


def read_lines_with_position(spark: SparkSession, path: str) -> DataFrame:
    """Read an export's raw lines with ``path``, a ``place`` sort key and an ``is_header`` flag."""
    line = F.col("csv_line")
    is_header = line.startswith(STANDARD_LAYOUT.header_start)
    if tables.is_parquet(spark, path):
        lines_df = tables.read_with_schema(spark, path, "production_files")
        lines_df = lines_df.withColumns(
            {"path": F.col("file_name"), "place": F.col("line_id")}
        )
    else:
        lines_df = _with_read_order(with_file_metadata(spark.read.text(path)))
        lines_df = lines_df.withColumn("place", F.struct("split", "read_no"))
        is_header |= _contains_key_headers(line)
    return lines_df.withColumn("is_header", F.coalesce(is_header, F.lit(False)))


def split_fields(line: Column) -> Column:
    """Split a CSV line into any number of unquoted fields, or return null if it is malformed."""

    def unquote(field: Column) -> Column:
        value = F.replace(
            F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(field.startswith('"'), value).otherwise(field)

    fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),")
    )
    return F.when(
        line.rlike(rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"),
        F.transform(fields, unquote),
    )


def with_file_metadata(text_df: DataFrame) -> DataFrame:
    """Return each text line with its source file path, file name and input split offset."""
    # The file name is URI-encoded. Escape literal plus signs so they are not decoded as spaces.
    file_name = F.url_decode(
        F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B"))
    )
    return text_df.select(
        F.col("value").alias("csv_line"),
        F.col("_metadata.file_path").alias("path"),
        file_name.alias("file_name"),
        F.col("_metadata.file_block_start").alias("split"),
    )


def _with_read_order(lines_df: DataFrame) -> DataFrame:
    return lines_df.withColumn("read_no", F.monotonically_increasing_id())


def _stage_lines(
    lines_df: DataFrame, layout: Layout, keep_text: Column | None
) -> DataFrame:
    """Parse, hash and stage the lines.

    Staging also pins the input splits, which Spark would recompute if the cluster were resized.
    """
    line = F.col("csv_line")
    needs_text = (F.col("line_kind") != REPORT) | _contains_key_headers(line)
    retained_text = F.when(
        needs_text if keep_text is None else needs_text | keep_text, line
    )
    return stage(
        layout.parse(lines_df).withColumns(
            {"line_hash": F.xxhash64(line), "csv_line": retained_text}
        )
    )


def _contains_key_headers(line: Column) -> Column:
    return line.contains(REPORT_TITLES[WELL]) & line.contains(REPORT_TITLES[MONTH])


def _get_file_headers(parsed_df: DataFrame) -> DataFrame:
    """Return each file's path and header, which is null if the first line is not a header."""
    header = F.when(_contains_key_headers(F.col("csv_line")), F.col("csv_line"))
    candidates_df = (
        parsed_df.filter("split = 0")
        .groupBy("path", header.alias("header"))
        .agg(F.min("read_no"))
    )
    return candidates_df.groupBy("path").agg(F.min_by("header", "min(read_no)"))


def _assign_line_ids(lines_df: DataFrame) -> DataFrame:
    """Assign IDs to staged lines by file path and position in the file, without shuffling them.

    Each input split is read sequentially by a single task, so per-split line counts are enough
    to compute the starting line number of each split.
    """
    splits_df = stage(
        lines_df.groupBy("path", "split").agg(
            F.min("read_no").alias("first"), F.count("*").alias("n")
        )
    )
    numbered_files_df = with_rank(
        splits_df.select("path").distinct(), ["path"], rank="file_no"
    )
    lines_before = F.sum("n").over(Window.partitionBy("path").orderBy("split")) - F.col(
        "n"
    )
    offset = F.col("file_no") * LINES_PER_FILE + lines_before + 1 - F.col("first")
    offsets_df = splits_df.join(numbered_files_df, "path").select(
        "path", "split", offset.alias("shift")
    )
    joined_df = lookup_join(lines_df, offsets_df, ["path", "split"])
    return joined_df.withColumn("line_id", F.col("read_no") + F.col("shift"))
