"""Reader for ARC files, the web archive format that preceded WARC.

Each record is a space-delimited header line followed by its content, whose length in bytes is the
last header field. The first record describes the file and sets the version of subsequent headers.
"""

import re
from collections.abc import Iterator
from typing import BinaryIO

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spudcast.llm.archive_files import MAX_LINE_BYTES, read_up_to, read_records

FILE_DESCRIPTION = "filedesc:"
TRUNCATED = "truncated"

# Header patterns by ARC version. Old crawlers left spaces in URLs and content types.
_COMMON_FIELDS_PATTERN = (
    r"(?P<url>\S.*?) (?P<ip_address>\S+) (?P<date>\d{8,17}) (?P<content_type>.*)"
)
_LENGTH_PATTERN = r" (?P<declared_length>\d{1,18})\r?\n"
_HEADER_PATTERNS = {
    1: re.compile(_COMMON_FIELDS_PATTERN + _LENGTH_PATTERN, re.ASCII),
    2: re.compile(
        _COMMON_FIELDS_PATTERN
        + r" (?P<status>\d+|-) (?P<checksum>\S+) (?P<location>\S+) (?:\d+|-) \S+"
        + _LENGTH_PATTERN,
        re.ASCII,
    ),
}
_FIELDS = list(_HEADER_PATTERNS[2].groupindex)


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """Read the plain or gzipped ARC files at ``path`` into one row per record.

    Returns ``file``, ``offset``, ``version``, the header's ``url``, ``ip_address``, ``captured_at``
    (UTC; null if invalid), ``content_type`` and ``declared_length``, version 2's ``status``,
    ``checksum`` and ``location``, plus ``http_head``, ``payload`` and ``problem``.

    Incomplete records are kept and flagged as ``truncated``. A missing or malformed header produces
    one error row with a null ``url``, and parsing resumes at the next valid header line.
    """
    fields_ddl = ", ".join(f"{name} string" for name in _FIELDS)
    records_df = read_records(spark, path, _parse, f"struct<version int, {fields_ddl}>")
    header_cols = {
        name: F.nullif(F.col(f"header.{name}"), F.lit("-")) for name in _FIELDS
    }
    timestamp_str = F.regexp_replace(
        F.rpad(header_cols["date"], 14, "0"),
        "(....)(..)(..)(..)(..)(..)",
        "$1-$2-$3 $4:$5:$6",
    )
    return records_df.select(
        "file",
        "offset",
        "header.version",
        "header.url",
        header_cols["ip_address"].alias("ip_address"),
        timestamp_str.try_cast("timestamp_ntz").alias("captured_at"),
        header_cols["content_type"].alias("content_type"),
        header_cols["declared_length"].cast("bigint").alias("declared_length"),
        header_cols["status"].try_cast("int").alias("status"),
        header_cols["checksum"].alias("checksum"),
        header_cols["location"].alias("location"),
        "http_head",
        "payload",
        "problem",
    )


def _parse(stream: BinaryIO) -> Iterator[tuple]:
    version, resyncing, bytes_read = 1, False, 0
    while raw_line := stream.readline(MAX_LINE_BYTES):
        offset = bytes_read
        bytes_read = bytes_read + len(raw_line)
        if raw_line.isspace():
            continue
        line = _decode_line(raw_line)
        if is_file_header := line.startswith(FILE_DESCRIPTION):
            version = 2 if _HEADER_PATTERNS[2].fullmatch(line) else 1
        if not (header := _HEADER_PATTERNS[version].fullmatch(line)):
            if not resyncing:
                yield offset, None, raw_line, "no header"
            resyncing = True
            continue
        length = int(header["declared_length"])
        block = read_up_to(stream, length)
        if is_file_header and block.startswith((b"1 ", b"2 ")):
            version = int(block[:1])
        resyncing = False
        bytes_read = bytes_read + len(block)
        problem = TRUNCATED if len(block) < length else None
        yield offset, {"version": version, **header.groupdict()}, block, problem


def _decode_line(line: bytes) -> str:
    try:
        return line.decode("utf-8")
    except UnicodeDecodeError:
        return line.decode("latin-1")
