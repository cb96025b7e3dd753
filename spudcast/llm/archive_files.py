"""Shared ARC and WARC helpers for record framing, gzip members and captured HTTP responses."""

import gzip
import io
import re
import zlib
from collections.abc import Callable, Iterator
from functools import partial
from typing import BinaryIO

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spudcast.llm.batches import expand_rows, map_values
from spudcast.sources import files

MAX_LINE_BYTES = 2**20

_BLOCK_BYTES = 2**20
_BLOCK_RECORDS = 1024
_READ_BYTES = 2**24
_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_FORMAT = 16 + zlib.MAX_WBITS
_BLANK_LINE = re.compile(rb"\n\r?\n")


def read_records(
    spark: SparkSession,
    path: str,
    parse: Callable[[BinaryIO], Iterator[tuple]],
    header_type: str,
) -> DataFrame:
    """Read the plain or gzipped files at ``path``, one file at a time in each task.

    ``parse`` yields ``(offset, header, content, problem)`` per record, with a header of type
    ``header_type``. Returns ``file``, ``offset`` (in the decompressed file), ``header``, ``problem``
    and the content split into ``http_head`` and ``payload``. A corrupt gzip stream stops parsing of
    that file and produces a final row with a ``problem`` and no record data.
    """
    files_df = spark.read.format("binaryFile").load(path).select("path", "content")
    schema = (
        f"file string, offset long, header {header_type}, problem string,"
        " http_head binary, payload binary"
    )
    return expand_rows(files_df, partial(_iter_record_blocks, parse), schema)


def write_records(
    records_df: DataFrame, output_dir: str, suffix: str, level: int
) -> None:
    """Write a column of serialised records to a new directory, each as a separate gzip member.

    Spark's text writer commits each task's file exactly once on any file system, but it always
    appends a line separator. Each member's trailing zero byte is therefore written as the separator.
    """
    gzip_members = map_values(
        partial(_compress_gzip_member, level), records_df[0], "binary"
    )
    writer = records_df.select(gzip_members.cast("string")).write
    writer.options(lineSep="\0", compression="none").text(output_dir)
    spark = records_df.sparkSession
    for name in files.list_entry_names(spark, output_dir):
        if name.startswith("part-"):
            fs, source_path = files.resolve_hadoop_path(
                spark, files.join_path(output_dir, name)
            )
            _, target_path = files.resolve_hadoop_path(
                spark, files.join_path(output_dir, name.replace(".txt", suffix))
            )
            if not fs.rename(source_path, target_path):
                raise OSError(f"Could not rename {name} in {output_dir}")


def read_up_to(stream: BinaryIO, length: int) -> bytes:
    """Read up to ``length`` bytes, in chunks to avoid over-allocating if the stream is shorter."""
    chunks = []
    while length and (chunk := stream.read(min(length, _READ_BYTES))):
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)


def http_header(name: str) -> Column:
    """Extract a header value from ``http_head``, or null if it is missing or empty."""
    pattern = rf"(?im)^{re.escape(name)}:[ \t]*([^\r\n]*)"
    return F.nullif(
        F.regexp_extract(F.decode("http_head", "ISO-8859-1"), pattern, 1), F.lit("")
    )


def _iter_record_blocks(
    parse: Callable, path: str, content: bytes
) -> Iterator[Iterator]:
    stream = io.BytesIO(content)
    if content.startswith(_GZIP_MAGIC):
        stream = gzip.GzipFile(fileobj=stream)
    rows, buffered_bytes = [], 0
    try:
        for offset, header, block, problem in parse(stream):
            rows.append(
                (path, offset, header, problem, *_split_head_and_payload(block))
            )
            buffered_bytes += len(block)
            if buffered_bytes >= _BLOCK_BYTES or len(rows) >= _BLOCK_RECORDS:
                yield zip(*rows)
                rows, buffered_bytes = [], 0
    except (EOFError, gzip.BadGzipFile, zlib.error):
        rows.append((path, None, None, "damaged gzip", b"", b""))
    if rows:
        yield zip(*rows)


def _split_head_and_payload(block: bytes) -> tuple[bytes, bytes]:
    if not block.startswith(b"HTTP/"):
        return b"", block
    blank_line = _BLANK_LINE.search(block)
    head_end = blank_line.end() if blank_line else len(block)
    return block[:head_end], block[head_end:]


def _compress_gzip_member(level: int, record: bytes) -> bytes:
    """Compress a record as a gzip member, omitting the trailing zero byte.

    A member ends with the most significant byte of its uncompressed size. If that byte is non-zero,
    an empty member is appended so that the omitted byte is always zero.
    """
    member = zlib.compress(record, level, _GZIP_FORMAT)
    if member[-1]:
        member += zlib.compress(b"", level, _GZIP_FORMAT)
    return member[:-1]
