"""Convert ARC files to WARC 1.1 and read WARC files.

ARC has no record ids, types or digests, so they are derived deterministically from the available
fields. Payloads are deduplicated: one captured several times is stored once, and the other
captures become revisit records that refer to it.
"""

import re
import uuid
from collections.abc import Iterator
from typing import BinaryIO

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spudcast.llm.arc import FILE_DESCRIPTION, TRUNCATED
from spudcast.llm.archive_files import (
    MAX_LINE_BYTES,
    read_up_to,
    read_records,
    write_records,
)
from spudcast.operators.sizes import broadcast_if_fits
from spudcast.sources.scratch import stage

RESPONSE, REVISIT = "response", "revisit"
MIN_REVISIT_BYTES = 100

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_VERSION_LINE = re.compile(rb"WARC/\d+\.\d+\r?\n")
_LENGTH_PATTERN = re.compile(r"[0-9]{1,18}")
_CRLF = "\r\n"


def convert_to_warc(
    arc_records: DataFrame,
    output_dir: str,
    *,
    precedence: Column | str = "captured_at",
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    gzip_level: int = 4,
) -> DataFrame:
    """Write ``read_arc`` records as ``.warc.gz`` files to ``output_dir``, which must not exist.

    File descriptions become ``warcinfo`` records, HTTP and DNS captures ``response``, and the rest
    ``resource``. Among complete HTTP captures with identical payloads of at least
    ``min_revisit_bytes``, the first by ``precedence`` (nulls last, ties broken by record id) stays
    a response and the others become revisits. Invalid dates default to the Unix epoch.

    The input is scanned twice so that only digests, not payloads, need to be grouped. Returns the
    ``file``, ``offset`` and ``problem`` of each record that was truncated or failed to convert.
    """
    enriched = _with_record_metadata(
        arc_records.withColumn("precedence", F.coalesce(precedence))
    )
    metadata = stage(enriched.drop("http_head", "payload"))
    sort_key = F.struct(
        F.isnull("precedence"), "precedence", "record_id", "url", "date"
    )
    originals = (
        metadata.filter(
            F.col("is_whole_http") & (F.col("payload_bytes") >= min_revisit_bytes)
        )
        .groupBy("digest")
        .agg(F.min(sort_key).alias("original"), F.count("*").alias("captures"))
        .filter("captures > 1")
    )
    records = enriched.filter(F.isnotnull("url"))
    records = records.join(broadcast_if_fits(stage(originals)), "digest", "left")
    write_records(_serialise_records(records), output_dir, ".warc.gz", gzip_level)
    return metadata.filter(F.isnotnull("problem")).select("file", "offset", "problem")


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read the plain or gzipped WARC files at ``path`` into one row per record.

    Returns ``file``, ``offset``, ``record_type``, ``record_id``, ``url``, ``captured_at`` (UTC),
    ``payload_digest``, ``refers_to``, the full ``header`` map with lowercase keys, ``http_head``,
    ``payload`` and ``problem``. Corrupt records are reported as in ``read_arc``.
    """
    header = F.col("header")
    return read_records(spark, path, _parse_records, "map<string, string>").select(
        "file",
        "offset",
        header["warc-type"].alias("record_type"),
        header["warc-record-id"].alias("record_id"),
        header["warc-target-uri"].alias("url"),
        header["warc-date"].try_cast("timestamp_ntz").alias("captured_at"),
        header["warc-payload-digest"].alias("payload_digest"),
        header["warc-refers-to"].alias("refers_to"),
        header,
        "http_head",
        "payload",
        "problem",
    )


def with_originals(records: DataFrame, *columns: str) -> DataFrame:
    """Add an ``original`` struct holding ``columns`` of the record that each row refers to.

    ``records`` should be a materialised table of WARC records.
    """
    referenced_ids = (
        records.select(F.col("refers_to").alias("record_id")).dropna().distinct()
    )
    originals = records.join(referenced_ids, "record_id", "left_semi").select(
        F.col("record_id").alias("refers_to"), F.struct(*columns).alias("original")
    )
    return records.drop("original").join(
        broadcast_if_fits(stage(originals)), "refers_to", "left"
    )


def _with_record_metadata(records: DataFrame) -> DataFrame:
    """Derive each record's id, date, type and payload digest."""
    url, problem = F.col("url"), F.col("problem")
    is_http = url.rlike("(?i)^https?:") & (F.length("http_head") > 0)
    record_type = (
        F.when(url.startswith(FILE_DESCRIPTION), "warcinfo")
        .when(is_http | url.startswith("dns:"), RESPONSE)
        .otherwise("resource")
    )
    content_type = (
        F.when(is_http, "application/http;msgtype=response")
        .when(F.col("content_type").contains("/"), F.col("content_type"))
        .otherwise("application/octet-stream")
    )
    timestamp = F.coalesce(
        F.col("captured_at").cast("string"), F.lit("1970-01-01 00:00:00")
    )
    payload = F.when(is_http, F.col("payload")).otherwise(
        F.concat("http_head", "payload")
    )
    return records.select(
        *("file", "offset", "problem", "url", "ip_address", "precedence"),
        _record_id(F.concat_ws("#", "file", "offset")).alias("record_id"),
        record_type.alias("record_type"),
        F.concat(F.translate(timestamp, " ", "T"), F.lit("Z")).alias("date"),
        content_type.alias("content_type"),
        (is_http & F.isnull(problem)).alias("is_whole_http"),
        F.when(is_http, F.col("http_head")).otherwise(F.lit(b"")).alias("http_head"),
        payload.alias("payload"),
        F.length(payload).alias("payload_bytes"),
        _digest(payload).alias("digest"),
    )


def _record_id(name: Column) -> Column:
    """Return the UUIDv5 of ``name`` in the URL namespace, formatted as a URN."""
    sha1_hex = F.sha1(F.concat(F.lit(uuid.NAMESPACE_URL.bytes), name.cast("binary")))
    variant = F.translate(sha1_hex.substr(17, 1), "0123456789abcdef", "89ab" * 4)
    return F.format_string(
        "<urn:uuid:%s-%s-5%s-%s%s-%s>",
        *(sha1_hex.substr(1, 8), sha1_hex.substr(9, 4), sha1_hex.substr(14, 3)),
        *(variant, sha1_hex.substr(18, 3), sha1_hex.substr(21, 12)),
    )


def _digest(content: Column) -> Column:
    return F.concat(F.lit("sha256:"), F.sha2(content, 256))


def _serialise_records(records: DataFrame) -> DataFrame:
    is_duplicate = F.col("is_whole_http") & (
        F.col("original.record_id") != F.col("record_id")
    )
    records = records.withColumn("original", F.when(is_duplicate, F.col("original")))
    is_revisit = F.isnotnull("original")
    block = F.col("block")
    content = F.when(is_revisit, F.col("http_head")).otherwise(
        F.concat("http_head", "payload")
    )
    is_capture = F.col("record_type") != "warcinfo"
    fields = {
        "WARC-Type": F.when(is_revisit, REVISIT).otherwise(F.col("record_type")),
        "WARC-Record-ID": F.col("record_id"),
        "WARC-Date": F.col("date"),
        "WARC-Target-URI": F.when(is_capture, _escape_uri("url")),
        "WARC-IP-Address": F.when(
            is_capture, F.nullif(F.col("ip_address"), F.lit("0.0.0.0"))
        ),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": F.col("original.record_id"),
        "WARC-Refers-To-Target-URI": _escape_uri("original.url"),
        "WARC-Refers-To-Date": F.col("original.date"),
        "WARC-Truncated": F.when(F.col("problem") == TRUNCATED, "unspecified"),
        "WARC-Payload-Digest": F.when(is_capture, F.col("digest")),
        "WARC-Block-Digest": _digest(block),
        "Content-Type": F.col("content_type"),
        "Content-Length": F.length(block).cast("string"),
    }
    lines = [F.concat(F.lit(f"{name}: "), value) for name, value in fields.items()]
    header = F.concat_ws(_CRLF, F.lit("WARC/1.1"), *lines, F.lit(_CRLF)).cast("binary")
    record = F.concat(header, block, F.lit(2 * _CRLF.encode()))
    return records.withColumn("block", content).select(record.alias("record"))


def _escape_uri(uri_col: str) -> Column:
    return F.replace(
        F.replace(uri_col, F.lit(" "), F.lit("%20")), F.lit("\r"), F.lit("%0D")
    )


def _parse_records(stream: BinaryIO) -> Iterator[tuple]:
    resyncing, position = False, 0
    while first_line := stream.readline(MAX_LINE_BYTES):
        offset = position
        position = position + len(first_line)
        if first_line.isspace():
            continue
        header, name = {}, ""
        if _VERSION_LINE.fullmatch(first_line):
            while line := stream.readline(MAX_LINE_BYTES):
                position += len(line)
                if line.isspace():
                    break
                text = line.decode("utf-8", "replace")
                if text[0] in " \t" and name:
                    header[name] += " " + text.strip()
                else:
                    name, _, value = text.partition(":")
                    header[name := name.lower()] = value.strip()
        if not _LENGTH_PATTERN.fullmatch(header.get("content-length", "")):
            if not resyncing:
                yield offset, None, first_line, "no header"
            resyncing = True
            continue
        length = int(header["content-length"])
        block = read_up_to(stream, length)
        resyncing, position = False, position + len(block)
        yield offset, header, block, TRUNCATED if len(block) < length else None
