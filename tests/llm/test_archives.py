"""Tests for ARC and WARC handling on synthetic archives, some deliberately corrupted."""

import gzip
import hashlib
import uuid
import zlib
from collections import Counter
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from spudcast.llm.arc import read_arc
from spudcast.llm.archive_files import http_header
from spudcast.llm.warc import convert_to_warc, read_warc, with_originals
from tests.llm.corpus import with_conflicting_columns

HTTP_HEADER = b"HTTP/1.0 200 OK\r\nServer: caf\xe9\r\n\r\n"
# Every byte value, plus lines that look like the start of an ARC or WARC record.
ADVERSARIAL_PAYLOAD = (
    bytes(range(256))
    + b"\nhttp://x/ 1.1.1.1 19990101000000 text/html 5\n\r\n\r\nWARC/1.0\r\n"
)


def build_arc_records(version: int, *records: tuple) -> list[bytes]:
    v2_fields = " 200 abc - 0 old.arc" if version == 2 else ""
    file_header = (
        "filedesc://old.arc",
        "19960923142103",
        "text/plain",
        b"%d 0 Tests\nURL\n" % version,
    )
    return [
        f"{url} 192.0.2.7 {date} {content_type}{v2_fields} {len(block)}\n".encode()
        + block
        + b"\n"
        for url, date, content_type, block in (file_header, *records)
    ]


def read_gzip_members(folder: Path) -> list[tuple[dict, bytes]]:
    """Parse one WARC record per gzip member, skipping the empty member after a huge record."""
    records = []
    for path in folder.glob("*.warc.gz"):
        remaining = path.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(31)
            header, _, block = decompressor.decompress(remaining).partition(b"\r\n\r\n")
            remaining = decompressor.unused_data
            if not header and len(records[-1][1]) >= 2**24:
                continue
            version, *lines = header.decode().split("\r\n")
            fields = dict(line.split(": ", 1) for line in lines)
            assert (
                version == "WARC/1.1"
                and block[int(fields["Content-Length"]) :] == b"\r\n\r\n"
            )
            records.append((fields, block[:-4]))
    return records


def digest(content: bytes) -> str:
    return f"sha256:{hashlib.sha256(content).hexdigest()}"


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("archive")
    (folder / "arc").mkdir()
    v1_records = build_arc_records(
        1,
        (
            "http://a/late copy",
            "20010101000000",
            "text/html; charset=x",
            HTTP_HEADER + ADVERSARIAL_PAYLOAD,
        ),
        ("http://a/short", "19990102", "text/html", HTTP_HEADER + b"x" * 99),
        ("http://a/empty", "19991340000000", "no-type", HTTP_HEADER),
        ("dns:a", "19990101000000", "text/dns", b"a. IN A 192.0.2.7"),
        ("ftp://a/file", "19990101000000", "no-type", ADVERSARIAL_PAYLOAD),
    )
    v2_records = build_arc_records(
        2,
        (
            "http://b/é",
            "19990404023000",
            "text/html",
            HTTP_HEADER + ADVERSARIAL_PAYLOAD,
        ),
        ("http://b/short", "19990101000000", "text/html", HTTP_HEADER + b"x" * 99),
        *[("http://b/tie", "19990101000000", "text/html", HTTP_HEADER + b"x" * 100)]
        * 3,
        (
            "http://b/huge",
            "19990101000000",
            "text/html",
            HTTP_HEADER + bytes(17 * 2**20),
        ),
    )
    (folder / "arc/one.arc").write_bytes(b"".join(v1_records))
    (folder / "arc/two.arc.gz").write_bytes(b"".join(map(gzip.compress, v2_records)))
    records_df = with_conflicting_columns(
        read_arc(spark, str(folder / "arc")), "digest", "original", "date"
    )
    assert convert_to_warc(records_df, str(folder / "warc")).collect() == []
    return folder


def test_parses_arc_headers_by_version(spark, archive):
    records_df = read_arc(spark, str(archive / "arc")).withColumn(
        "server", http_header("SERVER")
    )
    by_url = {
        row.url: row for row in records_df.filter("declared_length < 1000").collect()
    }
    v1_row = by_url["http://a/late copy"]
    v2_row = by_url["http://b/é"]
    assert (v1_row.version, v1_row.content_type, v1_row.status) == (
        1,
        "text/html; charset=x",
        None,
    )
    assert (v2_row.version, v2_row.status, v2_row.checksum, v2_row.location) == (
        2,
        200,
        "abc",
        None,
    )
    assert (v2_row.captured_at, v2_row.server) == (datetime(1999, 4, 4, 2, 30), "café")
    assert (
        v1_row.payload == v2_row.payload == ADVERSARIAL_PAYLOAD
        and v1_row.http_head == HTTP_HEADER
    )


def test_warc_records_have_types_dates_ids_and_digests(spark, archive):
    members = read_gzip_members(archive / "warc")
    type_counts = Counter(fields["WARC-Type"] for fields, _ in members)
    assert type_counts == {"warcinfo": 2, "response": 7, "revisit": 3, "resource": 1}
    assert all(
        fields["WARC-Block-Digest"] == digest(block) for fields, block in members
    )
    file_offsets = (
        read_arc(spark, str(archive / "arc")).select("file", "offset").collect()
    )
    expected_ids = [
        uuid.uuid5(uuid.NAMESPACE_URL, f"{file}#{offset}")
        for file, offset in file_offsets
    ]
    assert {fields["WARC-Record-ID"] for fields, _ in members} == {
        f"<{uid.urn}>" for uid in expected_ids
    }

    by_url = {
        fields.get("WARC-Target-URI"): (fields, block) for fields, block in members
    }
    (original, original_block), (revisit, revisit_block) = (
        by_url["http://b/é"],
        by_url["http://a/late%20copy"],
    )
    assert (original_block, revisit_block, revisit["WARC-Type"]) == (
        HTTP_HEADER + ADVERSARIAL_PAYLOAD,
        HTTP_HEADER,
        "revisit",
    )
    assert revisit["WARC-Refers-To"] == original["WARC-Record-ID"]
    assert (
        revisit["WARC-Refers-To-Date"]
        == original["WARC-Date"]
        == "1999-04-04T02:30:00Z"
    )
    assert (
        revisit["WARC-Payload-Digest"]
        == original["WARC-Payload-Digest"]
        == digest(ADVERSARIAL_PAYLOAD)
    )
    assert by_url["http://a/short"][0]["WARC-Date"] == "1999-01-02T00:00:00Z"
    assert by_url["http://a/empty"][0]["WARC-Date"] == "1970-01-01T00:00:00Z"
    assert by_url["ftp://a/file"][0]["Content-Type"] == "application/octet-stream"


def test_round_trip_preserves_payloads(spark, archive, without_broadcasts):
    records_df = with_originals(read_warc(spark, str(archive / "warc")), "payload")
    actual_df = records_df.select(
        F.md5(F.coalesce("original.payload", "payload")), "http_head", "problem"
    )
    expected_df = read_arc(spark, str(archive / "arc")).select(
        F.md5("payload"), "http_head", "problem"
    )
    assert Counter(actual_df.collect()) == Counter(expected_df.collect())


def test_reports_corruption_and_converts_readable_records(spark, tmp_path):
    file_header, page = build_arc_records(
        1, ("http://a/", "19990101000000", "text/html", HTTP_HEADER + b"x" * 200)
    )
    (tmp_path / "arc").mkdir()
    (tmp_path / "arc/gap.arc").write_bytes(
        file_header + b"stray\nbytes\n" + page + page[:-50]
    )
    (tmp_path / "arc/cut.arc.gz").write_bytes(
        gzip.compress(file_header) + gzip.compress(page)[:30]
    )
    problems_df = convert_to_warc(
        read_arc(spark, str(tmp_path / "arc")), str(tmp_path / "warc")
    )
    assert {(Path(row.file).name, *row[1:]) for row in problems_df.collect()} == {
        ("gap.arc", len(file_header), "no header"),
        ("gap.arc", len(file_header) + 12 + len(page), "truncated"),
        ("cut.arc.gz", None, "damaged gzip"),
    }
    members = read_gzip_members(tmp_path / "warc")
    pages = [
        (fields.get("WARC-Truncated"), block.count(b"x")) for fields, block in members
    ]
    assert Counter(pages) == {(None, 0): 2, (None, 200): 1, ("unspecified", 151): 1}


def test_parses_third_party_warc_files_leniently(spark, tmp_path):
    record = b"WARC/1.0\nwarc-type: metadata\nX-Note: one\n two\nContent-Length: 4\n\nbody\n\n"
    (tmp_path / "other.warc").write_bytes(record + b"WARC/1.0\n\njunk\n" + record[:-4])
    valid, malformed, truncated = (
        read_warc(spark, str(tmp_path)).orderBy("offset").collect()
    )
    assert (valid.record_type, valid.payload) == ("metadata", b"body")
    assert valid.header["x-note"] == "one two"
    assert (malformed.problem, truncated.problem, truncated.payload) == (
        "no header",
        "truncated",
        b"bo",
    )


def test_converts_empty_archive_and_refuses_to_overwrite(spark, tmp_path):
    (tmp_path / "arc").mkdir()
    records_df = read_arc(spark, str(tmp_path / "arc"))
    convert_to_warc(records_df, str(tmp_path / "warc"))
    assert read_warc(spark, str(tmp_path / "warc")).count() == 0
    with pytest.raises(AnalysisException, match="already exists"):
        convert_to_warc(records_df, str(tmp_path / "warc"))
