"""End-to-end tests for the corpus CLI, using a synthetic page and archive."""

import pytest

from spudcast.llm.cli import main
from spudcast.llm.warc import read_warc
from tests.llm.corpus import documents
from tests.llm.test_archives import HTTP_HEADER, build_arc_records


def test_writes_query_output_and_refuses_to_overwrite(spark, tmp_path):
    pages_df = documents(
        spark, [(1, "u", "<p>Hello")], "page_id bigint, url string, html string"
    )
    input_path = str(tmp_path / "pages.parquet")
    output_path = str(tmp_path / "articles")
    pages_df.write.parquet(input_path)
    with pytest.raises(SystemExit):
        main(["articles", str(tmp_path), input_path])
    main(["articles", str(tmp_path), output_path])
    assert spark.read.parquet(output_path).collect() == [(1, "u", "Hello", 5)]


def test_converts_archives_and_reports_corrupt_records(spark, tmp_path):
    capture = (
        "http://example.org/",
        "19990101000000",
        "text/html",
        HTTP_HEADER + b"Hello world",
    )
    (tmp_path / "old.arc").write_bytes(
        b"".join(build_arc_records(1, capture, capture))[:-7]
    )
    arc_path, warc_path, problems_path = (
        str(tmp_path / name) for name in ("old.arc", "warc", "problems")
    )
    main(["convert", arc_path, warc_path, problems_path])
    responses = read_warc(spark, warc_path).filter("record_type = 'response'").collect()
    assert sorted(row.payload for row in responses) == [b"Hello", b"Hello world"]
    assert [row.problem for row in spark.read.parquet(problems_path).collect()] == [
        "truncated"
    ]
