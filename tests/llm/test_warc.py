"""Round-trip tests for pages stored in deduplicated WARC archives."""

import gzip
import zlib
from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException, PythonException

from covermill.llm.warc import read_archives, write_archives
from covermill.llm.warc_records import WarcError
from tests.llm.conftest import with_clashing_columns
from tests.llm.texts import EDGE_CASE_TEXTS, random_text


@pytest.fixture
def archive(spark, tmp_path):
    """Return a function that archives (id, url, html) rows and returns the output directory."""

    def write_pages(rows, **options):
        pages_df = spark.createDataFrame(rows, "page_id long, url string, html string")
        write_archives(
            with_clashing_columns(pages_df), f"{tmp_path}/web pages", **options
        )
        return f"{tmp_path}/web pages"

    return write_pages


def list_files(archive_dir):
    return sorted(Path(archive_dir, "files").iterdir())


def read_gzip_members(file):
    remaining = file.read_bytes()
    while remaining:
        decompressor = zlib.decompressobj(wbits=31)
        yield decompressor.decompress(remaining)
        remaining = decompressor.unused_data


def test_payloads_round_trip_and_are_deduplicated(spark, archive, salted_joins):
    # The last page is crafted to look like the start of another WARC record.
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(300_000, 0),
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n",
    ]
    html_by_id = dict(enumerate([*texts, *texts, *["<p>hot</p>"] * 300]))
    pages = [
        (page_id, f"http://a.example/{page_id}", text)
        for page_id, text in html_by_id.items()
    ]
    archive_dir = archive(pages, max_file_bytes=9_000)
    max_id_by_payload = {
        (text or "").encode(): page_id for page_id, text in html_by_id.items()
    }
    rows = read_archives(spark, archive_dir).collect()
    assert sorted(row.page_id for row in rows) == list(html_by_id)
    for row in rows:
        assert row.payload == (html_by_id[row.page_id] or "").encode()
        assert row.payload_bytes == len(row.payload)
        response_id = max_id_by_payload[row.payload]
        expected = (
            ("response", None)
            if row.page_id == response_id
            else ("revisit", response_id)
        )
        assert (row.record_type, row.refers_to) == expected
    assert len(list_files(archive_dir)) > 8
    content = b"".join(
        gzip.decompress(file.read_bytes()) for file in list_files(archive_dir)
    )
    assert content.count(b"<p>hot") == 1


def test_revisit_record_headers(archive):
    rows = [(1, "http://a.example/é x\r\nEvil: 1", "abc"), (2, None, "abc")]
    archive_dir = archive(rows, written_at=datetime(2020, 1, 2, 3, 4, 5, tzinfo=UTC))
    headers_by_type = {}
    for member in (
        member for file in list_files(archive_dir) for member in read_gzip_members(file)
    ):
        header, block = member.split(b"\r\n\r\n", 1)
        version, *lines = header.decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        assert version == "WARC/1.1" and len(block) == int(fields["Content-Length"]) + 4
        headers_by_type[fields["WARC-Type"]] = fields
    response = headers_by_type["response"]
    revisit = headers_by_type["revisit"]
    assert revisit["WARC-Target-URI"] == "http://a.example/%C3%A9%20x%0D%0AEvil:%201"
    assert revisit["WARC-Payload-Digest"] == "sha1:VGMT4NSHA2AWVOR6EVYXQUGCNSONBWE5"
    assert (
        revisit["WARC-Refers-To"]
        == response["WARC-Record-ID"]
        != revisit["WARC-Record-ID"]
    )
    assert (
        revisit["WARC-Refers-To-Target-URI"]
        == response["WARC-Target-URI"]
        == "urn:page:2"
    )
    assert (
        revisit["WARC-Refers-To-Date"]
        == response["WARC-Date"]
        == "2020-01-02T03:04:05Z"
    )


def test_handles_small_payloads_null_ids_and_duplicate_rows(spark, archive):
    rows = [
        (1, "u", "ab"),
        (2, "u", "ab"),
        *[(i, "u", "long") for i in (None, 3, 3, 4, 4)],
    ]
    result_df = read_archives(
        spark, archive(rows, min_payload_bytes=3), with_payloads=False
    )
    expected = [
        (None, None),
        (1, None),
        (2, None),
        (3, 4),
        (3, 4),
        (4, None),
        (4, None),
    ]
    assert (
        result_df.select("page_id", "refers_to").sort("page_id").collect() == expected
    )


def test_ignores_orphaned_files_and_rejects_overwriting_completed_archive(
    spark, archive
):
    archive_dir = archive([(1, "u", "page")])
    Path(archive_dir, "files", "left-over.warc.gz").write_bytes(
        list_files(archive_dir)[0].read_bytes()
    )
    with pytest.raises(AnalysisException, match="already exists"):
        archive([(2, "u", "other")])
    assert read_archives(spark, archive_dir).count() == 1


def test_detects_corrupted_payload(spark, archive):
    archive_dir = archive([(1, "u", "right")])
    (file,) = list_files(archive_dir)
    # Simulate corruption by modifying the stored payload.
    file.write_bytes(
        gzip.compress(gzip.decompress(file.read_bytes()).replace(b"right", b"wrong"))
    )
    with pytest.raises(PythonException, match="damaged payload"):
        read_archives(spark, archive_dir)


def test_detects_missing_response_record(spark, archive):
    archive_dir = archive([(1, "u", "same"), (2, "u", "same")])
    for file in list_files(archive_dir):
        non_response_members = [
            member
            for member in read_gzip_members(file)
            if b"WARC-Type: response" not in member
        ]
        file.write_bytes(gzip.compress(b"".join(non_response_members)))
    with pytest.raises(WarcError, match="does not hold"):
        read_archives(spark, archive_dir)


def test_empty_input(spark, archive):
    assert read_archives(spark, archive([])).collect() == []
