import base64
import gzip
import hashlib
import io
import tracemalloc
from datetime import UTC, datetime
from itertools import repeat

import pytest

from panelkit.llm import jobs, warc
from panelkit.llm.tables import load
from panelkit.llm.warc_format import read_records, build_record_headers, write_record
from tests.llm.support import EDGE_CASE_TEXTS, random_text, with_clashing_columns
from tests.support import assert_rows_equal

SCHEMA = "page_id long, url string, html string"
METADATA_COLUMNS = (
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "original_page_id",
)


def digest(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def reference_records(pages, min_revisit_bytes=0):
    records, first_id_by_payload = [], {}
    for page_id, _, html in sorted(pages, key=lambda page: (page[0] is None, page[0])):
        payload = (html or "").encode()
        original_id = first_id_by_payload.setdefault(payload, page_id)
        is_revisit = original_id != page_id and len(payload) >= min_revisit_bytes
        type_fields = ("revisit", original_id) if is_revisit else ("response", None)
        records.append((page_id, len(payload), digest(payload), *type_fields))
    return records


@pytest.mark.parametrize("min_revisit_bytes", [0, 4])
def test_writes_edge_case_pages_as_response_and_revisit_records(
    spark, tmp_path, any_size, min_revisit_bytes
):
    # The last text is crafted to look like the start of another record.
    texts = [*EDGE_CASE_TEXTS, "x\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"]
    urls = [None, "", "http://é.example/a b\r\nWARC-Type: revisit"]
    rows = [(key, urls[key % 3], text) for key, text in enumerate(texts * 2)]
    rows += [
        (None, None, "one"),
        (None, None, "alone"),
        (-5, "u", "twice"),
        (-5, "u", "twice"),
    ]
    pages = with_clashing_columns(spark.createDataFrame(rows[::-1], SCHEMA))
    archives = warc.write_archives(
        pages, str(tmp_path), min_revisit_bytes, chunk_bytes=7
    )
    metadata = warc.describe_records(warc.read_chunks(archives, chunk_bytes=5))
    assert_rows_equal(
        metadata.select(*METADATA_COLUMNS), reference_records(rows, min_revisit_bytes)
    )


def test_splits_large_payload_into_chunks_with_running_digests(spark, tmp_path):
    html = "é" + random_text(1, 200_000)
    pages = spark.createDataFrame([(1, "http://example.org/", html)], SCHEMA)
    archives = warc.write_archives(pages, str(tmp_path))
    chunks = warc.read_chunks(archives).orderBy("chunk_number").collect()
    assert b"".join(chunk.data for chunk in chunks) == html.encode()
    assert [chunk.is_last for chunk in chunks] == [False] * (len(chunks) - 1) + [True]
    assert len({chunk.record_id for chunk in chunks}) == 1 < len(chunks)
    for chunk in chunks:
        assert len(chunk.data) <= warc.CHUNK_BYTES
        assert chunk.digest == digest(html.encode()[: chunk.end_offset])


def test_streams_large_record_with_bounded_memory():
    stream, megabyte = io.BytesIO(), bytes(2**20)
    tracemalloc.start()
    write_record(
        stream, build_record_headers({}, 2**27, 2**27), repeat(megabyte, 2**7), 6
    )
    stream.seek(0)
    end_offsets = [row["end_offset"] for row in read_records(gzip.open(stream), 2**20)]
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert end_offsets[-1] == 2**27 and peak_bytes < 2**23


def test_archive_is_standard_gzipped_warc(spark, tmp_path):
    pages = spark.createDataFrame(
        [(1, "http://a/", "hi"), (2, "http://b/", "hi")], SCHEMA
    )
    warc.write_archives(
        pages.coalesce(1), str(tmp_path), date=datetime(2020, 1, 2, tzinfo=UTC)
    )
    (archive,) = tmp_path.glob("*.warc.gz")
    _, response, revisit = (
        gzip.decompress(archive.read_bytes()).decode().split("WARC/1.1\r\n")
    )
    header, block = response.split("\r\n\r\n", 1)
    fields = dict(line.split(": ", 1) for line in header.split("\r\n"))
    assert fields["WARC-Date"] == "2020-01-02T00:00:00Z"
    assert fields["WARC-Payload-Digest"] == f"sha1:{digest(b'hi')}"
    assert int(fields["Content-Length"]) == len(block) - 4 and block.endswith(
        "\r\n\r\nhi\r\n\r\n"
    )
    assert (
        f"WARC-Refers-To: {fields['WARC-Record-ID']}\r\n" in revisit
        and "\nhi" not in revisit
    )
    with pytest.raises(FileExistsError):
        warc.write_archives(pages, str(tmp_path))


def test_reads_third_party_archives_and_reports_corrupt_file(spark, tmp_path):
    # A synthetic archive, read intact and then corrupted in three ways.
    intact = (
        b"WARC/1.0\r\nwarc-type: warcinfo\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
        b"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Target-URI:\r\n  http://a/\r\n"
        b"WARC-Payload-Digest: sha1:%s\r\nContent-Length: 4\r\n\r\nbody\r\n\r\n"
    ) % digest(b"body").encode()

    def read_archive(content):
        (tmp_path / "other.warc").write_bytes(content)
        archives = spark.createDataFrame([(f"{tmp_path}/other.warc",)], "path string")
        return warc.read_chunks(archives).select("record_type", "url", "data").collect()

    assert read_archive(intact) == [
        ("warcinfo", None, b"abc"),
        ("resource", "http://a/", b"body"),
    ]
    for corrupted in (
        intact[:-6],
        intact.replace(b"body", b"bold"),
        gzip.compress(intact)[:-20],
    ):
        with pytest.raises(Exception, match="other.warc is damaged"):
            read_archive(corrupted)


def test_empty_input_writes_no_archives(spark, tmp_path):
    archives = warc.write_archives(spark.createDataFrame([], SCHEMA), str(tmp_path))
    assert warc.describe_records(warc.read_chunks(archives)).collect() == []


def test_job_returns_metadata_for_every_page(spark, data_dir):
    pages = load(spark, data_dir, "pages").collect()
    assert_rows_equal(jobs.page_archives(spark, data_dir), reference_records(pages))
