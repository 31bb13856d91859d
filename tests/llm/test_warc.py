"""Tests for WARC archives: lossless round trips, on-disk format, streaming and corruption handling."""

import base64
import gzip
import hashlib
import random
import tracemalloc
import zlib
from collections import Counter, defaultdict
from datetime import UTC, datetime
from itertools import product

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException

from tests.checks import assert_table, configured, rows_of
from tests.llm.corpus import NO_BROADCAST_CONF, create_test_df
from waymeter.llm import warc

PAGE_SCHEMA = "page_id bigint, url string, html string"
NOON = datetime(2024, 5, 1, 12, tzinfo=UTC)

# Synthetic pages, some of which try to inject header fields or a record boundary.
EDGE_CASE_PAGES = [
    (1, None, None),
    (2, "", ""),
    (3, "http://example.com/a b\r\nContent-Length: 1", "\r\n\r\nWARC/1.1\r\n\r\n\x00"),
    (4, "http://example.com/long", "é" * 400_000),
    *((n, f"http://example.com/{n}", "x" * 999) for n in (5, 6)),
    *((n, f"http://example.com/{n}", "é" * 500) for n in range(7, 40)),
    (40, "data:," + "x" * 2**21, "behind a long url " * 99),
    (-40, "http://example.com/", "behind a long url " * 99),
    *(
        (41 + n, f"http://example.com/{separator}Page-ID:{injected_id}", "forged")
        for n, (separator, injected_id) in enumerate(
            product("\x85\u2028\u2029\n\r\v", ("77", "x"))
        )
    ),
]


def make_warc_record(record_type, block, content_type="text/plain"):
    header = f"WARC/1.0\r\nwarc-type: {record_type}\r\nWARC-Record-ID: <urn:{record_type}>\r\n"
    header += f"content-type: {content_type}\r\ncontent-length:  {len(block)}\r\n\r\n"
    return header.encode() + block + b"\r\n\r\n"


def expected_pages(source_dir):
    """Compute the expected rows in pure Python and assert that the SQL query returns the same rows."""
    pages = pq.read_table(f"{source_dir}/pages.parquet").to_pylist()
    expected = {}
    payloads = {row["page_id"]: (row["html"] or "").encode() for row in pages}
    original_ids = {payloads[page_id]: page_id for page_id in sorted(payloads)}
    for page_id, payload in payloads.items():
        is_revisit = len(payload) >= 1000 and page_id != original_ids[payload]
        expected[page_id] = {
            "payload_bytes": len(payload),
            "payload_digest": hashlib.sha1(payload).hexdigest(),
            "record_type": "revisit" if is_revisit else "response",
            "refers_to": original_ids[payload] if is_revisit else None,
            "intact": True,
        }
    with duckdb.connect() as conn:
        conn.execute(f"CREATE VIEW pages AS FROM '{source_dir}/pages.parquet'")
        sql_rows = pa.table(conn.sql(warc.ARCHIVED_PAGES_SQL)).to_pylist()
    assert_table(sql_rows, "page_id", expected)
    return expected


def test_sample_data_matches_sql(spark, data_dir):
    source_dir = str(data_dir / "sf0.001")
    assert_table(
        warc.archive_pages(spark, source_dir), "page_id", expected_pages(source_dir)
    )


def test_edge_case_pages_match_sql_without_broadcast_joins(spark, tmp_path):
    table = pa.table(list(zip(*EDGE_CASE_PAGES)), names=["page_id", "url", "html"])
    pq.write_table(table, tmp_path / "pages.parquet")
    with configured(spark, NO_BROADCAST_CONF):
        rows = rows_of(
            warc.archive_pages(spark, str(tmp_path), str(tmp_path / "my archives"))
        )
    assert_table(rows, "page_id", expected_pages(tmp_path))
    assert sum(row["refers_to"] == 39 for row in rows) == 32


def test_each_record_is_a_gzip_member_in_warc_format(spark, tmp_path):
    pages_df = create_test_df(
        spark, PAGE_SCHEMA, [(n, f"http://example.com/{n}", "héllo") for n in (1, 2)]
    )
    chunks_df = warc.build_page_chunks(
        pages_df.coalesce(1), NOON, least_revisit_bytes=1, chunk_bytes=2
    )
    (write_summary,) = rows_of(warc.write_archives(chunks_df, str(tmp_path / "out")))
    (file,) = (tmp_path / "out").iterdir()
    assert write_summary["records"] == 2 and file.name.endswith(".warc.gz")

    decompressor = zlib.decompressobj(31)
    revisit = decompressor.decompress(file.read_bytes())
    response = gzip.decompress(decompressor.unused_data)
    headers = []
    for record, payload in ((revisit, b""), (response, "héllo".encode())):
        raw_header, _, block = record.partition(b"\r\n\r\n")
        version, *lines = raw_header.decode().split("\r\n")
        headers.append(dict(line.split(": ", 1) for line in lines))
        assert (
            version == "WARC/1.1"
            and int(headers[-1]["Content-Length"]) == len(block) - 4
        )
        assert block.startswith(b"HTTP/1.1 200") and block.endswith(
            b"\r\n\r\n%b\r\n\r\n" % payload
        )
    digest = base64.b32encode(hashlib.sha1("héllo".encode()).digest()).decode()
    assert {header["WARC-Payload-Digest"] for header in headers} == {f"sha1:{digest}"}
    assert (
        headers[0]["WARC-Refers-To"]
        == headers[1]["WARC-Record-ID"]
        != headers[0]["WARC-Record-ID"]
    )
    assert headers[1]["WARC-Date"] == "2024-05-01T12:00:00Z"


def test_chunks_have_running_digests_and_round_trip(spark, tmp_path):
    payload = random.Random(1).randbytes(2500)
    original = make_warc_record("warcinfo", b"") + make_warc_record("resource", payload)
    original += make_warc_record(
        "response", b"HTTP/1.0 200 OK\r\n\r\n" + payload[:2000], "application/http"
    )
    (tmp_path / "plain.warc").write_bytes(original)
    chunks_df = warc.read_chunks(spark, str(tmp_path), chunk_bytes=1000)
    buffers = defaultdict(bytes)
    rows = rows_of(chunks_df)
    for row in rows:
        assert row["chunk_no"] * 1000 == len(buffers[row["record_id"]])
        buffers[row["record_id"]] += row["data"]
        assert row["bytes_so_far"] == len(buffers[row["record_id"]])
        assert row["sha1_so_far"] == hashlib.sha1(buffers[row["record_id"]]).hexdigest()
    assert list(buffers.values()) == [b"", payload, payload[:2000]]
    assert [row["is_last"] for row in rows] == [True, False, False, True, False, True]

    warc.write_archives(chunks_df, str(tmp_path / "again"))
    (file,) = (tmp_path / "again").iterdir()
    assert gzip.decompress(file.read_bytes()) == original
    with pytest.raises(PythonException, match="out of order"):
        warc.write_archives(chunks_df.filter("chunk_no != 1"), str(tmp_path / "gaps"))
    with pytest.raises(FileExistsError):
        warc.write_archives(chunks_df, str(tmp_path / "again"))


def test_reads_long_and_unusual_third_party_headers(spark, tmp_path):
    http_header = b"HTTP/1.1 200 OK\r\nSet-Cookie: " + b"c" * 2**21 + b"\r\n\r\n"
    record = make_warc_record("response", http_header + b"payload", "application/http")
    injected_header = (
        "\r\nWARC-Target-URI: a\u2028Page-ID: 7\x85WARC-Type: revisit\r\n".encode()
    )
    (tmp_path / "odd.warc").write_bytes(record.replace(b"\r\n", injected_header, 1))
    (row,) = rows_of(
        warc.summarize_records(warc.read_chunks(spark, str(tmp_path)), page="Page-ID")
    )
    assert (row["payload_bytes"], row["record_type"], row["page"]) == (
        7,
        "response",
        None,
    )


def test_read_archived_pages_raises_on_corrupt_archive(spark, tmp_path):
    pages_df = create_test_df(
        spark, PAGE_SCHEMA, [(n, "http://example.com/", f"page {n}") for n in range(3)]
    )
    warc.write_archives(
        warc.build_page_chunks(pages_df.coalesce(1), NOON), str(tmp_path / "out")
    )
    (file,) = (tmp_path / "out").iterdir()
    original = gzip.decompress(file.read_bytes())
    # Deliberately corrupted files.
    for corrupted, expected_error in (
        (original[:-7], "ends within a record"),
        (original.replace(b"page 1", b"page 7"), "digest does not match"),
        (original[: original.rindex(b"WARC/1.1")], "2 records instead of 3"),
    ):
        file.write_bytes(gzip.compress(corrupted))
        with pytest.raises(OSError, match=expected_error):
            warc.read_archived_pages(spark, str(tmp_path / "out"), 3)


def test_streams_large_record_with_bounded_memory(tmp_path):
    size = 64 * 2**20
    (tmp_path / "huge.warc.gz").write_bytes(
        gzip.compress(make_warc_record("resource", bytes(size)), 1)
    )
    tracemalloc.start()
    bytes_read = sum(
        len(row["data"])
        for row in warc.iter_archive_chunks(f"{tmp_path}/huge.warc.gz", 2**18)
    )
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert bytes_read == size and peak < size / 16


def test_reports_corruption_and_preserves_preceding_records(spark, tmp_path):
    # Deliberately corrupted files.
    valid = make_warc_record("metadata", b"fine")
    large = make_warc_record("resource", random.Random(2).randbytes(90_000))
    (tmp_path / "cut.warc").write_bytes(valid + large[:-500])
    (tmp_path / "cut.warc.gz").write_bytes(
        gzip.compress(valid) + gzip.compress(large)[:-500]
    )
    (tmp_path / "junk.warc").write_bytes(valid + b"not a record")
    (tmp_path / "empty.warc").write_bytes(b"")
    bad_digest_record = valid.replace(
        b"\r\n", b"\r\nWARC-Payload-Digest: sha1:" + b"A" * 32 + b"\r\n", 1
    )
    (tmp_path / "wrong.warc").write_bytes(
        bad_digest_record + make_warc_record("revisit", b"")
    )
    rows = rows_of(warc.summarize_records(warc.read_chunks(spark, str(tmp_path), 1000)))
    status_counts = Counter(
        (row["record_type"], row["error"] is None, row["intact"]) for row in rows
    )
    assert status_counts == {
        ("metadata", True, None): 3,
        ("resource", False, None): 2,
        (None, False, None): 1,
        ("metadata", True, False): 1,
        ("revisit", True, None): 1,
    }
    assert [
        row["payload_bytes"] for row in rows if row["record_type"] == "revisit"
    ] == [None]


@pytest.mark.parametrize(
    ("ids", "expected"),
    [
        ([], {}),
        ([None, 1, 1, 2, 2], {(None, None): 1, ("1", "2"): 2, ("2", None): 2}),
    ],
)
def test_empty_input_and_null_or_duplicate_ids(spark, folder, ids, expected):
    pages_df = create_test_df(
        spark,
        PAGE_SCHEMA,
        [(page_id, "http://example.com/", "x" * 1000) for page_id in ids],
    )
    warc.write_archives(warc.build_page_chunks(pages_df, NOON), folder)
    rows = rows_of(
        warc.summarize_records(warc.read_chunks(spark, folder), page="Page-ID")
    )
    assert Counter((row["page"], row["original_page"]) for row in rows) == expected
    assert all(row["intact"] and row["payload_bytes"] == 1000 for row in rows)
