"""Read and write WARC archives (ISO 28500) as chunks, so no stage buffers a whole record.

Each record has one row per payload chunk, and always at least one row:

- ``record_id``, the zero-based ``chunk_no``, and ``is_last``;
- ``head``, the WARC header block, and ``http_head``, the HTTP header preceding the payload;
- ``data``, the chunk's bytes.

Rows read from an archive also include the ``archive`` path, the running payload size and digest
(``bytes_so_far``, ``sha1_so_far``), and ``error``. Tasks stream files through PyArrow filesystems.
"""

import gzip
import hashlib
import io
import re
import sys
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain, count
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from waymeter.execution import checkpoint, measured
from waymeter.functions.sql import aliased_exprs
from waymeter.llm.frames import (
    limit_arrow_batch_size,
    quoted_col,
    read_table,
    text_or_empty,
)
from waymeter.llm.task_files import (
    drafted,
    resolve_filesystem,
    create_output_dir,
    commit_file,
)
from waymeter.sources import files

CHUNK_BYTES = 2**20

_WRITE_COLUMNS = ["record_id", "chunk_no", "is_last", "head", "http_head", "data"]
_READ_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "chunk_no": pa.int64(),
        "is_last": pa.bool_(),
        "head": pa.string(),
        "http_head": pa.binary(),
        "data": pa.binary(),
        "archive": pa.string(),
        "bytes_so_far": pa.int64(),
        "sha1_so_far": pa.string(),
        "error": pa.string(),
    }
)

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_FRAMING_FIELD_PATTERN = re.compile(
    r"(?im)^(content-length|content-type|warc-record-id):\s*(.*\S)"
)
_BATCH_BYTES = 8 * 2**20
_VERSION_PREFIX = b"WARC/"

# Whitespace, plus every character that a reader might treat as a line break.
_SEPARATORS = " \t\n\v\f\r\x1c\x1d\x1e\x85\u2028\u2029"


def get_warc_header(name: str) -> Column:
    """Extract a WARC header value, or null if absent. Only a line feed starts a new field."""
    pattern = rf"(?i)\n{re.escape(name)}:[ \t]*(?:\r?\n[ \t]+)?([^\r\n]*)"
    return F.nullif(F.trim(F.regexp_extract("head", pattern, 1)), F.lit(""))


def build_page_chunks(
    pages: DataFrame,
    captured_at: datetime,
    least_revisit_bytes: int = 1000,
    chunk_bytes: int = CHUNK_BYTES,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Build one chunked record per page, with its HTML as the payload and its id as ``Page-ID``.

    Identical payloads of at least ``least_revisit_bytes`` are deduplicated: the page with the
    largest id becomes a response and the rest become revisits of it, stored without a payload.
    Pages without an id are always responses. Null HTML becomes an empty payload, and a null or
    empty URL becomes ``about:blank``. URLs may have any length; their whitespace and line
    separators are percent-encoded. Duplicate rows produce duplicate records with the same id.
    """
    target_uri = F.coalesce(
        F.nullif(quoted_col(url_column).cast("string"), F.lit("")), F.lit("about:blank")
    )
    hashed_pages = pages.select(
        quoted_col(id_column).alias("id"),
        _sanitize_header_value(target_uri).alias("url"),
        text_or_empty(html_column).cast("binary").alias("payload"),
    ).selectExpr("*", "length(payload) AS size", "sha1(payload) AS digest")
    originals = (
        hashed_pages.where(f"size >= {least_revisit_bytes} AND id IS NOT NULL")
        .groupBy("digest")
        .agg(*aliased_exprs(original="max(struct(id, url))", pages="count(*)"))
    )
    duplicate_digests = measured(originals.where("pages > 1").drop("pages"))
    records = duplicate_digests.join_to(
        hashed_pages, "digest", "id", "left"
    ).withColumns(
        {
            "is_revisit": F.expr("coalesce(id < original.id, false)"),
            "record_id": _build_record_id("id", "url"),
            "http_head": F.format_string(_HTTP_HEADER_TEMPLATE, "size").cast("binary"),
        }
    )
    stored_bytes = F.expr("if(is_revisit, 0, size)")
    with_headers = records.withColumns(
        {"stored": stored_bytes, "head": _build_warc_header(captured_at, stored_bytes)}
    )
    last_chunk_no = f"greatest(stored - 1, 0) DIV {chunk_bytes}"
    return with_headers.selectExpr(
        "*", f"explode(sequence(0L, {last_chunk_no})) AS chunk_no"
    ).selectExpr(
        "record_id",
        "chunk_no",
        f"chunk_no = {last_chunk_no} AS is_last",
        "head",
        "http_head",
        f"substring(payload, chunk_no * {chunk_bytes} + 1, least(stored, {chunk_bytes})) AS data",
    )


def write_archives(
    chunks: DataFrame, output_dir: str, compression_level: int = 3
) -> DataFrame:
    """Write each partition as a ``.warc.gz`` file in a new directory, one gzip member per record.

    A record's chunks must be contiguous and ordered, as returned by ``build_page_chunks`` and
    ``read_chunks``. Files get their final name only once complete, so a retried task overwrites
    its own output. Returns each ``archive`` with its ``records`` count. Empty input writes no files.
    """
    spark = chunks.sparkSession
    location = create_output_dir(spark, output_dir)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        if (first_row := next(rows, None)) is None:
            return
        filename = f"part-{TaskContext.get().partitionId():06d}.warc.gz"
        with drafted(location) as (temp_file, stream):
            record_count = _write_records(
                chain([first_row], rows), stream, compression_level
            )
        commit_file(location, temp_file, filename)
        yield pa.record_batch(
            {"archive": [f"{location}/{filename}"], "records": [record_count]}
        )

    limit_arrow_batch_size(spark)
    return checkpoint(
        chunks.select(_WRITE_COLUMNS).mapInArrow(
            write_partition, "archive string, records bigint"
        )
    )


def read_chunks(
    spark: SparkSession, input_dir: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read all ``.warc`` and ``.warc.gz`` files under a directory as chunks, one task per file.

    Payloads are returned as stored, without HTTP decoding, and headers are never truncated.
    For a truncated or corrupt file, the last row describes the failure in ``error``.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for archive in (
            path for batch in batches for path in batch["path"].to_pylist()
        ):
            for row in iter_archive_chunks(archive, chunk_bytes):
                rows.append(row)
                buffered_bytes += sum(
                    len(row.get(name, "")) for name in ("head", "http_head", "data")
                )
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _READ_SCHEMA)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, _READ_SCHEMA)

    archive_files = spark.read.load(
        input_dir,
        "binaryFile",
        pathGlobFilter="*.{warc,warc.gz}",
        recursiveFileLookup=True,
    )
    return archive_files.select("path").mapInArrow(
        read_partition, from_arrow_schema(_READ_SCHEMA)
    )


def iter_archive_chunks(archive: str, chunk_bytes: int) -> Iterator[dict]:
    """Stream a gzipped or uncompressed archive, keeping one chunk in memory at a time."""
    filesystem, path = resolve_filesystem(archive)
    with io.BufferedReader(
        filesystem.open_input_stream(path, compression=None), 2**20
    ) as raw:
        stream = gzip.GzipFile(fileobj=raw) if raw.peek(2)[:2] == b"\x1f\x8b" else raw
        pending_row = {"chunk_no": 0}
        try:
            for row in _read_records(stream, chunk_bytes):
                yield row | {"archive": archive}
                pending_row = {"chunk_no": 0}
                if not row["is_last"]:
                    pending_row = row | {"chunk_no": row["chunk_no"] + 1, "data": b""}
        except (ValueError, EOFError, gzip.BadGzipFile, zlib.error) as error:
            yield pending_row | {
                "archive": archive,
                "is_last": True,
                "error": str(error),
            }


def summarize_records(chunks: DataFrame, **headers: str) -> DataFrame:
    """Return one row per record read, with the size and hex SHA-1 of its full payload.

    Revisits take both values from the referenced record, or null if it is not in ``chunks``.
    ``intact`` indicates whether the computed digest matches the declared one, and is null if no
    SHA-1 is declared. Each ``name="Field"`` argument adds that header as column ``name`` and, for
    revisits, the original record's value as ``original_<name>``.
    """
    record_type = get_warc_header("WARC-Type")
    records = checkpoint(
        chunks.where("is_last").select(
            "archive",
            "record_id",
            "error",
            record_type.alias("record_type"),
            F.when(record_type == "revisit", get_warc_header("WARC-Refers-To")).alias(
                "original_id"
            ),
            F.upper(get_warc_header("WARC-Payload-Digest")).alias("declared"),
            F.struct(
                "bytes_so_far",
                "sha1_so_far",
                *(get_warc_header(v).alias(k) for k, v in headers.items()),
            ).alias("own"),
        )
    )
    referenced_ids = records.select("original_id").dropna().distinct()
    complete_records = records.where("error IS NULL AND record_type != 'revisit'")
    originals = complete_records.groupBy(F.col("record_id").alias("original_id")).agg(
        *aliased_exprs(original="max(own)")
    )
    resolved = measured(originals.join(referenced_ids, "original_id", "semi")).join_to(
        records, "original_id", "record_id", "left"
    )
    payload = F.expr("if(record_type = 'revisit', original, own)")
    digest = payload["sha1_so_far"]
    digest_matches = F.substr("declared", F.lit(6)).isin(
        _hex_to_base32(digest), F.upper(digest)
    )
    return resolved.select(
        "archive",
        "record_id",
        "record_type",
        "original_id",
        payload["bytes_so_far"].alias("payload_bytes"),
        digest.alias("payload_digest"),
        F.when(F.col("declared").startswith("SHA1:"), digest_matches).alias("intact"),
        "error",
        *(F.col("own")[name].alias(name) for name in headers),
        *(F.col("original")[name].alias(f"original_{name}") for name in headers),
    )


def archive_pages(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write all pages to ``output`` as WARC files, then read them back and return a summary."""
    output_dir = files.resolve_output_dir(spark, output)
    chunks = build_page_chunks(read_table(spark, source, "pages"), datetime.now(UTC))
    (written_count,) = (
        write_archives(chunks, output_dir).selectExpr("nvl(sum(records), 0)").first()
    )
    return read_archived_pages(spark, output_dir, written_count)


def read_archived_pages(
    spark: SparkSession, input_dir: str, expected_count: int
) -> DataFrame:
    """Summarize archived pages, raising ``OSError`` on corruption or a record count mismatch."""
    records = summarize_records(read_chunks(spark, input_dir), page="Page-ID")
    error_expr = "archive || ': ' || nvl(error, if(intact, NULL, 'A payload digest does not match.'))"
    actual_count, error_message = records.selectExpr(
        "count(*)", f"min({error_expr})"
    ).first()
    if error_message or actual_count != expected_count:
        raise OSError(
            error_message
            or f"{input_dir} holds {actual_count} records instead of {expected_count}."
        )
    return records.selectExpr(
        "bigint(page) AS page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "bigint(original_page) AS refers_to",
        "intact",
    )


ARCHIVED_PAGES_SQL = """
WITH digested AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
           sha1(coalesce(html, '')) AS payload_digest
    FROM pages
), judged AS (
    SELECT *, max(page_id) OVER (PARTITION BY payload_digest) AS original,
           payload_bytes >= 1000 AND page_id < original AS is_revisit
    FROM digested
)
SELECT page_id, payload_bytes, payload_digest,
       CASE WHEN is_revisit THEN 'revisit' ELSE 'response' END AS record_type,
       CASE WHEN is_revisit THEN original END AS refers_to, true AS intact
FROM judged
"""


def _sanitize_header_value(value: Column) -> Column:
    for character in _SEPARATORS:
        value = F.replace(value, F.lit(character), F.lit(quote(character)))
    return value


def _build_record_id(id_column: str, url_column: str) -> Column:
    """Build a name-based UUID, so a revisit can reference its original without a record lookup."""
    name_hash = F.md5(
        F.concat_ws(" ", F.col(id_column).cast("string"), url_column, "digest")
    )
    return F.regexp_replace(
        name_hash, "(.{8})(.{4}).(...).(...)(.+)", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _hex_to_base32(sha1_hex: Column) -> Column:
    groups = (
        F.lpad(F.conv(sha1_hex.substr(start, 10), 16, 32), 8, "0")
        for start in (1, 11, 21, 31)
    )
    digits = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
    alphabet = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
    return F.translate(F.concat(*groups), digits, alphabet)


def _build_warc_header(captured_at: datetime, stored_bytes: Column) -> Column:
    date = F.lit(f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}")
    is_revisit = F.col("is_revisit")
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": F.col("record_id"),
        "WARC-Date": date,
        "WARC-Target-URI": F.col("url"),
        "WARC-Payload-Digest": F.concat(
            F.lit("sha1:"), _hex_to_base32(F.col("digest"))
        ),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": F.when(
            is_revisit, _build_record_id("original.id", "original.url")
        ),
        "WARC-Refers-To-Target-URI": F.when(is_revisit, F.col("original.url")),
        "WARC-Refers-To-Date": F.when(is_revisit, date),
        "Page-ID": _sanitize_header_value(F.col("id").cast("string")),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": (F.length("http_head") + stored_bytes).cast("string"),
    }
    lines = (F.concat(F.lit(f"{name}: "), value) for name, value in fields.items())
    return F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines, F.lit("\r\n"))


def _write_records(
    rows: Iterator[tuple], stream: BinaryIO, compression_level: int
) -> int:
    record_count, expected_chunk = 0, None
    for record_id, chunk_no, is_last, warc_header, http_header, data in rows:
        if warc_header is None or (record_id, chunk_no) != (
            expected_chunk or (record_id, 0)
        ):
            raise ValueError(
                f"The chunks of record {record_id} are damaged or out of order."
            )
        if chunk_no == 0:
            compressor = zlib.compressobj(compression_level, wbits=31)
            remaining_bytes = int(
                _parse_framing_fields(warc_header)["content-length"]
            ) - len(http_header)
            stream.write(compressor.compress(warc_header.encode() + http_header))
        stream.write(compressor.compress(data))
        remaining_bytes = remaining_bytes - len(data)
        expected_chunk = (record_id, chunk_no + 1)
        if is_last and not remaining_bytes:
            stream.write(compressor.compress(b"\r\n\r\n") + compressor.flush())
            record_count = record_count + 1
            expected_chunk = None
    if expected_chunk:
        raise ValueError(
            f"The chunks of record {expected_chunk[0]} are damaged or out of order."
        )
    return record_count


def _parse_framing_fields(warc_header: str) -> dict[str, str]:
    return {
        name.lower(): value
        for name, value in _FRAMING_FIELD_PATTERN.findall(warc_header)
    }


def _read_header(stream: BinaryIO, max_bytes: int) -> bytes:
    """Read up to and including the first empty line, stopping after at most ``max_bytes``."""
    lines = []
    while line := stream.readline(max_bytes):
        lines.append(line)
        max_bytes -= len(line)
        if line in (b"\r\n", b"\n"):
            break
    return b"".join(lines)


def _read_records(stream: BinaryIO, chunk_bytes: int) -> Iterator[dict]:
    while prefix := stream.readline(len(_VERSION_PREFIX) + 1):
        if prefix.isspace():
            continue
        if not prefix.startswith(_VERSION_PREFIX):
            raise ValueError("A record does not begin with a WARC version.")
        warc_header = (prefix + _read_header(stream, sys.maxsize)).decode(
            errors="replace"
        )
        fields = _parse_framing_fields(warc_header)
        if not (
            warc_header.endswith(("\n\r\n", "\n\n"))
            and fields.get("content-length", "").isdigit()
        ):
            raise ValueError("A record lacks a complete WARC header.")
        remaining_bytes = int(fields["content-length"])
        http_header = b""
        if fields.get("content-type", "").lower().startswith("application/http"):
            http_header = _read_header(stream, remaining_bytes)
        payload_bytes = remaining_bytes = remaining_bytes - len(http_header)
        digest = hashlib.sha1()
        for chunk_no in count():
            data = stream.read(read_size := min(remaining_bytes, chunk_bytes))
            remaining_bytes -= len(data)
            digest.update(data)
            yield {
                "record_id": fields.get("warc-record-id"),
                "chunk_no": chunk_no,
                "is_last": not remaining_bytes,
                "head": warc_header,
                "http_head": http_header,
                "data": data,
                "bytes_so_far": payload_bytes - remaining_bytes,
                "sha1_so_far": digest.hexdigest(),
            }
            if len(data) < read_size:
                raise EOFError("The archive ends within a record.")
            if not remaining_bytes:
                break
