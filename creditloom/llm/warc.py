"""Read and write WARC 1.1 archives, deduplicating payloads with revisit records.

Each record is a separate gzip member, so an index can locate it by offset and length. Tasks stream
the files through Arrow filesystems and keep one batch of records in memory at a time.
"""

from __future__ import annotations

import base64
import hashlib
import itertools
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    equal_null,
    lit,
    sha2,
    struct,
    timestamp_seconds,
)
from pyspark.sql.pandas.types import from_arrow_schema

from creditloom.llm.distributed import stored
from creditloom.operators.joins import LookupTable
from creditloom.storage import files

RESPONSE, REVISIT = "response", "revisit"
ARCHIVE_BYTES = 1 << 30

# The standard WARC profile for identical-payload revisits, and the placeholder for a missing URL.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PLACEHOLDER_URL = "about:invalid"

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_READ_BYTES = 16 << 10
_BATCH_BYTES = 8 << 20
_CAPTURE_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "captured_at": pa.timestamp("us", "UTC"),
        "record_type": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "refers_to": pa.int64(),
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "payload": pa.binary(),
    }
)


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow filesystem and path."""
    return FileSystem.from_uri(
        quote(re.sub("^s3[an]:", "s3:", uri), safe="/:@") if ":/" in uri else uri
    )


def _digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _sanitize_target_uri(url: str | None) -> str:
    """Percent-encode spaces and control characters to prevent header injection. Use a placeholder for a missing URL."""
    return (
        re.sub(r"[\x00-\x20\x7f]", lambda match: f"%{ord(match[0]):02X}", url)
        if url
        else _PLACEHOLDER_URL
    )


def _record_id(
    page_id: int | None, url: str | None, captured_at: datetime, digest: str
) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{_sanitize_target_uri(url)} {captured_at.timestamp()} {page_id} {digest}').urn}>"


def _format_warc_date(timestamp: datetime) -> str:
    return timestamp.isoformat().replace("+00:00", "Z")


def _serialize_record(capture: tuple, payload: bytes, original: tuple | None) -> bytes:
    """Serialize a (page_id, url, captured_at) capture as a gzipped response, or as a revisit if ``original`` is given."""
    page_id, url, captured_at = capture
    digest = _digest(payload)
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    headers = {
        "WARC-Type": REVISIT if original else RESPONSE,
        "WARC-Record-ID": _record_id(*capture, digest),
        "WARC-Date": _format_warc_date(captured_at),
        "WARC-Target-URI": _sanitize_target_uri(url),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page_id,
    }
    if original:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(*original, digest),
            "WARC-Refers-To-Target-URI": _sanitize_target_uri(original[1]),
            "WARC-Refers-To-Date": _format_warc_date(original[2]),
            "Refers-To-Page-ID": original[0],
        }
    else:
        block += payload
    headers |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header_text = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    compressor = zlib.compressobj(wbits=_GZIP_WBITS)
    return (
        compressor.compress(
            f"WARC/1.1\r\n{header_text}\r\n".encode() + block + b"\r\n\r\n"
        )
        + compressor.flush()
    )


def _serialize_records(batches: Iterator[pa.RecordBatch]) -> Iterator[bytes]:
    utc_type = _CAPTURE_SCHEMA.field("captured_at").type
    for chunk in (
        batch.slice(start, 256)
        for batch in batches
        for start in range(0, len(batch), 256)
    ):
        columns = [
            values.cast(utc_type) if pa.types.is_timestamp(values.type) else values
            for values in chunk.columns
        ]
        for *capture_fields, payload, is_revisit in zip(
            *(values.to_pylist() for values in columns)
        ):
            yield _serialize_record(
                tuple(capture_fields[:3]),
                payload,
                tuple(capture_fields[3:]) if is_revisit else None,
            )


def _write_partition(
    batches: Iterator[pa.RecordBatch], folder: str, archive_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Write each archive to a temporary file and rename it when complete. Task retries produce the same names and bytes."""
    fs, path = _resolve_filesystem(folder)
    task = TaskContext.get()
    records = _serialize_records(batches)
    for file_index, first_record in enumerate(records):
        name = f"part-{task.partitionId():06d}-{file_index:04d}.warc.gz"
        temp_path = f"{path}/.{name}.{task.taskAttemptId()}.open"
        count = 0
        fs.create_dir(path)
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 20
        ) as archive:
            for record in itertools.chain([first_record], records):
                archive.write(record)
                count += 1
                if archive.tell() >= archive_bytes:
                    break
        fs.move(temp_path, f"{path}/{name}")
        yield pa.record_batch({"archive": [f"{folder}/{name}"], "records": [count]})


def write_archives(
    pages: DataFrame, folder: str, archive_bytes: int = ARCHIVE_BYTES
) -> DataFrame:
    """Write one record per row of ``pages`` to a new folder and return each ``archive`` path with its ``records`` count.

    ``pages`` has ``page_id``, ``url``, ``html`` and optionally ``captured_at``; other columns are ignored. The
    payload is the UTF-8 encoded HTML, or empty if null. Missing timestamps default to the Unix epoch, and spaces
    and control characters in URLs are percent-encoded. Among pages with identical payloads, the row with the
    largest ``page_id`` and any duplicates of that row are written as responses, and the rest as revisits of it.
    """
    spark = pages.sparkSession
    if files.exists(spark, folder):
        raise FileExistsError(folder)
    captured_at = (
        col("captured_at").try_cast("timestamp")
        if "captured_at" in pages.columns
        else lit(None)
    )
    payload = coalesce(col("html").cast("string"), lit("")).cast("binary")
    captures = pages.select(
        col("page_id").cast("long"),
        col("url").cast("string"),
        coalesce(captured_at, timestamp_seconds(lit(0))).alias("captured_at"),
        payload.alias("payload"),
        sha2(payload, 256).alias("content"),
    )
    capture_cols = ["page_id", "url", "captured_at"]
    original_cols = [f"original_{name}" for name in capture_cols]
    payload_groups = captures.groupBy("content").agg(
        F.count("*").alias("copies"), F.max(struct(*capture_cols)).alias("last")
    )
    originals = stored(
        payload_groups.where(col("copies") > 1)
        .select("content", "last.*")
        .toDF("content", *original_cols)
    )

    is_revisit = col("original_page_id").isNotNull() & ~equal_null(
        "page_id", "original_page_id"
    )
    sorted_captures = (
        LookupTable.of(originals, ["content"])
        .join(captures)
        .sortWithinPartitions(*capture_cols, "content")
    )
    write_partition = partial(
        _write_partition,
        folder=files.qualify_path(spark, folder),
        archive_bytes=archive_bytes,
    )
    records = sorted_captures.select(
        *capture_cols, *original_cols, "payload", is_revisit.alias("revisits")
    )
    return stored(records.mapInArrow(write_partition, "archive string, records long"))


def _iter_gzip_members(archive: str) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, compressed length and decompressed content of each gzip member in a file."""
    fs, path = _resolve_filesystem(archive)
    with fs.open_input_stream(path, compression=None, buffer_size=1 << 20) as stream:
        offset, buffer = 0, b""
        while buffer := buffer or stream.read(_READ_BYTES):
            decompressor, chunks, length = zlib.decompressobj(_GZIP_WBITS), [], 0
            while not decompressor.eof:
                if not (buffer := buffer or stream.read(_READ_BYTES)):
                    raise ValueError(
                        f"{archive} ends inside the record at byte {offset}"
                    )
                chunks.append(decompressor.decompress(buffer))
                length += len(buffer) - len(decompressor.unused_data)
                buffer = decompressor.unused_data
            yield offset, length, b"".join(chunks)
            offset += length


def _parse_headers_and_body(message: bytes) -> tuple[dict[str, str], bytes]:
    """Split a WARC or HTTP message into headers, keyed by lowercase name, and body. The start line is skipped."""
    header_bytes, _, body = message.partition(b"\r\n\r\n")
    lines = (
        line.partition(":")
        for line in header_bytes.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip(" \t") for name, _, value in lines}, body


def _parse_optional_int(value: str | None) -> int | None:
    return int(value) if value else None


def _read_captures(archive: str) -> Iterator[tuple]:
    for offset, length, record in _iter_gzip_members(archive):
        headers, body = _parse_headers_and_body(record)
        if (
            not record.startswith(b"WARC/")
            or body[int(headers.get("content-length", 0)) :] != b"\r\n\r\n"
        ):
            raise ValueError(
                f"The gzip member at byte {offset} of {archive} is not exactly one WARC record"
            )
        if (record_type := headers.get("warc-type")) not in (RESPONSE, REVISIT):
            continue
        http_headers, payload = _parse_headers_and_body(body[:-4])
        algorithm, _, declared_digest = headers.get(
            "warc-payload-digest", ""
        ).partition(":")
        if record_type == REVISIT:
            size = _parse_optional_int(http_headers.get("content-length"))
            digest = declared_digest or None
            payload = None
        else:
            size, digest = len(payload), _digest(payload)
            if algorithm == "sha1" and declared_digest != digest:
                raise ValueError(
                    f"The payload at byte {offset} of {archive} doesn't match its digest"
                )
        url = (
            None
            if (target_uri := headers.get("warc-target-uri")) == _PLACEHOLDER_URL
            else target_uri
        )
        captured_at = datetime.fromisoformat(
            headers["warc-date"].replace("Z", "+00:00")
        )
        page_id = _parse_optional_int(headers.get("page-id"))
        refers_to = _parse_optional_int(headers.get("refers-to-page-id"))
        yield page_id, url, captured_at, record_type, size, digest, refers_to, archive, offset, length, payload


def read_archives(archives: DataFrame, with_payloads: bool = True) -> DataFrame:
    """Read the files in the ``archive`` column into one row per response or revisit record, using one task per file.

    The columns are ``page_id``, ``url``, ``captured_at``, ``record_type``, the ``payload_bytes`` and base32 SHA-1
    ``payload_digest`` of the full payload, ``refers_to`` (a revisit's original page), the record's ``archive``,
    ``offset`` and ``length``, and, if ``with_payloads``, ``payload`` (null for revisits). Corrupt records raise an error.
    """
    schema = (
        _CAPTURE_SCHEMA
        if with_payloads
        else _CAPTURE_SCHEMA.remove(_CAPTURE_SCHEMA.get_field_index("payload"))
    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        captures = (
            row
            for batch in batches
            for archive in batch["archive"].to_pylist()
            for row in _read_captures(archive)
        )
        rows, buffered_bytes = [], 0
        for capture in captures:
            rows.append(capture[: len(schema)])
            buffered_bytes += len(capture[-1] or b"") + 1024
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_struct_array(
                    pa.array(rows, pa.struct(schema))
                )
                rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(schema)))

    paths = archives.select("archive").dropna()
    return paths.repartitionByRange(max(paths.count(), 1), "archive").mapInArrow(
        read_partition, from_arrow_schema(schema)
    )
