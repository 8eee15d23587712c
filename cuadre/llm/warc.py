"""Read and write WARC archives using a chunked record table.

The table stores each record as a sequence of ``(record_id, chunk_no, data)`` rows, each with the cumulative size and
digest of the payload. Pages are chunked in the task that scans them, so full payloads are never shuffled or sorted. The
writer verifies and compresses one chunk at a time, and the reader emits chunks as it decompresses them. Archives are
WARC 1.1 with one gzip member per record.

Spark has no streaming reader or writer for raw bytes, so tasks access the archive folder through ``pyarrow.fs``. It
must be on shared storage accessible to both Spark and pyarrow, which reads credentials from the executors' environment.
"""

from __future__ import annotations

import base64
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import count, groupby
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from cuadre.filesystem import Location
from cuadre.functions.sql import aliased_columns
from cuadre.llm.corpus import settle
from cuadre.operators.skew import join_null_safe
from cuadre.scratch import materialize

Batches = Iterator[pa.RecordBatch]

CHUNK_BYTES = 2**16
ARCHIVE_BYTES = 2**30
_BATCH_BYTES = 2**22
_MAX_HEADER_BYTES = 2**24
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PRINTABLE = bytes(range(0x21, 0x7F))
_GZIP_WBITS = zlib.MAX_WBITS + 16
_CHUNK_FIELDS = {
    "record_id": pa.string(),
    "chunk_no": pa.int32(),
    "data": pa.binary(),
    "bytes_so_far": pa.int64(),
    "digest_so_far": pa.string(),
    "is_last": pa.bool_(),
}
_HEADER_TYPE = pa.struct(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "size": pa.int64(),
        "digest": pa.string(),
    }
)
_PAGE_CHUNK_SCHEMA = pa.schema({**_CHUNK_FIELDS, "header": _HEADER_TYPE})
_ARCHIVE_CHUNK_SCHEMA = pa.schema(
    {"path": pa.string(), **_CHUNK_FIELDS, "headers": pa.map_(pa.string(), pa.string())}
)


def chunk_pages(
    pages: DataFrame, min_revisit_bytes: int = 0, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Convert pages (``page_id``, ``url``, ``html``) to a chunked record table. Chunk 0 holds the record's ``header``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest ID becomes a response, and
    the others become revisit records that reference that ``original`` and have one empty chunk. Null HTML is treated as
    empty, and long HTML spans multiple chunks. A null URL becomes ``about:blank``. Null IDs sort last, and ties on ID
    are broken by hash. Duplicate rows yield one record. Other columns are ignored, and empty input gives empty output.
    """
    if chunk_bytes < 1:
        raise ValueError("A chunk has at least one byte.")
    record_hash = "md5(concat_ws(' ', coalesce(string(page_id), ''), fingerprint, url))"
    records = (
        pages.selectExpr(
            "CAST(page_id AS BIGINT) AS page_id",
            "coalesce(make_valid_utf8(CAST(url AS STRING)), 'about:blank') AS url",
            "CAST(coalesce(CAST(html AS STRING), '') AS BINARY) AS payload",
        )
        # Deduplicate on SHA-256, because SHA-1 is vulnerable to collision attacks.
        .withColumn("fingerprint", F.sha2("payload", 256)).withColumn(
            "record_id", F.expr(_as_urn(record_hash))
        )
    )
    eligible = records.where(f"length(payload) >= {min_revisit_bytes}")
    eligible = materialize(
        eligible.selectExpr(
            "fingerprint", "struct(page_id IS NULL, page_id, record_id, url) AS page"
        )
    )
    originals = eligible.groupBy("fingerprint").agg(
        *aliased_columns(original="min(page)")
    )
    revisits = join_null_safe(eligible, originals, ["fingerprint"], "inner").where(
        "page <> original"
    )
    revisits = materialize(revisits.select("page.record_id", "original").distinct())

    chunk_fn = partial(_chunk_page_batches, chunk_bytes=chunk_bytes)
    chunks = records.drop("fingerprint").mapInArrow(
        chunk_fn, from_arrow_schema(_PAGE_CHUNK_SCHEMA)
    )
    empty_chunk = {
        "data": "X''",
        "bytes_so_far": "0L",
        "digest_so_far": f"'{_base32(hashlib.sha1())}'",
        "is_last": "true",
    }
    return (
        chunks.join(revisits, "record_id", "left")
        .where("original IS NULL OR chunk_no = 0")
        .withColumns(
            {
                name: F.expr(f"nvl2(original, {value}, {name})")
                for name, value in empty_chunk.items()
            }
        )
        .repartition("record_id")
        .dropDuplicates(["record_id", "chunk_no"])
    )


def write_archives(
    chunks: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Write :func:`chunk_pages` output to new files of about ``archive_bytes``; return each ``path`` and ``n_records``.

    Existing files in the folder are not modified. The result lists only files from task attempts that Spark accepted.
    Retried tasks may leave orphan files, so read the returned paths instead of listing the folder. A missing or
    corrupted chunk raises an error.
    """
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    folder = Location(chunks.sparkSession, folder).absolute()
    write_fn = partial(
        _write_partition, folder=folder, date=date, archive_bytes=archive_bytes
    )
    sorted_chunks = chunks.repartition("record_id").sortWithinPartitions(
        "record_id", "chunk_no"
    )
    return settle(sorted_chunks.mapInArrow(write_fn, "path string, n_records long"))


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the ``path`` of each ``.warc`` and ``.warc.gz`` file under a folder."""
    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup="true", pathGlobFilter="*.{warc,warc.gz}"
    )
    return reader.load(folder).select("path")


def read_chunks(archives: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Stream the archive at each ``path`` into a chunked record table. Each task reads one file at a time.

    ``data`` is the payload without HTTP headers; a record with no payload has one empty chunk. ``bytes_so_far`` and
    ``digest_so_far`` (Base32 SHA-1) cover the payload up to the end of the chunk. The ``is_last`` chunk holds the WARC
    ``headers``, keyed by lowercase name. A malformed or truncated record, or a digest mismatch, raises an error.
    """
    if chunk_bytes < 1:
        raise ValueError("A chunk has at least one byte.")
    n_partitions = min(
        max(archives.count(), 1),
        4 * archives.sparkSession.sparkContext.defaultParallelism,
    )
    paths = archives.select("path").repartition(n_partitions)
    return paths.mapInArrow(
        partial(_read_partition, chunk_bytes=chunk_bytes),
        from_arrow_schema(_ARCHIVE_CHUNK_SCHEMA),
    )


def build_page_records(chunks: DataFrame) -> DataFrame:
    """Return one row per response or revisit record from :func:`read_chunks`, with its full payload size and digest.

    A revisit inherits both from the response it ``refers_to``; they are null if that response is not in the archives.
    """
    records = materialize(
        chunks.where("is_last").selectExpr(
            "record_id",
            "try_cast(headers['page-id'] AS BIGINT) AS page_id",
            "headers['warc-target-uri'] AS url",
            "headers['warc-type'] AS record_type",
            "trim(BOTH '<>' FROM headers['warc-refers-to']) AS original_id",
            "bytes_so_far AS payload_bytes",
            "digest_so_far AS payload_digest",
        )
    )
    responses = records.where("record_type = 'response'")
    payload_cols = ("payload_bytes", "payload_digest")
    originals = responses.selectExpr(
        "record_id AS original_id", "page_id AS refers_to", *payload_cols
    ).distinct()
    revisits = join_null_safe(
        records.where("record_type = 'revisit'").drop(*payload_cols),
        originals,
        ["original_id"],
    )
    page_records = responses.unionByName(revisits, allowMissingColumns=True)
    return page_records.select(
        "page_id", *payload_cols, "record_type", "refers_to", "url"
    )


def _as_urn(md5: str) -> str:
    """Build a SQL expression that formats 32 hex digits as a name-based UUID URN."""
    return f"regexp_replace({md5}, '(.{{8}})(.{{4}}).(.{{3}}).(.{{3}})(.{{12}})', 'urn:uuid:$1-$2-3$3-8$4-$5')"


def _open(path: str) -> tuple[FileSystem, str]:
    """Resolve a Spark path to a pyarrow filesystem and path. Unlike Spark, pyarrow needs escaped URIs and ``s3:``."""
    return FileSystem.from_uri(
        quote(re.sub("^s3[an]:", "s3:", path), safe="/:@") if ":/" in path else path
    )


def _base32(digest: hashlib._Hash) -> str:
    return base64.b32encode(digest.digest()).decode()


def _to_record_batches(chunks: Iterable[dict], schema: pa.Schema) -> Batches:
    rows, size = [], 0
    for row in chunks:
        rows.append(row)
        size += len(row["data"]) + 1024
        if size >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(rows, schema)
            rows, size = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)


def _chunk_page_batches(batches: Batches, chunk_bytes: int) -> Batches:
    return _to_record_batches(
        (chunk for pages in batches for chunk in _iter_page_chunks(pages, chunk_bytes)),
        _PAGE_CHUNK_SCHEMA,
    )


def _iter_page_chunks(pages: pa.RecordBatch, chunk_bytes: int) -> Iterator[dict]:
    """Yield the chunks of each distinct page as zero-copy views of the batch."""
    metadata = pages.select(["record_id", "page_id", "url"]).to_pylist()
    for record_id, index in {
        row.pop("record_id"): index for index, row in enumerate(metadata)
    }.items():
        payload = memoryview(pages["payload"][index].as_buffer())
        starts = range(0, max(len(payload), 1), chunk_bytes)
        digest = hashlib.sha1()
        digests = []
        for start in starts:
            digest.update(payload[start : start + chunk_bytes])
            digests.append(_base32(digest))
        header = {**metadata[index], "size": len(payload), "digest": digests[-1]}
        for chunk_no, (start, running_digest) in enumerate(zip(starts, digests)):
            end = min(start + chunk_bytes, len(payload))
            values = (
                record_id,
                chunk_no,
                payload[start:end],
                end,
                running_digest,
                end == len(payload),
            )
            yield dict(zip(_CHUNK_FIELDS, values), header=None if chunk_no else header)


def _verify_chunks(record_id: str, chunks: Iterable[dict]) -> Iterator[dict]:
    """Yield a record's chunks, raising on a digest mismatch or a missing last chunk."""
    digest, is_complete = hashlib.sha1(), False
    for chunk in chunks:
        digest.update(chunk["data"])
        if chunk["digest_so_far"] != _base32(digest):
            raise ValueError(
                f"Record {record_id} does not have its digest at chunk {chunk['chunk_no']}."
            )
        is_complete = chunk["is_last"]
        yield chunk
    if not is_complete:
        raise ValueError(f"Record {record_id} lacks its last chunk.")


def _write_partition(
    batches: Batches, folder: str, date: str, archive_bytes: int
) -> Batches:
    fs, root = _open(folder)
    rows = (
        row
        for batch in batches
        for start in range(0, len(batch), 64)
        for row in batch.slice(start, 64).to_pylist()
    )
    records = groupby(rows, lambda row: row["record_id"])
    pending = next(records, None)
    while pending:
        name, n_records = f"{uuid.uuid4().hex}.warc.gz", 0
        fs.create_dir(root)
        with fs.open_output_stream(
            f"{root}/{name}.open", compression=None, buffer_size=2**20
        ) as archive:
            while pending and (n_records == 0 or archive.tell() < archive_bytes):
                compressor = zlib.compressobj(level=1, wbits=_GZIP_WBITS)
                for row in _verify_chunks(*pending):
                    if row["header"]:
                        archive.write(
                            compressor.compress(
                                _build_record_headers(
                                    row["record_id"],
                                    row["header"],
                                    row["original"],
                                    date,
                                )
                            )
                        )
                    archive.write(compressor.compress(row["data"]))
                archive.write(compressor.compress(b"\r\n\r\n") + compressor.flush())
                n_records, pending = n_records + 1, next(records, None)
        fs.move(f"{root}/{name}.open", f"{root}/{name}")
        yield pa.record_batch({"path": [f"{folder}/{name}"], "n_records": [n_records]})


def _build_record_headers(
    record_id: str, header: dict, original: dict | None, date: str
) -> bytes:
    """Serialize a record's WARC and HTTP headers. URLs are percent-encoded to prevent header injection."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {header['size']}\r\n\r\n"
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(header["url"], safe=_PRINTABLE),
        "WARC-Payload-Digest": f"sha1:{header['digest']}",
        "Page-ID": header["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(http) + (0 if original else header["size"]),
    }
    if original:
        fields["WARC-Profile"] = _REVISIT_PROFILE
        fields["WARC-Refers-To"] = f"<{original['record_id']}>"
        fields["WARC-Refers-To-Target-URI"] = quote(original["url"], safe=_PRINTABLE)
        fields["WARC-Refers-To-Date"] = date
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return f"WARC/1.1\r\n{lines}\r\n{http}".encode()


def _read_partition(batches: Batches, chunk_bytes: int) -> Batches:
    for path in (
        path for batch in batches for path in batch["path"].drop_null().to_pylist()
    ):
        fs, fs_path = _open(path)
        with fs.open_input_stream(fs_path, compression="detect") as archive:
            yield from _to_record_batches(
                _iter_archive_chunks(
                    io.BufferedReader(archive, 2**16), path, chunk_bytes
                ),
                _ARCHIVE_CHUNK_SCHEMA,
            )


def _iter_archive_chunks(
    archive: BinaryIO, path: str, chunk_bytes: int
) -> Iterator[dict]:
    while line := archive.readline(_MAX_HEADER_BYTES):
        if line.isspace():
            continue
        headers, _ = _read_header_fields(archive, _MAX_HEADER_BYTES)
        if (
            not line.startswith(b"WARC/")
            or not headers.get("content-length", "").isdigit()
        ):
            raise ValueError(f"{path} holds something that is no WARC record.")
        record_id = headers.get("warc-record-id", "").strip("<>")
        remaining = int(headers["content-length"])
        if headers.get("content-type", "").startswith("application/http"):
            remaining -= _read_header_fields(
                archive, min(remaining, _MAX_HEADER_BYTES)
            )[1]
        digest, size = hashlib.sha1(), remaining
        for chunk_no in count():
            data = archive.read(min(remaining, chunk_bytes))
            if remaining and not data:
                raise ValueError(f"{path} ends within record {record_id}.")
            digest.update(data)
            remaining -= len(data)
            running_digest = _base32(digest)
            if not remaining and _has_digest_mismatch(headers, running_digest):
                raise ValueError(
                    f"Record {record_id} in {path} does not have the digest that it states."
                )
            values = (
                path,
                record_id,
                chunk_no,
                data,
                size - remaining,
                running_digest,
                not remaining,
                None if remaining else headers,
            )
            yield dict(zip(_ARCHIVE_CHUNK_SCHEMA.names, values))
            if not remaining:
                break


def _read_header_fields(
    archive: BinaryIO, max_bytes: int
) -> tuple[dict[str, str], int]:
    """Parse headers up to the next blank line. Return the fields by lowercase name and the number of bytes read."""
    fields, name, bytes_read = {}, None, 0
    while (line := archive.readline(max_bytes - bytes_read)).strip(b"\r\n"):
        bytes_read += len(line)
        text = line.decode(errors="replace")
        if name and text[0] in " \t":
            fields[name] += f" {text.strip()}"
        else:
            name, _, value = (part.strip() for part in text.partition(":"))
            fields[name := name.lower()] = value
    return fields, bytes_read + len(line)


def _has_digest_mismatch(headers: dict[str, str], digest: str) -> bool:
    """Return whether a complete response record declares a Base32 SHA-1 digest that differs from ``digest``."""
    expected = headers.get("warc-payload-digest", "").upper()
    is_complete = headers.keys().isdisjoint(("warc-truncated", "warc-segment-number"))
    is_comparable = expected.startswith("SHA1:") and len(expected) == len(
        f"SHA1:{digest}"
    )
    return (
        headers.get("warc-type") == "response"
        and is_complete
        and is_comparable
        and not expected.endswith(digest)
    )
