"""Write pages to ZIP archives, each holding a stored member of gzipped WARC records and its CDXJ index."""

import base64
import gzip
import hashlib
import json
import string
import uuid
import zipfile
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit, sha1, unhex, when, xxhash64

from pricetrail.llm.batches import slice_batches_by_bytes
from pricetrail.llm.frames import text_or_empty
from pricetrail.llm.warc_reader import PAGE_ID_FIELD, resolve_file_system
from pricetrail.operators.skew import skew_join
from pricetrail.shipping import ship_library
from pricetrail.workspace import stage

_WARC_NAME = "data.warc.gz"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n"
_SLICE_BYTES = 4 << 20


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    archive_bytes: int = 256 << 20,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write each row's ``html`` as a record under ``folder``, and return each ``archive`` with its ``records`` count.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the lowest ``page_id`` is written as a response and
    the rest as revisits. A null html becomes an empty payload, a null url becomes ``about:blank``, and pages are
    never truncated. Duplicate rows each get a record of the same type. In deduplication, a row with a null ID is a
    response only if no identical payload has an ID. Other columns are ignored, and empty input writes nothing.

    An archive is renamed to its final path only once complete. Use the result as the manifest: a retried task
    may leave behind complete archives with duplicate records, and those are not listed in it.
    """
    payload = text_or_empty("html").cast("binary")
    hashed_pages = pages.select(
        col("page_id").cast("long").alias("page_id"),
        col("url").cast("binary").alias("url"),
        payload.alias("payload"),
        length(payload).alias("size"),
        # SHA-1 has known collisions, so the deduplication key includes a second hash.
        unhex(sha1(payload)).alias("sha1"),
        xxhash64(payload).alias("check"),
    )
    originals = hashed_pages.groupBy("sha1", "check").agg(
        F.min("page_id").alias("original")
    )
    is_revisit = (col("size") >= min_revisit_bytes) & ~col("page_id").eqNullSafe(
        col("original")
    )
    captures = skew_join(
        hashed_pages, originals, ["sha1", "check"], "left"
    ).withColumns(
        {
            "original": when(is_revisit, col("original")),
            "payload": when(is_revisit, lit(b"")).otherwise(col("payload")),
        }
    )
    captured_at = (captured_at or datetime.now(UTC)).astimezone(UTC)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in slice_batches_by_bytes(batches, "payload", _SLICE_BYTES)
            for row in batch.to_pylist()
        )
        for first_row in rows:
            archive = f"{folder.rstrip('/')}/{uuid.uuid4().hex}.wacz"
            record_count = _write_package(
                archive, chain([first_row], rows), archive_bytes, captured_at
            )
            yield pa.record_batch({"archive": [archive], "records": [record_count]})

    ship_library(pages.sparkSession)
    return stage(captures.mapInArrow(write_partition, "archive string, records long"))


def _write_package(
    archive: str, captures: Iterable[dict], archive_bytes: int, captured_at: datetime
) -> int:
    """Write captures until the WARC data reaches ``archive_bytes``, and return the number written."""
    date = f"{captured_at:%Y-%m-%dT%H:%M:%SZ}"
    timestamp = f"{captured_at:%Y%m%d%H%M%S}"
    index_lines = []

    def iter_records() -> Iterator[bytes]:
        offset = 0
        for capture in captures:
            url = quote(capture["url"] or b"about:blank", safe=string.punctuation)
            digest = f"sha1:{base64.b32encode(capture['sha1']).decode()}"
            record = gzip.compress(
                _serialize_record(capture, url, digest, date), compresslevel=3, mtime=0
            )
            entry = {
                "url": url,
                "digest": digest,
                "filename": _WARC_NAME,
                "offset": offset,
                "length": len(record),
            }
            index_lines.append(
                f"{_surt_key(url)} {timestamp} {json.dumps(entry)}\n".encode()
            )
            yield record
            if (offset := offset + len(record)) >= archive_bytes:
                return

    fs, path = resolve_file_system(archive)
    fs.create_dir(path.rpartition("/")[0])
    with fs.open_output_stream(
        f"{path}.part", buffer_size=1 << 20
    ) as out, zipfile.ZipFile(out, "w") as package:
        resources = [
            _write_member(package, f"archive/{_WARC_NAME}", iter_records()),
            _write_member(package, "indexes/index.cdxj", sorted(index_lines)),
        ]
        package.writestr(
            "datapackage.json",
            json.dumps({"profile": "data-package", "resources": resources}),
        )
    fs.move(f"{path}.part", path)
    return len(index_lines)


def _write_member(package: zipfile.ZipFile, path: str, chunks: Iterable[bytes]) -> dict:
    digest = hashlib.sha256()
    with package.open(path, "w", force_zip64=True) as member:
        for chunk in chunks:
            member.write(chunk)
            digest.update(chunk)
    name = path.rpartition("/")[2]
    size = package.getinfo(path).file_size
    return {
        "name": name,
        "path": path,
        "bytes": size,
        "hash": f"sha256:{digest.hexdigest()}",
    }


def _serialize_record(capture: dict, url: str, digest: str, date: str) -> bytes:
    block = (
        _HTTP_HEADER_TEMPLATE.format(size=capture["size"]).encode() + capture["payload"]
    )
    is_revisit = capture["original"] is not None
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _make_record_id(capture["page_id"], digest),
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": digest,
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": (
            _make_record_id(capture["original"], digest) if is_revisit else None
        ),
        PAGE_ID_FIELD: capture["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return f"WARC/1.1\r\n{header}\r\n".encode() + block + b"\r\n\r\n"


def _make_record_id(page_id: int | None, digest: str) -> str:
    """Build a deterministic record ID, so revisits written by other tasks can derive it independently."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}/{digest}').urn}>"


def _surt_key(url: str) -> str:
    """Return the URL in SURT form (host labels reversed), the sort key of web archive indexes."""
    host, _, rest = url.lower().partition("#")[0].split("://", 1)[-1].partition("/")
    return f"{','.join(reversed(host.removeprefix('www.').split('.')))})/{rest}"
