"""Read WARC records from ZIP archives (the WACZ layout) using range reads, without extracting them.

There are three steps, each parallelized: read the ZIP directories, then the CDXJ indexes they list, then the
indexed records. Records are partitioned by byte range, so a large archive is split across many tasks.
"""

import base64
import gzip
import hashlib
import re
import zlib
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    concat,
    expr,
    from_json,
    inline,
    lit,
    raise_error,
    regexp_extract,
    regexp_replace,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pricetrail.llm.zip_directory import DEFLATED, STORED, read_directory
from pricetrail.operators.skew import skew_join, spread
from pricetrail.shipping import ship_library
from pricetrail.workspace import stage

PAGE_ID_FIELD = "WARC-Page-ID"

_MEMBER_SCHEMA = "archive string, name string, method int, start long, size long"
_INDEX_LINE_SCHEMA = "archive string, line string"
_RECORD_SCHEMA = """archive string, record_id string, record_type string, page_id long, url string, refers_to_record string,
    fields map<string, string>, payload binary, payload_digest string"""
_GZIP_MAGIC = b"\x1f\x8b"
_BLANK_LINE = b"\r\n\r\n"
_BATCH_BYTES = 4 << 20


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """List the ``archive`` paths in a folder without reading file contents."""
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{wacz,zip}")
        .load(folder)
    )
    return files.select(col("path").alias("archive"))


def read_members(archives: DataFrame) -> DataFrame:
    """Return the ``name``, compression ``method``, ``start`` and ``size`` of the members of each ``archive``."""

    def list_members(file: pa.NativeFile, row: dict) -> Iterator[dict]:
        return (row | member._asdict() for member in read_directory(file))

    return _map_archive_rows(
        spread(archives.select("archive"), ["archive"]).dropna().distinct(),
        list_members,
        _MEMBER_SCHEMA,
    )


def read_index(archives: DataFrame) -> DataFrame:
    """Return the ``url`` of every indexed record, with its ``start`` offset and ``size`` in its ``archive``.

    Filter the result before :func:`read_records` to fetch a subset. To avoid silent data loss, the job fails if
    an archive has WARC files but no index, or an entry points outside the members that are stored uncompressed.
    """
    members = stage(read_members(archives))
    is_index, is_warc = (
        col("name").rlike(rf"\.{extension}(\.gz)?$") for extension in ("cdxj?", "warc")
    )
    index_status = members.groupBy("archive").agg(
        (bool_or(is_warc) & ~bool_or(is_index)).alias("unindexed")
    )
    if unindexed := index_status.where("unindexed").first():
        raise ValueError(f"{unindexed.archive} has no index.")

    lines = _map_archive_rows(
        spread(members.where(is_index), ["archive", "name"]),
        _read_index_lines,
        _INDEX_LINE_SCHEMA,
    )
    schema = "url string, filename string, offset string, length string"
    entries = lines.select(
        "archive",
        inline(array(from_json(regexp_extract("line", r" (\{.*)", 1), schema))),
    )
    stored_warcs = members.where(is_warc & (col("method") == STORED)).withColumn(
        "filename", regexp_replace("name", "^archive/", "")
    )
    joined = skew_join(entries, stored_warcs, ["archive", "filename"], "left")
    offset = col("offset").try_cast("long")
    length = col("length").try_cast("long")
    bounds_error = raise_error(
        concat("archive", lit(" has an index entry outside its stored WARC members."))
    )
    start = when(
        (offset >= 0) & (offset + length <= col("size")), col("start") + offset
    ).otherwise(bounds_error)
    return joined.select("archive", "url", start.alias("start"), length.alias("size"))


def read_records(index: DataFrame, range_bytes: int = 256 << 10) -> DataFrame:
    """Read the record for each :func:`read_index` row, with its ``payload`` and header ``fields`` (lowercase names).

    For an HTTP message, the payload is the body as recorded; revisits have none. ``payload_digest`` is the base32
    SHA-1 of the payload, or the declared digest for a revisit. A corrupt record or a SHA-1 mismatch fails the job.
    Each task is assigned whole ranges of ``range_bytes`` and reads them in offset order.
    """
    ranges = index.select(
        "archive", "start", "size", expr(f"start div {range_bytes} as range")
    )
    sorted_ranges = spread(ranges, ["archive", "range"]).sortWithinPartitions(
        "archive", "start"
    )
    return _map_archive_rows(sorted_ranges, _read_record, _RECORD_SCHEMA)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return each response and revisit with its full payload's size and digest, and the page it ``refers_to``.

    A revisit with no matching response in ``records`` keeps its declared digest, with a null size and ``refers_to``.
    """
    captures = stage(
        records.where("record_type in ('response', 'revisit')")
        .withColumn("payload_bytes", F.length("payload").cast("long"))
        .drop("archive", "fields", "payload")
    )
    responses = captures.where("record_type = 'response'")
    originals = responses.groupBy(
        col("record_id").alias("refers_to_record"), "payload_digest"
    ).agg(
        F.min("page_id").alias("refers_to"),
        F.min("payload_bytes").alias("payload_bytes"),
    )
    revisits = captures.where("record_type = 'revisit'").drop("payload_bytes")
    resolved = skew_join(
        revisits, originals, ["refers_to_record", "payload_digest"], "left"
    )
    return responses.unionByName(resolved, allowMissingColumns=True).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )


def resolve_file_system(path: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style path (an unescaped URI) to an Arrow file system and a path within it."""
    return FileSystem.from_uri(
        quote(path, safe="/:@") if re.match(r"\w+:/", path) else path
    )


def _map_archive_rows(
    df: DataFrame, read_fn: Callable[[pa.NativeFile, dict], Iterable[dict]], schema: str
) -> DataFrame:
    """Apply ``read_fn`` to each row and its open ``archive`` file, emitting results in size-bounded batches."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def iter_results(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for archive, group in groupby(rows, lambda row: row["archive"]):
            fs, path = resolve_file_system(archive)
            with fs.open_input_file(path) as file:
                try:
                    yield from (
                        result for row in group for result in read_fn(file, row)
                    )
                except (ValueError, EOFError, gzip.BadGzipFile, zlib.error) as error:
                    raise ValueError(f"{archive} can't be read: {error}") from error

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffer_size = [], 0
        for result in iter_results(batches):
            buffer.append(result)
            buffer_size += sum(
                len(value)
                for value in result.values()
                if isinstance(value, (str, bytes))
            )
            if buffer_size >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                buffer, buffer_size = [], 0
        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    ship_library(df.sparkSession)
    return df.mapInArrow(read_partition, spark_schema)


def _read_index_lines(file: pa.NativeFile, member: dict) -> Iterator[dict]:
    if member["method"] not in (STORED, DEFLATED):
        raise ValueError(f"{member['name']} is neither stored nor deflated.")
    data = file.read_at(member["size"], member["start"])
    data = _decompress_if_gzipped(
        zlib.decompress(data, -zlib.MAX_WBITS) if member["method"] == DEFLATED else data
    )
    entries = (
        line for line in data.splitlines() if line.strip() and not line.startswith(b"!")
    )
    return (
        {"archive": member["archive"], "line": line.decode(errors="replace")}
        for line in entries
    )


def _read_record(file: pa.NativeFile, entry: dict) -> Iterator[dict]:
    header, _, rest = _decompress_if_gzipped(
        file.read_at(entry["size"], entry["start"])
    ).partition(_BLANK_LINE)
    version, *lines = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace")).split(
        "\r\n"
    )
    fields = {
        name.lower(): value.strip(" \t")
        for name, _, value in (line.partition(":") for line in lines)
    }
    length = int(fields.get("content-length", -1))
    if not version.startswith("WARC/") or not 0 <= length <= len(rest):
        raise ValueError(f"There is no whole WARC record at byte {entry['start']}.")

    block = rest[:length]
    record_type = fields.get("warc-type")
    payload = (
        block.partition(_BLANK_LINE)[2]
        if "application/http" in fields.get("content-type", "")
        else block
    )
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    declared_digest = re.fullmatch(
        "sha1:([A-Z2-7]{32})", fields.get("warc-payload-digest", "")
    )
    if record_type == "revisit":
        payload = None
        digest = declared_digest and declared_digest[1]
    elif declared_digest and declared_digest[1] != digest:
        raise ValueError(
            f"The payload at byte {entry['start']} doesn't match its digest."
        )

    page_id = fields.get(PAGE_ID_FIELD.lower(), "")
    yield {
        "archive": entry["archive"],
        "record_id": fields.get("warc-record-id"),
        "record_type": record_type,
        "page_id": int(page_id) if re.fullmatch(r"-?\d{1,19}", page_id) else None,
        "url": fields.get("warc-target-uri"),
        "refers_to_record": fields.get("warc-refers-to"),
        "fields": fields,
        "payload": payload,
        "payload_digest": digest,
    }


def _decompress_if_gzipped(data: bytes) -> bytes:
    return gzip.decompress(data) if data.startswith(_GZIP_MAGIC) else data
