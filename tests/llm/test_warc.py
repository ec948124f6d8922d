"""Test lossless WARC round trips, reading third-party packages, and errors on synthetic corrupt packages."""

import base64
import gzip
import hashlib
import io
import json
import random
import zipfile

import pyarrow as pa
import pytest
from pyspark import TaskContext

from pricetrail.llm.warc_reader import (
    list_archives,
    read_index,
    read_records,
    resolve_revisits,
)
from pricetrail.llm.warc_writer import write_archives
from pricetrail.llm.zip_directory import read_directory
from pricetrail.workspace import stage
from tests.builders import make_df
from tests.comparison import rows
from tests.llm.corpus import with_clashing_columns

PAGES_SCHEMA = "page_id long, url string, html string"


def digest(html: str | None) -> str:
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def write_third_party_package(
    path,
    payloads: list[bytes],
    warc_method=zipfile.ZIP_STORED,
    index="index.cdx.gz",
    extra=b"",
):
    """Write a package of uncompressed resource records, with a gzipped index in a deflated ZIP member."""
    warc, index_lines = b"", ["!meta 0 {}"]
    for i, payload in enumerate(payloads):
        header = (
            b"WARC/1.0\r\nwarc-type:\r\n  resource\r\n%sContent-Length: %d\r\n\r\n"
            % (extra, len(payload))
        )
        index_entry = {
            "url": f"u{i}",
            "filename": "é.warc",
            "offset": str(len(warc)),
            "length": len(header + payload),
        }
        index_lines.append(f"key 20260101 {json.dumps(index_entry)}")
        warc += header + payload + b"\r\n\r\n"
    with zipfile.ZipFile(path, "w") as package:
        package.writestr(
            f"indexes/{index}",
            gzip.compress("\n".join(index_lines).encode()),
            zipfile.ZIP_DEFLATED,
        )
        package.writestr("archive/é.warc", warc, warc_method)


@pytest.mark.parametrize("zip64", [False, True])
def test_read_directory_locates_all_zip_members(monkeypatch, zip64):
    if zip64:
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 5)
    contents = {"a.txt": b"first member", "empty": b"", "déjà/b": b"PK\x05\x06" * 9}
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as package:
        package.comment = b"PK\x05\x06 looks like the end of the directory, but isn't"
        for name, data in contents.items():
            package.writestr(name, data)
    data = buffer.getvalue()
    assert (b"PK\x06\x06" in data) == zip64
    members = read_directory(pa.BufferReader(data))
    assert {
        name: data[start : start + size] for name, _, start, size in members
    } == contents
    with pytest.raises(ValueError, match="ZIP directory"):
        list(read_directory(pa.BufferReader(data[:-70])))


def test_pages_round_trip_and_duplicates_become_revisits_of_lowest_page_id(
    spark, tmp_path, many_slices
):
    warc_like_page = "é\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\x00"
    long_page = random.Random(3).randbytes(3 << 20).hex()
    records = [
        (5, "http://a.example/x y\r\nWARC-Type: no", warc_like_page),
        (-2, None, warc_like_page),
        (-2, None, warc_like_page),
    ]
    records += [
        (None, "u", warc_like_page),
        (None, "u", "alone"),
        (7, "u", None),
        (8, "u", ""),
        (9, "u", long_page),
    ]
    records += [(page_id, "u", f"copy {page_id % 2}") for page_id in range(100, 160)]
    pages_df = with_clashing_columns(make_df(spark, PAGES_SCHEMA, records))
    archives_df = write_archives(
        pages_df, f"file://{tmp_path}/a folder", archive_bytes=3000
    )
    warc_records_df = stage(read_records(read_index(archives_df), range_bytes=1000))

    expected = []
    for page_id, _, html in records:
        matching_ids = [
            other_id
            for other_id, _, text in records
            if (text or "") == (html or "") and other_id is not None
        ]
        refers_to = (
            None if min(matching_ids, default=None) == page_id else min(matching_ids)
        )
        record_type = "response" if refers_to is None else "revisit"
        expected.append(
            (page_id, len((html or "").encode()), digest(html), record_type, refers_to)
        )
    assert sorted(
        rows(resolve_revisits(warc_records_df).drop("url")), key=repr
    ) == sorted(expected, key=repr)
    assert rows(
        warc_records_df.filter("page_id in (-2, 5)").dropDuplicates(["page_id"]),
        "url",
        "payload",
    ) == [
        ("about:blank", warc_like_page.encode()),
        ("http://a.example/x%20y%0D%0AWARC-Type:%20no", None),
    ]
    files = list((tmp_path / "a folder").iterdir())
    assert len(files) == archives_df.count() > 7
    assert all(zipfile.ZipFile(file).testzip() is None for file in files)


def test_small_payloads_are_not_deduplicated_and_task_retries_are_idempotent(
    spark, tmp_path
):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost")

    pages_df = make_df(
        spark,
        PAGES_SCHEMA,
        [(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")],
    )
    archives_df = write_archives(
        pages_df.mapInArrow(fail_on_first_attempt, PAGES_SCHEMA),
        str(tmp_path),
        min_revisit_bytes=3,
    )
    resolved_df = resolve_revisits(read_records(read_index(archives_df)))
    assert rows(resolved_df, "page_id", "refers_to") == [
        (1, None),
        (2, None),
        (3, None),
        (4, 3),
    ]


def test_empty_input_returns_no_records(spark, tmp_path):
    archives_df = write_archives(make_df(spark, PAGES_SCHEMA, []), str(tmp_path))
    assert rows(resolve_revisits(read_records(read_index(archives_df)))) == []


def test_reads_selected_records_from_third_party_package(spark, tmp_path):
    write_third_party_package(
        tmp_path / "other tool.wacz", [b"zero", b"one\r\n\r\n", b"two"]
    )
    index_df = read_index(list_archives(spark, str(tmp_path))).filter("url != 'u0'")
    assert rows(read_records(index_df), "record_type", "payload") == [
        ("resource", b"one\r\n\r\n"),
        ("resource", b"two"),
    ]


@pytest.mark.parametrize(
    ("flaw", "message"),
    [
        ({"warc_method": zipfile.ZIP_DEFLATED}, "outside its stored WARC members"),
        ({"index": "notes.txt"}, "has no index"),
        (
            {"extra": b"WARC-Payload-Digest: sha1:%s\r\n" % digest("other").encode()},
            "doesn't match its digest",
        ),
    ],
)
def test_invalid_package_raises_instead_of_dropping_records(
    spark, tmp_path, flaw, message
):
    write_third_party_package(tmp_path / "flawed.zip", [b"payload"], **flaw)
    with pytest.raises(Exception, match=message):
        read_records(read_index(list_archives(spark, str(tmp_path)))).collect()
