"""Tests for landing files and bronze ingestion. All truncated and corrupt lines are synthetic."""

import json
from collections import defaultdict
from datetime import UTC, date, datetime
from decimal import Decimal

import pyarrow as pa
import pytest

from pricetrail.expected import build_expected_sql
from pricetrail.jobs import extract
from pricetrail.jobs.queries import bronze_ingest
from pricetrail.sources import landing
from pricetrail.stores.bronze import BronzeStore
from tests.builders import at, make_df, make_landing_lines, listing, no_sellers, prices
from tests.comparison import assert_same_tables, connect, rows

ENVELOPE = {
    "run_id": "r",
    "endpoint": "/other",
    "path": "/p",
    "status": 200,
    "fetched_at": "2026-10-06T01:30:00Z",
}


def line(**overrides) -> str:
    return json.dumps({**ENVELOPE, **overrides})


def with_raw_payload(payload: str) -> str:
    return f'{line()[:-1]}, "payload": {payload}}}'


def value_of(text: str | None):
    return text and json.loads(text, parse_float=Decimal)


@pytest.fixture
def parse(spark):
    return lambda lines: landing.parse_lines(make_df(spark, "landing_lines", lines))


def test_invalid_lines_have_rejection_reason(parse):
    cases = [
        (line(), None),
        ("", "empty_line"),
        (line()[:-5], "not_json"),
        (line() + line(), "not_json"),
        (with_raw_payload('{"a": [1, oops]}'), "not_json"),
        (with_raw_payload('{"a": {}}')[:-1], "not_json"),
        (f"[{line()}]", "no_run_id"),
        (line(path=None), "no_path"),
        (line(status="200"), "no_status"),
        (line(status=200.5), "no_status"),
        (line(fetched_at="2026-10-06T01:30:00"), "no_fetched_at"),
    ]
    parsed_rows = rows(
        parse(make_landing_lines("f", *(text for text, _ in cases))),
        "line_no",
        "reason",
        "line_text",
    )
    assert [row[1:] for row in parsed_rows] == [
        (reason, reason and text) for text, reason in cases
    ]


def test_parsing_derives_local_snapshot_date_and_applies_defaults(parse):
    parsed_df = parse(
        make_landing_lines("snapshot_date=2030-01-01/f", line(payload=None)) * 2
    )
    assert rows(parsed_df, "snapshot_date", "params", "payload", "product_id") == [
        (date(2026, 10, 5), "{}", None, None)
    ]


def test_parsing_preserves_payload_values(parse):
    payloads = [
        "[1506043.15, 12345678901234567.891, null]",
        '"text"',
        '{"a": 1, "a": 2}',
        "false",
    ]
    parsed_rows = rows(
        parse(make_landing_lines("f", *map(with_raw_payload, payloads))),
        "line_no",
        "payload",
        "reason",
    )
    assert [(value_of(text), reason) for _, text, reason in parsed_rows] == [
        (value_of(text), None) for text in payloads
    ]


def test_only_top_level_payload_is_extracted(parse):
    lines = [
        line(params={"payload": {"a": 1}}),
        line(params={"payload": {"a": 1}}, payload={"b": 2}),
        line(payload={"b": 2}, params={"a": 1}),
        with_raw_payload('{"z": 1.50,  "a": "ñ"}'),
    ]
    parsed_rows = rows(
        parse(make_landing_lines("f", *lines)), "line_no", "payload", "reason"
    )
    assert parsed_rows == [
        (1, None, None),
        (2, '{"b":2}', None),
        (3, '{"b":2}', None),
        (4, '{"z": 1.50,  "a": "ñ"}', None),
    ]


def test_nul_characters_are_removed(parse):
    parsed_df = parse(
        make_landing_lines(
            "f", line(payload={"name": "a\0b \\u0000"}, params={"q": "\0"})
        )
    )
    [(name, params)] = rows(parsed_df, "payload_name", "params")
    assert (name, value_of(params)) == ("ab \\u0000", {"q": ""})


def test_bronze_load_is_idempotent_and_skips_empty_input(spark, tmp_path, parse):
    bronze = BronzeStore(spark, tmp_path)
    bronze.load(parse([]))
    assert list(tmp_path.iterdir()) == []

    first_batch = make_landing_lines("b", line(), line(), "cut")
    bronze.load(parse(first_batch))
    files_before = set(tmp_path.rglob("*"))
    bronze.load(parse(first_batch))
    assert set(tmp_path.rglob("*")) == files_before

    bronze.load(
        parse(
            make_landing_lines("b", line(), line(), "cut", line())
            + make_landing_lines("a", line())
        )
    )
    ordered_rows = [
        row[1:] for row in rows(bronze.responses(), "id", "file_name", "line_no")
    ]
    assert ordered_rows == [("b", 1), ("b", 2), ("a", 1), ("b", 4)]
    assert rows(bronze.quarantine.read()) == [("b", 3, "not_json", "cut")]


def test_ingest_matches_reference_sql_by_json_value(spark, data_dir):
    with connect(data_dir) as connection:
        expected = pa.table(connection.sql(build_expected_sql("landed_records")))
    sort_keys = [("file_name", "ascending"), ("line_no", "ascending")]
    actual = bronze_ingest(spark, data_dir).toArrow().sort_by(sort_keys)
    expected = expected.sort_by(sort_keys)
    for column in ("params", "payload"):
        assert list(map(value_of, actual[column].to_pylist())) == list(
            map(value_of, expected[column].to_pylist())
        )
    assert_same_tables(
        actual.drop(["params", "payload"]), expected.drop(["params", "payload"])
    )


def test_line_numbers_are_contiguous_across_file_splits(spark, tmp_path, settings):
    lines = [
        "" if line_no % 7 == 0 else f"line {line_no} " * (line_no % 5 + 1)
        for line_no in range(1, 201)
    ]
    (tmp_path / "day").mkdir()
    for name in ("a.jsonl", "b.jsonl"):
        (tmp_path / "day" / name).write_text("\n".join(lines) + "\n")
    with settings({"spark.sql.files.maxPartitionBytes": "1000"}):
        actual = rows(landing.read_lines(spark, str(tmp_path)))
    assert actual == [
        (f"day/{name}.jsonl", line_no, text)
        for name in "ab"
        for line_no, text in enumerate(lines, 1)
    ]


def test_export_writes_all_records_without_splitting_runs_across_files(
    spark, tmp_path, many_slices
):
    fetched_at = datetime(2026, 1, 5, 12, 0, 0, 123456, UTC)
    payloads = [
        '{\n"results": [null, {"price": 0.10, "name": "ñ\\n"}]}',
        '"text"',
        "null",
        None,
        "<html>",
        "{} {}",
    ]
    edge_case_rows = [
        prices("P", 1, payload=text, fetched_at=fetched_at, path=f"/{index}}}")
        for index, text in enumerate(payloads)
    ]
    regular_rows = [
        prices(f"P{index}", 2, listing("A", 1), run_id=f"r{index % 3}")
        for index in range(30)
    ]
    responses_df = make_df(
        spark, "api_responses", [*edge_case_rows, *regular_rows, no_sellers(None, 2)]
    )
    summary_df = extract.export_responses(responses_df, str(tmp_path / "out"))

    assert rows(
        summary_df,
        "status",
        "records",
        "runs",
        "products",
        "elements",
        "last_fetched_at",
    ) == [
        (200, 6, 1, 1, 2, fetched_at),
        (200, 30, 3, 30, 30, at(2)),
        (404, 1, 1, 0, 0, at(2)),
    ]
    files_by_run = defaultdict(set)
    payloads_by_path = {}
    for path in tmp_path.glob("out/snapshot_date=*/part-*"):
        for record in map(value_of, path.read_text(encoding="utf-8").splitlines()):
            files_by_run[path.parent.name, record["run_id"]].add(path)
            payloads_by_path[record["path"]] = record["payload"]
    assert all(len(paths) == 1 for paths in files_by_run.values())
    assert [payloads_by_path[row["path"]] for row in edge_case_rows] == [
        value_of(payloads[0]),
        "text",
        None,
        None,
        None,
        None,
    ]
