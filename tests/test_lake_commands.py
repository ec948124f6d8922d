"""Tests for reports, diffs and loads on a persisted lake."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from pricetrail import cli
from pricetrail.catalog import discover_queries
from pricetrail.jobs.reports import REPORTS, Choices, build_reports
from pricetrail.jobs.warehouse import Warehouse
from pricetrail.operators.differences import diff_rows
from pricetrail.plans.operations.queries import DEFAULT_NOW
from pricetrail.stores.lake import Lake
from tests.builders import (
    append_input_files,
    at,
    day,
    detail,
    make_df,
    make_landing_lines,
    listing,
    no_sellers,
    prices,
)
from tests.comparison import assert_same_rows, rows


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory) -> str:
    responses = [detail(product, 1, f"Phone {product}") for product in "PPQR"]
    responses += [
        prices(product, day_number, listing("A", 100 - day_number))
        for product in "PQR"
        for day_number in (1, 20, 40)
    ]
    return append_input_files(
        tmp_path_factory.mktemp("data"),
        api_responses=responses,
        tracked_products=[
            ("P", "", None, "phones", at(1), "f", 1),
            ("Q", "", None, "gifts", at(1), "f", 1),
        ],
        extract_runs=[
            {
                "run_id": "run-1",
                "started_at": at(1),
                "status": "success",
                "error": "internal",
            }
        ],
        archived_versions=[
            ("P", "A", number, None, day(-9), None, True) for number in (1, 2)
        ],
    )


@pytest.fixture(scope="module")
def lake(spark, data, tmp_path_factory) -> Lake:
    root = str(tmp_path_factory.mktemp("lake"))
    assert (
        cli.main(["adopt", "--lake", root, "--data", data])
        == cli.main(["build", "--lake", root, "--strict"])
        == 0
    )
    return Lake(spark, root)


def test_reports_from_gold_tables_match_reports_from_raw_data(spark, data, lake):
    gold_reports = build_reports(Warehouse(lake), Choices(DEFAULT_NOW, product_id="P"))
    with ThreadPoolExecutor(6) as pool:
        list(
            pool.map(
                lambda name: assert_same_rows(
                    gold_reports[name], discover_queries()[name](spark, data)
                ),
                REPORTS,
            )
        )


def test_reports_skip_json_parsing_and_prune_date_partitions(lake):
    reports = build_reports(
        Warehouse(lake),
        Choices(DEFAULT_NOW),
        ["market_mix", "changes_per_day", "daily_grid"],
    )
    for report_df in reports.values():
        plan = report_df._jdf.queryExecution().executedPlan().toString()
        assert "from_json" not in plan and re.search(
            r"PartitionFilters: \[isnotnull", plan
        )


@pytest.mark.parametrize(
    ("options", "expected"),
    [
        (
            ["report", "--days", "19"],
            [(day(40), None), (day(40), "gifts"), (day(40), "phones")],
        ),
        (
            ["report", "--days", "20", "--searches", "gifts"],
            [(day(20), "gifts"), (day(40), "gifts")],
        ),
        (["query", "--days", "0", "--without", "gifts"], [(day(40), "phones")]),
    ],
)
def test_recent_price_changes_filters_by_period_and_search(
    spark, lake, tmp_path, options, expected
):
    command, *filter_args = options
    assert (
        cli.main(
            [
                command,
                "recent_price_changes",
                "--lake",
                lake.root,
                "--out",
                str(tmp_path),
                *filter_args,
            ]
        )
        == 0
    )
    assert (
        rows(
            spark.read.parquet(f"{tmp_path}/recent_price_changes"),
            "change_date",
            "search",
        )
        == expected
    )


def test_full_refresh_into_another_lake_matches_source_until_modified(
    spark, lake, tmp_path
):
    rebuilt_lake = Lake(spark, tmp_path)
    assert cli.main(["build", "--lake", rebuilt_lake.root, "--source", lake.root]) == 0
    assert cli.main(["diff", "--lake", lake.root, "--other", rebuilt_lake.root]) == 0
    rebuilt_lake.listings.merge(make_df(spark, "api_responses", [no_sellers("R", 1)]))
    differences = rows(Warehouse(lake).differences(Warehouse(rebuilt_lake)))
    assert differences == [("stg_listing_prices", f"{day(1)}|R|A", "removed", [])]


def test_diff_rows_is_null_safe_and_sensitive_to_array_order(spark):
    schema = "id int, tags array<string>, note string"
    old_df = make_df(
        spark, schema, [(1, ["a", None], None), (2, ["a", "b"], None), (3, None, None)]
    )
    new_df = make_df(
        spark, schema, [(1, ["a", None], None), (2, ["b", "a"], ""), (4, None, None)]
    )
    expected = [
        ("2", "changed", ["note", "tags"]),
        ("3", "removed", []),
        ("4", "added", []),
    ]
    assert rows(diff_rows(old_df, new_df, "id")) == expected


def test_audit_and_freshness_exit_nonzero_on_failed_checks(spark, data, lake, tmp_path):
    assert cli.main(["audit", "--lake", lake.root, "--data", data]) == 1
    assert cli.main(["freshness", "--lake", lake.root, "--now", str(at(42, 14))]) == 0
    assert (
        cli.main(["freshness", "--lake", lake.root, "--now", str(at(42, 14.01))]) == 1
    )


def test_landing_file_is_reprocessed_only_if_modified(spark, tmp_path):
    lake = Lake(spark, tmp_path)
    landing_file = tmp_path / "landing" / "snapshot_date=2026-01-05" / "run [1].jsonl"
    landing_file.parent.mkdir(parents=True)
    lines = [
        line["line_text"]
        for line in make_landing_lines(
            "unused", detail("P", 1, "Phone"), no_sellers("P", 1)
        )
    ]
    landing_file.write_text(lines[0])
    assert [cli.main(["load", "--lake", lake.root]) for _ in range(2)] == [1, 0]
    assert lake.bronze.new_files(lake.landing).isEmpty()

    landing_file.write_text("\n".join(lines))
    assert (
        cli.main(["load", "--lake", lake.root])
        == cli.main(["compact", "--lake", lake.root])
        == 0
    )
    assert (
        lake.bronze.responses().count(),
        rows(lake.extract_runs.read(), "status"),
    ) == (2, [("success",)])
