"""Tests for batch job failures, interruptions and reruns."""

from dataclasses import replace

import pyarrow as pa
import pytest

from pricetrail import cli
from pricetrail.expected import build_expected_sql, statements
from pricetrail.jobs import daily, extract, queries
from pricetrail.jobs.warehouse import MODELS, Warehouse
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
from tests.comparison import assert_same_tables, connect, rows


@pytest.fixture
def lake(spark) -> Lake:
    return Lake.scratch(spark)


def make_failing_stub(error: BaseException):
    def fail(*args, **kwargs):
        raise error

    return fail


def test_run_status_is_logged_across_interruption_failure_and_restart(
    spark, lake, monkeypatch
):
    repeated_fetches = [
        prices("P", 1, listing("A", 1), hour=12.5),
        prices("P", 1, None, None, hour=12.5),
    ]
    records = [detail("P", 1, "Phone"), *repeated_fetches]
    lines_df = make_df(
        spark, "landing_lines", make_landing_lines("f", *records, no_sellers("Q", 1))
    )

    with monkeypatch.context() as patch:
        patch.setattr(lake.bronze, "load", make_failing_stub(SystemExit()))
        with pytest.raises(SystemExit):
            extract.try_store_runs(lake, lines_df)
        assert rows(lake.extract_runs.read(), "run_id", "status") == [
            ("run-1", "running")
        ]

        patch.setattr(lake.bronze, "load", make_failing_stub(OSError("disk full")))
        assert not extract.try_store_runs(lake, lines_df)
        assert rows(lake.extract_runs.read(), "status", "error") == [
            ("failed", "OSError('disk full')")
        ]

    for _ in range(2):
        assert extract.try_store_runs(lake, lines_df)
    expected_run = (
        "run-1",
        at(1),
        at(1, 12.5),
        1800,
        "success",
        True,
        2,
        1,
        1,
        2,
        None,
        None,
        "local",
    )
    assert rows(lake.extract_runs.read()) == [expected_run]
    assert lake.bronze.responses().count() == 4


def test_run_is_marked_failed_until_price_responses_arrive(spark, lake):
    assert not extract.try_store_runs(
        lake,
        make_df(
            spark, "landing_lines", make_landing_lines("a", detail("P", 1, "Phone"))
        ),
    )
    assert rows(lake.extract_runs.read(), "status", "products", "error") == [
        ("failed", None, extract.NO_PRICES_MESSAGE)
    ]
    assert extract.try_store_runs(
        lake,
        make_df(
            spark,
            "landing_lines",
            make_landing_lines("b", no_sellers("P", 2, run_id="run-1")),
        ),
    )
    assert rows(
        lake.extract_runs.read(), "status", "discovery", "products", "error"
    ) == [("success", True, 1, None)]


def test_strict_build_skips_models_downstream_of_failure(spark, lake):
    responses_df = make_df(
        spark,
        "api_responses",
        [detail("P", 1, None), prices("P", 1, listing("A", 1, condition="odd"))],
    )
    model_names = set(MODELS) - {
        "scd_listing_prices",
        "fct_listing_daily",
        "fct_price_changes",
    }
    report = Warehouse(lake).build(
        responses_df, lake.tracked.read(), model_names, strict=True
    )

    assert set(report.built) == {"stg_listing_prices", "stg_products", "dim_seller"}
    assert report.failed == ["stg_products"]
    assert report.skipped == ["dim_product", "fct_product_daily", "mart_weekly_movers"]
    assert rows(
        lake.model_tests.read().filter("violations > 0"),
        "test",
        "column_name",
        "status",
    ) == [
        ("accepted_values", "condition", "warn"),
        ("not_null", "name", "error"),
    ]


def test_aborted_build_persists_completed_checks_including_duplicate_bronze_id(
    spark, lake, monkeypatch
):
    responses_df = make_df(
        spark,
        "api_responses",
        [detail("P", 1, "Phone", id=7), detail("Q", 1, "Case", id=7)],
    )
    monkeypatch.setitem(
        MODELS,
        "dim_product",
        replace(MODELS["dim_product"], plan=make_failing_stub(OSError("lost"))),
    )
    with pytest.raises(OSError, match="lost"):
        Warehouse(lake).build(
            responses_df, lake.tracked.read(), ["stg_products", "dim_product"]
        )
    results_df = lake.model_tests.read()
    assert set(rows(results_df, "model")) == {("api_responses",), ("stg_products",)}
    assert rows(results_df.filter("violations > 0")) == [
        ("api_responses", "unique", "id", "error", 1, "error")
    ]


def test_daily_job_recovers_and_backfill_loads_late_arriving_data(
    spark, lake, monkeypatch
):
    existing_rows = [
        prices("P", day_number, listing("A", 100)) for day_number in (1, 2, 8, 9)
    ] + [prices("Q", 9, listing("B", 50))]
    daily.adopt(lake, make_df(spark, "api_responses", existing_rows))
    late_row = prices("P", 2, listing("A", 1))
    same_timestamp_row = prices("Q", 9, listing("B", 40))
    lines = make_landing_lines(
        "a",
        late_row,
        same_timestamp_row,
        prices("P", 10, listing("A", 70)),
        "cut",
        detail("P", 10, "Phone"),
    )
    lines += make_landing_lines(
        "b", prices("P", 10, listing("A", 80)), prices("Q", 10, listing("B", 60))
    )
    lines = make_df(spark, "landing_lines", lines)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Warehouse, "build", make_failing_stub(OSError("lost")))
        daily.update(lake, lines, lake.tracked.read())
    daily.update(lake, lines, lake.tracked.read())

    assert rows(lake.job_runs.read(), "status", "error") == [
        ("failed", "OSError('lost')"),
        ("success", None),
    ]
    assert ("run-10", "success", 2) in rows(
        lake.extract_runs.read(), "run_id", "status", "products"
    )
    assert (lake.bronze.responses().count(), lake.bronze.quarantine.read().count()) == (
        11,
        1,
    )
    columns = [
        "product_id",
        "name",
        "base_date",
        "base_price",
        "current_price",
        "drop_rank",
    ]
    movers_df = Warehouse(lake).read("mart_weekly_movers")
    assert rows(movers_df, *columns) == [
        ("P", "Phone", day(2), 100, 80, 1),
        ("Q", None, day(9), 40, 60, 2),
    ]

    daily.backfill(lake.listings, lake.bronze.responses())
    assert (day(2), 1) in rows(lake.listings.read(), "snapshot_date", "price")


def test_full_refresh_diff_reports_late_data_outside_lookback_window(spark, tmp_path):
    existing_rows = [
        prices("P", day_number, listing("A", 100)) for day_number in (1, 2, 9)
    ]
    late_row = prices("P", 1, listing("A", 100, warranty="a year"))
    input_dir = append_input_files(
        tmp_path,
        api_responses=existing_rows,
        landing_lines=make_landing_lines("f", late_row),
        tracked_products=[],
    )
    expected = [("stg_listing_prices", f"{day(1)}|P|A", "changed", ["warranty"])]
    assert rows(queries.full_refresh_diff(spark, input_dir)) == expected


def test_daily_job_matches_reference_sql_on_sample_tables(spark, data_dir):
    with connect(data_dir) as connection:
        connection.execute(
            f"create table before as {build_expected_sql('stg_listing_prices')}"
        )
        connection.execute(
            f"""create table enlarged as from api_responses union all by name
            select *, (select max(id) from api_responses) + rank() over (order by file_name, line_no) as id
            from ({build_expected_sql("landed_records")});
            create or replace view api_responses as from enlarged;
            create table stg_listing_prices as
            from before where snapshot_date < (select max(snapshot_date) - 3 from before) union all
            from ({build_expected_sql("stg_listing_prices")})
            where snapshot_date >= (select max(snapshot_date) - 3 from before);
            create table dim_product as {build_expected_sql("dim_product")}"""
        )
        for name in ("fct_product_daily", "weekly_movers_backfill"):
            connection.execute(f"create table {name} as {statements()[name]}")
        expected = pa.table(connection.sql(statements()["mart_weekly_movers"]))
    assert_same_tables(queries.daily_update(spark, data_dir).toArrow(), expected)


def test_cli_exit_codes_reflect_success_or_failure(spark, tmp_path, capsys):
    input_dir = append_input_files(
        tmp_path / "data",
        api_responses=[detail("P", 1, None), prices("P", 1, listing("A", 1))],
        extract_runs=[],
        tracked_products=[],
    )
    lake_args = ["--lake", str(tmp_path / "lake")]
    assert cli.main(["adopt", *lake_args, "--data", input_dir]) == 0
    assert cli.main(["build", *lake_args, "--models", "stg_products"]) == 0
    assert cli.main(["build", *lake_args, "--models", "stg_products", "--strict"]) == 1
    assert (
        cli.main(
            ["query", "overview", "--data", input_dir, "--out", str(tmp_path / "out")]
        )
        == 0
    )
    assert rows(spark.read.parquet(str(tmp_path / "out"))) == [(day(1), 1, 1, 1, 1)]
    assert cli.main(["list"]) == 0
    assert "price_index" in capsys.readouterr().out
