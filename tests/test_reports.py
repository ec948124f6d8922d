"""Test report edge cases: period boundaries, thresholds and tie-breaking."""

from decimal import Decimal

from pricetrail.plans.dashboard import changes, movers, products
from pricetrail.plans.operations import freshness, runs
from tests.builders import at, day, detail, make_df, prices, search_page
from tests.comparison import rows

TODAY = day(100)


def test_feed_lookback_is_one_day_longer_than_summary(spark):
    changes_by_age = [
        (6, "-2", "a"),
        (7, "-4", "a"),
        (8, "9", "a"),
        (0, "0", "b"),
        (0, "5", None),
    ]
    events = [
        (day(100 - age), Decimal(pct), search) for age, pct, search in changes_by_age
    ]
    feed = make_df(
        spark, "change_date date, change_pct decimal(20,2), search string", events
    )
    assert rows(changes.summary(feed, TODAY)) == [(1, 1)]
    assert rows(
        changes.compute_kpis(changes.filter_by_searches(feed, ["a"]), TODAY, [1, 7])
    ) == [(1, 0, 0, None), (7, 2, 0, -3.0)]
    assert (TODAY, "Suba", 1) in rows(
        changes.count_daily_changes(changes.filter_by_searches(feed))
    )


def test_price_change_displayed_as_zero_counts_as_unchanged(spark):
    schema = """product_id string, display_name string, search string, days_compared int, base_price decimal(14,2),
        current_price decimal(14,2), change_pct decimal(20,2)"""
    price_changes = [
        {
            "product_id": product_id,
            "display_name": name,
            "days_compared": 6,
            "change_pct": Decimal(pct),
        }
        for product_id, name, pct in [
            ("A", None, "0.05"),
            ("B", "z", "0.05"),
            ("C", "a", "-0.06"),
            ("D", "a", "0.06"),
        ]
    ]
    table = movers.movers_table(make_df(spark, schema, price_changes))
    assert rows(table, "row_no", "product_id", "direction") == [
        (1, "C", "drop"),
        (2, "B", "unchanged"),
        (3, "A", "unchanged"),
        (4, "D", "rise"),
    ]
    assert set(rows(table, "unchanged_products", "full_week")) == {(2, False)}


def test_shared_heatmap_cell_uses_first_product_even_if_change_is_null(spark):
    schema = "snapshot_date date, product_id string, display_name string, search string, min_price_change_pct int"
    records = [
        (TODAY, "B", "same", "a", None),
        (TODAY, "A", "same", "b", 5),
        (day(99), "A", "same", "b", 7),
    ]
    assert rows(
        products.build_heatmap(make_df(spark, schema, records), TODAY, days=3)
    ) == [("same", None, 7, None)]


def test_freshness_status_changes_only_when_threshold_is_exceeded(spark):
    oldest = {**search_page("q"), "loaded_at": at(1, -0.01)}
    responses = [prices("P", 1, hour=24), detail("P", 1, "name", hour=0), oldest]
    assert rows(
        freshness.compute_source_freshness(
            make_df(spark, "api_responses", responses), at(1, 50)
        ),
        "scope",
        "status",
    ) == [
        ("/products/search", "error"),
        ("/products/{id}", "warn"),
        ("/products/{id}/items", "pass"),
        ("all", "pass"),
    ]


def test_http_counters_skip_non_integer_values(spark):
    # The malformed counters are synthetic test data.
    http_values = [
        '{"requests": 4, "retries": 0, "errors": {"503": 2, "odd": "1"}}',
        '{"requests": "9", "retries": 1.5, "rate_limited": 3, "errors": [1]}',
        "null",
        "[1]",
        None,
    ]
    log = make_df(
        spark,
        "extract_runs",
        [{"started_at": at(2, 1), "http": value} for value in http_values],
    )
    assert rows(runs.aggregate_http_counters(log)) == [
        (day(1), "error_503", 2, 1),
        (day(1), "rate_limited", 3, 1),
        (day(1), "requests", 4, 1),
        (day(1), "retries", 0, 0),
    ]


def test_public_log_excludes_http_and_error_columns(spark):
    log = make_df(spark, "extract_runs", [])
    assert set(log.columns) - set(runs.select_public_log(log).columns) == {
        "http",
        "error",
    }
