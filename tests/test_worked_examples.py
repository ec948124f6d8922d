"""Test report queries against hand-calculated results, using synthetic rows that cover boundary values and ties."""

from concurrent.futures import ThreadPoolExecutor
from decimal import Decimal
from typing import NamedTuple

import pytest

from pricetrail.catalog import discover_queries
from pricetrail.sources.inputs import SCHEMAS
from tests.builders import (
    append_input_files,
    at,
    day,
    detail,
    listing,
    no_sellers,
    prices,
    response,
    search_page,
)
from tests.comparison import rows


class QueryTestCase(NamedTuple):
    """A query's input ``tables`` and its expected sorted rows for the selected ``columns``."""

    tables: dict[str, list]
    columns: str
    expected: list[tuple]
    options: dict = {}


def responses(*records: dict, **extra_tables: list) -> dict[str, list]:
    return {"api_responses": list(records), **extra_tables}


def series(product_id: str, price_by_day: dict[int, float]) -> list[dict]:
    return [
        prices(product_id, day_number, listing("A", price))
        for day_number, price in price_by_day.items()
    ]


def run(run_id: str, hour: float, status: str, **metrics) -> dict:
    return {"run_id": run_id, "started_at": at(1, hour), "status": status, **metrics}


def tracked(*products: str) -> list[tuple]:
    return [(product_id, "", None, "phones", at(1), "f", 1) for product_id in products]


def availability_spells() -> QueryTestCase:
    return QueryTestCase(
        responses(
            prices("P", 1, None),
            no_sellers("P", 2),
            prices("P", 2, listing("A", 1)),
            prices("P", 3),
            no_sellers("P", 4),
            prices("P", 6, payload="{}"),
        ),
        "spell_n state from_date to_date spell_days",
        [
            (1, "offered", day(1), day(2), 2),
            (2, "no_sellers", day(3), day(4), 2),
            (3, "no_data", day(5), day(6), 2),
        ],
    )


def intraday_revisions() -> QueryTestCase:
    return QueryTestCase(
        responses(
            prices(
                "P",
                1,
                listing("same", 1),
                listing("gone", 2),
                listing("up", 3),
                listing("up", 4),
                hour=8,
            ),
            prices("P", 1, listing("same", 9), listing("between", 9), hour=10),
            prices(
                "P",
                1,
                listing("same", 1.004),
                listing("up", 4),
                listing("new", 5),
                hour=10,
            ),
            prices("P", 2, listing("alone", 1)),
        ),
        "item_id outcome first_price last_price",
        [
            ("gone", "vanished", 2, None),
            ("new", "appeared", None, 5),
            ("up", "repriced", 3, 4),
        ],
    )


def catalog_history() -> QueryTestCase:
    return QueryTestCase(
        responses(
            detail("P", 1, "Phone"),
            detail("P", 2, "gone", status=404),
            detail("P", 5, "superseded"),
            detail("P", 5, "Phone", [("RAM", "8")]),
            detail("P", 6, "Phone", [("COLOR", "")]),
            detail("P", 9, "Phone"),
        ),
        "version_n color valid_from valid_to days_observed",
        [
            (1, None, day(1), day(6), 2),
            (2, "", day(6), day(9), 1),
            (3, None, day(9), None, 1),
        ],
    )


def below_usual_price() -> QueryTestCase:
    baseline_prices = dict.fromkeys(range(1, 8), 100)
    return QueryTestCase(
        responses(
            *series("at the limit", baseline_prices | {31: 95}),
            *series("a cent above", baseline_prices | {31: 95.01}),
            *series("a day too late", baseline_prices | {32: 50}),
            *series(
                "even",
                {1: 1, 2: 1, 3: 1, 4: 100, 5: 100.01, 6: 200, 7: 200, 8: 200, 9: 50},
            ),
        ),
        "product_id usual_price history_days saving_pct",
        [("at the limit", 100, 7, 5), ("even", Decimal("100.01"), 8, 50)],
    )


def inflated_discounts() -> QueryTestCase:
    past_listings = [
        listing("equal", 100),
        listing("above", 100),
        listing("dearer", 50),
    ]
    discounted_listings = [
        listing("equal", 80, original_price=100),
        listing("above", 80, original_price=100.01),
    ]
    discounted_listings += [
        listing(item_id, 80, original_price=160) for item_id in ("dearer", "forgotten")
    ]
    outside_lookback = [listing("above", 999), listing("forgotten", 1)]
    return QueryTestCase(
        responses(
            prices("P", 0, *outside_lookback),
            prices("P", 1, *past_listings),
            prices("P", 31, *discounted_listings),
        ),
        "listing_version_id highest_past_price past_days claimed_pct real_pct",
        [("P|above|3", 100, 1, Decimal("20.01"), 20), ("P|dearer|2", 50, 1, 50, -60)],
    )


def seller_scorecard() -> QueryTestCase:
    return QueryTestCase(
        responses(
            prices(
                "P", 1, listing("A", 100, 1), listing("B", 100, 2), listing("C", 150, 1)
            ),
            prices("P", 2, listing("A", 80, 1), listing("B", 120, 2)),
        ),
        "seller_id listing_days cheapest_days median_premium_pct drops rises",
        [(1, 3, 2, 0, 1, 0), (2, 2, 1, 25, 0, 1)],
    )


def seller_rivals() -> QueryTestCase:
    day1_responses = [
        prices(f"P{rival}", 1, listing("own", 5, 1), listing("other", rival, rival))
        for rival in range(2, 8)
    ]
    day2_response = prices(
        "P7", 2, listing("own", 9, 1), listing("cheaper", 7, 1), listing("other", 7, 7)
    )
    first_seller_rows = [
        (1, 1, 7, 2, 1, 1, 0),
        (1, 2, 2, 1, 1, 0, 1),
        (1, 3, 3, 1, 1, 0, 1),
        (1, 4, 4, 1, 1, 0, 1),
    ]
    cheaper_rival_rows = [(rival, 1, 1, 1, 1, 1, 0) for rival in (2, 3, 4)]
    other_rival_rows = [
        (5, 1, 1, 1, 1, 0, 0),
        (6, 1, 1, 1, 1, 0, 1),
        (7, 1, 1, 2, 1, 0, 1),
    ]
    return QueryTestCase(
        responses(
            *day1_responses, day2_response, prices("Q", 1, listing("alone", 1, 8))
        ),
        "seller_id place rival_id meetings products wins losses",
        [
            *first_seller_rows,
            (1, 5, 5, 1, 1, 0, 0),
            *cheaper_rival_rows,
            *other_rival_rows,
        ],
    )


def run_health() -> QueryTestCase:
    runs = [
        run("a", 1, "success", duration_s=Decimal(10)),
        run("b", 1, "success", duration_s=Decimal(15)),
    ]
    runs += [
        run("c", 2, "failed", duration_s=Decimal(99)),
        *(run(f"open {i}", 3, "running") for i in range(58)),
    ]
    return QueryTestCase(
        {"extract_runs": runs},
        "scope runs finished success_rate hours_since median_duration_s is_stale",
        [("all", 61, 3, 2 / 3, 26, 12.5, False), ("recent", 60, 2, 0.5, 26, 15, False)],
        {"now": at(2, 3)},
    )


def run_reconciliation() -> QueryTestCase:
    runs = [
        run("run-1", 1, "success", products=2, listings=2),
        run("run-2", 1, "success", products=1),
    ]
    runs += [
        run("run-3", 1, "running"),
        run("idle", 1, "failed"),
        run("lost", 1, "success", products=1, listings=0),
    ]
    api_responses = [
        prices("P", 1, None, listing("A", 1)),
        *(no_sellers("P", day_number) for day_number in (1, 2, 3, 4)),
    ]
    return QueryTestCase(
        responses(*api_responses, detail("P", 5, "Phone"), extract_runs=runs),
        "run_id problem stored_products",
        [
            ("lost", "mismatch", 0),
            ("run-2", "mismatch", 1),
            ("run-3", "unfinished", 1),
            ("run-4", "unlogged", 1),
        ],
    )


def stale_products() -> QueryTestCase:
    age_hours = {"26": 26, "26+": 26.01, "50": 50, "50+": 50.01}
    api_responses = [
        no_sellers(product_id, 1, loaded_at=at(9, -hours))
        for product_id, hours in age_hours.items()
    ]
    return QueryTestCase(
        responses(
            *api_responses,
            detail("unpriced", 9, "Phone", hour=0),
            tracked_products=tracked(*age_hours, "unpriced"),
        ),
        "product_id status",
        [("26+", "warn"), ("50", "warn"), ("50+", "error"), ("unpriced", "never")],
    )


def top_movers() -> QueryTestCase:
    latest_prices = {
        "P1": 900,
        "P2": 900,
        "P3": 900,
        "P4": 899.99,
        "P5": 500,
        "P6": 999,
        "P7": 1000.04,
        "P8": 1000.05,
    }
    history = [
        record
        for product_id, price in latest_prices.items()
        for record in series(product_id, {1: 1000, 8: price})
    ]
    ranked_drops = ["P5", "P3", "P2", "P4", "P1"]
    return QueryTestCase(
        responses(
            *history,
            detail("P2", 1, "Zed"),
            detail("P3", 1, "Abe"),
            detail("P4", 1, "Zed"),
        ),
        "side place product_id",
        [
            *(
                ("drop", rank, product_id)
                for rank, product_id in enumerate(ranked_drops, start=1)
            ),
            ("rise", 1, "P8"),
        ],
    )


def daily_grid() -> QueryTestCase:
    return QueryTestCase(
        responses(
            *series("P", {10: 100, 11: 50}),
            *series("unknown", {40: 1}),
            detail("P", 1, "Phone"),
        ),
        "snapshot_date product_id search min_price min_price_change_pct",
        [(day(11), "P", "otros", 50, -50)],
    )


def discovery_preview() -> QueryTestCase:
    hits = [
        {"id": "nameless"},
        *({"id": f"C{i}", "name": f"Case {i}"} for i in range(15)),
    ]
    hits += [
        {"id": product_id, "name": "Phone"} for product_id in ("P2", "P2", "P1", "P3")
    ]
    return QueryTestCase(
        responses(
            search_page("phone", *hits),
            watchlist_searches=[
                (1, 1, "s", "phone", None, 2, "phone", None),
                (2, 1, "s", "none", None, 2, None, None),
            ],
            seller_probes=[
                (product_id, 200, at(1)) for product_id in ("P1", "P2", "P3")
            ],
        ),
        "entry_id hits rejected chosen_products rejected_names more_rejected",
        [
            (
                1,
                20,
                16,
                ["P2", "P1"],
                ["nameless", *(f"Case {i}" for i in range(14))],
                1,
            ),
            (2, 0, 0, [], [], 0),
        ],
    )


def new_search_preview() -> QueryTestCase:
    hits = [
        {"id": product_id, "name": "Phone"}
        for product_id in ("unsold", "P1", "P1", "P2")
    ]
    return QueryTestCase(
        responses(
            search_page("phone", *hits),
            prices("P1", 1, payload='{"paging": {"total": "7"}}'),
            no_sellers("P1", 2),
            prices("P2", 1, payload='{"paging": {"total": 2.5}}'),
            watchlist_searches=[
                (i, 1, "s", "phone", None, i, None, None) for i in (1, 2)
            ],
            seller_probes=[(product_id, 200, at(1)) for product_id in ("P1", "P2")],
            tracked_products=tracked("P1"),
        ),
        "entry_id place product_id sellers tracked_search",
        [
            (1, 1, "P1", 7, "phones"),
            (2, 1, "P1", 7, "phones"),
            (2, 2, "P2", None, None),
        ],
    )


def dq_parse_errors() -> QueryTestCase:
    parseable_listing = listing(
        "A",
        "999999999999.994",
        2**63 - 1,
        original_price=-1,
        shipping={"free_shipping": "true"},
    )
    malformed_listing = listing(
        "B",
        "999999999999.995",
        2**63,
        original_price="1,5",
        shipping={"free_shipping": 1},
    )
    superseded_response = prices(
        "P", 1, parseable_listing, listing("C", None), malformed_listing
    )
    return QueryTestCase(
        responses(
            superseded_response, prices("P", 1, payload="cut"), no_sellers("P", 1)
        ),
        "element_no field raw_value",
        [
            (0, "results", None),
            (3, "free_shipping", "1"),
            (3, "original_price", "1,5"),
            (3, "price", "999999999999.995"),
            (3, "seller_id", str(2**63)),
        ],
    )


def dq_listing_violations() -> QueryTestCase:
    listings = [
        listing("A", 0.005, currency_id=None),
        listing("A", 0.004, condition="New"),
        None,
    ]
    return QueryTestCase(
        responses(
            prices("P", 1, None),
            prices("P", 1, *listings, listing("B", 1, currency_id="ars")),
        ),
        "element_no rule severity",
        [
            (1, "listing_day_unique", "error"),
            (2, "condition_accepted", "warn"),
            (2, "listing_day_unique", "error"),
            (2, "price_positive", "error"),
            *(
                (3, f"{field}_not_null", "error")
                for field in ("item_id", "price", "seller_id")
            ),
            (4, "currency_accepted", "error"),
        ],
    )


def dq_relationships() -> QueryTestCase:
    orphan_responses = [
        prices("p", 1, listing("A", 1), listing("B", 1)),
        *series("p", {3: 2}),
        detail("p", 1, "", status=404),
    ]
    return QueryTestCase(
        responses(*orphan_responses, *series("P", {1: 1}), detail("P", 1, None)),
        "model product_id orphan_rows first_date last_date",
        [
            ("fct_listing_daily", "p", 3, day(1), day(3)),
            ("fct_price_changes", "p", 1, day(3), day(3)),
            ("fct_product_daily", "p", 2, day(1), day(3)),
        ],
    )


def dq_report() -> QueryTestCase:
    api_responses = [
        *dq_relationships().tables["api_responses"],
        response("/other", None, 1, {}),
    ]
    api_responses.append(
        prices("P", 2, listing("A", 9, condition="odd"), loaded_at=at(5))
    )
    error_counts = {
        "endpoint_accepted": 1,
        "product_name_not_null": 1,
        "scd_coverage": 1,
        "scd_overlap": 3,
    }
    error_counts |= {
        "fct_listing_daily_product": 3,
        "fct_price_changes_product": 1,
        "fct_product_daily_product": 2,
    }
    passing_checks = "item_id_not_null seller_id_not_null price_not_null price_positive currency_accepted listing_day_unique"
    expected = [
        (name, count, "error")
        for name, count in {**error_counts, "scd_single_current": 1}.items()
    ]
    expected += [
        ("condition_accepted", 1, "warn"),
        *((name, 0, "pass") for name in passing_checks.split()),
    ]
    return QueryTestCase(
        responses(
            *api_responses,
            archived_versions=[
                ("Z", "A", version, None, day(-9), None, True) for version in (1, 2, 3)
            ],
        ),
        "check_name violations status",
        sorted(expected),
    )


def payload_field_profile() -> QueryTestCase:
    day1_fields = {"a": 1, "A": "1", "b": None}
    day3_fields = {"a": 2.5, "b": [], "c": {"d": True}}
    return QueryTestCase(
        responses(prices("P", 1, day1_fields, 5), prices("P", 3, day3_fields)),
        "field json_type occurrences first_date last_date",
        [
            ("A", "string", 1, day(1), day(1)),
            ("a", "number", 2, day(1), day(3)),
            ("b", "array", 1, day(3), day(3)),
            ("b", "null", 1, day(1), day(1)),
            ("c", "object", 1, day(3), day(3)),
        ],
    )


def late_arrivals_backfill() -> QueryTestCase:
    return QueryTestCase(
        responses(
            prices("P", 1, listing("gone", 1), listing("same", 2)),
            prices("P", 1, listing("same", 2), listing("new", 3), loaded_at=at(5, 3)),
            prices("Q", 1, listing("in time", 4), loaded_at=at(5, 2.99)),
            prices("Q", 1, listing("late and older", 5), hour=9, loaded_at=at(9)),
        ),
        "item_id outcome price old_price",
        [
            ("gone", "removed", 1, 1),
            ("in time", "kept", 4, 4),
            ("new", "added", 3, None),
            ("same", "replaced", 2, 2),
        ],
    )


QUERIES = discover_queries()
# Each test case builder above is discovered by name, so it must match the name of its query.
QUERY_TEST_CASES = {
    name: build_case()
    for name, build_case in dict(globals()).items()
    if name in QUERIES
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Run the selected queries concurrently, since scheduling overhead dominates on tables this small."""

    def run_query(name: str, input_dir: str) -> list[tuple]:
        return rows(
            QUERIES[name](spark, input_dir, **QUERY_TEST_CASES[name].options),
            *QUERY_TEST_CASES[name].columns.split(),
        )

    def write_input_tables(name: str) -> str:
        return append_input_files(
            tmp_path_factory.mktemp(name),
            **dict.fromkeys(SCHEMAS, []) | QUERY_TEST_CASES[name].tables,
        )

    query_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        name: pool.submit(run_query, name, write_input_tables(name))
        for name in query_names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERY_TEST_CASES)
def test_query_returns_expected_rows(results, name):
    assert results[name].result() == QUERY_TEST_CASES[name].expected
