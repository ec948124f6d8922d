"""Check every query that has reference SQL against the result of running that SQL in DuckDB."""

from concurrent.futures import ThreadPoolExecutor
from decimal import Decimal

import pytest

from pricetrail.catalog import discover_queries
from pricetrail.expected import build_expected_sql, statements
from tests.builders import append_input_files, at, day
from tests.comparison import assert_matches_sql
from tests.random_market import random_responses

QUERIES = discover_queries()

# The queries most sensitive to ties, gaps and invalid values.
EDGE_CASE_QUERIES = [
    "stg_listing_prices",
    "scd_listing_prices",
    "dim_product",
    "dim_seller",
    "fct_product_daily",
    "weekly_movers_backfill",
    "listing_table",
    "price_changes_table",
    "product_cards",
    "dq_listing_violations",
    "dq_parse_errors",
    "dq_scd_coverage",
    "payload_field_profile",
    "availability_spells",
    "intraday_revisions",
    "catalog_history",
    "quarantined_listings",
]
CASES = [("sample", name) for name in QUERIES if name in statements()] + [
    ("broken", name) for name in EDGE_CASE_QUERIES
]


@pytest.fixture(scope="module")
def broken_market(spark, tmp_path_factory) -> str:
    tracked_rows = [
        ("P1", "one", None, "phones", at(1), "abc", 1),
        ("P2", "", None, "", at(1), "abc", 1),
    ]
    archived_rows = [("P1", "A", 1, None, day(-9), None, True)] * 2 + [
        ("P2", "B", 1, Decimal(100), day(2), day(9), False)
    ]
    return append_input_files(
        tmp_path_factory.mktemp("market"),
        api_responses=random_responses(seed=1),
        tracked_products=tracked_rows,
        archived_versions=archived_rows,
    )


@pytest.fixture(scope="module")
def comparisons(request, spark, data_dir, broken_market):
    """Run the selected comparisons concurrently, since scheduling overhead dominates on tables this small."""
    input_dirs = {"sample": data_dir, "broken": broken_market}

    def compare(tables: str, name: str) -> None:
        assert_matches_sql(
            QUERIES[name](spark, input_dirs[tables]),
            input_dirs[tables],
            build_expected_sql(name),
        )

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["tables"], case["name"]): pool.submit(compare, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("tables", "name"), CASES)
def test_query_matches_reference_sql(comparisons, tables, name):
    comparisons[tables, name].result()
