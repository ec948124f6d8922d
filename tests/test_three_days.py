"""End-to-end tests from bronze to reports for two products over three days, with hand-calculated expected values."""

from decimal import Decimal

import pytest

from pricetrail.jobs.warehouse import MODELS, Warehouse
from pricetrail.plans.dashboard import changes, market, products
from pricetrail.stores.lake import Lake
from tests.builders import at, day, detail, make_df, listing, no_sellers, prices
from tests.comparison import rows

D1, D2, D3 = day(1), day(2), day(3)


def make_listing(item_number: int, price: int, **overrides) -> dict:
    address = {"state": {"name": "South" if item_number == 4 else "North"}}
    shipping = {"free_shipping": True, "logistic_type": "drop_off"}
    fields = {
        "condition": "new",
        "shipping": shipping,
        "seller_address": address,
        **overrides,
    }
    return listing(f"I{item_number}", price, 9 + item_number, **fields)


@pytest.fixture(scope="module")
def warehouse(spark) -> Warehouse:
    responses = [
        detail("P1", 1, "Pear Iphone 15 128 Gb"),
        detail(
            "P2",
            1,
            "Nova N24 , Negro, 8gb_256gb",
            [("BRAND", "Nova"), ("MODEL", "N24")],
        ),
        prices(
            "P1", 1, make_listing(1, 1000), make_listing(2, 1100, original_price=1200)
        ),
        prices("P2", 1, make_listing(4, 2000)),
        prices(
            "P1",
            2,
            make_listing(1, 950),
            make_listing(2, 1100, original_price=1200),
            make_listing(3, 1050),
        ),
        no_sellers("P2", 2),
        prices("P1", 3, make_listing(1, 900), make_listing(3, 1050)),
        prices("P1", 3, make_listing(1, 950), make_listing(3, 1050), hour=13),
        prices("P2", 3, make_listing(4, 2000), hour=13),
    ]
    tracked_products = [("P2", "Nova", None, "nova-n24", at(1), "abc", 1)]
    scratch_warehouse = Warehouse(Lake.scratch(spark))
    scratch_warehouse.build(
        make_df(spark, "api_responses", responses),
        make_df(spark, "tracked_products", tracked_products),
    )
    return scratch_warehouse


def test_all_data_tests_pass(warehouse):
    results = rows(warehouse.lake.model_tests.read(), "model", "status")
    assert set(results) == {(name, "pass") for name in ("api_responses", *MODELS)}


def test_staging_keeps_latest_run_per_day(warehouse):
    daily_prices = rows(warehouse.read("stg_listing_prices"), "listing_day_id", "price")
    assert len(daily_prices) == 9
    assert ("2026-01-07|P1|I1", 950) in daily_prices


def test_scd_tracks_listing_price_versions(warehouse):
    columns = [
        "listing_version_id",
        "price",
        "valid_from",
        "valid_to",
        "is_current",
        "last_seen_date",
        "days_observed",
    ]
    assert rows(warehouse.read("scd_listing_prices"), *columns) == [
        ("P1|I1|1", 1000, D1, D2, False, D1, 1),
        ("P1|I1|2", 950, D2, None, True, D3, 2),
        ("P1|I2|1", 1100, D1, D3, False, D2, 2),
        ("P1|I3|1", 1050, D2, None, True, D3, 2),
        ("P2|I4|1", 2000, D1, None, True, D3, 2),
    ]


def test_daily_product_aggregates(warehouse):
    product_daily_df = warehouse.read("fct_product_daily").drop(
        "product_day_id", "min_price_new", "sellers_free_shipping"
    )
    assert rows(product_daily_df) == [
        (D1, "P1", 2, 1000, 1050, 1100, 1100, 10, None, None),
        (D1, "P2", 1, 2000, 2000, 2000, None, None, None, None),
        (D2, "P1", 3, 950, 1050, 1100, 1050, Decimal("10.53"), 1000, -5),
        (D3, "P1", 2, 950, 1000, 1050, 1050, Decimal("10.53"), 950, 0),
        (D3, "P2", 1, 2000, 2000, 2000, None, None, 2000, 0),
    ]


def test_discounts_price_changes_and_weekly_movers(warehouse):
    discounted_df = warehouse.read("fct_listing_daily").filter(
        "discount_pct is not null"
    )
    assert set(rows(discounted_df, "item_id", "discount_pct")) == {
        ("I2", Decimal("8.33"))
    }
    assert rows(warehouse.read("fct_price_changes")) == [
        ("P1|I1|2", D2, "P1", "I1", 10, 1000, 950, -50, -5)
    ]
    columns = ["product_id", "base_date", "days_compared", "change_pct", "drop_rank"]
    assert rows(warehouse.read("mart_weekly_movers"), *columns) == [
        ("P1", D1, 2, -5, 1),
        ("P2", D1, 2, 0, 2),
    ]


def test_product_and_seller_dimensions(warehouse):
    assert rows(
        warehouse.read("dim_product"),
        "display_name",
        "brand",
        "model",
        "search",
        "is_tracked",
    ) == [
        ("Nova N24, Negro, 8 GB 256 GB", "Nova", "N24", "nova-n24", True),
        ("Pear iPhone 15 128 GB", None, None, None, False),
    ]
    seller_date_ranges = rows(
        warehouse.read("dim_seller"), "seller_id", "first_seen_date", "last_seen_date"
    )
    assert seller_date_ranges == [
        (10, D1, D3),
        (11, D1, D2),
        (12, D2, D3),
        (13, D1, D3),
    ]


def test_reports_read_stored_models(warehouse):
    listing_daily_df = warehouse.read("fct_listing_daily")
    sellers_df = warehouse.read("dim_seller")
    latest_date = warehouse.lake.listings.newest_date()
    assert rows(market.overview(listing_daily_df, latest_date)) == [(D3, 3, 2, 3, 3)]
    assert rows(market.price_index(warehouse.read("fct_product_daily"))) == [
        (D1, 100, 0, 2),
        (D2, 95, -5, 1),
        (D3, Decimal("97.5"), Decimal("-2.5"), 2),
    ]
    assert rows(market.market_mix(listing_daily_df, sellers_df, latest_date)) == [
        (3, 1.0, 0.0, 0.0, 0.0, None)
    ]
    assert rows(market.sellers_by_state(sellers_df, latest_date)) == [
        ("North", 2, 1),
        ("South", 1, 2),
    ]
    assert rows(changes.summary(warehouse.read("fct_price_changes"), latest_date)) == [
        (1, 0)
    ]
    assert rows(products.offers(listing_daily_df, sellers_df), "item_id", "row_no") == [
        ("I1", 1),
        ("I3", 2),
        ("I4", 1),
    ]
