"""Incremental updates to the stored tables match a full rebuild and rewrite only the affected data."""

import random
from decimal import Decimal

import pytest

from pricetrail.plans.models import silver
from pricetrail.stores.followers import HistoryStore, RecordLowStore, merge_responses
from pricetrail.stores.listings import ListingStore
from pricetrail.stores.runlog import RunLog
from tests.builders import at, day, detail, make_df, listing, no_sellers, prices
from tests.comparison import assert_same_rows, rows
from tests.random_market import random_responses


@pytest.fixture
def responses(spark):
    return lambda records: make_df(spark, "api_responses", records)


@pytest.fixture
def listings(spark, tmp_path) -> ListingStore:
    return ListingStore(spark, tmp_path / "listings")


def test_invalid_and_duplicate_elements_are_quarantined(responses, listings):
    elements = [
        listing("A", "soon"),
        listing("A", "10.005"),
        listing("A", 11),
        None,
        listing("B", 0.004),
    ]
    elements += [
        listing("C", 5, "n/a"),
        listing("D", 5, currency_id="ars"),
        listing("E", 5, currency_id=None),
    ]
    listings.rebuild(responses([prices("P", 1, *elements), no_sellers("Q", 1)]))
    assert rows(listings.read(), "item_id", "price") == [
        ("A", Decimal("10.01")),
        ("E", 5),
    ]
    assert rows(listings.quarantine(), "element_no", "reason") == [
        (1, "no_price"),
        (3, "repeated_item"),
        (4, "no_item_id"),
        (5, "price_not_positive"),
        (6, "no_seller_id"),
        (7, "unknown_currency"),
    ]


def test_latest_listing_date_skips_dates_without_valid_listings(responses):
    trailing = [
        prices("P", 3, listing("A", 1)),
        no_sellers("P", 3),
        prices("P", 4, listing("A", -1)),
    ]
    assert silver.get_latest_listing_date(
        responses([prices("P", 2, listing("A", 1)), *trailing])
    ) == day(2)
    assert silver.get_latest_listing_date(responses(trailing)) is None


def test_update_reprocesses_only_lookback_window(responses, listings):
    bronze = [prices("P", day_num, listing("A", 10)) for day_num in range(1, 7)]
    listings.update(responses(bronze), "first")
    early_folders = listings.table.version().folders[:2]

    bronze += [prices("P", 2, listing("A", 99)), prices("P", 4, listing("B", 7))]
    bronze += [no_sellers("P", 3), no_sellers("P", 6)]
    expected = [
        (day(1), "A", 10),
        (day(2), "A", 10),
        (day(4), "B", 7),
        (day(5), "A", 10),
    ]
    for _ in range(2):
        listings.update(responses(bronze), "second")
        assert rows(listings.read(), "snapshot_date", "item_id", "price") == expected
    assert listings.table.version().folders[:2] == early_folders

    listings.rebuild(responses(bronze))
    assert (day(2), "A", 99) in rows(
        listings.read(), "snapshot_date", "item_id", "price"
    )


def test_older_response_does_not_restore_deleted_day(responses, listings):
    listings.merge(responses([no_sellers("P", 1, hour=15)]))
    listings.merge(responses([prices("P", 1, listing("A", 10), hour=9)]))
    assert rows(listings.read()) == []


@pytest.mark.parametrize(
    ("arrival", "compact_after"), [("as loaded", 32), ("shuffled", 2)]
)
def test_incremental_merges_match_full_rebuild(
    spark, tmp_path, responses, arrival, compact_after
):
    bronze = sorted(random_responses(seed=5, days=36), key=lambda row: row["loaded_at"])
    if arrival == "shuffled":
        random.Random(5).shuffle(bronze)
    batches = [bronze[:-60], bronze[-60:-5], bronze[-5:], bronze[-60:-5]]
    listings = ListingStore(spark, tmp_path / "listings", compact_after=compact_after)
    history = HistoryStore(spark, tmp_path / "history", compact_after)
    lows = RecordLowStore(spark, tmp_path / "lows", compact_after)
    for batch in batches:
        merge_responses(responses(batch), listings, [history, lows])

    listing_days = silver.listing_days(responses(bronze))
    rebuilt_lows = RecordLowStore(spark, tmp_path / "rebuilt")
    rebuilt_lows.rebuild(listing_days)
    assert_same_rows(listings.read(), listing_days)
    assert_same_rows(history.read(), silver.listing_versions(listing_days))
    assert_same_rows(lows.read(), rebuilt_lows.read())


def test_late_responses_split_and_merge_versions(spark, tmp_path, responses, listings):
    history = HistoryStore(spark, tmp_path / "history")

    def merge_and_read_history(*batch) -> list[tuple]:
        merge_responses(responses(list(batch)), listings, [history])
        return rows(
            history.read(),
            "version_n",
            "price",
            "valid_from",
            "valid_to",
            "days_observed",
        )

    finalized_version = (1, 5, day(1), day(2), 1)
    merge_and_read_history(
        prices("P", 1, listing("A", 5)),
        *(prices("P", day_num, listing("A", 10)) for day_num in (2, 9, 20, 22)),
    )
    finalized_folder = history.table.version().folders[0]
    split_versions = [
        (2, 10, day(2), day(21), 3),
        (3, 8, day(21), day(22), 1),
        (4, 10, day(22), None, 1),
    ]
    assert merge_and_read_history(prices("P", 21, listing("A", 8))) == [
        finalized_version,
        *split_versions,
    ]
    assert merge_and_read_history(no_sellers("P", 21)) == [
        finalized_version,
        (2, 10, day(2), None, 4),
    ]
    assert finalized_folder in history.table.version().folders


def test_merge_writes_only_recent_rows_of_affected_products(
    spark, tmp_path, responses, listings
):
    downstream_stores = [
        HistoryStore(spark, tmp_path / "history"),
        RecordLowStore(spark, tmp_path / "lows"),
    ]
    tables = [listings.table, *(store.table for store in downstream_stores)]
    initial_load = [
        prices(f"P{i}", day_num, listing("A", 100 - day_num))
        for i in range(500)
        for day_num in (1, 2, 3)
    ]
    merge_responses(responses(initial_load), listings, downstream_stores)
    before = [(table.version().folders, table.read()) for table in tables]

    batch = [
        prices("P7", 3, listing("A", 5), hour=13),
        prices("P8", 1, listing("A", 99), hour=13),
    ]
    merge_responses(responses(batch), listings, downstream_stores)
    assert all(
        set(folders) < set(table.version().folders)
        for table, (folders, _) in zip(tables, before)
    )
    written_counts = [
        table.read().exceptAll(old).groupBy("product_id").count()
        for table, (_, old) in zip(tables, before)
    ]
    assert [dict(rows(counts)) for counts in written_counts] == [
        {"P7": 1, "P8": 1},
        {"P7": 4, "P8": 5},
        {"P7": 3, "P8": 4},
    ]


def test_relisted_item_continues_version_numbering_after_deletion(
    spark, tmp_path, responses, listings
):
    history = HistoryStore(spark, tmp_path / "history")
    initial_load = [
        prices("P", 1, listing("A", 1)),
        prices("P", 2, listing("B", 1)),
        prices("P", 30, listing("A", 2)),
    ]
    for batch in (initial_load, [no_sellers("P", 30)]):
        merge_responses(responses(batch), listings, [history])
    assert listings.newest_date() == day(2)
    merge_responses(responses([prices("P", 60, listing("A", 3))]), listings, [history])
    assert rows(history.read(), "listing_version_id", "price") == [
        ("P|A|1", 1),
        ("P|A|2", 3),
        ("P|B|1", 1),
    ]


@pytest.mark.parametrize(
    "scalar", ["", "5,", '"{\\"item_id\\":\\"S\\",\\"seller_id\\":1,\\"price\\":1}",']
)
def test_element_parsing_is_independent_of_sibling_elements(responses, scalar):
    # Synthetic JSON edge cases: a duplicate key, a float seller ID, and a price that exceeds double precision.
    elements = """{"item_id": "A", "seller_id": 1, "price": 3, "extra": 1, "extra": 2},
        {"item_id": "B", "seller_id": 2.0, "price": 3},
        {"item_id": "C", "seller_id": 1, "price": 1000.00499999999999999, "original_price": 20000000.005}"""
    listing_days = silver.listing_days(
        responses([prices("P", 1, payload=f'{{"results": [{scalar}{elements}]}}')])
    )
    assert rows(listing_days, "item_id", "price", "original_price") == [
        ("A", 3, None),
        ("C", 1000, Decimal("20000000.01")),
    ]


def test_non_object_attribute_does_not_affect_other_attributes(responses):
    payload = '{"attributes": [5, {"id": "BRAND", "value_name": "Nova"}, "x", {"id": "BRAND", "value_name": "Later"}]}'
    assert rows(
        silver.products(responses([detail("P", 1, "Phone", payload=payload)])), "brand"
    ) == [("Nova",)]


def test_applying_run_events_is_order_independent_and_idempotent(spark, tmp_path):
    def make_event(event_id, run_id, kind, hour, status="running", **fields) -> dict:
        return dict(
            fields,
            event_id=event_id,
            run_id=run_id,
            kind=kind,
            event_at=at(40, hour),
            status=status,
        )

    log = RunLog(spark, tmp_path)
    existing_run = {"started_at": at(1), "status": "success", "products": 5}
    log.adopt(
        make_df(
            spark,
            "extract_runs",
            [{"run_id": "idle", **existing_run}, {"run_id": "logged", **existing_run}],
        )
    )
    events = [
        make_event(1, "paired", "finish", 3, "failed"),
        make_event(2, "paired", "finish", 3, "success", products=7),
        make_event(3, "paired", "start", 2, triggered_by="local"),
        make_event(4, "paired", "start", 1, triggered_by="schedule"),
        make_event(5, "dead", "start", 1),
        make_event(6, "orphan", "finish", 1, "success"),
        make_event(7, "logged", "start", 1, triggered_by="local"),
        make_event(8, "logged", "finish", 2, "failed"),
        make_event(9, "other", "heartbeat", 2),
    ]
    for _ in range(2):
        log.apply(make_df(spark, "run_events", events * 2))
        assert rows(
            log.read(), "run_id", "started_at", "status", "products", "triggered_by"
        ) == [
            ("dead", at(40, 1), "running", None, None),
            ("idle", at(1), "success", 5, None),
            ("logged", at(1), "failed", None, None),
            ("paired", at(40, 1), "success", 7, "schedule"),
        ]
