"""Tests for the collection job and its CLI commands, using a fake marketplace."""

import json
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

import pytest

from pricetrail import cli
from pricetrail.jobs.collection import collect
from pricetrail.jobs.fetch import get_failed_requests
from pricetrail.sources import payloads
from pricetrail.sources.marketplace import Client, FetchPolicy, Reply
from pricetrail.stores.lake import Lake
from tests.builders import append_input_files, at, make_df, listing
from tests.comparison import rows

FAST_FETCH_POLICY = FetchPolicy(
    requests_per_second=1e4, connections=2, retries=2, first_wait=0.001
)
CONNECTION_ARGS = ["--url", "unused", "--token-file", "unused"]
RUN_SUMMARY_COLUMNS = [
    "status",
    "discovery",
    "products",
    "products_with_sellers",
    "products_without_sellers",
    "listings",
]


@dataclass(frozen=True)
class FakeMarketplace:
    """Fake API where searches return P0 to P69 and P1 has no sellers.

    Requests for the product ID or page offset in ``broken`` fail with the HTTP status in ``refusal``.
    """

    broken: str | int | None = None
    refusal: int = 500

    def __call__(self, request) -> Reply:
        product_id = request["product_id"]
        offset = json.loads(request["params"]).get("offset")
        if self.broken is not None and self.broken in (product_id, offset):
            return Reply(self.refusal, "oops")
        if request["endpoint"] == payloads.SEARCH_ENDPOINT:
            hits = [
                {"id": f"P{number}", "name": f"Phone {number}"} for number in range(70)
            ]
            return Reply(
                200,
                json.dumps(
                    {
                        "paging": {"total": len(hits)},
                        "results": hits[offset : offset + 30],
                    }
                ),
            )
        if request["endpoint"] == payloads.DETAIL_ENDPOINT:
            return Reply(200, json.dumps({"name": f"All about {product_id}"}))
        offers = {"paging": {"total": 2}, "results": [listing("A", 5), listing("B", 6)]}
        return (
            Reply(404, "{}") if product_id == "P1" else Reply(200, json.dumps(offers))
        )


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(spark, tmp_path / "lake")


@pytest.fixture
def command(lake, tmp_path, monkeypatch):
    """Return a function that runs a CLI command against the test lake and a fake marketplace."""
    entries = [
        (1, 1, "first", "phone", None, 2, None, None),
        (2, 1, "deep", "phone", "", 1, r"\b(0|69)\b", None),
    ]
    pins = [(1, 1, None, "PIN1", None)]
    input_dir = append_input_files(
        tmp_path / "data",
        watchlists=[(1, "text")],
        watchlist_searches=entries,
        watchlist_pins=pins,
    )
    site_args = ["--site", "XYZ", *CONNECTION_ARGS]
    default_args = {
        "collect": ["--data", input_dir, *site_args],
        "preview": site_args,
        "fetch": CONNECTION_ARGS,
    }

    def run_command(
        name: str, *options: str, marketplace: FakeMarketplace = FakeMarketplace()
    ) -> int:
        monkeypatch.setattr(
            cli, "_client", lambda _: Client(marketplace, FAST_FETCH_POLICY)
        )
        return cli.main(
            [name, "--lake", lake.root, *default_args.get(name, []), *options]
        )

    return run_command


def logged(lake: Lake) -> list[tuple]:
    return [
        (*row[1:-1], json.loads(row[-1]))
        for row in rows(
            lake.extract_runs.read(), "started_at", *RUN_SUMMARY_COLUMNS, "http"
        )
    ]


def http(requests: int, retries: int = 0, **errors: int) -> dict:
    return {
        "requests": requests,
        "retries": retries,
        "rate_limited": 0,
        "errors": errors,
    }


def write_tracked_products(spark, lake: Lake, *product_ids: str) -> None:
    tracked_rows = [
        (product_id, "", None, "phones", at(1), "f", 1) for product_id in product_ids
    ]
    lake.tracked.overwrite(make_df(spark, "tracked_products", tracked_rows))


def test_discovery_runs_once_and_prices_are_fetched_once_per_run(lake, command):
    tomorrow, stale_time = (
        str(datetime.now(UTC) + timedelta(hours=hours)) for hours in (24, 51)
    )
    assert [
        command("collect"),
        command("collect", "--now", tomorrow),
        command("load"),
        command("daily"),
    ] == [0] * 4

    pages, probes, details, pins = 3, 7, 7, 1
    assert logged(lake) == [
        ("success", True, 4, 4, 0, 8, http(pages + probes + details + pins)),
        ("success", False, 4, 4, 0, 8, http(4)),
    ]
    assert rows(lake.tracked.read(), "name", "search") == [
        ("All about P0", "first"),
        ("All about P2", "first"),
        ("All about P69", "deep"),
        ("All about PIN1", "favoritos"),
    ]
    bronze_df = lake.bronze.responses()
    assert (
        rows(
            bronze_df.filter("path like '%/items'")
            .groupBy("run_id", "product_id")
            .count(),
            "count",
        )
        == [(1,)] * 8
    )
    assert rows(bronze_df, "id") == [
        (index + 1,) for index in range(pages + details + 8)
    ]
    assert [command("verify"), command("freshness")] == [0, 0]
    assert [
        command("verify", "--now", stale_time),
        command("freshness", "--now", stale_time),
    ] == [1, 1]


def test_fetch_fails_without_tracked_products(lake, command):
    assert command("fetch") == 1
    assert logged(lake) == [("failed", False, None, None, None, None, http(0))]


def test_client_error_on_later_page_stops_only_that_search(lake, command):
    assert command("collect", marketplace=FakeMarketplace(broken=30, refusal=400)) == 0
    assert rows(lake.tracked.read(), "product_id") == [("P0",), ("P2",), ("PIN1",)]
    assert logged(lake)[0][-1]["errors"] == {"400": 1}


def test_failed_discovery_preserves_tracked_products_and_resumes_on_rerun(
    spark, lake, command
):
    write_tracked_products(spark, lake, "OLD1")
    assert command("collect", marketplace=FakeMarketplace(broken="P2")) == 1
    assert rows(lake.tracked.read(), "product_id") == [("OLD1",)]
    assert command("collect") == 0
    assert logged(lake) == [
        ("success", True, 4, 4, 0, 8, http(18 + 3, retries=2, **{"500": 1}))
    ]


def test_failures_are_recorded_per_product_and_restart_retries_only_failures(
    spark, lake
):
    write_tracked_products(spark, lake, "P1", "P2", "a/b c", "BAD1")
    batched_policy = FetchPolicy(
        1e4, connections=2, retries=2, first_wait=0.001, wave_size=2
    )
    assert not collect(lake, Client(FakeMarketplace(broken="BAD1"), batched_policy))
    assert logged(lake) == [
        ("failed", False, None, None, None, None, http(6, retries=2, **{"500": 1}))
    ]
    assert rows(get_failed_requests(lake.fetch_journal), "product_id", "status") == [
        ("BAD1", 500)
    ]
    assert rows(lake.bronze.responses(), "path", "status") == [
        ("/products/P1/items", 404),
        ("/products/P2/items", 200),
        ("/products/a%2Fb%20c/items", 200),
    ]

    assert collect(lake, Client(FakeMarketplace(), batched_policy))
    assert logged(lake) == [
        ("success", False, 4, 3, 1, 6, http(7, retries=2, **{"500": 1}))
    ]
    assert (
        lake.bronze.responses().count(),
        rows(get_failed_requests(lake.fetch_journal)),
    ) == (4, [])


def test_preview_prints_products_and_rejected_names_without_writing(
    lake, command, tmp_path, capsys
):
    assert (
        command("preview", "--query", "phone", "--exclude", r"\b2\b", "--limit", "2")
        == 0
    )
    stdout = capsys.readouterr().out
    assert (
        "All about P3" in stdout
        and "[Phone 2]" in stdout
        and "All about P4" not in stdout
    )
    assert not (tmp_path / "lake").exists()
