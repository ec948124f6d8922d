"""Tests for watchlists and product discovery. All URLs and malformed files are synthetic."""

import hashlib

import pytest
from pyspark.sql.functions import expr, lit

from pricetrail.jobs.discovery import import_watchlists, refresh_tracked
from pricetrail.plans.discovery import queries, tracking, watchlists
from pricetrail.sources import watchlist_files
from pricetrail.sources.inputs import read_input
from pricetrail.stores.lake import Lake
from tests.builders import append_input_files, at, detail, make_df, search_page
from tests.comparison import rows

SELECTED_PRODUCTS_SCHEMA = "product_id string, name string, domain_id string, search string, watchlist_id bigint"


def entry(
    entry_id: int, query="phone", limit=None, include=None, exclude=None, domain=None
) -> tuple:
    return entry_id, 1, f"search-{entry_id}", query, domain, limit, include, exclude


def hit(product_id, name="Phone", *models) -> dict:
    return {
        "id": product_id,
        "name": name,
        "attributes": [{"id": "MODEL", "value_name": model} for model in models],
    }


def fingerprint(body: str) -> str:
    return hashlib.sha256(body.encode()).hexdigest()[:16]


def test_parsed_watchlists_match_sample_search_entries(spark, data_dir):
    def collect_in_file_order(entries_df) -> list[tuple]:
        return [
            tuple(row[1:])
            for row in entries_df.orderBy("watchlist_id", "entry_id").collect()
        ]

    expected = collect_in_file_order(read_input(spark, data_dir, "watchlist_searches"))
    parsed_df = watchlist_files.parse_bodies(read_input(spark, data_dir, "watchlists"))
    assert (
        collect_in_file_order(watchlist_files.extract_search_entries(parsed_df))
        == expected
    )


def test_watchlists_are_imported_only_if_all_are_valid(spark, tmp_path):
    def import_and_get_invalid_files(**bodies: str) -> list[tuple]:
        for name, body in bodies.items():
            (tmp_path / f"{name}.toml").write_bytes(body.encode())
        files_df = watchlist_files.read_files(spark, str(tmp_path))
        return rows(import_watchlists(files_df, str(tmp_path / "tables")), "file_name")

    assert import_and_get_invalid_files(
        a="[[search]]\nname = 'no query'", b="[[product"
    ) == [("a.toml",), ("b.toml",)]
    assert not (tmp_path / "tables").exists()

    assert (
        import_and_get_invalid_files(
            a="[[product]]\r\nid = 'ABC2'\r\n",
            b="[[product]]\nurl = '/p/ABC1'\ngroup = 'gifts'",
        )
        == []
    )
    pins_df = queries.parse_product_refs(spark, str(tmp_path / "tables"))
    assert rows(pins_df, "pin_id", "product_id", "search") == [
        (1, "ABC2", "favoritos"),
        (2, "ABC1", "gifts"),
    ]


def test_pins_resolve_to_product_id_or_failure_reason(spark):
    cases = [
        (None, " abc12\n", "id", "ABC12"),
        ("https://shop.example/x/p/ABC345#offer=ABC9", "ABC1", "link", "ABC345"),
        ("https://shop.example/p/abc345", None, "unknown", None),
        ("", "\tABC-77-phone", "listing", None),
        ("  ", "ABC1", "unknown", None),
        (None, "ABC١٢", "unknown", None),
        ("", None, "missing", None),
    ]
    pins_df = make_df(
        spark,
        "watchlist_pins",
        [(pin_id, 1, *case[:2], None) for pin_id, case in enumerate(cases)],
    )
    assert [row[2:] for row in rows(watchlists.resolve_pins(pins_df))] == [
        (*case[2:], "favoritos") for case in cases
    ]


def test_patterns_match_last_model_and_name_case_insensitively(spark):
    newer_hits = [
        hit("A", "ñandú 7"),
        hit(""),
        None,
        hit("B", None, "x", "Ñandú 7"),
        hit("C", "Ñandú 70"),
    ]
    pages = [
        search_page("phone", hit("OLD")),
        search_page("phone", hit("D", "Ñandú 7 Pro"), offset=30),
        search_page("phone", *newer_hits, day_number=2),
        search_page("phone", hit("DEEP"), offset=120),
        search_page("phone", hit("ELSEWHERE"), domain_id="CASES"),
    ]
    entries = [
        entry(1, include=r"\bÑANDÚ 7\b", exclude=r"\bpro\b", domain=""),
        entry(2, exclude="(pro"),
        entry(3, exclude=""),
    ]
    candidates_df = watchlists.build_candidates(
        make_df(spark, "watchlist_searches", entries),
        make_df(spark, "api_responses", pages),
    )
    accepted_by_entry = {1: [True, True, False, False], 2: [False] * 4, 3: [True] * 4}
    assert rows(candidates_df, "entry_id", "search_rank", "product_id", "accepted") == [
        (entry_id, index + 1, product_id, accepted[index])
        for entry_id, accepted in accepted_by_entry.items()
        for index, product_id in enumerate("ABCD")
    ]


def test_pins_take_priority_and_searches_select_in_entry_order(spark, tmp_path):
    product_ids = ["PIN1", "SOLD", "A", "A", "B", "C", "D"]
    probes = [(product_id, 200, at(1)) for product_id in product_ids[1:]] + [
        ("SOLD", 404, at(2)),
        ("B", 404, at(1)),
    ]
    input_dir = append_input_files(
        tmp_path,
        api_responses=[
            search_page("phone", *map(hit, product_ids)),
            detail("PIN1", 1, None),
            detail("B", 1, "Full name"),
        ],
        watchlist_pins=[
            (2, 1, "PIN1", None, "later"),
            (1, 1, None, "pin1", "first"),
            (3, 1, "NOT1", None, None),
        ],
        # The second entry considers only three hits: one pinned, one sold out and one already selected.
        watchlist_searches=[
            entry(1, limit=1),
            entry(2, limit=1),
            entry(3, limit=2),
            entry(4, limit=0),
            entry(5),
        ],
        seller_probes=probes,
    )
    assert rows(
        queries.discover_products(spark, input_dir), "product_id", "name", "search"
    ) == [
        ("A", "Phone", "search-1"),
        ("B", "Full name", "search-3"),
        ("C", "Phone", "search-3"),
        ("D", "Phone", "search-5"),
        ("PIN1", "", "first"),
    ]


def test_refresh_is_due_when_watchlist_is_empty_changed_or_over_a_week_old(spark):
    watchlists_df = make_df(
        spark, "watchlists", [(1, "a\n"), (2, "a\r\n"), (3, "a\n"), (4, "a\n")]
    )
    refresh_times = {2: at(1), 3: at(1, 11.99), 4: at(1)}
    tracked_rows = [
        (f"P{list_id}", "", None, "s", ts, fingerprint("a\n"), list_id)
        for list_id, ts in refresh_times.items()
    ]
    status_df = tracking.get_refresh_status(
        watchlists_df, make_df(spark, "tracked_products", tracked_rows), lit(at(8))
    )
    assert rows(status_df, "watchlist_id", "reason") == [
        (1, "empty"),
        (2, "changed"),
        (3, "stale"),
        (4, None),
    ]


def test_discovery_runs_only_when_due_or_forced(spark):
    tracked_table = Lake.scratch(spark).tracked
    watchlists_df = make_df(spark, "watchlists", [(1, "a")])
    existing_rows = [
        (product_id, "", None, "s", at(1), fingerprint("a"), 1) for product_id in "ABC"
    ]
    tracked_table.overwrite(make_df(spark, "tracked_products", existing_rows))
    selected_df = make_df(
        spark,
        SELECTED_PRODUCTS_SCHEMA,
        [("A", "", None, "s", 1), ("B", "", None, "s", 2), ("D", "", None, "s", 1)],
    )

    def run_refresh(discover, force: bool) -> list[str]:
        changes_df = refresh_tracked(
            tracked_table, watchlists_df, discover, lit(at(2)), force
        )
        return [outcome for _, outcome in rows(changes_df, "product_id", "outcome")]

    assert (
        run_refresh(lambda: pytest.fail("nothing is due"), force=False) == ["kept"] * 3
    )
    with pytest.raises(Exception, match="stopped"):
        run_refresh(
            lambda: selected_df.withColumn(
                "name", expr("string(raise_error('stopped'))")
            ),
            force=True,
        )
    assert run_refresh(lambda: selected_df, force=True) == [
        "kept",
        "moved",
        "removed",
        "added",
    ]
