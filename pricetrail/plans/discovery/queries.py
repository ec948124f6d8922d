"""Discovery queries over a directory of input tables. None of them modify the tracked product list."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from pricetrail.plans.discovery import selection, tracking, watchlists
from pricetrail.sources.inputs import read_input

logger = logging.getLogger(__name__)


def parse_product_refs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each pinned URL or ID to a catalogue ID, or report why it can't be resolved."""
    return watchlists.resolve_pins(read_input(spark, data_dir, "watchlist_pins"))


def invalid_search_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return search entries whose include or exclude pattern is not a valid regex."""
    return watchlists.find_invalid_patterns(_read_search_entries(spark, data_dir))


def search_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each search entry's ranked hits with an ``accepted`` flag. Log a warning if any pattern is invalid."""
    invalid_count, first_entry_id = (
        invalid_search_patterns(spark, data_dir)
        .agg(count("*"), F.min("entry_id"))
        .first()
    )
    if invalid_count:
        logger.warning(
            "%d invalid patterns, the first in entry %d; see invalid_search_patterns",
            invalid_count,
            first_entry_id,
        )
    return watchlists.build_candidates(
        _read_search_entries(spark, data_dir),
        read_input(spark, data_dir, "api_responses"),
    )


def discover_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products that the current watchlists would select for tracking."""
    return selection.discover(*_read_selection_inputs(spark, data_dir))


def discovery_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run discovery to show which products each search would select and which its patterns reject."""
    return selection.preview(*_read_selection_inputs(spark, data_dir))


def new_search_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview each search independently: selected products, seller counts and any search already tracking them."""
    table_names = (
        "watchlist_searches",
        "api_responses",
        "seller_probes",
        "tracked_products",
    )
    return selection.preview_searches_independently(
        *(read_input(spark, data_dir, name) for name in table_names)
    )


def tracked_by_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the currently tracked products, numbered in search order."""
    return tracking.number_by_search(read_input(spark, data_dir, "tracked_products"))


def tracked_needs_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each watchlist is due for a discovery refresh, and why."""
    now = tracking.latest_run_start(read_input(spark, data_dir, "extract_runs"))
    watchlist_files = read_input(spark, data_dir, "watchlists")
    tracked = read_input(spark, data_dir, "tracked_products")
    return tracking.get_refresh_status(watchlist_files, tracked, now)


def _read_search_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "watchlist_searches")


def _read_selection_inputs(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    table_names = (
        "watchlist_searches",
        "watchlist_pins",
        "api_responses",
        "seller_probes",
    )
    return [read_input(spark, data_dir, name) for name in table_names]
