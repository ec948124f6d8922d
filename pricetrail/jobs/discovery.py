"""Watchlist import, search previews, and the weekly job that refreshes the tracked products."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame

from pricetrail.jobs.fetch import FetchRun
from pricetrail.plans.discovery import selection, tracking
from pricetrail.sources import watchlist_files
from pricetrail.sources.inputs import SCHEMAS
from pricetrail.sources.marketplace import RESPONSE_SCHEMA, Client
from pricetrail.sources.table import Table
from pricetrail.workspace import materialize, new_folder


def import_watchlists(files: DataFrame, data_dir: str) -> DataFrame:
    """Write the three watchlist input tables from TOML files, ordered by file name.

    Returns the invalid files. If there are any, nothing is written, since their products would silently go untracked.
    """
    parsed = materialize(watchlist_files.parse_bodies(files))
    invalid_files = parsed.filter("error is not null").select("file_name", "error")
    if invalid_files.isEmpty():
        watchlist_files.extract_search_entries(parsed, "file_name").write.parquet(
            f"{data_dir}/watchlist_searches.parquet"
        )
        watchlist_files.extract_pin_entries(parsed, "file_name").write.parquet(
            f"{data_dir}/watchlist_pins.parquet"
        )
        parsed.select("watchlist_id", "body").write.parquet(
            f"{data_dir}/watchlists.parquet"
        )
    return invalid_files


def preview_searches(
    entries: DataFrame, client: Client, site_id: str, tracked: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Run each search independently on the marketplace; return its products and the names its patterns reject."""
    spark = entries.sparkSession
    empty_pins = spark.createDataFrame([], SCHEMAS["watchlist_pins"]).limit(0)
    run = FetchRun(
        "preview",
        Table(spark, new_folder(spark, "preview"), schema=RESPONSE_SCHEMA),
        client,
    )
    responses, probes = run.explore(entries, empty_pins, site_id)
    products = selection.preview_searches_independently(
        entries, responses.unionByName(probes), probes, tracked
    )
    rejected = selection.preview(entries, empty_pins, responses, probes).drop(
        "chosen_products"
    )
    return products.orderBy("entry_id", "place"), rejected


def refresh_tracked(
    tracked: Table,
    watchlists: DataFrame,
    discover: Callable[[], DataFrame],
    now: Column,
    force: bool = False,
) -> DataFrame:
    """Overwrite ``tracked`` with the result of ``discover`` if a watchlist is due or ``force`` is set; return the diff.

    The previous version stays current until the new one is fully written.
    """
    previous = tracked.read()
    if force or tracking.is_any_refresh_due(watchlists, previous, now):
        tracked.overwrite(tracking.add_tracking_metadata(discover(), watchlists, now))
    return tracking.diff_tracked_products(previous, tracked.read())
