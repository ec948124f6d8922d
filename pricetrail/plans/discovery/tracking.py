"""Check when the tracked product list needs a refresh, and diff it between discovery runs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when, zeroifnull

from pricetrail.functions.text import fingerprint
from pricetrail.functions.times import hours_between
from pricetrail.operators.ordering import number_rows

MAX_AGE_HOURS = 7 * 24


def latest_run_start(runs: DataFrame) -> Column:
    """Return the start time of the latest run, used in place of the current time."""
    return runs.agg(F.max("started_at")).scalar()


def number_by_search(tracked: DataFrame) -> DataFrame:
    """Assign row numbers to tracked products, ordered by search and product ID."""
    return number_rows(
        tracked.select("product_id", "name", "domain_id", "search"),
        ["search", "product_id"],
    )


def get_refresh_status(
    watchlists: DataFrame, tracked: DataFrame, now: Column
) -> DataFrame:
    """Flag watchlists that need a refresh, with the reason: no tracked products, a changed file or a stale list."""
    tracking_stats = tracked.groupBy("watchlist_id").agg(
        count("*").alias("tracked"),
        F.min("refreshed_at").alias("oldest_refresh"),
        F.min("watchlist_fingerprint").alias("lowest"),
        F.max("watchlist_fingerprint").alias("highest"),
    )
    reason = (
        when(col("tracked").isNull(), "empty")
        .when(
            (col("lowest") != col("highest")) | (col("lowest") != fingerprint("body")),
            "changed",
        )
        .when(hours_between("oldest_refresh", now) > MAX_AGE_HOURS, "stale")
    )
    return (
        watchlists.join(tracking_stats, "watchlist_id", "left")
        .select(
            "watchlist_id",
            zeroifnull("tracked").alias("tracked"),
            "oldest_refresh",
            reason.alias("reason"),
        )
        .withColumn("needs_refresh", col("reason").isNotNull())
    )


def is_any_refresh_due(watchlists: DataFrame, tracked: DataFrame, now: Column) -> bool:
    """Return whether any watchlist needs a refresh. Watchlists compete for products, so they refresh together."""
    return (
        not get_refresh_status(watchlists, tracked, now)
        .filter("needs_refresh")
        .isEmpty()
    )


def add_tracking_metadata(
    products: DataFrame, watchlists: DataFrame, now: Column
) -> DataFrame:
    """Convert discovered products to tracked rows by adding the refresh time and source watchlist fingerprint."""
    fingerprints = watchlists.select(
        "watchlist_id", fingerprint("body").alias("watchlist_fingerprint")
    )
    return products.join(fingerprints, "watchlist_id", "left").select(
        "product_id",
        "name",
        "domain_id",
        "search",
        now.alias("refreshed_at"),
        "watchlist_fingerprint",
        "watchlist_id",
    )


def diff_tracked_products(old: DataFrame, new: DataFrame) -> DataFrame:
    """Classify each product in either list as added, removed, moved (to another search or watchlist) or kept."""
    old_assignments = old.selectExpr(
        "product_id", "search as old_search", "watchlist_id as old_watchlist_id"
    )
    return old_assignments.join(new, "product_id", "full").selectExpr(
        "product_id",
        """case
            when old_search is null then 'added'
            when search is null then 'removed'
            when search != old_search or watchlist_id != old_watchlist_id then 'moved'
            else 'kept'
        end as outcome""",
        "old_search",
        "search as new_search",
        "name",
        "refreshed_at",
        "watchlist_fingerprint",
    )
