"""Historical queries, computed from a directory of input tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from pricetrail.functions.times import days_before
from pricetrail.plans.history import lookups, rankings, timelines
from pricetrail.plans.models import queries as models
from pricetrail.plans.models import silver
from pricetrail.sources.inputs import read_input


def scd_as_of(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Return all listings as of a date, defaulting to two weeks before the latest snapshot date."""
    as_of_date = (
        days_before(as_of) if as_of else days_before(models.today(spark, data_dir), 14)
    )
    return lookups.get_listings_as_of(
        models.scd_listing_prices(spark, data_dir), as_of_date
    )


def scd_point_in_time_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the point-in-time listing or product price for each row in ``price_lookups``."""
    return lookups.answer(
        read_input(spark, data_dir, "price_lookups"),
        models.scd_listing_prices(spark, data_dir),
    )


def listing_row_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a portable hash of the tracked columns for each listing and day."""
    return timelines.compute_listing_hashes(
        models.listing_days(spark, data_dir, silver.TRACKED_COLUMNS)
    )


def catalog_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the version history of each product's name, status and main attributes."""
    return timelines.build_catalogue_versions(models.responses(spark, data_dir))


def availability_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date ranges in which each product was offered, had no sellers or wasn't observed."""
    return timelines.availability_spells(models.responses(spark, data_dir))


def intraday_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the intraday changes that are lost when deduplicating to each day's last response."""
    return timelines.intraday_revisions(models.responses(spark, data_dir))


def weekly_movers_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly movers ranking as of each snapshot date."""
    return rankings.compute_historical_weekly_movers(
        models.cheapest_prices(spark, data_dir)
    )


def price_change_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all historical price changes, largest drop first."""
    return rankings.rank_changes(models.fct_price_changes(spark, data_dir))
