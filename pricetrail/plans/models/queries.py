"""Model queries, computed from a directory of input tables without persisting results."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from pricetrail.plans.models import gold, silver
from pricetrail.sources.inputs import read_input

# The named queries. The remaining functions are helpers shared by the queries in all packages.
__all__ = [
    "stg_products",
    "scd_listing_prices",
    "dim_product",
    "dim_seller",
    "fct_listing_daily",
    "fct_product_daily",
    "fct_price_changes",
    "mart_weekly_movers",
]


def responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "api_responses")


def today(spark: SparkSession, data_dir: str) -> date | None:
    """Return the latest date with listings. Triggers a small Spark job."""
    return silver.get_latest_listing_date(responses(spark, data_dir))


def listing_days(
    spark: SparkSession, data_dir: str, details: Sequence[str] = ()
) -> DataFrame:
    """Return daily listings, parsing only the required columns and the requested ``details``."""
    return silver.listing_days(responses(spark, data_dir), details)


def cheapest_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return gold.compute_daily_min_prices(listing_days(spark, data_dir))


def weekly_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unranked weekly price changes."""
    return gold.compute_weekly_moves(
        cheapest_prices(spark, data_dir),
        dim_product(spark, data_dir),
        today(spark, data_dir),
    )


def stg_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalogue, built from each product's latest successful detail response."""
    return silver.products(responses(spark, data_dir))


def scd_listing_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 history of every listing, with validity dates."""
    return silver.listing_versions(
        listing_days(spark, data_dir, silver.TRACKED_COLUMNS)
    )


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products with their display name and tracking search."""
    return gold.product_dimension(
        stg_products(spark, data_dir), read_input(spark, data_dir, "tracked_products")
    )


def dim_seller(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sellers with their latest address and first and last seen dates."""
    return gold.seller_dimension(
        listing_days(spark, data_dir, gold.SELLER_DETAIL_COLUMNS)
    )


def fct_listing_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price, discount and sale terms per listing and day."""
    return gold.listing_facts(
        listing_days(spark, data_dir, gold.LISTING_FACT_DETAIL_COLUMNS)
    )


def fct_product_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listing price statistics per product and day."""
    return gold.product_facts(
        listing_days(spark, data_dir, gold.PRODUCT_FACT_DETAIL_COLUMNS)
    )


def fct_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per listing price change."""
    return gold.price_changes(scd_listing_prices(spark, data_dir))


def mart_weekly_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by the change in their minimum price over the last week."""
    return gold.rank_moves(weekly_moves(spark, data_dir))
