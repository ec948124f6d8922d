"""Analytical queries, computed from a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from pricetrail.plans.insights import bargains, catalogue, levels, sketches
from pricetrail.plans.models import gold, silver
from pricetrail.plans.models import queries as models
from pricetrail.sources.inputs import read_input
from pricetrail.workspace import materialize


def below_usual_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days on which a product's minimum price was at least 5% below its trailing median."""
    return bargains.find_prices_below_median(models.fct_product_daily(spark, data_dir))


def inflated_discounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return discounts whose original price exceeds the listing's highest price in the prior 30 days."""
    return bargains.inflated_discounts(
        models.listing_days(spark, data_dir, silver.TRACKED_COLUMNS)
    )


def weekly_movers_usd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly change in each product's minimum price in USD."""
    return levels.compute_weekly_moves_usd(
        models.listing_days(spark, data_dir), read_input(spark, data_dir, "usd_rates")
    )


def fixed_effects_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a daily price index that controls for products entering and leaving the sample."""
    return levels.compute_fixed_effects_index(models.cheapest_prices(spark, data_dir))


def approx_market_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct product, listing and seller counts per trailing week."""
    return sketches.estimate_weekly_distinct_counts(
        models.listing_days(spark, data_dir)
    )


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price quantiles per catalogue domain, currency and day."""
    return sketches.estimate_price_quantiles(
        models.listing_days(spark, data_dir), models.stg_products(spark, data_dir)
    )


def linked_product_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return groups of products connected by shared listings."""
    return catalogue.find_connected_products(models.listing_days(spark, data_dir))


def similar_product_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs with near-duplicate names, based on word overlap."""
    return catalogue.find_similar_names(models.stg_products(spark, data_dir))
