"""Dashboard queries, computed from a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from pricetrail.plans.dashboard import changes, market, movers, products
from pricetrail.plans.models import gold
from pricetrail.plans.models import queries as models
from pricetrail.workspace import materialize


def overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary counts for the latest snapshot date."""
    return market.overview(
        models.listing_days(spark, data_dir), models.today(spark, data_dir)
    )


def price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an equal-weighted daily price index with each product rebased to 100."""
    return market.price_index(models.cheapest_prices(spark, data_dir))


def market_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shares of free shipping, fulfilment, official stores and discounts on the latest snapshot date."""
    facts = models.fct_listing_daily(spark, data_dir)
    return market.market_mix(
        facts, models.dim_seller(spark, data_dir), models.today(spark, data_dir)
    )


def sellers_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of sellers by state on the latest snapshot date."""
    return market.sellers_by_state(
        models.dim_seller(spark, data_dir), models.today(spark, data_dir)
    )


def sellers_by_state_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top eight seller states, with the rest aggregated into one row."""
    return market.get_top_states(sellers_by_state(spark, data_dir))


def movers_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all products ranked by weekly price change."""
    return movers.movers_table(models.weekly_moves(spark, data_dir))


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the week's five largest price drops and five largest increases."""
    return movers.top_movers(models.weekly_moves(spark, data_dir))


def changes_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count price drops and increases in the last week."""
    return changes.summary(
        models.fct_price_changes(spark, data_dir), models.today(spark, data_dir)
    )


def recent_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last month's price changes, ordered by most recent date, then largest drop."""
    return changes.add_feed_row_number(_build_change_feed(spark, data_dir))


def price_changes_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last month's price changes with localised formatting."""
    return changes.format_feed(_build_change_feed(spark, data_dir))


def changed_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the searches available as filters for the price change feed."""
    return changes.get_ordered_searches(recent_price_changes(spark, data_dir))


def changes_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count price changes of tracked products by day and direction."""
    return changes.count_daily_changes(
        changes.filter_by_searches(_build_change_feed(spark, data_dir))
    )


def changes_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return price drops, increases and the median change of tracked products for each selectable period."""
    today = models.today(spark, data_dir)
    events = models.fct_price_changes(spark, data_dir)
    catalogue = models.dim_product(spark, data_dir)
    return changes.compute_kpis(
        changes.filter_by_searches(
            changes.feed(events, catalogue, today, max(changes.KPI_PERIOD_DAYS))
        ),
        today,
    )


def products_with_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products that have price history to display on the product page."""
    return products.filter_with_price_history(
        models.dim_product(spark, data_dir), models.listing_days(spark, data_dir)
    )


def daily_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum price and daily change per catalogue product over the last 30 days."""
    facts = models.fct_product_daily(spark, data_dir)
    return products.grid(
        facts, models.dim_product(spark, data_dir), models.today(spark, data_dir)
    )


def change_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily price changes for the last 30 days as a matrix of product name by day."""
    today = models.today(spark, data_dir)
    grid = products.grid(
        models.fct_product_daily(spark, data_dir),
        models.dim_product(spark, data_dir),
        today,
    )
    return products.build_heatmap(grid, today)


def product_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's short name, prices over the last month and total price change."""
    return products.build_cards(daily_grid(spark, data_dir))


def product_history(
    spark: SparkSession, data_dir: str, product_id: str | None = None
) -> DataFrame:
    """Return the daily price series for one product, defaulting to the most requested one."""
    product_id = product_id or products.get_most_requested_product(
        models.responses(spark, data_dir)
    )
    return products.history(models.fct_product_daily(spark, data_dir), product_id)


def product_history_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's minimum and median price series in long format."""
    return products.unpivot_price_history(models.fct_product_daily(spark, data_dir))


def product_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's latest offers, cheapest first."""
    listing_days = materialize(
        models.listing_days(
            spark,
            data_dir,
            (*gold.LISTING_FACT_DETAIL_COLUMNS, *gold.SELLER_DETAIL_COLUMNS),
        )
    )
    return products.offers(
        gold.listing_facts(listing_days), gold.seller_dimension(listing_days)
    )


def listing_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's latest offers with localised formatting and links."""
    return products.format_offers(product_listings(spark, data_dir))


def _build_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    events = models.fct_price_changes(spark, data_dir)
    return changes.feed(
        events, models.dim_product(spark, data_dir), models.today(spark, data_dir)
    )
