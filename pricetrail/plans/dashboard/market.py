"""Market overview reports: headline counts, price index, listing mix and sellers by state."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    first,
    lit,
    when,
)

from pricetrail.functions.numbers import PERCENT, share
from pricetrail.functions.times import days_before
from pricetrail.operators.ordering import number_rows, top_n_with_other
from pricetrail.operators.skew import skew_join

INDEX_BASE = 100

# Display labels for sellers with no state, and for states outside the top N.
UNKNOWN_STATE = "Sin dato"
OTHER_STATES = "Otras"


def overview(daily_listings: DataFrame, today: date | None) -> DataFrame:
    """Count today's products, listings and sellers, and all dates with data. Returns no rows if today has no data."""
    num_dates = daily_listings.agg(count_distinct("snapshot_date")).scalar()
    return (
        daily_listings.filter(col("snapshot_date") == days_before(today))
        .groupBy(col("snapshot_date").alias("as_of_date"))
        .agg(
            count_distinct("product_id").alias("products"),
            count("*").alias("listings"),
            count_distinct("seller_id").alias("sellers"),
        )
        .select(
            "as_of_date",
            num_dates.alias("days_of_history"),
            "products",
            "listings",
            "sellers",
        )
    )


def price_index(daily_prices: DataFrame) -> DataFrame:
    """Compute the daily mean of product minimum prices, each rebased to 100 on the product's first day."""
    base_price = first("min_price").over(
        Window.partitionBy("product_id").orderBy("snapshot_date")
    )
    # Round before casting so that precision error can't push a mean that is exactly halfway below the rounding tie.
    index = F.round(avg("rebased"), 14).cast(PERCENT)
    return (
        daily_prices.withColumn("rebased", col("min_price") * INDEX_BASE / base_price)
        .groupBy("snapshot_date")
        .agg(
            index.alias("price_index"),
            (index - INDEX_BASE).cast(PERCENT).alias("index_delta"),
            count("*").alias("products"),
        )
    )


def market_mix(
    listing_facts: DataFrame, sellers: DataFrame, today: date | None
) -> DataFrame:
    """Compute the shares of today's listings with free shipping, fulfilment, an official store and a discount."""
    current_listings = listing_facts.filter(col("snapshot_date") == days_before(today))
    official_stores = sellers.select("seller_id", "is_official_store").filter(
        "is_official_store"
    )
    is_discounted = col("discount_pct") > 0
    return skew_join(current_listings, official_stores, ["seller_id"], "left").agg(
        count("*").alias("listings"),
        share(col("free_shipping")).alias("free_shipping_share"),
        share(col("is_full")).alias("full_share"),
        share(col("is_official_store")).alias("official_share"),
        share(is_discounted).alias("discounted_share"),
        avg(when(is_discounted, col("discount_pct").cast("double"))).alias(
            "avg_discount"
        ),
    )


def sellers_by_state(sellers: DataFrame, today: date | None) -> DataFrame:
    """Count today's sellers per state, numbering the states by descending count."""
    state_counts = (
        sellers.filter(col("last_seen_date") == days_before(today))
        .groupBy(coalesce("seller_state", lit(UNKNOWN_STATE)).alias("state"))
        .agg(count("*").alias("sellers"))
    )
    return number_rows(state_counts, [desc("sellers"), "state"])


def get_top_states(state_counts: DataFrame, n: int = 8) -> DataFrame:
    """Return the top ``n`` rows of :func:`sellers_by_state`, plus one row totalling the remaining states."""
    return top_n_with_other(state_counts, "state", "sellers", n, OTHER_STATES)
