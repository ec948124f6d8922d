"""Gold layer: the reporting star schema, built from the silver models."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    datediff,
    get,
    lag,
    lit,
    min_by,
    sort_array,
    struct,
    unix_date,
    unix_micros,
    when,
)

from pricetrail.functions.numbers import (
    money_difference,
    median_of_sorted,
    percent_below,
    percent_change,
    ratio_sort_key,
)
from pricetrail.functions.text import clean_name, composite_key
from pricetrail.operators.ordering import rank_rows
from pricetrail.operators.series import get_baselines_as_of
from pricetrail.plans.models.silver import LISTING_KEYS, PRODUCT_DAY_KEYS

WEEK_DAYS = 7

# Listing detail columns required by each model; see silver.listing_days.
SELLER_DETAIL_COLUMNS = ("official_store_id", "seller_state", "seller_city")
LISTING_FACT_DETAIL_COLUMNS = (
    "original_price",
    "condition",
    "listing_type_id",
    "free_shipping",
    "logistic_type",
)
PRODUCT_FACT_DETAIL_COLUMNS = ("condition", "free_shipping")


def product_dimension(products: DataFrame, tracked: DataFrame) -> DataFrame:
    """Build the product dimension, with each product's display name and tracking search, if any."""
    tracking = tracked.select("product_id", "search", lit(True).alias("is_tracked"))
    return products.join(tracking, "product_id", "left").select(
        "product_id",
        "name",
        clean_name("name").alias("display_name"),
        "brand",
        "line",
        "model",
        "color",
        "internal_memory",
        "ram",
        "domain_id",
        "search",
        col("is_tracked").isNotNull().alias("is_tracked"),
    )


def seller_dimension(days: DataFrame) -> DataFrame:
    """Build the seller dimension, with each seller's latest address and first and last seen dates.

    The distinct product count makes Spark aggregate by seller and product first, which also mitigates
    skew from very large sellers.
    """
    newest_first = struct(
        -unix_date("snapshot_date"), -unix_micros("fetched_at"), *LISTING_KEYS
    )
    return (
        days.groupBy("seller_id")
        .agg(
            min_by(struct("seller_state", "seller_city"), newest_first).alias(
                "address"
            ),
            bool_or(col("official_store_id").isNotNull()).alias("is_official_store"),
            count_distinct("product_id").alias("products_offered"),
            F.min("snapshot_date").alias("first_seen_date"),
            F.max("snapshot_date").alias("last_seen_date"),
        )
        .select(
            "seller_id",
            "address.*",
            "is_official_store",
            "products_offered",
            "first_seen_date",
            "last_seen_date",
        )
    )


def listing_facts(days: DataFrame) -> DataFrame:
    """Build daily listing facts, with the advertised discount and a marketplace fulfillment flag."""
    discount = when(
        col("original_price") > col("price"), percent_below("price", "original_price")
    )
    return days.select(
        "listing_day_id",
        "snapshot_date",
        *LISTING_KEYS,
        "seller_id",
        "price",
        "original_price",
        discount.alias("discount_pct"),
        "currency_id",
        "condition",
        "listing_type_id",
        "free_shipping",
        "logistic_type",
        (col("logistic_type") == "fulfillment").alias("is_full"),
    )


def compute_daily_min_prices(days: DataFrame) -> DataFrame:
    """Compute only the ``min_price`` and ``sellers`` (listing count) metrics of :func:`product_facts`."""
    return days.groupBy(*PRODUCT_DAY_KEYS).agg(
        F.min("price").alias("min_price"), count("*").alias("sellers")
    )


def product_facts(days: DataFrame) -> DataFrame:
    """Build daily price statistics per product, with the minimum price change since its previous snapshot.

    Collecting a product's daily prices into an array is safe because they came from a single payload.
    Prices are compared without currency conversion.
    """
    price_stats = (
        days.groupBy(*PRODUCT_DAY_KEYS)
        .agg(
            count("*").alias("sellers"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
            sort_array(collect_list("price")).alias("prices"),
            F.min(when(col("condition") == "new", col("price"))).alias("min_price_new"),
            count_if("free_shipping").alias("sellers_free_shipping"),
        )
        .withColumns(
            {
                "median_price": median_of_sorted("prices"),
                "second_min_price": get("prices", 1),
            }
        )
        .drop("prices")
    )
    prev_min_price = lag("min_price").over(
        Window.partitionBy("product_id").orderBy("snapshot_date")
    )
    return price_stats.withColumn("prev_min_price", prev_min_price).select(
        composite_key(*PRODUCT_DAY_KEYS).alias("product_day_id"),
        *PRODUCT_DAY_KEYS,
        "sellers",
        "min_price",
        "median_price",
        "max_price",
        "second_min_price",
        percent_change("second_min_price", "min_price").alias("price_gap_pct"),
        "min_price_new",
        "sellers_free_shipping",
        "prev_min_price",
        percent_change("min_price", "prev_min_price").alias("min_price_change_pct"),
    )


def price_changes(versions: DataFrame) -> DataFrame:
    """Return one row per listing version whose price differs from the previous version's."""
    previous_price = lag("price").over(
        Window.partitionBy(*LISTING_KEYS).orderBy("version_n")
    )
    return (
        versions.withColumn("previous_price", previous_price)
        .filter("price != previous_price")
        .select(
            col("listing_version_id").alias("price_change_id"),
            col("valid_from").alias("change_date"),
            *LISTING_KEYS,
            "seller_id",
            "previous_price",
            col("price").alias("new_price"),
            money_difference("price", "previous_price").alias("change_amount"),
            percent_change("price", "previous_price").alias("change_pct"),
        )
    )


def compute_weekly_moves(
    daily_prices: DataFrame, products: DataFrame, as_of: date | None
) -> DataFrame:
    """Compute the week-over-week change in minimum price for each product priced on ``as_of``.

    ``days_compared`` is the actual age of the baseline, which can exceed a week when snapshots are missing
    or fall short of it for a product with little history.
    """
    daily = daily_prices.select(*PRODUCT_DAY_KEYS, "min_price", "sellers")
    with_baselines = get_baselines_as_of(
        daily, ["product_id"], "snapshot_date", "min_price", as_of, WEEK_DAYS
    )
    return with_baselines.join(products, "product_id", "left").select(
        "product_id",
        "name",
        "display_name",
        "search",
        "base_date",
        col("snapshot_date").alias("as_of_date"),
        datediff("snapshot_date", "base_date").alias("days_compared"),
        col("base_value").alias("base_price"),
        col("min_price").alias("current_price"),
        money_difference("min_price", "base_value").alias("change_amount"),
        percent_change("min_price", "base_value").alias("change_pct"),
        "sellers",
    )


def rank_moves(moves: DataFrame, *group_columns: str) -> DataFrame:
    """Add ``drop_rank``, overall or within ``group_columns``. Rank 1 is the largest drop by unrounded price ratio."""
    return rank_rows(
        moves, ratio_sort_key("current_price", "base_price"), "drop_rank", group_columns
    )
