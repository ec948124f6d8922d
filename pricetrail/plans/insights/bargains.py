"""Detect unusually low prices and inflated discounts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, size, sort_array

from pricetrail.functions.numbers import median_of_sorted, percent_below
from pricetrail.operators.series import preceding_days_window
from pricetrail.operators.sizing import repartition_by_size
from pricetrail.plans.models import silver

# Lookback window for the price baseline, in calendar days.
BASELINE_WINDOW_DAYS = 30


def find_prices_below_median(
    product_facts: DataFrame, min_saving_pct: int = 5, min_history_days: int = 7
) -> DataFrame:
    """Return daily minimum prices at least ``min_saving_pct`` percent below the product's prior 30-day median."""
    past_prices = sort_array(
        collect_list("min_price").over(
            preceding_days_window(["product_id"], "snapshot_date", BASELINE_WINDOW_DAYS)
        )
    )
    return (
        product_facts.withColumn("past", past_prices)
        .withColumns(
            {
                "usual_price": median_of_sorted("past"),
                "history_days": size("past").cast("long"),
            }
        )
        .filter(col("history_days") >= min_history_days)
        .filter(col("min_price") * 100 <= col("usual_price") * (100 - min_saving_pct))
        .select(
            *silver.PRODUCT_DAY_KEYS,
            "min_price",
            "usual_price",
            "history_days",
            percent_below("min_price", "usual_price").alias("saving_pct"),
            "price_gap_pct",
        )
    )


def inflated_discounts(days: DataFrame) -> DataFrame:
    """Return discounted versions whose ``original_price`` exceeds the listing's highest price in the prior 30 days.

    Lookback aggregates are computed per day and carried into the versions to avoid a join.
    """
    lookback_window = preceding_days_window(
        silver.LISTING_KEYS, "snapshot_date", BASELINE_WINDOW_DAYS
    )
    lookback_columns = {
        "highest_past_price": F.max("price").over(lookback_window),
        "past_days": count("*").over(lookback_window),
    }
    versions = silver.listing_versions(
        repartition_by_size(days, ["product_id"]).withColumns(lookback_columns),
        list(lookback_columns),
    )
    return versions.filter(
        "original_price > price and original_price > highest_past_price"
    ).select(
        "listing_version_id",
        "seller_id",
        "valid_from",
        "price",
        "original_price",
        *lookback_columns,
        percent_below("price", "original_price").alias("claimed_pct"),
        percent_below("price", "highest_past_price").alias("real_pct"),
    )
