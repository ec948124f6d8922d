"""Checks for source freshness and late-arriving responses."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    datediff,
    lit,
    max_by,
    nvl2,
    struct,
    when,
)

from pricetrail.functions.times import hours_between, local_date
from pricetrail.plans.models import silver

# The daily job has a two-hour grace period: one missed run is a warning, two are an error.
WARN_AFTER_HOURS = 26
ERROR_AFTER_HOURS = 50


def compute_source_freshness(responses: DataFrame, now: datetime) -> DataFrame:
    """Compute the age and freshness status of the latest load, per endpoint and overall (scope ``all``)."""
    latest_loads = responses.groupBy(col("endpoint").alias("scope")).agg(
        F.max("loaded_at").alias("last_loaded_at")
    )
    return (
        latest_loads.union(latest_loads.agg(lit("all"), F.max("last_loaded_at")))
        .withColumn("age_hours", hours_between("last_loaded_at", lit(now)))
        .withColumn("status", _freshness_status(col("age_hours")))
    )


def is_source_stale(responses: DataFrame, now: datetime) -> bool:
    """Return whether the latest load across all endpoints is older than the error threshold."""
    return (
        not compute_source_freshness(responses, now)
        .filter("scope = 'all' and status = 'error'")
        .isEmpty()
    )


def find_stale_products(responses: DataFrame, tracked: DataFrame) -> DataFrame:
    """Return tracked products whose prices lag the latest load, which a table-level freshness check can miss."""
    latest_load_time = responses.agg(F.max("loaded_at")).scalar()
    product_loads = (
        silver.filter_price_responses(responses)
        .groupBy("product_id")
        .agg(F.max("loaded_at").alias("last_loaded_at"))
    )
    status = nvl2(
        "last_loaded_at",
        _freshness_status(hours_between("last_loaded_at", latest_load_time)),
        lit("never"),
    )
    return (
        tracked.join(product_loads, "product_id", "left")
        .select(
            "product_id",
            "search",
            "watchlist_id",
            "last_loaded_at",
            status.alias("status"),
        )
        .filter("status != 'pass'")
    )


def load_delay_days() -> Column:
    """Return the number of days between a response's snapshot date and its local load date."""
    return datediff(local_date("loaded_at"), "snapshot_date")


def find_late_arrivals(
    responses: DataFrame, lookback_days: int = silver.LOOKBACK_DAYS
) -> DataFrame:
    """Return product-date pairs with responses loaded after the lookback window closed.

    A backfill is needed only if the late response is also the latest for that product and date.
    """
    is_late = col("delay") > lookback_days
    return (
        silver.filter_price_responses(responses)
        .withColumn("delay", load_delay_days())
        .groupBy(*silver.PRODUCT_DAY_KEYS)
        .agg(
            count_if(is_late).alias("late_responses"),
            count_if(~is_late).alias("timely_responses"),
            F.max("delay").alias("max_delay_days"),
            max_by(is_late, struct(*silver.RESPONSE_ORDER)).alias("needs_backfill"),
        )
        .filter("late_responses > 0")
    )


def _freshness_status(age_hours: Column) -> Column:
    return (
        when(age_hours > ERROR_AFTER_HOURS, "error")
        .when(age_hours > WARN_AFTER_HOURS, "warn")
        .otherwise("pass")
    )
