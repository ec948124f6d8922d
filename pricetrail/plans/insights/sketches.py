"""Approximate aggregations using mergeable sketches, whose size doesn't grow with the input row count."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    sequence,
    struct,
    xxhash64,
)

from pricetrail.plans.models.gold import WEEK_DAYS
from pricetrail.plans.models.silver import LISTING_KEYS

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_HLL_PRECISION_BITS = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000


def estimate_weekly_distinct_counts(listing_days: DataFrame) -> DataFrame:
    """Estimate distinct product, listing and seller counts for the week ending on each date.

    Rows are aggregated once into daily sketches; only the sketches are replicated across the seven rolling windows.
    """
    distinct_keys = {
        "products": col("product_id"),
        "listings": struct(*LISTING_KEYS),
        "sellers": col("seller_id"),
    }
    daily_sketches = listing_days.groupBy(col("snapshot_date").alias("day")).agg(
        count("*").alias("rows"),
        *(
            hll_sketch_agg(xxhash64(column), _HLL_PRECISION_BITS).alias(name)
            for name, column in distinct_keys.items()
        ),
    )
    return (
        daily_sketches.withColumn("age", explode(sequence(lit(0), lit(WEEK_DAYS - 1))))
        .groupBy(date_add("day", "age").alias("snapshot_date"))
        .agg(
            F.min("age").alias("newest_age"),
            F.sum("rows").alias("listing_days"),
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in distinct_keys
            ),
        )
        .filter("newest_age = 0")
        .drop("newest_age")
    )


def estimate_price_quantiles(listing_days: DataFrame, products: DataFrame) -> DataFrame:
    """Estimate the 10th, 50th and 90th price percentiles per date, catalogue domain and currency."""
    group_keys = ["snapshot_date", "domain_id", "currency_id"]
    return (
        listing_days.join(
            products.select("product_id", "domain_id"), "product_id", "left"
        )
        .fillna("unknown", ["domain_id", "currency_id"])
        .groupBy(*group_keys)
        .agg(
            count("*").alias("listings"),
            percentile_approx("price", [0.1, 0.5, 0.9], _QUANTILE_ACCURACY).alias(
                "band"
            ),
        )
        .selectExpr(
            *group_keys,
            "listings",
            "band[0] as p10",
            "band[1] as p50",
            "band[2] as p90",
        )
    )
