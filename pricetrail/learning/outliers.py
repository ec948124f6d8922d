"""Detect price outliers, which distort the minimum, the maximum and the price index."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    avg,
    broadcast,
    col,
    collect_list,
    count_if,
    exp,
    expr,
    greatest,
    inline,
    lit,
    log,
    percentile,
    struct,
    unix_date,
    when,
    zeroifnull,
)

from pricetrail.plans.models.silver import CONDITIONS, LISTING_KEYS, PRODUCT_DAY_KEYS
from pricetrail.workspace import materialize

DETAIL_COLUMNS = ("condition",)

# A product's market price is the rolling median of its daily medians, over this many days on either side.
_NEARBY_DAYS = 7
# A condition's own statistics get 50% weight at this many offers; very small samples could be outliers themselves.
_SHRINKAGE_PRIOR_OFFERS = 8
# Lower bound on the estimated spread of log prices.
_MIN_SPREAD = 0.05
# The distance between the 10th and 90th percentiles of a normal distribution, in standard deviations.
_NORMAL_INTERDECILE_RANGE = 2.563


def detect_price_outliers(listing_days: DataFrame, threshold: float = 8.0) -> DataFrame:
    """Return listing days whose absolute robust z-score, given product and condition, exceeds ``threshold``.

    Each condition's typical discount and spread are estimated from medians and deciles, which are robust to
    outliers. As in the warehouse models, prices are not currency-converted, so an outlier in the product's
    less common currency is flagged as ``other_currency``.
    """
    price_gaps = materialize(_with_market_price_gap(listing_days))
    return (
        price_gaps.join(broadcast(_estimate_gap_stats(price_gaps)), "wear", "left")
        .withColumn("score", expr("(gap - usual_gap) / spread"))
        .filter(F.abs("score") > threshold)
        .selectExpr(
            "snapshot_date",
            *LISTING_KEYS,
            "seller_id",
            "price",
            "price * exp(usual_gap - gap) as expected_price",
            "score",
            "if(in_main_currency, if(score < 0, 'too_low', 'too_high'), 'other_currency') as reason",
            "sets_extreme",
        )
    )


def _estimate_gap_stats(price_gaps: DataFrame) -> DataFrame:
    """Estimate ``usual_gap`` and ``spread`` for each known condition and ``other``, shrunk towards the whole market.

    Offers with few peers are downweighted because they strongly influence their own daily median.
    """
    weight = expr("if(in_main_currency, 100 * peers div (peers + 2), 0)")
    # Rounding reduces cardinality, which bounds the aggregation state of exact percentiles.
    deciles = percentile(F.round("gap", 3), [0.1, 0.5, 0.9], weight)
    condition_stats = price_gaps.groupBy("wear").agg(
        (F.sum(weight) / 100).alias("offers"),
        zeroifnull(deciles[1]).alias("median_gap"),
        log(
            greatest(
                (deciles[2] - deciles[0]) / _NORMAL_INTERDECILE_RANGE, lit(_MIN_SPREAD)
            )
        ).alias("log_spread"),
    )
    pooled_log_spread = condition_stats.selectExpr(
        "try_divide(sum(offers * log_spread), sum(offers))"
    ).scalar()
    condition_weight = col("offers") ** 2 / (
        col("offers") ** 2 + _SHRINKAGE_PRIOR_OFFERS**2
    )
    spread = exp(
        condition_weight * col("log_spread")
        + (1 - condition_weight) * pooled_log_spread
    )
    return condition_stats.select(
        "wear",
        (condition_weight * col("median_gap")).alias("usual_gap"),
        spread.alias("spread"),
    )


def _with_market_price_gap(listing_days: DataFrame) -> DataFrame:
    """Add ``gap``, the log ratio of each listing day's price to its product's market price."""
    is_usd = col("currency_id").eqNullSafe("USD")
    is_majority_usd = (
        avg(is_usd.cast("int")).over(Window.partitionBy("product_id")) > 0.5
    )
    offer = struct(
        "item_id",
        "seller_id",
        "price",
        "in_main_currency",
        when(col("condition").isin(*CONDITIONS), col("condition"))
        .otherwise("other")
        .alias("wear"),
    )
    product_window = Window.partitionBy("product_id").orderBy(
        unix_date("snapshot_date")
    )
    rolling_window = product_window.rangeBetween(-_NEARBY_DAYS, _NEARBY_DAYS)
    # Each product day comes from a single API response, so its offers can safely be collected into one row.
    return (
        listing_days.withColumn("in_main_currency", is_usd == is_majority_usd)
        .groupBy(*PRODUCT_DAY_KEYS)
        .agg(
            collect_list(offer).alias("offers"),
            count_if("in_main_currency").alias("peers"),
            array(F.min("price"), F.max("price")).alias("extremes"),
            expr("median(ln(price)) filter (where in_main_currency) as day_level"),
        )
        .withColumn("level", percentile("day_level", 0.5).over(rolling_window))
        .select(*PRODUCT_DAY_KEYS, "peers", "level", "extremes", inline("offers"))
        .withColumn("gap", log("price") - col("level"))
        .withColumn("sets_extreme", array_contains("extremes", col("price")))
        .drop("level", "extremes")
    )
