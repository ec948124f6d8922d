"""Predict the probability that a listing's price drops the next day."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    date_add,
    expr,
    lag,
    last,
    lead,
    lit,
    signum,
    when,
)

from pricetrail.functions.times import days_before
from pricetrail.operators.skew import skew_join
from pricetrail.plans.models.silver import LISTING_KEYS, PRODUCT_DAY_KEYS
from pricetrail.workspace import materialize

DETAILS = ("original_price", "condition")
SCORED_DAYS = 7

# Prior for sellers with no history: one price cut per this many listing days.
_PRIOR_DAYS = 20

_FEATURES = (
    f"ln((seller_cuts + 1) / (seller_days + {_PRIOR_DAYS}))",
    "original_price > price",
    "condition in ('used', 'refurbished')",
    "last_move > 0",
    "last_move < 0",
    "ln(1 + datediff(snapshot_date, last_move_date))",
    "price = cheapest",
    "tanh(5 * ln(price / cheapest))",
    "tanh(20 * ln(price / own_mean))",
    *(f"weekday(snapshot_date) = {weekday}" for weekday in range(1, 7)),
)


def build_labelled_examples(listing_days: DataFrame) -> DataFrame:
    """Build the ``dropped`` label and point-in-time ``features`` for listing days with a next-day observation."""
    listing_window = Window.partitionBy(*LISTING_KEYS).orderBy("snapshot_date")
    has_next_day = lead("snapshot_date").over(listing_window) == date_add(
        "snapshot_date", 1
    )
    price_changed = ~col("move").eqNullSafe(0)
    listings = materialize(
        listing_days.withColumn(
            "cheapest",
            F.min("price").over(Window.partitionBy(*PRODUCT_DAY_KEYS)).cast("double"),
        )
        .withColumn("move", signum(col("price") - lag("price").over(listing_window)))
        .select(
            "listing_day_id",
            "snapshot_date",
            "seller_id",
            "price",
            *DETAILS,
            "cheapest",
            "move",
            when(has_next_day, lead("price").over(listing_window) < col("price")).alias(
                "dropped"
            ),
            last(when(price_changed, col("move")), ignorenulls=True)
            .over(listing_window)
            .alias("last_move"),
            F.max(when(price_changed, col("snapshot_date")))
            .over(listing_window)
            .alias("last_move_date"),
            avg(col("price").cast("double")).over(listing_window).alias("own_mean"),
        )
    )
    seller_window = Window.partitionBy("seller_id").orderBy("snapshot_date")
    seller_stats = listings.groupBy("seller_id", "snapshot_date").agg(
        F.sum(count_if(col("move") < 0)).over(seller_window).alias("seller_cuts"),
        F.sum(count("move")).over(seller_window).alias("seller_days"),
    )
    features = expr(
        f"array({', '.join(f'coalesce(double({feature}), 0)' for feature in _FEATURES)})"
    )
    return skew_join(
        listings.filter("dropped is not null"),
        seller_stats,
        ["seller_id", "snapshot_date"],
        "left",
    ).select(
        "listing_day_id",
        "snapshot_date",
        "dropped",
        array_to_vector(features).alias("features"),
    )


def score_last_week(listing_days: DataFrame, today: date | None) -> DataFrame:
    """Fit a logistic regression on earlier examples, and predict a price drop ``probability`` for the last week's."""
    labelled_df = materialize(build_labelled_examples(listing_days))
    is_training = col("snapshot_date") < days_before(today, SCORED_DAYS)
    training_df = labelled_df.filter(is_training).select(
        "features", col("dropped").cast("double").alias("label")
    )
    scoring_df = labelled_df.filter(~is_training)

    num_examples, num_drops = training_df.agg(
        count("*"), count_if(col("label") == 1)
    ).first()
    if 0 < num_drops < num_examples:
        model = LogisticRegression(regParam=1e-3, tol=1e-4).fit(training_df)
        scoring_df = model.transform(scoring_df)
        probability = vector_to_array("probability")[1]
    else:
        # Fitting requires both classes, so fall back to Laplace's rule of succession.
        probability = lit((num_drops + 1) / (num_examples + 2))
    return scoring_df.select(
        "listing_day_id", "snapshot_date", "dropped", probability.alias("probability")
    )
