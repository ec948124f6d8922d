"""Segment sellers by listing volume and selling behaviour."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, count, expr, lit

from pricetrail.functions.numbers import share
from pricetrail.workspace import materialize

DETAILS = (
    "original_price",
    "condition",
    "free_shipping",
    "logistic_type",
    "official_store_id",
)

_SHARE_CONDITIONS = {
    "free_share": "free_shipping",
    "full_share": "logistic_type = 'fulfillment'",
    "new_share": "condition = 'new'",
    "official_share": "official_store_id is not null",
    "discount_share": "original_price > price",
}


def build_seller_profiles(listing_days: DataFrame) -> DataFrame:
    """Return each seller's listing-day count and the share of listing days with each selling attribute."""
    shares = (
        share(expr(condition)).alias(name)
        for name, condition in _SHARE_CONDITIONS.items()
    )
    return listing_days.groupBy("seller_id").agg(
        count("*").alias("listing_days"), *shares
    )


def segment(sellers: DataFrame, num_segments: int = 4, num_runs: int = 2) -> DataFrame:
    """Add a k-means ``segment`` to :func:`build_seller_profiles` output, using the lowest-cost of ``num_runs`` fits."""
    sellers = materialize(sellers)
    # Spark's k-means fails with fewer than two distinct points.
    if len(sellers.drop("seller_id").distinct().take(2)) < 2:
        return sellers.withColumn("segment", lit(0))
    features_df = sellers.withColumn(
        "features",
        _standardize_features(sellers, ["ln(listing_days)", *_SHARE_CONDITIONS]),
    )
    models = (
        KMeans(k=num_segments, seed=seed, tol=0.01, predictionCol="segment").fit(
            features_df
        )
        for seed in range(num_runs)
    )
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(features_df)
        .drop("features")
    )


def _standardize_features(df: DataFrame, feature_exprs: list[str]) -> Column:
    """Return a vector of features scaled to zero mean and unit variance over ``df``. Constant features become 0."""
    moments = df.selectExpr(
        *(f"array(avg({feature}), stddev_pop({feature}))" for feature in feature_exprs)
    ).first()
    scaled = [
        (expr(feature) - mean) / stddev if stddev else lit(0.0)
        for feature, (mean, stddev) in zip(feature_exprs, moments, strict=True)
    ]
    return array_to_vector(array(*scaled))
