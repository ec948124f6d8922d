"""Entry points that train and apply the ML models on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from pricetrail.learning import catalogue, forecast, outliers, price_drops, segments
from pricetrail.plans.models import queries as models


def price_drop_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of a next-day price drop for the last week's listing days."""
    listing_days = models.listing_days(spark, data_dir, price_drops.DETAILS)
    return price_drops.score_last_week(listing_days, models.today(spark, data_dir))


def fair_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict fair prices for the latest offers of holdout products."""
    listing_days = models.listing_days(
        spark, data_dir, catalogue.LISTING_FEATURE_COLUMNS
    )
    return catalogue.predict_fair_prices(
        listing_days,
        models.stg_products(spark, data_dir),
        models.today(spark, data_dir),
    )


def domain_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict catalogue domains from product names."""
    return catalogue.predict_domains(models.stg_products(spark, data_dir))


def min_price_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the minimum price forecast over the last week, returning forecasts and actuals."""
    return forecast.backtest_forecast(
        models.cheapest_prices(spark, data_dir), models.today(spark, data_dir)
    )


def seller_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster sellers into four segments by selling behaviour."""
    return segments.segment(
        segments.build_seller_profiles(
            models.listing_days(spark, data_dir, segments.DETAILS)
        )
    )


def off_market_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listing days whose price is an outlier relative to the market price."""
    return outliers.detect_price_outliers(
        models.listing_days(spark, data_dir, outliers.DETAIL_COLUMNS)
    )
