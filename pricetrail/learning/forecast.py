"""Backtest a seven-day forecast of each product's minimum price, with prediction intervals."""

from datetime import date

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_add,
    datediff,
    exp,
    explode,
    expr,
    lead,
    lit,
    max_by,
    percentile_approx,
    sequence,
    struct,
)

from pricetrail.functions.times import days_before
from pricetrail.workspace import materialize

HORIZON_DAYS = 7
# The prediction interval targets 80% coverage.
QUANTILES = (0.1, 0.5, 0.9)
# Interval growth exponents: square root of lead time for a random walk; never shrinking or faster than linear.
_RANDOM_WALK, _SLOWEST, _FASTEST = 0.5, 0.1, 1.0


def backtest_forecast(product_days: DataFrame, today: date | None) -> DataFrame:
    """Forecast the last week from the preceding history, and join the forecasts to the actual prices.

    Prices are mostly flat with occasional jumps, so a normal distribution fits poorly. Instead, the last price is
    scaled by historical log-return quantiles, which grow as a fitted power of the days since it was observed.
    """
    origin = days_before(today, HORIZON_DAYS)
    product_days = materialize(
        product_days.select("product_id", "snapshot_date", "min_price")
    )
    training_df = product_days.filter(col("snapshot_date") <= origin)
    actuals_df = product_days.filter(col("snapshot_date") > origin).toDF(
        "product_id", "forecast_date", "actual_price"
    )

    targets = (
        training_df.groupBy("product_id")
        .agg(
            F.max("snapshot_date").alias("last_date"),
            max_by("min_price", "snapshot_date").alias("last_price"),
        )
        .withColumn("ahead", explode(sequence(lit(1), lit(HORIZON_DAYS))))
        .withColumn("forecast_date", date_add(origin, "ahead"))
    )
    (lower, median, upper), exponent = _fit_prediction_interval(
        compute_log_return_quantiles(training_df)
    )
    horizon_scale = F.pow(datediff("forecast_date", "last_date"), exponent)
    log_returns = {"forecast_price": median, "low_price": lower, "high_price": upper}
    return targets.join(actuals_df, ["product_id", "forecast_date"], "left").select(
        "product_id",
        "forecast_date",
        "last_price",
        "actual_price",
        *(
            (col("last_price") * exp(log_return * horizon_scale)).alias(name)
            for name, log_return in log_returns.items()
        ),
    )


def compute_log_return_quantiles(product_days: DataFrame) -> DataFrame:
    """Return the log-return quantiles (``moves``) and sample count (``pairs``) for each ``lead`` time in days.

    Each observation is paired with those 1, 2, 4, 8, ... rows later for the same product, up to the end of its history.
    """
    span_days = (
        product_days.selectExpr(
            "datediff(max(snapshot_date), min(snapshot_date))"
        ).first()[0]
        or 1
    )
    product_window = Window.partitionBy("product_id").orderBy("snapshot_date")
    lead_columns = [
        lead(struct("snapshot_date", "min_price"), 1 << bit).over(product_window)
        for bit in range(span_days.bit_length())
    ]
    log_return = expr("ln(double(later.min_price) / min_price)")
    return (
        product_days.withColumn("later", array(*lead_columns))
        .withColumn("later", explode("later"))
        .filter("later is not null")
        .groupBy(datediff("later.snapshot_date", "snapshot_date").alias("lead"))
        .agg(
            percentile_approx(log_return, QUANTILES, 1000).alias("moves"),
            count("*").alias("pairs"),
        )
    )


def _fit_prediction_interval(quantiles: DataFrame) -> tuple[list[float], float]:
    """Fit the one-day log-return quantiles and their growth exponent. Collects just one row per lead time in days."""
    if not (rows := sorted(quantiles.collect())):
        return [0.0] * len(QUANTILES), _RANDOM_WALK
    leads, log_returns, pair_counts = map(np.array, zip(*rows))
    widths = log_returns[:, -1] - log_returns[:, 0]
    has_width, exponent = widths > 0, _RANDOM_WALK
    if has_width.sum() > 1:
        slope = np.polyfit(
            np.log(leads[has_width]),
            np.log(widths[has_width]),
            1,
            w=np.sqrt(pair_counts[has_width]),
        )[0]
        exponent = float(np.clip(slope, _SLOWEST, _FASTEST))
    return (
        pair_counts @ log_returns / (pair_counts @ leads**exponent)
    ).tolist(), exponent
