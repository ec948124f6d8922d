"""Price levels adjusted for peso inflation and changes in product mix."""

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.mllib.linalg.distributed import RowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    date_sub,
    explode,
    expr,
    lead,
    least,
    log,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    unix_date,
)

from pricetrail.operators.series import get_baselines_as_of
from pricetrail.plans.models.gold import WEEK_DAYS
from pricetrail.plans.models.silver import PRODUCT_DAY_KEYS
from pricetrail.workspace import materialize


def convert_prices_to_usd(listing_days: DataFrame, rates: DataFrame) -> DataFrame:
    """Return each product's daily minimum price as ``usd``, using the latest exchange rate on or before that date.

    Listings without a currency are treated as pesos. Only the minimum price in each currency is converted.
    """
    # At most one row per calendar day, so an unpartitioned window and a broadcast are safe at any listing volume.
    next_date = lead("rate_date").over(Window.orderBy("rate_date"))
    daily_rates = (
        rates.where("ars_per_usd > 0")
        .groupBy("rate_date")
        .agg(F.max(struct("published_at", "ars_per_usd"))["ars_per_usd"].alias("rate"))
        .withColumn("until", coalesce(date_sub(next_date, 1), "rate_date"))
        .select(
            explode(sequence(unix_date("rate_date"), unix_date("until"))).alias(
                "rate_day"
            ),
            "rate",
        )
    )
    latest_rate_date = rates.where("ars_per_usd > 0").agg(F.max("rate_date")).scalar()
    return (
        listing_days.groupBy(*PRODUCT_DAY_KEYS)
        .agg(
            expr("min(price) filter (where currency_id <=> 'USD') as dollars"),
            expr("min(price) filter (where not currency_id <=> 'USD') as pesos"),
        )
        .withColumn("rate_day", unix_date(least("snapshot_date", latest_rate_date)))
        .join(broadcast(daily_rates), "rate_day", "left")
        .selectExpr(
            *PRODUCT_DAY_KEYS, "least(double(dollars), double(pesos) / rate) as usd"
        )
        .where("usd is not null")
    )


def compute_weekly_moves_usd(listing_days: DataFrame, rates: DataFrame) -> DataFrame:
    """Compute the weekly change in each product's minimum price in USD."""
    daily_prices = materialize(convert_prices_to_usd(listing_days, rates))
    latest_date = daily_prices.agg(F.max("snapshot_date")).first()[0]
    return get_baselines_as_of(
        daily_prices, ["product_id"], "snapshot_date", "usd", latest_date, WEEK_DAYS
    ).selectExpr(
        "product_id",
        "snapshot_date as as_of_date",
        "base_date",
        "base_value as base_usd",
        "usd as current_usd",
        "usd / base_value as usd_ratio",
    )


def compute_fixed_effects_index(product_days: DataFrame) -> DataFrame:
    """Compute the time-product dummy index by regressing log prices on product and date fixed effects.

    Demeaning by product eliminates the product effects exactly (Frisch-Waugh-Lovell theorem). The remaining
    normal equations are aggregated on the cluster into a date-by-date matrix, whatever the number of products.
    """
    log_prices = product_days.withColumn("level", log("min_price"))
    product_mean = avg("level").over(Window.partitionBy("product_id"))
    demeaned = materialize(
        log_prices.select(
            *PRODUCT_DAY_KEYS, (col("level") - product_mean).alias("level")
        )
    )
    daily_totals = (
        demeaned.groupBy("snapshot_date")
        .agg(count("*").alias("products"), F.sum("level").alias("level"))
        .toArrow()
        .sort_by("snapshot_date")
    )
    date_effects = np.empty(0)
    if daily_totals.num_rows:
        cooccurrence = _build_date_cooccurrence_matrix(
            demeaned, daily_totals["snapshot_date"].cast("int32").to_pylist()
        )
        date_effects = _solve_date_effects(
            np.diag(daily_totals["products"].to_numpy()) - cooccurrence,
            daily_totals["level"].to_numpy(),
        )
    price_index = pa.array(100 * np.exp(date_effects), from_pandas=True)
    return product_days.sparkSession.createDataFrame(
        daily_totals.drop("level").append_column("price_index", price_index)
    )


def _build_date_cooccurrence_matrix(
    product_days: DataFrame, epoch_days: list[int]
) -> np.ndarray:
    """Count the products priced on both dates of each pair, weighting each by 1 / its number of observed days."""
    date_patterns = (
        product_days.groupBy("product_id")
        .agg(sort_array(collect_list(unix_date("snapshot_date"))).alias("seen"))
        .groupBy("seen")
        .agg(sqrt(count("*") / size("seen")).alias("weight"))
    )
    epoch_days_sql = ", ".join(map(str, epoch_days))
    weights = expr(
        f"transform(array({epoch_days_sql}), day -> if(array_contains(seen, day), weight, 0))"
    )
    vectors = MLUtils.convertVectorColumnsFromML(
        date_patterns.select(array_to_vector(weights).alias("weights"))
    )
    return RowMatrix(vectors, numCols=len(epoch_days)).computeGramianMatrix().toArray()


def _solve_date_effects(normal_matrix: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Solve for date effects with the first date fixed at 0. Dates not connected to it via shared products get NaN."""
    reachable = np.arange(len(totals)) == 0
    frontier = reachable
    while frontier.any():
        frontier = normal_matrix[frontier].any(axis=0) & ~reachable
        reachable = reachable | frontier
    free_indices = np.flatnonzero(reachable)[1:]
    date_effects = np.where(reachable, 0.0, np.nan)
    date_effects[free_indices] = np.linalg.solve(
        normal_matrix[np.ix_(free_indices, free_indices)], totals[free_indices]
    )
    return date_effects
