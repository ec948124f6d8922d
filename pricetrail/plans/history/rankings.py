"""Rankings over the full price history."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from pricetrail.functions.numbers import percent_change
from pricetrail.operators.ordering import rank_rows
from pricetrail.operators.series import with_baselines
from pricetrail.plans.models import gold


def compute_historical_weekly_movers(product_days: DataFrame) -> DataFrame:
    """Rank weekly movers as of each snapshot date, without look-ahead."""
    moves = with_baselines(
        product_days, ["product_id"], "snapshot_date", "min_price", gold.WEEK_DAYS
    ).select(
        col("snapshot_date").alias("as_of_date"),
        "product_id",
        "base_date",
        col("base_value").alias("base_price"),
        col("min_price").alias("current_price"),
        percent_change("min_price", "base_value").alias("change_pct"),
    )
    return gold.rank_moves(moves, "as_of_date")


def rank_changes(changes: DataFrame) -> DataFrame:
    """Rank price changes globally, largest drop first. ``rank_share`` is the percent rank, from 0 to 1."""
    events = changes.select("price_change_id", "change_date", "change_pct")
    ranked = rank_rows(events, col("change_pct"), "drop_rank", size_name="changes")
    return ranked.withColumn(
        "rank_share", expr("(drop_rank - 1) / greatest(changes - 1, 1)")
    ).drop("changes")
