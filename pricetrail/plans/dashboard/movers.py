"""Weekly price movers, built from ``gold.compute_weekly_moves``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, bround, col, count_if, expr, when

from pricetrail.operators.ordering import number_rows
from pricetrail.operators.picking import top_per_key
from pricetrail.plans.models.gold import WEEK_DAYS


def movers_table(moves: DataFrame) -> DataFrame:
    """Rank all products from largest drop to largest rise. A change that rounds to 0.0% counts as unchanged."""
    columns = [
        "product_id",
        "display_name",
        "search",
        "days_compared",
        "base_price",
        "current_price",
    ]
    rounded_pct = bround("change_pct", 1)
    ranked = number_rows(
        moves.select(*columns, "change_pct"),
        ["change_pct", asc_nulls_last("display_name"), "product_id"],
    ).withColumn(
        "direction",
        when(rounded_pct < 0, "drop")
        .when(rounded_pct > 0, "rise")
        .otherwise("unchanged"),
    )
    return ranked.select(
        "*",
        ranked.agg(count_if(col("direction") == "unchanged"))
        .scalar()
        .alias("unchanged_products"),
        ranked.agg(F.max("days_compared") >= WEEK_DAYS).scalar().alias("full_week"),
    )


def top_movers(moves: DataFrame, n: int = 5) -> DataFrame:
    """Return the ``n`` largest drops and the ``n`` largest rises by percentage."""
    changed = moves.filter("change_pct != 0").withColumn(
        "side", expr("if(change_pct < 0, 'drop', 'rise')")
    )
    largest_first = [
        F.abs("change_pct").desc(),
        asc_nulls_last("display_name"),
        "product_id",
    ]
    return top_per_key(changed, ["side"], largest_first, n).select(
        "side",
        "place",
        "product_id",
        "display_name",
        "current_price",
        "change_amount",
        "change_pct",
    )
