"""The price change feed and its summary metrics."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    desc,
    explode,
    lit,
    when,
)

from pricetrail.functions.formats import format_day_month, money_text, percent_text
from pricetrail.functions.times import days_before
from pricetrail.operators.ordering import exact_median, number_rows
from pricetrail.workspace import materialize

FEED_WINDOW_DAYS = 30
# User-selectable periods, in days.
KPI_PERIOD_DAYS = (7, 14, 30, 90)
# Display labels for the direction of a price change.
DROP_LABEL, RISE_LABEL = "Baja", "Suba"


def summary(changes: DataFrame, today: date | None, days: int = 7) -> DataFrame:
    """Count price drops and rises over the last ``days`` days, including products not in the catalogue."""
    return changes.filter(col("change_date") > days_before(today, days)).agg(
        *_drop_and_rise_counts()
    )


def feed(
    changes: DataFrame,
    products: DataFrame,
    today: date | None,
    days: int = FEED_WINDOW_DAYS,
) -> DataFrame:
    """Return price changes for catalogue products dated on or after ``today`` minus ``days``."""
    return (
        changes.filter(col("change_date") >= days_before(today, days))
        .join(products, "product_id")
        .select(
            "price_change_id",
            "change_date",
            col("display_name").alias("product_name"),
            "search",
            "item_id",
            "previous_price",
            "new_price",
            "change_amount",
            "change_pct",
        )
    )


def add_feed_row_number(feed_df: DataFrame) -> DataFrame:
    """Add ``row_no``, ordered by latest date and then by largest percentage drop."""
    return number_rows(feed_df, [desc("change_date"), "change_pct", "price_change_id"])


def filter_by_searches(
    feed_df: DataFrame,
    searches: Sequence[str] | None = None,
    exclude: Sequence[str] = (),
) -> DataFrame:
    """Filter to ``searches`` (default: all) minus ``exclude``. Untracked products have no search and are dropped."""
    search = col("search")
    is_selected = (
        search.isNotNull() if searches is None else search.isin(list(searches))
    )
    return feed_df.filter(
        is_selected & ~search.isin(*exclude) if exclude else is_selected
    )


def format_feed(feed_df: DataFrame) -> DataFrame:
    """Format the feed as display strings."""
    return feed_df.select(
        "price_change_id",
        format_day_month("change_date").alias("day_label"),
        "product_name",
        money_text(col("previous_price")).alias("before_text"),
        money_text(col("new_price")).alias("after_text"),
        money_text(col("change_amount")).alias("amount_text"),
        percent_text(col("change_pct"), signed=True).alias("pct_text"),
    )


def get_ordered_searches(ordered_feed: DataFrame) -> DataFrame:
    """Return the searches with a price change, numbered by first appearance in the feed."""
    first_occurrences = (
        filter_by_searches(ordered_feed)
        .groupBy("search")
        .agg(F.min("row_no").alias("first_row_no"))
    )
    return number_rows(first_occurrences, ["first_row_no"], "place")


def count_daily_changes(feed_df: DataFrame) -> DataFrame:
    """Count changes per date and direction. Any change that is not a drop counts as a rise."""
    direction = (
        when(col("change_pct") < 0, DROP_LABEL).otherwise(RISE_LABEL).alias("direction")
    )
    return feed_df.groupBy("change_date", direction).agg(count("*").alias("changes"))


def compute_kpis(
    feed_df: DataFrame, today: date | None, periods: Sequence[int] = KPI_PERIOD_DAYS
) -> DataFrame:
    """Compute drop and rise counts and the median change per period. ``feed_df`` must cover the longest period."""
    period_days = explode(lit(list(periods))).alias("period_days")
    period_changes = (
        materialize(feed_df.select("change_date", "change_pct"))
        .select("*", period_days)
        .filter(datediff(days_before(today), "change_date") <= col("period_days"))
    )
    return (
        feed_df.sparkSession.range(0, 1, 1, 1)
        .select(period_days)
        .join(
            period_changes.groupBy("period_days").agg(*_drop_and_rise_counts()),
            "period_days",
            "left",
        )
        .join(
            exact_median(
                period_changes, "change_pct", ["period_days"], "median_change_pct"
            ),
            "period_days",
            "left",
        )
        .fillna(0, ["drops", "rises"])
    )


def _drop_and_rise_counts() -> list[Column]:
    change = col("change_pct")
    return [count_if(change < 0).alias("drops"), count_if(change > 0).alias("rises")]
