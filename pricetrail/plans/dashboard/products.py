"""Product-level reports: the product selector, recent price grid, price history and current offers."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    collect_list,
    concat_ws,
    datediff,
    desc,
    element_at,
    expr,
    lit,
    min_by,
    row_number,
    sort_array,
    struct,
)
from pyspark.sql.types import DateType, DecimalType

from pricetrail.functions import formats
from pricetrail.functions.text import null_if_empty
from pricetrail.functions.times import days_before, utc_midnight
from pricetrail.operators.picking import leading_rows
from pricetrail.operators.skew import skew_join

GRID_DAYS = 30
CARD_NAME_WIDTH = 34

# Display labels.
UNTRACKED_SEARCH = "otros"
SERIES_LABELS = {"min_price": "Más barato", "median_price": "Mediana"}
CONDITION_LABELS = {"new": "Nuevo", "used": "Usado", "refurbished": "Reacondicionado"}


def filter_with_price_history(products: DataFrame, days: DataFrame) -> DataFrame:
    """Return the catalogue products with at least one recorded price."""
    return _select_product_labels(products).join(
        days.select("product_id").distinct(), "product_id", "left_semi"
    )


def grid(
    product_facts: DataFrame,
    products: DataFrame,
    today: date | None,
    days: int = GRID_DAYS,
) -> DataFrame:
    """Return each catalogue product's minimum price and its daily change over the last ``days`` days."""
    return (
        product_facts.filter(col("snapshot_date") > days_before(today, days))
        .join(_select_product_labels(products), "product_id")
        .select(
            "snapshot_date",
            "product_id",
            "display_name",
            "search",
            "min_price",
            "min_price_change_pct",
        )
    )


def build_heatmap(
    grid_df: DataFrame, today: date | None, days: int = GRID_DAYS
) -> DataFrame:
    """Pivot to one row per display name, where column ``dNN`` holds the price change ``NN`` days before today.

    Products with the same name share a row; each cell uses the first product ordered by search and id.
    """
    cells = (
        grid_df.filter("display_name is not null")
        .groupBy(
            "display_name", datediff(days_before(today), "snapshot_date").alias("age")
        )
        .agg(
            min_by("min_price_change_pct", struct("search", "product_id")).alias("move")
        )
    )
    return cells.groupBy("display_name").agg(
        *(
            expr(f"max(move) filter (where age = {age}) as d{age:02d}")
            for age in range(days)
        )
    )


def build_cards(grid_df: DataFrame) -> DataFrame:
    """Build one card per product with its truncated name, and its prices and total change over the grid period."""
    prices_by_date = sort_array(collect_list(struct("snapshot_date", "min_price")))[
        "min_price"
    ]
    first_price = element_at("prices", 1)
    last_price = element_at("prices", -1)
    return (
        grid_df.groupBy("product_id", "search", "display_name")
        .agg(prices_by_date.alias("prices"))
        .select(
            "product_id",
            "search",
            formats.truncate_text(col("display_name"), CARD_NAME_WIDTH).alias(
                "card_name"
            ),
            "prices",
            first_price.alias("first_price"),
            last_price.alias("last_price"),
            ((last_price - first_price).cast("double") * 100 / first_price).alias(
                "change_pct"
            ),
        )
    )


def cast_for_charts(df: DataFrame) -> DataFrame:
    """Cast decimals to doubles and dates to UTC timestamps, the types charting libraries expect."""
    decimal_casts = {
        f.name: col(f.name).cast("double")
        for f in df.schema
        if isinstance(f.dataType, DecimalType)
    }
    date_casts = {
        f.name: utc_midnight(f.name)
        for f in df.schema
        if isinstance(f.dataType, DateType)
    }
    return df.withColumns(decimal_casts | date_casts)


def history(product_facts: DataFrame, product_id: str | None) -> DataFrame:
    """Return one product's daily price series for charting. The product filter is pushed down to the scan."""
    series = product_facts.filter(col("product_id") == lit(product_id)).select(
        col("snapshot_date").alias("snapshot_at"),
        "product_id",
        "sellers",
        "min_price",
        "median_price",
        "max_price",
        "price_gap_pct",
        "min_price_change_pct",
    )
    return cast_for_charts(series)


def get_most_requested_product(responses: DataFrame) -> str | None:
    """Return the id of the product with the most responses, used as the product page's default."""
    counts = responses.filter("product_id is not null").groupBy("product_id").count()
    top_row = counts.orderBy(desc("count"), "product_id").first()
    return top_row.product_id if top_row else None


def unpivot_price_history(product_facts: DataFrame) -> DataFrame:
    """Unpivot the minimum and median prices into two labelled series."""
    id_cols = ["product_id", "snapshot_date", "max_price", "sellers"]
    return product_facts.unpivot(
        id_cols, list(SERIES_LABELS), "series", "price"
    ).select(
        "product_id",
        "snapshot_date",
        formats.label(col("series"), SERIES_LABELS).alias("series"),
        "price",
        "max_price",
        "sellers",
        formats.format_day_month("snapshot_date").alias("day_label"),
    )


def offers(listing_facts: DataFrame, sellers: DataFrame) -> DataFrame:
    """Return the listings from each product's latest snapshot, numbered by ascending price, with seller details."""
    price_window = Window.partitionBy("product_id").orderBy("price", "item_id")
    latest = leading_rows(listing_facts, ["product_id"], [desc("snapshot_date")])
    latest = latest.withColumn("row_no", row_number().over(price_window))
    return skew_join(latest, sellers, ["seller_id"], "left").select(
        "product_id",
        "item_id",
        "snapshot_date",
        "row_no",
        "price",
        "original_price",
        "discount_pct",
        "condition",
        "free_shipping",
        "is_full",
        "is_official_store",
        "seller_city",
        "seller_state",
    )


def format_offers(offers_df: DataFrame) -> DataFrame:
    """Format the output of :func:`offers` as display strings."""
    location = concat_ws(
        ", ", null_if_empty("seller_city"), null_if_empty("seller_state")
    )
    flag_cols = ["free_shipping", "is_full", "is_official_store"]
    return offers_df.fillna(False, flag_cols).select(
        "product_id",
        "item_id",
        formats.money_text(col("price")).alias("price_text"),
        formats.money_text(col("original_price")).alias("original_price_text"),
        formats.percent_text(col("discount_pct")).alias("discount_text"),
        formats.null_to_dash(
            formats.label(null_if_empty("condition"), CONDITION_LABELS)
        ).alias("condition_text"),
        *flag_cols,
        formats.null_to_dash(null_if_empty(location)).alias("location_text"),
        formats.listing_url(col("item_id")).alias("url"),
    )


def _select_product_labels(products: DataFrame) -> DataFrame:
    return products.select("product_id", "display_name", "search").fillna(
        {"search": UNTRACKED_SEARCH}
    )
