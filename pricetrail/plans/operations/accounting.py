"""Per-run metrics and reconciliation, computed from stored responses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_distinct,
    count_if,
    expr,
    lit,
    max_by,
    struct,
    when,
)

from pricetrail.functions.times import seconds_between
from pricetrail.plans.models import silver
from pricetrail.plans.operations.runs import FAILED, SUCCESS
from pricetrail.sources import payloads

COUNT_COLUMNS = (
    "products",
    "products_with_sellers",
    "products_without_sellers",
    "listings",
)


def compute_request_stats(responses: DataFrame) -> DataFrame:
    """Count responses per run, endpoint and status. ``requests`` excludes duplicates from reloaded batches."""
    return responses.groupBy(
        "run_id", "endpoint", col("status").cast("int").alias("status")
    ).agg(
        F.count("*").alias("responses"),
        count_distinct("path", "params", "fetched_at").alias("requests"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
    )


def summarize_runs(responses: DataFrame) -> DataFrame:
    """Summarize each run from its latest price response per product. Runs with none are marked as failed."""
    priced_product_id = when(
        col("endpoint") == payloads.ITEMS_ENDPOINT, col("product_id")
    ).alias("priced")
    response_summary = struct("status", "listings")
    # The aggregation sorts its input, so replace payloads with their listing counts first.
    with_counts = responses.withColumn("listings", _listing_count()).drop("payload")
    per_product = with_counts.groupBy("run_id", priced_product_id).agg(
        F.min("fetched_at").alias("first_at"),
        F.max("fetched_at").alias("last_at"),
        bool_or(
            col("endpoint").isin(payloads.SEARCH_ENDPOINT, payloads.DETAIL_ENDPOINT)
        ).alias("discovery"),
        max_by(response_summary, struct(*silver.RESPONSE_ORDER)).alias("answer"),
    )

    product_count = F.count("priced")
    has_sellers = col("priced").isNotNull() & (col("answer.status") == payloads.OK)
    counts = {
        "products": product_count,
        "products_with_sellers": count_if(has_sellers),
        "products_without_sellers": product_count - count_if(has_sellers),
        "listings": F.sum(when(has_sellers, col("answer.listings")).otherwise(0)),
    }
    return per_product.groupBy("run_id").agg(
        F.min("first_at").alias("started_at"),
        F.max("last_at").alias("finished_at"),
        seconds_between(F.min("first_at"), F.max("last_at")).alias("duration_s"),
        when(product_count > 0, SUCCESS).otherwise(FAILED).alias("status"),
        bool_or("discovery").alias("discovery"),
        *(when(product_count > 0, count).alias(name) for name, count in counts.items()),
    )


def reconcile(runs: DataFrame, responses: DataFrame) -> DataFrame:
    """Return runs whose log entry is inconsistent with their stored price responses."""
    stored_counts = (
        responses.filter(col("endpoint") == payloads.ITEMS_ENDPOINT)
        .groupBy("run_id")
        .agg(
            F.count("*").alias("stored_products"),
            F.sum(_listing_count()).alias("stored_listings"),
        )
    )
    logged_counts = runs.selectExpr(
        "run_id",
        "status",
        "bigint(products) as logged_products",
        "bigint(listings) as logged_listings",
    )
    discrepancy = expr(f"""case
            when status is null then 'unlogged'
            when status != '{SUCCESS}' then if(stored_products > 0, 'unfinished', null)
            when not (logged_products <=> stored_products and logged_listings <=> stored_listings) then 'mismatch'
        end""")
    metric_columns = [
        "logged_products",
        "logged_listings",
        "stored_products",
        "stored_listings",
    ]
    return (
        logged_counts.join(stored_counts, "run_id", "full")
        .fillna(0, ["stored_products", "stored_listings"])
        .select("run_id", discrepancy.alias("problem"), *metric_columns)
        .filter("problem is not null")
    )


def _listing_count() -> Column:
    """Count the elements, valid or not, in a successful price response. Other payloads are not parsed."""
    is_ok_price_response = (col("endpoint") == payloads.ITEMS_ENDPOINT) & (
        col("status") == payloads.OK
    )
    return coalesce(
        when(is_ok_price_response, payloads.results_length("payload")), lit(0)
    )
