"""Change history for listing attributes, catalogue entries, availability and intraday prices."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, expr, lag, lead, struct, when

from pricetrail.functions.text import row_hash
from pricetrail.operators.versioning import build_versions, assign_island_ids
from pricetrail.plans.models import silver
from pricetrail.sources import payloads
from pricetrail.workspace import stage

# A change in any of these columns starts a new version of a catalogue entry.
CATALOGUE_TRACKED_COLUMNS = ("name", "catalog_status", "brand", "model", "color")


def compute_listing_hashes(listing_days: DataFrame) -> DataFrame:
    """Hash the tracked columns per listing and day, so downstream systems can detect changes from the hash alone."""
    previous_hash = lag("row_hash").over(
        Window.partitionBy(*silver.LISTING_KEYS).orderBy("snapshot_date")
    )
    return listing_days.withColumn(
        "row_hash", row_hash(*silver.TRACKED_COLUMNS)
    ).select(
        "listing_day_id",
        "row_hash",
        (~previous_hash.eqNullSafe(col("row_hash"))).alias("changed"),
    )


def build_catalogue_versions(responses: DataFrame) -> DataFrame:
    """Build the catalogue's SCD Type 2 history. Each product is its own group, so days without details aren't gaps."""
    daily_details = silver.get_latest_catalogue_details(
        responses, silver.PRODUCT_DAY_KEYS
    )
    return build_versions(
        daily_details, ["product_id"], [], "snapshot_date", CATALOGUE_TRACKED_COLUMNS
    ).select(
        "product_id",
        "version_n",
        *CATALOGUE_TRACKED_COLUMNS,
        "valid_from",
        "valid_to",
        "days_observed",
    )


def availability_spells(responses: DataFrame) -> DataFrame:
    """Return the contiguous date ranges in which a product was offered, had no sellers or had no usable response.

    A gap between two responses becomes a single ``no_data`` row, regardless of its length.
    """
    offer_count = when(
        col("status") == payloads.OK, payloads.results_length("payload")
    ).when(col("status") == payloads.NOT_FOUND, 0)
    intervals = (
        silver.get_latest_price_responses(responses)
        .select(*silver.PRODUCT_DAY_KEYS, offer_count.alias("offers"))
        .withColumn(
            "next_day",
            lead("snapshot_date").over(
                Window.partitionBy("product_id").orderBy("snapshot_date")
            ),
        )
        .selectExpr(
            "product_id",
            """stack(2,
                case when offers > 0 then 'offered' when offers = 0 then 'no_sellers' else 'no_data' end,
                snapshot_date, snapshot_date,
                'no_data', snapshot_date + 1, next_day - 1) as (state, from_date, to_date)""",
        )
        .filter("from_date <= to_date")
    )
    return (
        assign_island_ids(intervals, ["product_id"], "from_date", ["state"], "spell_n")
        .groupBy("product_id", "spell_n", "state")
        .agg(F.min("from_date").alias("from_date"), F.max("to_date").alias("to_date"))
        .withColumn("spell_days", datediff("to_date", "from_date") + 1)
    )


def intraday_revisions(responses: DataFrame) -> DataFrame:
    """Return listings added, removed or repriced between a product's first and last response of the day.

    The two responses are selected by metadata, so no other payloads are parsed.
    """
    price_responses = silver.filter_price_responses(responses)
    sort_key = struct(*silver.RESPONSE_ORDER)
    # Stage the small side so the optimiser has accurate size statistics and doesn't broadcast the payloads instead.
    boundary_ids = stage(
        price_responses.groupBy(*silver.PRODUCT_DAY_KEYS)
        .agg(
            F.min(sort_key)["id"].alias("first_id"),
            F.max(sort_key)["id"].alias("last_id"),
        )
        .filter("first_id != last_id")
        .selectExpr("stack(2, first_id, false, last_id, true) as (id, is_last)")
    )
    elements = silver.explode_listing_elements(
        price_responses.join(boundary_ids, "id"), details=(), keep=["is_last"]
    )
    return (
        elements.filter(silver.element_rejection_reason().isNull())
        .groupBy(*silver.PRODUCT_DAY_KEYS, "item_id")
        .agg(
            expr("min_by(price, element_no) filter (where not is_last) as first_price"),
            expr("min_by(price, element_no) filter (where is_last) as last_price"),
        )
        .filter("not first_price <=> last_price")
        .selectExpr(
            *silver.PRODUCT_DAY_KEYS,
            "item_id",
            """case when first_price is null then 'appeared' when last_price is null then 'vanished'
                else 'repriced' end as outcome""",
            "first_price",
            "last_price",
        )
    )
