"""Silver layer: typed daily listings, catalogue rows and listing history, built from raw responses.

A product's listings for a day come from a single response, so they never exceed one payload, regardless of
how often the product was requested. This bounds the size of every model window partitioned by product.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, when

from pricetrail.functions.parsing import parse_json
from pricetrail.functions.text import composite_key
from pricetrail.operators.picking import latest_per_key_wide, latest_per_key
from pricetrail.operators.sizing import repartition_by_size, is_large
from pricetrail.operators.versioning import build_versions
from pricetrail.sources import payloads

PRODUCT_DAY_KEYS = ("snapshot_date", "product_id")
LISTING_KEYS = ("product_id", "item_id")
RESPONSE_ORDER = ("fetched_at", "id")

# Known values returned by the marketplace API.
CURRENCIES = ("ARS", "USD")
CONDITIONS = ("new", "used", "refurbished", "not_specified")

# Required columns determine whether an element is a valid listing; detail columns are parsed only on request.
REQUIRED_COLUMNS = ("item_id", "seller_id", "price", "currency_id")
DETAIL_COLUMNS = tuple(
    name for name in payloads.LISTING_FIELDS if name not in REQUIRED_COLUMNS
)

# A change in any of these columns starts a new version of a listing.
TRACKED_COLUMNS = (
    "price",
    "original_price",
    "free_shipping",
    "logistic_type",
    "listing_type_id",
)

# Catalogue attributes extracted as columns, named after the lowercased attribute id.
CATALOGUE_ATTRIBUTES = ("BRAND", "LINE", "MODEL", "COLOR", "INTERNAL_MEMORY", "RAM")

# Incremental updates reprocess this many days before the latest stored date to pick up late-arriving data.
LOOKBACK_DAYS = 3

NO_LISTINGS = "no_listings"


def filter_price_responses(responses: DataFrame) -> DataFrame:
    """Return the responses to product listing requests, regardless of HTTP status."""
    return responses.filter(
        f"endpoint = '{payloads.ITEMS_ENDPOINT}' and product_id is not null"
    )


def get_latest_price_responses(
    responses: DataFrame, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Return the latest price response per product and day, even if it is an error (treated as no listings).

    Columns in ``extra_keys`` are added to the deduplication key.
    """
    return latest_per_key_wide(
        filter_price_responses(responses),
        [*PRODUCT_DAY_KEYS, *extra_keys],
        RESPONSE_ORDER,
        "id",
    )


def explode_listing_elements(
    responses: DataFrame,
    details: Sequence[str] = DETAIL_COLUMNS,
    keep: Sequence[str] = (),
    mark_repeats: bool = False,
) -> DataFrame:
    """Explode each response into one typed row per element, passing through the response columns in ``keep``.

    A response without elements still yields one row, with a null ``element_no``. ``mark_repeats`` adds a
    ``repeated`` column, which is true for valid elements that duplicate an earlier valid item in the same response.
    """
    columns = [
        name
        for name in payloads.LISTING_FIELDS
        if name in REQUIRED_COLUMNS or name in details
    ]
    elements = when(
        expr(f"status = {payloads.OK}"), payloads.listings("payload", columns)
    )
    entries_sql = (
        f"arrays_zip(elements, {_duplicate_flags_sql('elements')})"
        if mark_repeats
        else "arrays_zip(elements)"
    )
    return (
        responses.withColumn("elements", elements)
        .withColumn("entries", expr(entries_sql))
        .selectExpr("*", "posexplode_outer(entries) as (position, entry)")
        .selectExpr(
            *PRODUCT_DAY_KEYS,
            *(
                f"{payloads.LISTING_FIELDS[name].typed('entry.elements')} as {name}"
                for name in columns
            ),
            "run_id",
            "fetched_at",
            "id as response_id",
            "position + 1 as element_no",
            *keep,
            *(["entry.`1` as repeated"] if mark_repeats else []),
        )
    )


def element_rejection_reason() -> Column:
    """Return the rejection reason for a row of :func:`explode_listing_elements`, or null if it is valid."""
    return expr(
        f"if(element_no is null, '{NO_LISTINGS}', {_rejection_reason_sql(*REQUIRED_COLUMNS)})"
    )


def get_validated_elements(
    responses: DataFrame,
    details: Sequence[str] = DETAIL_COLUMNS,
    extra_keys: Sequence[str] = (),
) -> DataFrame:
    """Return the elements of :func:`get_latest_price_responses`, each with a rejection ``reason``.

    The reason is null for an item's first valid element. Superseded responses are dropped before parsing.
    """
    return explode_and_validate(
        get_latest_price_responses(responses, extra_keys), details, keep=extra_keys
    )


def explode_and_validate(
    latest_responses: DataFrame,
    details: Sequence[str] = DETAIL_COLUMNS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Explode and validate already deduplicated responses. Each is validated independently, without a shuffle."""
    reason = coalesce(
        element_rejection_reason(), when(col("repeated"), "repeated_item")
    )
    return (
        explode_listing_elements(latest_responses, details, keep, mark_repeats=True)
        .withColumn("reason", reason)
        .drop("repeated")
    )


def accepted(validated_elements: DataFrame) -> DataFrame:
    """Return the elements that passed validation as daily listings."""
    daily_listings = validated_elements.filter("reason is null").drop(
        "response_id", "element_no", "reason"
    )
    return daily_listings.select(
        composite_key(*PRODUCT_DAY_KEYS, "item_id").alias("listing_day_id"), "*"
    )


def rejected(validated_elements: DataFrame) -> DataFrame:
    """Return the elements that failed validation, with their location in the bronze layer."""
    return validated_elements.filter(col("reason") != NO_LISTINGS).select(
        "response_id", "element_no", *PRODUCT_DAY_KEYS, "item_id", "reason"
    )


def listing_days(
    responses: DataFrame, details: Sequence[str] = DETAIL_COLUMNS
) -> DataFrame:
    """Return one row per listing and day, with the required columns and the requested ``details``."""
    return accepted(get_validated_elements(responses, details))


def get_latest_listing_date(responses: DataFrame) -> date | None:
    """Return the latest date with a valid listing, which reports use as their as-of date.

    This is almost always the latest response date, so other dates are parsed only if that one has no listings.
    """

    def get_valid_elements(df: DataFrame) -> DataFrame:
        return explode_listing_elements(
            get_latest_price_responses(df), details=()
        ).filter(element_rejection_reason().isNull())

    latest_response_date = (
        filter_price_responses(responses).selectExpr("max(snapshot_date)").first()[0]
    )
    if (
        latest_response_date is None
        or not get_valid_elements(
            responses.filter(col("snapshot_date") == latest_response_date)
        ).isEmpty()
    ):
        return latest_response_date
    return get_valid_elements(responses).selectExpr("max(snapshot_date)").first()[0]


def listing_versions(
    days: DataFrame,
    carried: Sequence[str] = (),
    keep_days: bool = False,
    wide_groups: bool = False,
) -> DataFrame:
    """Build the SCD Type 2 listing history, taking the extra ``carried`` columns from each version's first day.

    A listing is closed on the next day it is absent while its product has other listings. Days when the product
    has no listings are inconclusive, so they neither close nor split a version. ``wide_groups`` distributes each
    product across tasks at the cost of an extra join, to handle skew from products with very many listings.
    """
    if not wide_groups and is_large(days):
        days = repartition_by_size(days, ["product_id"])
    first_day_columns = ["seller_id", *carried]
    versions = build_versions(
        days,
        ["product_id"],
        ["item_id"],
        "snapshot_date",
        TRACKED_COLUMNS,
        first_day_columns,
        keep_days,
        wide_groups,
    )
    return versions.select(
        *version_columns(), *carried, *(["observed_on"] if keep_days else [])
    )


def version_columns() -> list[Column | str]:
    """Return the output columns of the listing history."""
    return [
        composite_key(*LISTING_KEYS, "version_n").alias("listing_version_id"),
        *LISTING_KEYS,
        "seller_id",
        "version_n",
        *TRACKED_COLUMNS,
        "valid_from",
        "valid_to",
        col("valid_to").isNull().alias("is_current"),
        "last_seen_date",
        "days_observed",
    ]


def get_latest_catalogue_details(
    responses: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Parse the latest successful detail response per ``keys``. Unlike for prices, a later 404 is ignored."""
    successful_responses = responses.filter(
        f"endpoint = '{payloads.DETAIL_ENDPOINT}' and status = {payloads.OK} and product_id is not null"
    )
    return (
        latest_per_key(successful_responses, keys, RESPONSE_ORDER)
        .withColumn("detail", parse_json("payload", payloads.DETAIL_SCHEMA))
        .withColumn(
            "attributes",
            payloads.results("payload", payloads.ATTRIBUTE_SCHEMA, key="attributes"),
        )
        .select(
            *keys,
            "detail.name",
            "detail.domain_id",
            "detail.family_name",
            col("detail.status").alias("catalog_status"),
            *(
                payloads.attribute_value("attributes", name).alias(name.lower())
                for name in CATALOGUE_ATTRIBUTES
            ),
            col("fetched_at").alias("detail_fetched_at"),
        )
    )


def products(responses: DataFrame) -> DataFrame:
    """Return one catalogue row per product."""
    return get_latest_catalogue_details(responses, ["product_id"])


def _rejection_reason_sql(
    item_id: str, seller_id: str, price: str, currency_id: str
) -> str:
    return f"""case
        when {item_id} is null then 'no_item_id'
        when {seller_id} is null then 'no_seller_id'
        when {price} is null then 'no_price'
        when {price} <= 0 then 'price_not_positive'
        when {currency_id} not in {CURRENCIES} then 'unknown_currency'
    end"""


def _duplicate_flags_sql(elements: str) -> str:
    """Build SQL flagging valid ``elements`` that duplicate an earlier valid item; an empty array if ids are unique."""
    reason_sql = _rejection_reason_sql(
        *(payloads.LISTING_FIELDS[name].typed("one") for name in REQUIRED_COLUMNS)
    )
    items_sql = f"transform({elements}, (one, n) -> struct(if({reason_sql} is null, one.item_id, null) as item, n as place))"
    flags_sql = "transform(sorted, (one, n) -> struct(one.place as place, one.item = get(sorted, n - 1).item as again))"
    # Aggregating over an empty array binds the sorted items to a lambda variable, so they are sorted only once.
    ordered_flags_sql = f"aggregate(array(), sort_array({items_sql}), (sorted, nothing) -> sorted, sorted -> sort_array({flags_sql}))"
    return f"if(size(array_distinct({elements}.item_id)) < size({elements}), {ordered_flags_sql}.again, array())"
