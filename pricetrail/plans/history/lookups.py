"""Point-in-time lookups against the listing history."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    count,
    datediff,
    explode,
    lit,
    min_by,
    struct,
    zeroifnull,
)

from pricetrail.operators.intervals import point_in_time_join
from pricetrail.operators.skew import skew_join
from pricetrail.operators.versioning import valid_on
from pricetrail.plans.models.silver import LISTING_KEYS


def get_listings_as_of(versions: DataFrame, as_of_date: Column) -> DataFrame:
    """Return each listing's version valid on ``as_of_date``, even if its product wasn't observed that day."""
    return versions.filter(valid_on(as_of_date)).select(
        *LISTING_KEYS,
        as_of_date.alias("as_of_date"),
        "seller_id",
        "version_n",
        "price",
        "original_price",
        "valid_from",
        "valid_to",
        datediff(as_of_date, "valid_from").alias("days_in_force"),
    )


def answer(lookups: DataFrame, versions: DataFrame) -> DataFrame:
    """Return the cheapest version valid on each lookup's date. A null ``item_id`` matches any listing of the product.

    Lookup keys are deduplicated before the point-in-time join, so repeated lookups of a hot key add no cost to it.
    """
    lookup_keys = ["product_id", "asked_item", "as_of_date"]
    requests = lookups.withColumnRenamed("item_id", "asked_item")
    versions_with_wildcard = versions.withColumn(
        "asked_item", explode(array("item_id", lit(None)))
    )
    matches = point_in_time_join(
        requests.select(*lookup_keys).distinct(),
        versions_with_wildcard,
        lookup_keys[:2],
        "as_of_date",
    )

    version_struct = struct("listing_version_id", "price", "valid_from", "valid_to")
    results = matches.groupBy(*lookup_keys).agg(
        count("*").alias("matches"),
        min_by(version_struct, struct("price", "item_id")).alias("cheapest"),
    )
    return skew_join(requests, results, lookup_keys, "left").select(
        "lookup_id", zeroifnull("matches").alias("matches"), "cheapest.*"
    )
