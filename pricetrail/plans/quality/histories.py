"""Checks for the three invariants of the SCD Type 2 listing history. Each check returns its violations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from pricetrail.functions.text import composite_key
from pricetrail.functions.times import hours_between
from pricetrail.operators import checks, intervals
from pricetrail.operators.picking import leading_rows
from pricetrail.plans.models import silver
from pricetrail.workspace import stage

# A response loaded within this many hours of being fetched was available to the next daily build.
MAX_LOAD_DELAY_HOURS = 24


def find_coverage_violations(
    daily_listings: DataFrame, versions: DataFrame
) -> DataFrame:
    """Return daily listings that are not covered by exactly one version, or whose version has a different price."""
    return (
        intervals.compute_version_coverage(
            daily_listings, versions, silver.LISTING_KEYS, "snapshot_date", "price"
        )
        .filter("versions != 1 or not same_value")
        .select(
            composite_key(*silver.PRODUCT_DAY_KEYS, "item_id").alias("listing_day_id"),
            "versions",
            col("same_value").alias("same_price"),
        )
    )


def overlaps(versions: DataFrame) -> DataFrame:
    """Return pairs of versions of the same listing with overlapping validity intervals."""
    return intervals.find_overlapping_versions(versions, silver.LISTING_KEYS)


def find_multiple_current_versions(versions: DataFrame) -> DataFrame:
    """Return listings with more than one version flagged as current."""
    return checks.find_duplicate_keys(
        versions.filter("is_current"), silver.LISTING_KEYS, "current_versions"
    )


def build_elements_and_incremental_history(
    responses: DataFrame, archived_versions: DataFrame, details: Sequence[str] = ()
) -> tuple[DataFrame, DataFrame]:
    """Return the validated elements, including late data, and the history a daily job would build without backfills.

    The history is the archive plus versions built from on-time responses. The latest on-time response per product and
    day is almost always the latest overall, so the latest on-time and latest late responses are parsed once and
    staged for both outputs.
    """
    flagged_responses = responses.withColumn(
        "timely", hours_between("fetched_at", "loaded_at") <= MAX_LOAD_DELAY_HOURS
    )
    validated_elements = stage(
        silver.get_validated_elements(
            flagged_responses, [*silver.TRACKED_COLUMNS, *details], ["timely"]
        ).drop("run_id")
    )
    recent_versions = silver.listing_versions(
        silver.accepted(validated_elements.filter("timely"))
    )
    latest_elements = leading_rows(
        validated_elements.drop("timely"),
        silver.PRODUCT_DAY_KEYS,
        [desc("fetched_at"), desc("response_id")],
    )
    return latest_elements.drop("fetched_at"), archived_versions.unionByName(
        recent_versions.select(*archived_versions.columns)
    )
