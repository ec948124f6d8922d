"""Data quality checks, run on a directory of input tables. A check passes if it returns no rows."""

from pyspark.sql import DataFrame, SparkSession

from pricetrail.plans.models import queries as models
from pricetrail.plans.models import silver
from pricetrail.plans.quality import histories, raw, suites
from pricetrail.sources.inputs import read_input


def dq_listing_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw listings with a missing, out-of-range, unknown or duplicate value."""
    return raw.find_listing_violations(models.responses(spark, data_dir))


def quarantined_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw listings rejected by the silver layer, each with its first rejection reason."""
    return silver.rejected(
        silver.get_validated_elements(models.responses(spark, data_dir), details=())
    )


def dq_parse_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw values that cannot be cast to their expected type."""
    return raw.find_parse_errors(models.responses(spark, data_dir))


def payload_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the keys and JSON types in listing payloads to detect schema drift."""
    return raw.profile_fields(models.responses(spark, data_dir))


def dq_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return facts whose product is missing from the product dimension."""
    daily_listings = models.listing_days(spark, data_dir, silver.TRACKED_COLUMNS)
    return suites.find_orphan_facts(
        daily_listings, models.stg_products(spark, data_dir)
    )


def dq_scd_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily prices that are missing, duplicated or mismatched in the incrementally built history."""
    archived_versions = read_input(spark, data_dir, "archived_versions")
    validated_elements, incremental_history = (
        histories.build_elements_and_incremental_history(
            models.responses(spark, data_dir), archived_versions
        )
    )
    return histories.find_coverage_violations(
        silver.accepted(validated_elements), incremental_history
    )


def dq_scd_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return archived versions of the same listing with overlapping validity intervals."""
    return histories.overlaps(read_input(spark, data_dir, "archived_versions"))


def dq_scd_single_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return archived listings with more than one current version."""
    return histories.find_multiple_current_versions(
        read_input(spark, data_dir, "archived_versions")
    )
