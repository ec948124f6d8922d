"""Data quality suites: the tests for each stored model and the raw data audit."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from pricetrail.operators import checks, intervals
from pricetrail.plans.models import gold, silver
from pricetrail.plans.quality import histories, raw
from pricetrail.sources import payloads
from pricetrail.workspace import materialize

SOURCE_TABLE = "api_responses"


class Expectations(NamedTuple):
    """A table's constraints: unique key, non-null and positive columns, ``ACCEPTED_VALUES`` and foreign keys."""

    key: str
    filled: Sequence[str] = ()
    positive: Sequence[str] = ()
    accepted: Sequence[str] = ()
    foreign_keys: Sequence[str] = ()


DIMENSION_BY_FOREIGN_KEY = {"product_id": "dim_product", "seller_id": "dim_seller"}
ACCEPTED_VALUES = {
    "endpoint": (payloads.ENDPOINTS, checks.ERROR),
    "currency_id": (silver.CURRENCIES, checks.ERROR),
    "condition": (silver.CONDITIONS, checks.WARN),
}

EXPECTATIONS = {
    SOURCE_TABLE: Expectations("id", accepted=["endpoint"]),
    "stg_listing_prices": Expectations(
        "listing_day_id",
        filled=[*silver.PRODUCT_DAY_KEYS, "item_id", "seller_id"],
        positive=["price"],
        accepted=["currency_id", "condition"],
    ),
    "stg_products": Expectations("product_id", filled=["name"]),
    "scd_listing_prices": Expectations(
        "listing_version_id", filled=["valid_from", "price"]
    ),
    "dim_product": Expectations("product_id", filled=["display_name"]),
    "dim_seller": Expectations("seller_id"),
    "fct_listing_daily": Expectations(
        "listing_day_id", foreign_keys=["product_id", "seller_id"]
    ),
    "fct_product_daily": Expectations(
        "product_day_id", positive=["min_price", "sellers"], foreign_keys=["product_id"]
    ),
    "fct_price_changes": Expectations(
        "price_change_id",
        positive=["previous_price", "new_price"],
        foreign_keys=["product_id"],
    ),
    "mart_weekly_movers": Expectations("product_id", filled=["change_pct"]),
}


def get_required_dimensions(model_name: str) -> list[str]:
    """Return the dimensions that must be built before a model can be tested."""
    return [
        DIMENSION_BY_FOREIGN_KEY[key] for key in EXPECTATIONS[model_name].foreign_keys
    ]


def check_model(model_name: str, read_table: Callable[[str], DataFrame]) -> DataFrame:
    """Test a model and return one row per ``test`` and ``column_name``. ``read_table`` loads a table by name."""
    df = read_table(model_name)
    expectations = EXPECTATIONS[model_name]
    required_columns = [expectations.key, *expectations.filled, *expectations.positive]
    row_checks = [
        *(checks.not_null(column, f"not_null:{column}") for column in required_columns),
        *(
            checks.positive(column, f"positive_value:{column}")
            for column in expectations.positive
        ),
        *(
            checks.accepted_values(
                f"accepted_values:{column}", column, *ACCEPTED_VALUES[column]
            )
            for column in expectations.accepted
        ),
    ]
    table_checks = [checks.unique(df, expectations.key, f"unique:{expectations.key}")]
    for key in expectations.foreign_keys:
        table_checks.append(
            checks.build_foreign_key_check(
                f"relationships:{key}",
                df,
                read_table(DIMENSION_BY_FOREIGN_KEY[key]),
                key,
            )
        )
    if model_name == "scd_listing_prices":
        table_checks += _history_checks(
            read_table("stg_listing_prices"), covering=df, stored=df
        )
    report_df = checks.report(
        [
            checks.count_row_violations(df, row_checks),
            *map(checks.count_violations, table_checks),
        ]
    )
    check_name_exprs = [
        "split_part(check_name, ':', 1) as test",
        "split_part(check_name, ':', 2) as column_name",
    ]
    return report_df.selectExpr(*check_name_exprs, "severity", "violations", "status")


def find_orphan_facts(
    daily_listings_df: DataFrame, products_df: DataFrame
) -> DataFrame:
    """Return the products that each fact model references but that are missing from the catalogue.

    Facts are computed independently per product, so they are only derived for the missing products.
    """
    daily_listings_df = materialize(
        daily_listings_df.join(products_df, "product_id", "left_anti")
    )
    price_changes_df = gold.price_changes(silver.listing_versions(daily_listings_df))
    facts_df = (
        daily_listings_df.select(
            lit("fct_listing_daily").alias("model"), *silver.PRODUCT_DAY_KEYS
        )
        .union(
            gold.compute_daily_min_prices(daily_listings_df).select(
                lit("fct_product_daily"), *silver.PRODUCT_DAY_KEYS
            )
        )
        .union(
            price_changes_df.select(
                lit("fct_price_changes"), "change_date", "product_id"
            )
        )
    )
    return facts_df.groupBy("model", "product_id").agg(
        count("*").alias("orphan_rows"),
        F.min("snapshot_date").alias("first_date"),
        F.max("snapshot_date").alias("last_date"),
    )


def audit(responses_df: DataFrame, archived_df: DataFrame) -> DataFrame:
    """Audit the raw responses, the derived facts and the SCD history, returning one row per check."""
    validated_df, history_df = histories.build_elements_and_incremental_history(
        responses_df, archived_df, ["condition"]
    )
    elements_df = materialize(raw.add_occurrence_counts(validated_df))
    daily_listings_df = silver.accepted(elements_df)
    products_df = silver.products(responses_df)
    orphans_df = find_orphan_facts(daily_listings_df, products_df).withColumnRenamed(
        "orphan_rows", "weight"
    )
    table_checks = [
        *(
            checks.TableCheck(
                f"{model}_product", orphans_df.filter(col("model") == model)
            )
            for model in ("fct_listing_daily", "fct_product_daily", "fct_price_changes")
        ),
        *_history_checks(daily_listings_df, covering=history_df, stored=archived_df),
    ]
    endpoint_check = checks.accepted_values(
        "endpoint_accepted", "endpoint", payloads.ENDPOINTS
    )
    return checks.report(
        [
            checks.count_row_violations(elements_df, raw.element_rules()),
            checks.count_row_violations(responses_df, [endpoint_check]),
            checks.count_row_violations(
                products_df, [checks.not_null("name", "product_name_not_null")]
            ),
            *map(checks.count_violations, table_checks),
        ]
    )


def _history_checks(
    daily_listings_df: DataFrame, covering: DataFrame, stored: DataFrame
) -> list[checks.TableCheck]:
    return [
        checks.TableCheck(
            "scd_coverage",
            histories.find_coverage_violations(daily_listings_df, covering),
        ),
        checks.TableCheck(
            "scd_overlap",
            intervals.count_overlaps(stored, silver.LISTING_KEYS, "weight"),
        ),
        checks.TableCheck(
            "scd_single_current", histories.find_multiple_current_versions(stored)
        ),
    ]
