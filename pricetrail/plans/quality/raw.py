"""Data quality checks and schema profiling for raw listings, before the silver layer rejects any rows."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, lit, replace, substr

from pricetrail.operators import checks
from pricetrail.plans.models import silver
from pricetrail.sources import payloads

_TYPED_FIELDS = {
    name: field for name, field in payloads.LISTING_FIELDS.items() if field.typing
}


def element_rules() -> list[checks.RowCheck]:
    """Return the row-level checks for the output of :func:`add_occurrence_counts`."""
    return [
        checks.not_null("item_id"),
        checks.not_null("seller_id"),
        checks.not_null("price"),
        checks.positive("price"),
        checks.accepted_values("currency_accepted", "currency_id", silver.CURRENCIES),
        checks.accepted_values(
            "condition_accepted", "condition", silver.CONDITIONS, checks.WARN
        ),
        checks.RowCheck("listing_day_unique", col("occurrences") > 1),
    ]


def add_occurrence_counts(elements: DataFrame) -> DataFrame:
    """Add each item's occurrence count within its response. Expects elements of the latest responses only."""
    occurrences = count("item_id").over(
        Window.partitionBy(*silver.PRODUCT_DAY_KEYS, "item_id")
    )
    return elements.filter("element_no is not null").withColumn(
        "occurrences", occurrences
    )


def find_listing_violations(responses: DataFrame) -> DataFrame:
    """Return one row per element and violated rule, for the latest price responses that feed the silver layer."""
    elements = add_occurrence_counts(
        silver.explode_listing_elements(
            silver.get_latest_price_responses(responses), ["condition"]
        )
    )
    return checks.find_row_violations(elements, element_rules()).select(
        "response_id",
        "element_no",
        "rule",
        "severity",
        *silver.PRODUCT_DAY_KEYS,
        "item_id",
    )


def find_parse_errors(responses: DataFrame) -> DataFrame:
    """Return non-null values that cannot be cast to their expected type, and responses without a results array."""
    cast_failure_conditions = {
        name: f"{field.raw('element')} is not null and {field.typed('element')} is null"
        for name, field in _TYPED_FIELDS.items()
    }
    stack_rows = [
        f"'{name}', {field.raw('element')}, {cast_failure_conditions[name]}"
        for name, field in _TYPED_FIELDS.items()
    ]
    stack_rows.append("'results', null, elements is null")
    # The JSON parser normalizes unquoted numbers, so reparse the few invalid payloads with their numbers quoted.
    quoted_payload_sql = payloads.quote_numbers_sql("payload")
    return (
        _filter_successful_price_responses(responses)
        .withColumn("elements", payloads.listings("payload", _TYPED_FIELDS))
        .filter(
            f"exists(elements, element -> {' or '.join(cast_failure_conditions.values())}) is not false"
        )
        .select(
            "id", payloads.listings(quoted_payload_sql, _TYPED_FIELDS).alias("elements")
        )
        .selectExpr("*", "posexplode_outer(elements) as (position, element)")
        .selectExpr(
            "id as response_id",
            "coalesce(position + 1, 0) as element_no",
            f"stack({len(stack_rows)}, {', '.join(stack_rows)}) as (field, raw_value, found)",
        )
        .filter("found")
        .drop("found")
    )


def profile_fields(responses: DataFrame) -> DataFrame:
    """Profile listing keys by JSON type, with counts and first and last seen dates. No schema is assumed.

    Values are parsed as text, so JSON strings are first prefixed with a space to distinguish ``"5"`` from ``5``.
    """
    listings = payloads.results(
        payloads.pad_strings_sql("payload"), "map<string,string>", key=" results"
    )
    json_type = expr("""case left(value, 1)
            when ' ' then 'string' when '{' then 'object' when '[' then 'array'
            when 't' then 'boolean' when 'f' then 'boolean' else nvl2(value, 'number', 'null')
        end""")
    return (
        _filter_successful_price_responses(responses)
        .select("snapshot_date", explode(listings).alias("listing"))
        .select("snapshot_date", explode("listing").alias("field", "value"))
        .groupBy("field", json_type.alias("json_type"))
        .agg(
            count("*").alias("occurrences"),
            F.min("snapshot_date").alias("first_date"),
            F.max("snapshot_date").alias("last_date"),
        )
        .withColumn("field", replace(substr("field", lit(2)), lit('" '), lit('"')))
    )


def _filter_successful_price_responses(responses: DataFrame) -> DataFrame:
    return responses.filter(
        (col("endpoint") == payloads.ITEMS_ENDPOINT) & (col("status") == payloads.OK)
    )
