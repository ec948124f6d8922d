"""Resolve watchlist pins to products and match watchlist searches to catalogue hits."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    inline,
    lit,
    posexplode,
    regexp_extract,
    row_number,
    try_reflect,
    upper,
    when,
)

from pricetrail.functions.parsing import parse_json
from pricetrail.functions.text import null_if_empty
from pricetrail.operators.picking import latest_per_key
from pricetrail.operators.skew import skew_join
from pricetrail.plans.models.silver import RESPONSE_ORDER
from pricetrail.sources import payloads

# Search name displayed for pins without a group.
DEFAULT_PIN_GROUP = "favoritos"
# The marketplace doesn't return search pages beyond this offset.
MAX_SEARCH_OFFSET = 100

# User input formats: a catalogue ID, a catalogue page URL, or a listing URL pasted by mistake.
_CATALOGUE_ID_PATTERN = r"^\p{IsWhite_Space}*([A-Za-z]{3}\d+)\p{IsWhite_Space}*\z"
_CATALOGUE_LINK_PATTERN = r"/p/([A-Z]{3}\d+)"
_LISTING_LINK_PATTERN = r"(^\p{IsWhite_Space}*|/)[A-Z]{3}-\d"

_PATTERN_COLUMNS = ("include_regex", "exclude_regex")
_SEARCH_KEYS = ("query_text", "asked_domain")


def resolve_pins(pins: DataFrame) -> DataFrame:
    """Resolve each pin to a product ID. ``outcome`` records how it was resolved, or why it wasn't."""
    pin_refs = pins.withColumn(
        "text", coalesce(null_if_empty("url"), null_if_empty("product_ref"))
    )
    direct_id = null_if_empty(upper(regexp_extract("text", _CATALOGUE_ID_PATTERN, 1)))
    id_from_url = null_if_empty(regexp_extract("text", _CATALOGUE_LINK_PATTERN, 1))
    outcome = (
        when(col("text").isNull(), "missing")
        .when(direct_id.isNotNull(), "id")
        .when(id_from_url.isNotNull(), "link")
        .when(col("text").rlike(_LISTING_LINK_PATTERN), "listing")
        .otherwise("unknown")
    )
    return pin_refs.select(
        "pin_id",
        "watchlist_id",
        outcome.alias("outcome"),
        coalesce(direct_id, id_from_url).alias("product_id"),
        coalesce("group_name", lit(DEFAULT_PIN_GROUP)).alias("search"),
    )


def find_invalid_patterns(entries: DataFrame) -> DataFrame:
    """Return invalid regex patterns. An entry with an invalid pattern rejects all hits until it is fixed."""
    patterns = entries.unpivot(
        ["entry_id", "watchlist_id", "name"], list(_PATTERN_COLUMNS), "field", "pattern"
    )
    return patterns.filter(~_is_valid_regex("pattern"))


def get_latest_search_hits(responses: DataFrame) -> DataFrame:
    """Return each distinct search's hits, ranked in marketplace order, using the latest page per offset."""
    pages = (
        responses.filter(
            (col("endpoint") == payloads.SEARCH_ENDPOINT)
            & (col("status") == payloads.OK)
        )
        .select(
            *RESPONSE_ORDER,
            "payload",
            inline(array(parse_json("params", payloads.SEARCH_PARAMS_SCHEMA))),
        )
        .select(
            col("q").alias("query_text"),
            null_if_empty("domain_id").alias("asked_domain"),
            col("offset").try_cast("bigint").alias("offset"),
            *RESPONSE_ORDER,
            "payload",
        )
        .filter(col("offset").between(0, MAX_SEARCH_OFFSET))
    )
    hits = posexplode(payloads.results("payload", payloads.SEARCH_HIT_SCHEMA)).alias(
        "position", "hit"
    )
    model = payloads.attribute_value(
        payloads.parse_json_elements("hit.attributes", payloads.ATTRIBUTE_SCHEMA),
        "MODEL",
        last=True,
    )
    return (
        latest_per_key(pages, [*_SEARCH_KEYS, "offset"], RESPONSE_ORDER)
        .select(*_SEARCH_KEYS, "offset", hits)
        .filter("hit.id != ''")
        .select(
            *_SEARCH_KEYS,
            row_number()
            .over(Window.partitionBy(*_SEARCH_KEYS).orderBy("offset", "position"))
            .alias("search_rank"),
            col("hit.id").alias("product_id"),
            "hit.name",
            "hit.domain_id",
            model.alias("model"),
        )
        .withColumn(
            "match_text", concat_ws(" ", null_if_empty("model"), null_if_empty("name"))
        )
    )


def build_candidates(entries: DataFrame, responses: DataFrame) -> DataFrame:
    """Join entries to their hits, flagged ``accepted`` if the model and name pass the include and exclude filters."""
    has_valid_patterns = _is_valid_regex("include_regex") & _is_valid_regex(
        "exclude_regex"
    )
    filters = entries.select(
        "entry_id",
        "query_text",
        null_if_empty("domain_id").alias("asked_domain"),
        has_valid_patterns.alias("usable"),
        *(
            when(has_valid_patterns, _case_insensitive_pattern(name)).alias(name)
            for name in _PATTERN_COLUMNS
        ),
    )
    return skew_join(
        filters, get_latest_search_hits(responses), _SEARCH_KEYS
    ).selectExpr(
        "entry_id",
        "search_rank",
        "product_id",
        "name",
        "domain_id",
        """usable and coalesce(match_text rlike include_regex, true)
            and not coalesce(match_text rlike exclude_regex, false) as accepted""",
    )


def _case_insensitive_pattern(pattern_col: str) -> Column:
    """Add regex flags for Unicode-aware case folding and word boundaries. Return null for null or empty patterns."""
    return concat(lit("(?iU)"), null_if_empty(pattern_col))


def _is_valid_regex(pattern_col: str) -> Column:
    """Check that the pattern compiles as a Java regex, since matching an invalid one would fail the whole job."""
    compiled = try_reflect(
        lit("java.util.regex.Pattern"), lit("compile"), coalesce(pattern_col, lit(""))
    )
    return compiled.isNotNull()
