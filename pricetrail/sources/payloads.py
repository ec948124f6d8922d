"""Schemas and parsers for the marketplace's JSON responses.

Scalars are parsed as strings and cast afterwards, so quoted and unquoted numbers are treated alike and a
malformed value nulls one field instead of the whole response.
"""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, expr, lit, transform, try_element_at, when

from pricetrail.functions.numbers import MONEY
from pricetrail.functions.parsing import parse_json, parse_json_sql

# Path templates that identify the endpoint of a stored response.
SEARCH_ENDPOINT = "/products/search"
DETAIL_ENDPOINT = "/products/{id}"
ITEMS_ENDPOINT = "/products/{id}/items"
ENDPOINTS = (SEARCH_ENDPOINT, DETAIL_ENDPOINT, ITEMS_ENDPOINT)

OK = 200
NOT_FOUND = 404

ATTRIBUTE_SCHEMA = "struct<id:string,value_name:string>"
DETAIL_SCHEMA = "struct<name:string,domain_id:string,family_name:string,status:string>"
SEARCH_HIT_SCHEMA = (
    "struct<id:string,name:string,domain_id:string,attributes:array<string>>"
)
SEARCH_PARAMS_SCHEMA = "struct<q:string,domain_id:string,offset:string>"


class Field(NamedTuple):
    """A listing field's JSON path and SQL cast template, where ``{}`` is the placeholder for the raw value."""

    path: str
    typing: str | None = None
    json_type: str = "string"

    def raw(self, listing: str) -> str:
        """Return SQL that selects the field from ``listing`` without casting it."""
        return f"{listing}.{self.path}"

    def typed(self, listing: str) -> str:
        """Return SQL that casts the field to its target type, yielding null if the cast fails."""
        return (self.typing or "{}").format(self.raw(listing))


_JSON_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?"
_HIGH_PRECISION_PATTERN = "[0-9.]{17}"
_AS_INTEGER = "try_cast({} as bigint)"
_AS_MONEY = f"try_cast({{}} as {MONEY})"
# A plain cast would also accept values such as 'y' and '1'.
_AS_BOOLEAN = "case {} when 'true' then true when 'false' then false end"

LISTING_FIELDS = {
    "item_id": Field("item_id"),
    "seller_id": Field("seller_id", _AS_INTEGER),
    "price": Field("price", _AS_MONEY),
    "original_price": Field("original_price", _AS_MONEY),
    "currency_id": Field("currency_id"),
    "condition": Field("condition"),
    "listing_type_id": Field("listing_type_id"),
    "free_shipping": Field("shipping.free_shipping", _AS_BOOLEAN),
    "logistic_type": Field("shipping.logistic_type"),
    "official_store_id": Field("official_store_id"),
    "seller_state": Field("seller_address.state.name"),
    "seller_city": Field("seller_address.city.name"),
    "warranty": Field("warranty"),
    "tags": Field("tags", json_type="array<string>"),
}


def results(payload_sql: str, element_type: str, key: str = "results") -> Column:
    """Parse the payload's array under ``key``, or return null if there is none. Non-object elements become null.

    The streaming parser is the fast path, but it fails on arrays with non-object elements. Only those
    payloads fall back to splitting the array into strings and running the same parser on each element.
    """
    return expr(
        f"coalesce({_parse_array_sql(payload_sql, key, element_type)}, {_parse_array_elementwise_sql(payload_sql, key, element_type)})"
    )


def parse_json_elements(json_strings: Column | str, object_type: str) -> Column:
    """Parse each string in an array as a JSON object. Non-object elements become null."""
    return transform(
        json_strings,
        lambda text: when(text.startswith("{"), parse_json(text, object_type)),
    )


def listings(payload_sql: str, columns: Iterable[str]) -> Column:
    """Parse the listings of a price response like :func:`results`, reading only the fields needed for ``columns``.

    The parser reads unquoted numbers as doubles, which can round a high-precision amount just below a half-cent
    boundary up to it. The few payloads with both a possible half-cent amount and a high-precision number are
    reparsed with their numbers quoted.
    """
    fields = [LISTING_FIELDS[name] for name in columns]
    listing_type = _struct_type(
        [(field.path.split("."), field.json_type) for field in fields]
    )
    amount_exprs = [
        field.raw("listing") for field in fields if field.typing == _AS_MONEY
    ]
    rounding_risk_sql = " or ".join(
        f"substr({amount}, -4, 1) = '.' or contains({amount}, '5E')"
        for amount in amount_exprs
    )
    # Aggregating over an empty array binds the parsed array to a lambda variable, so the payload is parsed only once.
    return expr(
        f"""aggregate(array(), {_parse_array_sql(payload_sql, "results", listing_type)}, (parsed, nothing) -> parsed, parsed -> if(
            parsed is null or exists(parsed, listing -> {rounding_risk_sql}) and {payload_sql} rlike '{_HIGH_PRECISION_PATTERN}',
            {_parse_array_elementwise_sql(quote_numbers_sql(payload_sql), "results", listing_type)},
            parsed))"""
    )


def quote_numbers_sql(payload_sql: str) -> str:
    """Return SQL that quotes the numeric literals of the payload's typed fields, so they are parsed as written."""
    typed_fields_pattern = "|".join(
        name for name, field in LISTING_FIELDS.items() if field.typing
    )
    return rf"""regexp_replace({payload_sql}, r'("(?:{typed_fields_pattern})"\s*:\s*)({_JSON_NUMBER_PATTERN})', '$1"$2"')"""


def pad_strings_sql(payload_sql: str) -> str:
    """Return SQL that adds a space after every quote. The JSON stays valid, and only its strings start with a space."""
    return f"""replace({payload_sql}, '"', '" ')"""


def paging_total(payload: Column | str) -> Column:
    """Return the total hit or listing count reported by a response, or null if it is not a 64-bit integer."""
    return parse_json(payload, "paging struct<total:string>")["paging"][
        "total"
    ].try_cast("bigint")


def results_length(payload_sql: str) -> Column:
    """Return the length of the ``results`` array, or null if there is none."""
    return array_size(results(payload_sql, "struct<id:string>"))


def attribute_value(
    attributes: Column | str, attribute_id: str, last: bool = False
) -> Column:
    """Return the value of the first (or ``last``) entry in the parsed ``attributes`` that matches ``attribute_id``."""
    matches = F.filter(attributes, lambda attribute: attribute["id"] == attribute_id)
    return try_element_at(matches, lit(-1 if last else 1))["value_name"]


def _parse_array_sql(payload_sql: str, key: str, element_type: str) -> str:
    return f"{parse_json_sql(payload_sql, f'`{key}` array<{element_type}>')}.`{key}`"


def _parse_array_elementwise_sql(payload_sql: str, key: str, element_type: str) -> str:
    """Return SQL that parses each array element separately, mapping non-objects to null.

    String elements lose their quotes when extracted and could be mistaken for objects. A space-padded copy
    of the payload distinguishes the two.
    """
    elements_sql = _parse_array_sql(payload_sql, key, "string")
    padded_elements_sql = _parse_array_sql(
        pad_strings_sql(payload_sql), f" {key}", "string"
    )
    parse_element_sql = (
        f"if(startswith(twin, '{{'), {parse_json_sql('text', element_type)}, null)"
    )
    return f"zip_with({elements_sql}, {padded_elements_sql}, (text, twin) -> {parse_element_sql})"


def _struct_type(leaf_fields: Sequence[tuple[list[str], str]]) -> str:
    field_ddls = []
    for name in dict.fromkeys(path[0] for path, _ in leaf_fields):
        child_fields = [
            (path[1:], json_type) for path, json_type in leaf_fields if path[0] == name
        ]
        remaining_path, json_type = child_fields[0]
        field_ddls.append(
            f"{name}:{_struct_type(child_fields) if remaining_path else json_type}"
        )
    return f"struct<{','.join(field_ddls)}>"
