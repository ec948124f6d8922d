"""Parsers for JSON text and loosely typed values. Malformed input returns null instead of raising."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_size,
    coalesce,
    concat,
    from_json,
    lit,
    regexp_replace,
    when,
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_ZONED_TIMESTAMP_PATTERN = (
    r"^\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)\z"
)


def parse_json(text: Column | str, schema: str) -> Column:
    """Parse ``text`` with ``from_json``, disabling Spark's extensions to the JSON standard."""
    return from_json(text, schema, _STRICT_JSON_OPTIONS)


def parse_json_sql(text: str, schema: str) -> str:
    """Return :func:`parse_json` as SQL. Large expressions reach the JVM much faster as one string than as Columns."""
    options = ", ".join(
        f"'{name}', '{value}'" for name, value in _STRICT_JSON_OPTIONS.items()
    )
    return f"from_json({text}, '{schema}', map({options}))"


def is_json(text: Column) -> Column:
    """Check whether ``text`` is exactly one JSON value.

    Spark's parsers stop after the first value and ignore the rest, so the text is parsed as the first
    of two array elements, where trailing content invalidates the array. Objects are skipped using an empty
    struct schema, which is faster than reading them as strings.
    """
    json_array = concat(lit("["), text, lit(",null]"))
    sizes = (
        array_size(parse_json(json_array, f"array<{element_type}>"))
        for element_type in ("struct<>", "string")
    )
    return coalesce(*sizes).eqNullSafe(2)


def strip_escaped_nul(json_text: Column) -> Column:
    r"""Remove every ``\u0000`` escape, preserving a literal ``u0000`` after an escaped backslash."""
    stripped = regexp_replace(json_text, r"(\\\\)|\\u0000", "$1")
    return when(json_text.contains(r"\u0000"), stripped).otherwise(json_text)


def as_instant(text: Column) -> Column:
    """Parse an ISO 8601 timestamp with a zone offset. Timestamps without one are ambiguous and return null."""
    with_seconds = regexp_replace(text, r"(T\d\d:\d\d)(?=[Z+-])", "$1:00")
    return when(
        text.rlike(_ZONED_TIMESTAMP_PATTERN), with_seconds.try_cast("timestamp")
    )
