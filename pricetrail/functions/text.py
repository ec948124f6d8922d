"""String helpers for name normalization, composite keys and hashing."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    concat_ws,
    expr,
    lit,
    lower,
    md5,
    nullif,
    regexp_extract_all,
    regexp_replace,
    sha2,
    substring,
    trim,
)

_WORD_CHARACTER = r"[\p{L}\p{Nd}]"
_WORD_START = f"(?<!{_WORD_CHARACTER})"
_WORD_END = f"(?!{_WORD_CHARACTER})"

# Canonical spelling of catalogue names, as (pattern, replacement) pairs applied in order.
NAME_NORMALIZATION_RULES = (
    ("_", " "),
    (r"\s+,", ","),
    (rf"(\d)\s*gb{_WORD_END}", "$1 GB"),
    (rf"(\d)\s*tb{_WORD_END}", "$1 TB"),
    (f"{_WORD_START}iphone{_WORD_END}", "iPhone"),
    (f"{_WORD_START}playstation{_WORD_END}", "PlayStation"),
    (rf"(\d)g{_WORD_END}", "$1G"),
    (r"\s{2,}", " "),
)


def clean_name(
    name: Column | str, rules: Sequence[tuple[str, str]] = NAME_NORMALIZATION_RULES
) -> Column:
    """Replace all case-insensitive matches of each rule in ``name``, and trim the result."""
    for pattern, replacement in rules:
        name = regexp_replace(name, f"(?i){pattern}", replacement)
    return trim(name)


def words(text: Column | str) -> Column:
    """Extract the distinct lowercase alphanumeric tokens from ``text``."""
    return array_distinct(
        regexp_extract_all(lower(text), lit(f"{_WORD_CHARACTER}+"), 0)
    )


def null_if_empty(text: Column | str) -> Column:
    """Convert empty strings to null."""
    return nullif(text, lit(""))


def composite_key(*columns: str) -> Column:
    """Concatenate the columns with ``|``; return null if any of them is null."""
    return expr(" || '|' || ".join(f"cast({name} as string)" for name in columns))


def row_hash(*columns: str) -> Column:
    """Compute the MD5 of the ``|``-delimited columns, with a sentinel to distinguish nulls from empty strings."""
    parts = (coalesce(col(name).cast("string"), lit("∅")) for name in columns)
    return md5(concat_ws("|", *parts))


def fingerprint(text: Column | str) -> Column:
    """Return the first 16 hex digits of the SHA-256 of ``text``."""
    return substring(sha2(text, 256), 1, 16)
