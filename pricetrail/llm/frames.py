"""Shared helpers for corpus operators: word splitting, document keys, and avoiding repeated evaluation in Catalyst."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    broadcast,
    coalesce,
    col,
    concat,
    explode,
    greatest,
    lit,
    octet_length,
    regexp_replace,
    split,
    struct,
    to_json,
    xxhash64,
    zip_with,
)

from pricetrail.operators.skew import skew_join
from pricetrail.workspace import stage

WHITESPACE_CHARS = r"\x20\x09-\x0D"
WORD_PATTERN = f"[^{WHITESPACE_CHARS}]+"

# Columns that identify a document and define the document sort order.
DOCUMENT_KEY_COLUMNS = ["doc", "variant"]

MAX_DOC_ID = (1 << 63) - 1
BROADCAST_BYTES = 8 << 20


def text_or_empty(column: str = "text") -> Column:
    """Return the text column with nulls replaced by an empty string."""
    return coalesce(col(column), lit(""))


def normalize_whitespace(text: Column) -> Column:
    """Replace each ASCII whitespace character with a space."""
    return regexp_replace(text, r"[\x09-\x0D]", " ")


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace. Splitting on one character is much faster than on a regex class."""
    return array_remove(split(normalize_whitespace(text), " "), "")


def document_key() -> list[Column]:
    """Build the ``DOCUMENT_KEY_COLUMNS``. Null ids sort last, and texts with the same id are distinguished by hash."""
    doc_id = coalesce(col("doc_id").cast("long"), lit(MAX_DOC_ID))
    return [doc_id.alias("doc"), xxhash64(text_or_empty()).alias("variant")]


def pack_rows(df: DataFrame, *working_columns: Column | str) -> DataFrame:
    """Nest all input columns in a ``row`` struct alongside ``working_columns`` to avoid name collisions."""
    return df.select(struct("*").alias("row"), *working_columns)


def unpack_rows(packed: DataFrame, **results: Column) -> DataFrame:
    """Restore the original columns and append ``results``, replacing any column with the same name."""
    names = packed.schema["row"].dataType.names
    columns = {name.lower(): col("row").getField(name).alias(name) for name in names}
    return packed.select(
        *(
            columns | {name: value.alias(name) for name, value in results.items()}
        ).values()
    )


def unpack_rows_with_text(
    packed: DataFrame, text: Column, **results: Column
) -> DataFrame:
    """Call :func:`unpack_rows` with a new ``text``, recomputing ``n_chars`` if the input had that column."""
    has_n_chars = "n_chars" in packed.schema["row"].dataType.names
    length = {"n_chars": F.length(text).cast("long")} if has_n_chars else {}
    return unpack_rows(packed, text=text, **length, **results)


def once(value: Column) -> Column:
    """Evaluate ``value`` once by preventing Catalyst from inlining it into later filters and projections."""
    return explode(array(value))


def lookup_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a lookup table on possibly skewed or null keys, broadcasting it only if its measured size is small."""
    lookup = stage(lookup)
    size_bytes = lookup.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0
    return skew_join(
        df, broadcast(lookup) if size_bytes <= BROADCAST_BYTES else lookup, keys, how
    )


def slice_outside_spans(
    spans: Column, length: Column, slice_fn: Callable[[Column, Column], Column]
) -> Column:
    """Apply ``slice_fn(1-based position, size)`` to each segment of a sequence outside the sorted ``spans``.

    Each span has a 0-based ``start`` and an exclusive ``end``. Spans may overlap but must not be nested.
    """
    starts = concat(array(lit(0)), spans["end"])
    ends = concat(spans["start"], array(length))
    return zip_with(
        starts,
        ends,
        lambda start, end: slice_fn(start + 1, greatest(end - start, lit(0))),
    )
