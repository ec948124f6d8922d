"""Top-N selection and deduplication by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    count,
    desc,
    expr,
    rank,
    row_number,
)

from pricetrail.operators import sizing
from pricetrail.workspace import stage


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the first ``n`` rows per key by ``order``, numbered from 1 in ``rank_col``.

    Spark pushes this limit into each map task before the shuffle, so a hot key shuffles at most ``n``
    rows per task, regardless of its size.
    """
    numbered = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return numbered.filter(col(rank_col) <= n)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key by ``order``."""
    return top_per_key(df, keys, order, 1, "_place").drop("_place")


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the greatest values in the ``order`` columns."""
    return first_per_key(df, keys, [desc(name) for name in order])


def latest_per_key_wide(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], row_id_col: str
) -> DataFrame:
    """Deduplicate wide rows like :func:`latest_per_key`, using a broadcast filter to avoid sorting and shuffling them.

    The latest rows are identified from the key and order columns alone, then broadcast as a bitmap over
    ``row_id_col``, an integer column in ``order``. ``df`` is read more than once, so it must be deterministic.
    Falls back to a shuffle if the input is small, the bitmap is too large to broadcast, or a latest row shares
    its id with a superseded row.
    """
    if not sizing.is_large(df):
        return latest_per_key(df, keys, order)
    id_expr = f"coalesce(bigint({row_id_col}), 0)"
    word_index = expr(f"shiftright({id_expr}, 6)")
    mask = expr(f"shiftleft(1L, int({id_expr} & 63))")
    latest = latest_per_key(df.select(*keys, *order), keys, order)
    bitmap = stage(
        latest.groupBy(word_index.alias("_word")).agg(
            bit_or(mask).alias("_bits"), count("*").alias("_rows")
        )
    )
    bitmap_size, expected_count = bitmap.agg(count("*"), F.sum("_rows")).first()
    if bitmap_size <= sizing.MAX_BROADCAST_ROWS:
        in_bitmap = (word_index == col("_word")) & (mask.bitwiseAND(col("_bits")) != 0)
        deduplicated = df.join(broadcast(bitmap), in_bitmap, "left_semi")
        if deduplicated.count() == (expected_count or 0):
            return deduplicated
    return latest_per_key(df, keys, order)


def leading_rows(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the top-ranked rows per key, including ties."""
    ranked = df.withColumn(
        "_place", rank().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked.filter("_place = 1").drop("_place")
