"""Joins and row expansions that stay parallel on skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, pmod, struct, xxhash64

_REPEAT_STEP = 100_000


def skew_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Inner- or left-join ``df``, which may have hot keys, to the per-key aggregate ``lookup``.

    Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from a shuffle. An
    aggregate is usually already partitioned by the key and needs no shuffle, which silently disables skew handling.
    Joining on a struct of the keys forces a shuffle on both sides. The join is null-safe.
    Prefer a left join when every row has a match, so that a bad size estimate can't make Spark broadcast ``df``.
    """
    join_key = struct(*keys)
    lookup = lookup.withColumn("_key", join_key).drop(*keys)
    return df.withColumn("_key", join_key).join(lookup, "_key", how).drop("_key")


def spread(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Hash-partition ``df`` across all shuffle partitions. The explicit count stops AQE from coalescing small ones."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def expanding_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Run an inner join that may have a high fan-out. ``keys`` must distribute the work, with a salt if needed.

    Spark sizes tasks and chooses broadcasts from a join's input size, and would run this join in a single task.
    The partition count and join strategy are therefore set explicitly.
    """
    return spread(left, keys).join(right.hint("merge"), list(keys))


def tiled_join(
    left: DataFrame, right: DataFrame, key: str, tile_rows: int
) -> DataFrame:
    """Inner-join on a ``key`` that may be skewed on both sides. Inputs are read twice and must share no other column.

    Each side's rows for a key are salted into tiles of about ``tile_rows``, so each tile pair can run in its own task.
    """
    tagged_keys = left.selectExpr(key, "true as is_left").union(
        right.selectExpr(key, "false")
    )
    tile_counts = tagged_keys.groupBy(key).agg(
        expr(f"ceil(count_if(is_left) / {tile_rows}) as _rows"),
        expr(f"ceil(count_if(not is_left) / {tile_rows}) as _columns"),
    )

    def assign_tiles(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        return skew_join(
            df, tile_counts.filter("_rows > 0 and _columns > 0"), [key]
        ).select(
            *df.columns,
            pmod(xxhash64(*df.columns), col(f"{salt_col}s")).alias(salt_col),
            expr(f"explode(sequence(0L, {replica_col}s - 1))").alias(replica_col),
        )

    tiled_sides = assign_tiles(left, "_row", "_column"), assign_tiles(
        right, "_column", "_row"
    )
    return expanding_join(*tiled_sides, [key, "_row", "_column"]).drop(
        "_row", "_column"
    )


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row ``count_col`` times, which must be positive. Exploding in two steps keeps the arrays small."""
    return (
        df.withColumn(
            "_done", expr(f"explode(sequence(0L, {count_col} - 1, {_REPEAT_STEP}L))")
        )
        .withColumn(
            "_copy",
            expr(f"explode(sequence(1L, least({count_col} - _done, {_REPEAT_STEP}L)))"),
        )
        .drop(count_col, "_done", "_copy")
    )
