"""Size-based heuristics for choosing an execution plan. They affect performance only, never results."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    spark_partition_id,
    struct,
)

# At or above this stored size, a small preliminary job is cheaper than the full-row shuffle it avoids.
LARGE_BYTES = 16 << 20
# Maximum row count for broadcasting a narrow table.
MAX_BROADCAST_ROWS = 1_500_000
# Minimum average input size per output file for writing without a repartition.
MIN_FILE_BYTES = 512 << 10
# Target stored input size for a task that sorts its rows several times. The rows are many times larger in memory.
TASK_BYTES = 8 << 20
MAX_TASKS = 20_000

_UNKNOWN_BYTES = (1 << 63) - 1


def stored_bytes(df: DataFrame) -> int:
    """Estimate the size of ``df``'s source tables from plan statistics, without a scan. Unknown sizes are skipped."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    sizes = (
        int(leaves.apply(index).stats().sizeInBytes()) for index in range(leaves.size())
    )
    return sum(size for size in sizes if size < _UNKNOWN_BYTES)


def is_large(*tables: DataFrame) -> bool:
    return sum(map(stored_bytes, tables)) >= LARGE_BYTES


def repartition_by_size(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Hash-partition ``df`` by ``keys``, scaling the partition count with the input size.

    Adaptive query execution only coalesces partitions, based on compressed size, so it doesn't bound task memory.
    """
    size, spark = stored_bytes(df), df.sparkSession
    if size < LARGE_BYTES:
        return df.repartition(*keys)
    max_partitions = max(MAX_TASKS, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return df.repartition(
        max(
            spark.sparkContext.defaultParallelism,
            min(size // TASK_BYTES, max_partitions),
        ),
        *keys,
    )


def is_large_and_clustered(df: DataFrame, partition_cols: Sequence[str]) -> bool:
    """Return whether ``df`` is large and yields few files when written by ``partition_cols`` without a shuffle."""
    if not is_large(df):
        return False
    output_files = df.select(
        struct(*partition_cols).alias("value"), spark_partition_id()
    ).distinct()
    num_files, num_values = output_files.agg(
        count("*"), count_distinct("value")
    ).first()
    return num_files <= max(2 * num_values, stored_bytes(df) // MIN_FILE_BYTES)


def split_by_keys(df: DataFrame, keys_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into matched and unmatched rows, using a null-safe join on all columns of ``keys_df``.

    ``keys_df`` is counted first and broadcast if small enough, so Spark never starts shuffling ``df`` in that case.
    """
    join_condition = [col(name).eqNullSafe(col(f"_{name}")) for name in keys_df.columns]
    lookup = keys_df.toDF(*(f"_{name}" for name in keys_df.columns))
    if lookup.count() <= MAX_BROADCAST_ROWS:
        lookup = broadcast(lookup)
    return df.join(lookup, join_condition, "left_semi"), df.join(
        lookup, join_condition, "left_anti"
    )
