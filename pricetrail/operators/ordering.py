"""Distributed row numbers, ranks and medians that avoid sorting a table or group in a single task.

Each operator range-partitions the rows, computes within each partition, and adds an offset for the preceding
partitions. Range bounds are sampled, so the partitions are checkpointed to keep the bounds stable on task retries.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    expr,
    least,
    lit,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    when,
    xxhash64,
)

from pricetrail.operators.skew import skew_join
from pricetrail.workspace import materialize

# monotonically_increasing_id() stores the row index within a partition in its low 33 bits.
_ROW_BITS = 33


def number_rows(
    df: DataFrame, order: Sequence[Column | str], output_col: str = "row_no"
) -> DataFrame:
    """Add a global 1-based row number by ``order``, which should end in a key as a tiebreaker."""
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    partitioned = materialize(
        sorted_df.withColumn(output_col, monotonically_increasing_id())
    )
    partition_id = shiftright(output_col, _ROW_BITS).cast("int")

    sizes = dict(partitioned.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=0
    )
    partition_offset = expr(f"array({', '.join(f'{offset}L' for offset in offsets)})")[
        partition_id
    ]
    return partitioned.withColumn(
        output_col, partition_offset + col(output_col) % (1 << _ROW_BITS) + 1
    )


def compute_value_positions(
    df: DataFrame,
    value_col: str,
    group_cols: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Return one row per group and distinct value, with the value's sorted position in its group.

    ``rows_at`` counts rows with the value, ``rows_below`` counts rows with a smaller value, and ``rows_in_group``
    is the group total. Values are aggregated before sorting, so a frequent value is sorted as a single row.
    If a ``weight`` column is given, it sets how many times each input row counts.
    """
    counts = df.groupBy(*group_cols, value_col).agg(
        F.sum(weight or lit(1)).alias("rows_at")
    )
    partitioned = materialize(
        counts.repartitionByRange(*group_cols, value_col).withColumn(
            "_slice", spark_partition_id()
        )
    )

    # Each group has one row per partition here, so window size is bounded by the number of partitions.
    group_window = Window.partitionBy(*group_cols)
    offsets = (
        partitioned.groupBy(*group_cols, "_slice")
        .agg(F.sum("rows_at").alias("_size"))
        .select(
            *group_cols,
            "_slice",
            (F.sum("_size").over(group_window.orderBy("_slice")) - col("_size")).alias(
                "_offset"
            ),
            F.sum("_size").over(group_window).alias("rows_in_group"),
        )
    )
    running_count = F.sum("rows_at").over(
        Window.partitionBy(*group_cols, "_slice").orderBy(value_col)
    )
    return skew_join(partitioned, offsets, [*group_cols, "_slice"], "left").select(
        *group_cols,
        value_col,
        "rows_at",
        (col("_offset") + running_count - col("rows_at")).alias("rows_below"),
        "rows_in_group",
    )


def rank_rows(
    df: DataFrame,
    value: Column,
    output_col: str,
    group_cols: Sequence[str] = (),
    size_name: str | None = None,
) -> DataFrame:
    """Add SQL ``rank()`` by ascending ``value`` within ``group_cols``, plus the group size if ``size_name`` is set."""
    if not (group_cols or size_name):
        numbered = number_rows(
            df.withColumn("_value", value), ["_value", xxhash64(*df.columns)], "_row_no"
        )
        global_ranks = numbered.groupBy("_value").agg(
            F.min("_row_no").alias(output_col)
        )
        return skew_join(numbered, global_ranks, ["_value"], "left").drop(
            "_value", "_row_no"
        )
    rows = materialize(df.withColumn("_value", value))
    ranks = compute_value_positions(rows, "_value", group_cols).select(
        *group_cols,
        "_value",
        (col("rows_below") + 1).alias(output_col),
        *([col("rows_in_group").alias(size_name)] if size_name else []),
    )
    return skew_join(rows, ranks, [*group_cols, "_value"], "left").drop("_value")


def exact_median(
    df: DataFrame,
    value_col: str,
    group_cols: Sequence[str],
    output_col: str,
    weight: str | None = None,
) -> DataFrame:
    """Return each group's median as a double, ignoring nulls. For an even count, average the two middle values."""
    positions = compute_value_positions(
        df.filter(col(value_col).isNotNull()), value_col, group_cols, weight
    )
    midpoint = col("rows_in_group") / 2
    middle_values = positions.filter(
        midpoint.between(col("rows_below"), col("rows_below") + col("rows_at"))
    )
    return middle_values.groupBy(*group_cols).agg(
        avg(value_col).cast("double").alias(output_col)
    )


def nth_smallest(
    df: DataFrame, value_col: str, group_cols: Sequence[str], n: int
) -> DataFrame:
    """Return each group's ``n``-th smallest non-null value, counting duplicates separately."""
    positions = compute_value_positions(
        df.filter(col(value_col).isNotNull()), value_col, group_cols
    )
    contains_nth = (col("rows_below") < n) & (col("rows_below") + col("rows_at") >= n)
    return positions.filter(contains_nth).select(*group_cols, value_col)


def top_n_with_other(
    numbered: DataFrame, label_col: str, amount_col: str, n: int, other_label: str
) -> DataFrame:
    """Keep rows with ``row_no`` up to ``n``, and sum ``amount_col`` over the rest into a final ``other_label`` row."""
    row_no = least("row_no", lit(n + 1)).alias("row_no")
    label = (
        when(col("row_no") <= n, col(label_col)).otherwise(other_label).alias(label_col)
    )
    return numbered.groupBy(row_no, label).agg(F.sum(amount_col).alias(amount_col))
