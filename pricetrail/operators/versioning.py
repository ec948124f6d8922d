"""Slowly changing dimension (SCD) Type 2 history from daily snapshots.

A version is valid in ``[valid_from, valid_to)``; a null ``valid_to`` marks the current version.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from pricetrail.operators.skew import skew_join


def assign_island_ids(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    tracked_cols: Sequence[str],
    output_col: str,
    expects: str | None = None,
) -> DataFrame:
    """Number each key's runs of consecutive rows with equal ``tracked_cols`` (gaps and islands).

    Comparisons are null-safe. If the ``expects`` column is given, an island also ends when a row's ``expects``
    value differs from the next row's ``order_col``.
    """
    window = f"partition by {', '.join(keys)} order by {order_col}"
    column_pairs = [(column, column) for column in tracked_cols] + (
        [(expects, order_col)] if expects else []
    )
    same_island = " and ".join(
        f"lag({prev_col}) over ({window}) <=> {curr_col}"
        for prev_col, curr_col in column_pairs
    )
    flagged = df.withColumn(
        "_starts",
        expr(f"lag({order_col}) over ({window}) is null or not ({same_island})"),
    )
    island_id = expr(f"count_if(_starts) over ({window} rows unbounded preceding)")
    return flagged.withColumn(output_col, island_id).drop("_starts")


def with_next_day(
    df: DataFrame, group_cols: Sequence[str], date_col: str, wide_groups: bool = False
) -> DataFrame:
    """Add ``next_day``, the next date on which the row's group has any row.

    By default each group is sorted in a single task, which avoids a join. With ``wide_groups``, only the distinct
    dates are sorted and then joined back, which scales to groups of any size.
    """
    if wide_groups:
        return skew_join(
            df,
            with_next_day(
                df.select(*group_cols, date_col).distinct(), group_cols, date_col
            ),
            [*group_cols, date_col],
            "left",
        )
    # Descending order makes this a running minimum; a forward-looking frame would be rescanned for every row.
    window = f"partition by {', '.join(group_cols)} order by {date_col} desc range between unbounded preceding and 1 preceding"
    return df.withColumn("next_day", expr(f"min({date_col}) over ({window})"))


def build_versions(
    snapshots: DataFrame,
    group_cols: Sequence[str],
    entity_cols: Sequence[str],
    date_col: str,
    tracked_cols: Sequence[str],
    passthrough_cols: Sequence[str] = (),
    keep_days: bool = False,
    wide_groups: bool = False,
) -> DataFrame:
    """Collapse snapshots with one row per entity and day into one row per SCD Type 2 version.

    Snapshots are taken per group, so only dates on which the group has rows are considered. A version ends when
    one of ``tracked_cols`` changes, or when its entity is missing on such a date. ``passthrough_cols`` take their
    values from the version's first day. ``keep_days`` adds the ``observed_on`` array, which lets the history be
    extended incrementally. Without ``wide_groups``, this needs only one shuffle, by group.
    """
    keys = [*group_cols, *entity_cols]
    agg_exprs = [
        f"min({date_col}) as valid_from",
        f"max_by(next_day, {date_col}) as valid_to",
        f"max({date_col}) as last_seen_date",
        "count(*) as days_observed",
        *(f"min_by({name}, {date_col}) as {name}" for name in passthrough_cols),
        *([f"collect_list({date_col}) as observed_on"] if keep_days else []),
    ]
    observations = with_next_day(snapshots, group_cols, date_col, wide_groups)
    numbered = assign_island_ids(
        observations, keys, date_col, tracked_cols, "version_n", expects="next_day"
    )
    return numbered.groupBy(*keys, "version_n", *tracked_cols).agg(
        *map(expr, agg_exprs)
    )


def valid_on(day: Column) -> Column:
    """Return a predicate that is true for versions valid on ``day``."""
    return (col("valid_from") <= day) & (
        col("valid_to").isNull() | (col("valid_to") > day)
    )
