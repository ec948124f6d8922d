"""Lookback windows and baselines for sparse daily time series with at most one row per key and day."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    first,
    last,
    max_by,
    min_by,
    nvl2,
    struct,
    unix_date,
    when,
)

from pricetrail.functions.times import days_before


def preceding_days_window(
    keys: Sequence[str], date_col: str, lookback_days: int
) -> WindowSpec:
    """Return a per-key window over the preceding ``lookback_days`` calendar days, excluding the current day."""
    return (
        Window.partitionBy(*keys)
        .orderBy(unix_date(date_col))
        .rangeBetween(-lookback_days, -1)
    )


def get_baselines_as_of(
    daily: DataFrame,
    keys: Sequence[str],
    date_col: str,
    value_col: str,
    as_of: date | None,
    lookback_days: int,
) -> DataFrame:
    """Return the rows dated ``as_of`` with their baseline in ``base_date`` and ``base_value``.

    The baseline is the key's latest row that is at least ``lookback_days`` older, falling back to its earliest row.
    It is computed in a single aggregation, so each map task reduces a key's history to one row.
    """
    eligible_date = when(
        col(date_col) <= days_before(as_of, lookback_days), col(date_col)
    )
    other_cols = [name for name in daily.columns if name not in (*keys, date_col)]
    return (
        daily.filter(col(date_col) <= days_before(as_of))
        .groupBy(*keys)
        .agg(
            F.max(date_col).alias(date_col),
            *(max_by(name, date_col).alias(name) for name in other_cols),
            coalesce(F.max(eligible_date), F.min(date_col)).alias("base_date"),
            nvl2(
                F.max(eligible_date),
                max_by(value_col, eligible_date),
                min_by(value_col, date_col),
            ).alias("base_value"),
        )
        .filter(col(date_col) == days_before(as_of))
    )


def with_baselines(
    daily: DataFrame,
    keys: Sequence[str],
    date_col: str,
    value_col: str,
    lookback_days: int,
) -> DataFrame:
    """Add each row's baseline as of its own date, as defined by :func:`get_baselines_as_of`."""
    window = Window.partitionBy(*keys).orderBy(unix_date(date_col))
    point = struct(col(date_col).alias("base_date"), col(value_col).alias("base_value"))
    baseline = coalesce(
        last(point).over(
            window.rangeBetween(Window.unboundedPreceding, -lookback_days)
        ),
        first(point).over(window),
    )
    return daily.withColumn("_base", baseline).select(*daily.columns, "_base.*")
