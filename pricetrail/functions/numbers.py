"""Exact decimal arithmetic for monetary amounts."""

from pyspark.sql import Column
from pyspark.sql.functions import avg, expr, when

MONEY = "decimal(14,2)"
PERCENT = "decimal(20,2)"


def percent_of(part: str, total: str) -> Column:
    """Compute ``100 * part / total`` in SQL to two decimals, rounding ties away from zero; null if ``total`` is zero."""
    return expr(f"cast(try_divide(({part}) * 100, {total}) as {PERCENT})")


def percent_change(new: str, old: str) -> Column:
    """Compute the percentage change from column ``old`` to column ``new``."""
    return percent_of(f"{new} - {old}", old)


def percent_below(low: str, high: str) -> Column:
    """Compute the column difference ``high - low`` as a percentage of ``high``."""
    return percent_of(f"{high} - {low}", high)


def money_difference(new: str, old: str) -> Column:
    """Compute ``new - old`` for two positive money columns, cast to ``MONEY``."""
    return expr(f"cast({new} - {old} as {MONEY})")


def median_of_sorted(amounts: str) -> Column:
    """Return the median of a sorted array of amounts, rounded half-up to the cent; null for an empty array."""
    lower = f"get({amounts}, int((size({amounts}) - 1) / 2))"
    upper = f"get({amounts}, int(size({amounts}) / 2))"
    return expr(f"cast(({lower} + {upper}) / 2 as {MONEY})")


def ratio_sort_key(numerator: str, denominator: str) -> Column:
    """Build a sort key with the same ordering and ties as the exact ratio of two positive money columns.

    Distinct ratios of 14-digit amounts differ by more than 1e-28, so 28 decimal places always distinguish
    them. That exceeds the precision of a single decimal, so the key uses two steps of long division.
    """
    scale_factor = 10**14
    scaled = f"{numerator} * {scale_factor}BD"
    remainder = f"({scaled}) % {denominator}"
    return expr(
        f"named_struct('high', cast(({scaled} - {remainder}) / {denominator} as decimal(28,0)),"
        f" 'low', ({remainder}) * {scale_factor}BD div {denominator})"
    )


def share(condition: Column) -> Column:
    """Aggregate to the fraction of rows that satisfy ``condition``, treating null as false."""
    return avg(when(condition, 1.0).otherwise(0.0))
