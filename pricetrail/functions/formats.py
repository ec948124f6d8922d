"""Display formatting for the market's locale: ``$ 1.234.567``, ``+7,3 %``, ``05/04``."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    coalesce,
    concat,
    date_format,
    format_number,
    format_string,
    hour,
    length,
    lit,
    minute,
    regexp_replace,
    substr,
    substring,
    translate,
    when,
)

from pricetrail.functions.times import to_local_time

LISTING_SITE = "https://ofertas.tienda.example/"


def null_to_dash(text: Column) -> Column:
    """Cast ``text`` to string, replacing null with a dash."""
    return coalesce(text.cast("string"), lit("—"))


def money_text(amount: Column) -> Column:
    """Format an amount in whole units, rounded half-even, with the sign before the currency symbol."""
    digits = translate(format_number(bround(F.abs(amount)), 0), ",", ".")
    return null_to_dash(concat(when(amount < 0, "-$ ").otherwise("$ "), digits))


def percent_text(percent: Column, signed: bool = False) -> Column:
    """Format a percentage to one decimal place, rounded half-even. Values that round to zero have no sign."""
    rounded = bround(percent, 1).cast("decimal(38,1)")
    sign_prefix = when(rounded > 0, "+" if signed else "").otherwise("")
    return null_to_dash(
        concat(sign_prefix, translate(rounded.cast("string"), ".", ","), lit(" %"))
    )


def format_seconds(seconds: Column) -> Column:
    """Format a duration in whole seconds, rounded half-even."""
    return null_to_dash(concat(bround(seconds).cast("string"), lit(" s")))


def format_day_month(day: Column | str) -> Column:
    return date_format(day, "dd/MM")


def local_minute_text(instant: Column | str) -> Column:
    """Format a timestamp as ``dd/MM/yyyy HH:mm`` in the market's time zone."""
    local_time = to_local_time(instant)
    date_text = date_format(local_time.cast("date"), "dd/MM/yyyy")
    return format_string(
        "%s %02d:%02d", date_text, hour(local_time), minute(local_time)
    )


def label(
    code: Column, labels: Mapping[str, str], default: Column | None = None
) -> Column:
    """Map ``code`` to its label. Unknown codes fall back to ``default`` if given, otherwise to the code itself."""
    cases = (when(code == key, text) for key, text in labels.items())
    return coalesce(*cases, code if default is None else default)


def truncate_text(text: Column, width: int) -> Column:
    """Limit ``text`` to ``width`` characters, ending with an ellipsis if truncated."""
    prefix = regexp_replace(substring(text, 1, width - 1), r"(?U)\s+\z", "")
    return when(length(text) > width, concat(prefix, lit("…"))).otherwise(text)


def listing_url(item_id: Column, base_url: str = LISTING_SITE) -> Column:
    """Build a listing's public URL from its three-letter site code and its number, joined by a hyphen."""
    return concat(
        lit(base_url), substring(item_id, 1, 3), lit("-"), substr(item_id, lit(4))
    )
