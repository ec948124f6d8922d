"""Let-binding to stop Catalyst from re-evaluating an expensive expression at every reference."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, array


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply ``body`` to ``value``, evaluating ``value`` once even if ``body`` uses it for every array element.

    Uses ``aggregate`` on an empty array: the only higher-order function that copies neither the value nor the result.
    """
    return aggregate(array(), value, lambda acc, _: acc, lambda acc: body(acc))
