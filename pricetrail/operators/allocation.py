"""Priority-based allocation, computed in parallel rather than one requester at a time."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count_if, expr, row_number

from pricetrail.operators.skew import skew_join
from pricetrail.workspace import stage


def allocate_by_priority(
    requests: DataFrame, requester: str, item: str, preference: str, quota: str
) -> DataFrame:
    """Return the requests granted when requesters, in ascending order, each take their top ``quota`` available items.

    ``requests`` has one row per requester and item. Uses deferred acceptance (Gale and Shapley): all requesters
    claim their preferred remaining items at once, and an item's highest-priority claim rejects all lower-priority
    requests for it. Once no claim is rejected, the result matches sequential allocation. The iteration count is
    the length of the longest displacement chain, not the number of requesters. A claim with no higher-priority
    request pending for its item is granted immediately, so later iterations process only contested requests.
    """
    columns = requests.columns
    window = Window.partitionBy(requester)
    is_rejected = expr(f"(_first_claimant < {requester}) is true")
    is_confirmed = expr(f"_claimed and _first_wisher = {requester}")

    granted = []
    pending = stage(requests.withColumn("_room", col(quota)))
    while True:
        claims = pending.withColumn(
            "_claimed", row_number().over(window.orderBy(preference)) <= col("_room")
        )
        item_priorities = claims.groupBy(item).agg(
            expr(f"min({requester}) as _first_wisher"),
            expr(f"min({requester}) filter (where _claimed) as _first_claimant"),
        )
        claims = stage(skew_join(claims, item_priorities, [item], "left"))
        if claims.filter("_claimed").filter(is_rejected).isEmpty():
            granted.append(claims.filter("_claimed").select(*columns))
            return reduce(DataFrame.union, granted)
        granted.append(claims.filter(is_confirmed).select(*columns))
        pending = (
            claims.withColumn(
                "_room", col("_room") - count_if(is_confirmed).over(window)
            )
            .filter(~is_confirmed & ~is_rejected & (col("_room") > 0))
            .select(*columns, "_room")
        )
