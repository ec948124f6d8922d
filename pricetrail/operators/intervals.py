"""Joins and checks on date intervals ``[valid_from, valid_to)`` that avoid a per-key cross join."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    count,
    count_if,
    date_sub,
    desc,
    explode,
    explode_outer,
    expr,
    floor,
    greatest,
    least,
    lit,
    sequence,
    unix_date,
)

from pricetrail.operators.skew import expanding_join, repeat_rows, skew_join, spread
from pricetrail.operators.versioning import valid_on

# Bucket width in days. Bucketing the intervals turns a range join into an equi-join.
_BUCKET_DAYS = 16
# Long histories are scanned in blocks of this many version numbers.
_VERSIONS_PER_BLOCK = 4096
# Salting distributes the overlap join for one key and bucket across up to this many tasks.
_NUM_SALTS = 16


def point_in_time_join(
    points: DataFrame, versions: DataFrame, keys: Sequence[str], date_col: str
) -> DataFrame:
    """Join each point to every version of its key that is valid on ``date_col``. The join is null-safe on ``keys``.

    Closed versions are exploded to one row per bucket they span; open versions get one row with a null bucket.
    Each point probes both its own bucket and the null bucket.
    """
    buckets = sequence(_bucket(col("valid_from")), _bucket(date_sub("valid_to", 1)))
    bucketed = versions.withColumn("_bucket", explode_outer(buckets))
    probes = points.withColumn(
        "_bucket", explode(array(_bucket(col(date_col)), lit(None)))
    )
    return (
        skew_join(probes, bucketed, [*keys, "_bucket"])
        .filter(valid_on(col(date_col)))
        .drop("_bucket")
    )


def compute_version_coverage(
    points: DataFrame,
    versions: DataFrame,
    keys: Sequence[str],
    date_col: str,
    value_col: str,
) -> DataFrame:
    """Count the ``versions`` covering each point, and flag in ``same_value`` whether they all match its value.

    ``value_col`` must be an exact numeric type. Versions with a null value are excluded from the comparison, which
    is null if none remain. To avoid a join, each version adds to running sums at its start and subtracts from them
    at its end. All values equal the point's if and only if both their sum and their sum of squares match. Deltas
    are pre-aggregated by day, so window size is bounded by the number of dates, however many versions a key has.
    """
    terms = {
        "versions": "step",
        "valued": f"nvl2({value_col}, step, 0)",
        "total": f"if(step > 0, {value_col}, -{value_col})",
        "squares": f"if(step > 0, {value_col}, -{value_col}) * {value_col}",
    }
    daily_deltas = (
        versions.filter("valid_to is null or valid_to > valid_from")
        .selectExpr(
            *keys,
            value_col,
            f"stack(2, valid_from, 1, valid_to, -1) as ({date_col}, step)",
        )
        .filter(f"{date_col} is not null")
        .groupBy(*keys, date_col)
        .agg(*(expr(f"sum({term}) as {name}") for name, term in terms.items()))
    )
    window = f"partition by {', '.join(keys)} order by {date_col}"
    sums_match = f"total = valued * {value_col} and squares = total * {value_col}"
    return (
        points.selectExpr(*keys, date_col, value_col, "true as asked")
        .unionByName(daily_deltas, allowMissingColumns=True)
        .selectExpr(
            *keys,
            date_col,
            value_col,
            "asked",
            *(f"sum({name}) over ({window}) as {name}" for name in terms),
        )
        .filter("asked")
        .selectExpr(
            *keys,
            date_col,
            "coalesce(versions, 0) as versions",
            f"if(valued > 0, {sums_match}, null) as same_value",
        )
    )


def find_overlapping_versions(versions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each pair of a key's rows where the lower ``version_n`` has not ended when the higher one starts.

    Each row is first compared with the earliest start of its key's higher versions, so a valid history generates
    no candidate pairs. A row that extends past that date is joined only to versions starting in the buckets it spans.
    """
    probe_end = least(date_sub("valid_to", 1), "last_start")
    overlapping = skew_join(
        versions, _get_later_start_bounds(versions, keys), [*keys, "version_n"]
    ).filter("first_start is not null and (valid_to is null or valid_to > first_start)")
    candidates = (
        spread(overlapping, [*keys, "version_n", "valid_from"])
        .withColumn(
            "_bucket",
            explode(sequence(_bucket(col("first_start")), _bucket(probe_end))),
        )
        .withColumn("_salt", expr(f"explode(sequence(0, {_NUM_SALTS - 1}))"))
        .selectExpr(*keys, "version_n as version_a", "valid_to", "_bucket", "_salt")
    )
    # Deduplicate before the join so that copies of a row are never compared, then restore the duplicates afterwards.
    starts = (
        versions.groupBy(*keys, col("version_n").alias("version_b"), "valid_from")
        .agg(count("*").alias("copies"))
        .withColumn("_bucket", _bucket(col("valid_from")))
        .withColumn("_salt", expr(f"pmod(hash(version_b, valid_from), {_NUM_SALTS})"))
    )
    pairs = (
        expanding_join(candidates, starts, [*keys, "_bucket", "_salt"])
        .filter("version_a < version_b and (valid_to is null or valid_to > valid_from)")
        .select(*keys, "version_a", "version_b", "copies")
    )
    return repeat_rows(pairs, "copies")


def count_overlaps(
    versions: DataFrame, keys: Sequence[str], output_col: str = "overlaps"
) -> DataFrame:
    """Count :func:`find_overlapping_versions` pairs per key without generating them. Keys with none are omitted.

    Any two version numbers have exactly one highest differing bit. For each bit, numbers with the same higher bits
    form a block, and each end date in its lower half counts the earlier start dates in its upper half. This is a
    running sum over days, so n versions cost O(n log n) however many overlap, and window size is bounded by the
    number of dates.
    """
    bit_masks = (
        versions.groupBy(*keys)
        .agg(expr("min(version_n) ^ max(version_n) as _bits"))
        .filter("_bits != 0")
    )
    # The sign bit (63) is inverted: unlike other bits, it is set in the lower of two numbers.
    block_halves = (
        skew_join(versions, bit_masks, keys)
        .withColumn("_bit", expr("explode(sequence(0, length(bin(_bits)) - 1))"))
        .withColumn("_upper", expr("(getbit(version_n, _bit) = 1) != (_bit = 63)"))
        .withColumn("_block", expr("shiftrightunsigned(version_n, _bit) | 1"))
    )
    block_keys = [*keys, "_bit", "_block"]
    daily_counts = block_halves.groupBy(
        *block_keys, expr("if(_upper, valid_from, valid_to) as _day")
    ).agg(count_if("_upper").alias("_starts"), count_if(~col("_upper")).alias("_ends"))
    prior_starts = F.sum("_starts").over(
        Window.partitionBy(*block_keys).orderBy(asc_nulls_last("_day"))
    ) - col("_starts")
    daily_overlaps = daily_counts.withColumn(
        output_col, col("_ends") * prior_starts
    ).filter(col(output_col) > 0)
    return daily_overlaps.groupBy(*keys).agg(F.sum(output_col).alias(output_col))


def _get_later_start_bounds(versions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the ``first_start`` and ``last_start`` of all higher versions, for each key and version number."""

    def get_bounds(
        df: DataFrame, partition_cols: Sequence[str], order_col: str, prefix: str
    ) -> DataFrame:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(desc(order_col))
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            df.groupBy(*partition_cols, order_col)
            .agg(F.min("valid_from").alias("first"), F.max("valid_from").alias("last"))
            .select(
                *partition_cols,
                order_col,
                F.min("first").over(window).alias(f"{prefix}_first"),
                F.max("last").over(window).alias(f"{prefix}_last"),
            )
        )

    blocked = versions.withColumn(
        "_block", expr(f"version_n div {_VERSIONS_PER_BLOCK}")
    )
    within_block = get_bounds(blocked, [*keys, "_block"], "version_n", "near")
    across_blocks = get_bounds(blocked, keys, "_block", "far").filter(
        "far_first is not null"
    )
    return within_block.join(across_blocks, [*keys, "_block"], "left").select(
        *keys,
        "version_n",
        least("near_first", "far_first").alias("first_start"),
        greatest("near_last", "far_last").alias("last_start"),
    )


def _bucket(day: Column) -> Column:
    return floor(unix_date(day) / _BUCKET_DAYS)
