"""Row-level diffs between two snapshots of a table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    isnull,
    lit,
    shiftright,
    struct,
    to_json,
    try_sum,
    xxhash64,
)

from pricetrail.operators.sizing import is_large, split_by_keys
from pricetrail.workspace import stage

# A group's checksum consists of one sum of 32-bit row hashes per seed.
_NUM_HASH_SEEDS = 3


def side_by_side(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """Full outer join on ``key``, returning the ``old`` and ``new`` rows as structs, either of which may be null."""
    return old.select(key, struct("*").alias("old")).join(
        new.select(key, struct("*").alias("new")), key, "full"
    )


def find_changed_groups(
    old: DataFrame, new: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    """Return the ``group_keys`` values whose rows differ between snapshots. Only 96-bit checksums are shuffled."""
    # xxhash64 skips nulls, including inside arrays, so encode their positions explicitly.
    values = [
        to_json(name) if "<" in dtype else col(name) for name, dtype in old.dtypes
    ]
    null_flags = [isnull(name) for name in old.columns]
    hashes = [
        shiftright(xxhash64(lit(seed), *null_flags, *values), 32)
        for seed in range(_NUM_HASH_SEEDS)
    ]
    signed = old.withColumn("_sign", lit(-1)).unionByName(
        new.withColumn("_sign", lit(1))
    )
    terms = {
        f"_sum{seed}": col("_sign") * row_hash for seed, row_hash in enumerate(hashes)
    }
    deltas = (
        signed.withColumns(terms)
        .groupBy(*group_keys)
        .agg(*(try_sum(name).alias(name) for name in terms))
    )
    return deltas.filter(
        " or ".join(f"{name} is distinct from 0" for name in terms)
    ).select(*group_keys)


def diff_rows(
    old: DataFrame, new: DataFrame, key: str, group_keys: Sequence[str] = ()
) -> DataFrame:
    """Return the ``row_key`` of each added, removed or changed row, with its sorted ``changed_columns``.

    Large tables are first pruned with :func:`find_changed_groups`, using successively longer ``group_keys`` prefixes.
    """
    if group_keys and is_large(old, new):
        for depth in range(1, len(group_keys) + 1):
            changed_groups = stage(find_changed_groups(old, new, group_keys[:depth]))
            old, new = (split_by_keys(df, changed_groups)[0] for df in (old, new))
    diff_exprs = [
        f"if(old.{name} <=> new.{name}, null, '{name}')" for name in sorted(old.columns)
    ]
    compared = side_by_side(old, new, key).selectExpr(
        f"string({key}) as row_key",
        "case when old is null then 'added' when new is null then 'removed' else 'changed' end as outcome",
        f"if(old is null or new is null, array(), array_compact(array({', '.join(diff_exprs)}))) as changed_columns",
        "old <=> new as equal",
    )
    return compared.filter("not equal").drop("equal")
