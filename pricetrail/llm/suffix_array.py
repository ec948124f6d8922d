"""Distributed suffix array and longest common prefix (LCP) array for finding repeated symbol sequences in documents.

Each input row holds a ``symbol`` at position ``place`` in a document. Consecutive positions form a segment, and a
suffix ends where its segment does. Callers can therefore omit symbols that occur only once, as no repeat spans them.
"""

from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import batched, groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    col,
    count,
    element_at,
    expr,
    inline,
    lag,
    last,
    lead,
    monotonically_increasing_id,
    row_number,
    struct,
    when,
)

from pricetrail.llm.frames import DOCUMENT_KEY_COLUMNS
from pricetrail.operators.ordering import number_rows
from pricetrail.operators.skew import skew_join
from pricetrail.workspace import stage

POSITION_COLUMNS = [*DOCUMENT_KEY_COLUMNS, "place"]

_ROWS_PER_BATCH = 10_000


class _Suffix(NamedTuple):
    """A suffix array entry. ``common`` is its LCP with the previous suffix, or with one in document ``source`` if set."""

    doc: int
    variant: int
    place: int
    row_no: int
    common: int
    source: int | None = None


def build_suffix_array(symbols: DataFrame) -> DataFrame:
    """Sort all suffixes by prefix doubling (Manber and Myers) and number them with ``row_no``.

    ``ranks[k]`` ranks a suffix by its first 2^k symbols, and ``left`` is its length. Each segment takes part only in
    the passes that its length requires, so one long repeat doesn't force extra passes over the whole corpus.
    """
    doc_window = Window.partitionBy(*DOCUMENT_KEY_COLUMNS).orderBy("place")
    segment_window = Window.partitionBy(*DOCUMENT_KEY_COLUMNS, "stretch")
    ranked = symbols.withColumns(
        {
            "stretch": col("place") - row_number().over(doc_window),
            "before": lag("symbol").over(doc_window),
        }
    ).select(
        *POSITION_COLUMNS,
        when(col("place") > F.min("place").over(segment_window), col("before")).alias(
            "before"
        ),
        (F.max("place").over(segment_window) - col("place") + 1).alias("left"),
        count("*").over(segment_window).alias("length"),
        array("symbol").alias("ranks"),
    )

    def add_rank_pairs(df: DataFrame, prefix_length: int) -> DataFrame:
        rank = element_at("ranks", -1)
        next_rank = when(
            col("left") > prefix_length, lead(rank, prefix_length).over(doc_window)
        )
        return stage(df.withColumns({"rank": rank, "following": next_rank}))

    active, prefix_length, finished = add_rank_pairs(ranked, 1), 1, []
    max_length = active.agg(F.max("length")).first()[0] or 0
    while prefix_length < max_length:
        finished.append(active.filter(col("length") <= prefix_length))
        active = add_rank_pairs(
            _rank_pairs(active.filter(col("length") > prefix_length)), 2 * prefix_length
        )
        prefix_length *= 2
    suffixes = reduce(DataFrame.unionByName, finished, active).select(
        *POSITION_COLUMNS, "before", "left", "ranks"
    )
    return number_rows(suffixes, [col("ranks")[0], "ranks", *POSITION_COLUMNS])


def build_lcp_array(suffixes: DataFrame) -> DataFrame:
    """Compute ``common``, the LCP length of each :func:`build_suffix_array` row and the previous row.

    The ranks bound the LCP within a factor of two. If both suffixes are preceded by the same symbol, it is one less
    than at the previous text position. Only the rest are compared symbol by symbol, taking O(n log n) comparisons
    (Kärkkäinen, Manzini and Puglisi, "Permuted Longest-Common-Prefix Array").
    """
    previous = suffixes.select(
        (col("row_no") + 1).alias("row_no"), struct("*").alias("other")
    )
    equal_ranks = "coalesce(array_size(filter(zip_with(ranks, other.ranks, (a, b) -> a = b), same -> same)), 0)"
    lcp_bounds = suffixes.join(previous, "row_no", "left").selectExpr(
        *POSITION_COLUMNS,
        "row_no",
        f"array(struct({', '.join(POSITION_COLUMNS)}), struct({', '.join(f'other.{name}' for name in POSITION_COLUMNS)})) as sides",
        "coalesce(before = other.before, false) as follows",
        f"least(shiftleft(1L, {equal_ranks}) div 2, left, other.left) as low",
        f"least(shiftleft(1L, {equal_ranks}) - 1, left, other.left) as high",
    )
    lcp_bounds = stage(lcp_bounds)

    probes = (
        lcp_bounds.filter("low < high and not follows")
        .withColumn("offset", expr("explode(sequence(low, high - 1))"))
        .select("row_no", "offset", inline("sides"))
        .withColumn("place", col("place") + col("offset"))
    )
    mismatches = (
        probes.join(
            suffixes.select(*POSITION_COLUMNS, col("ranks")[0].alias("symbol")),
            POSITION_COLUMNS,
            "left",
        )
        .groupBy("row_no", "offset")
        .agg((F.min("symbol") != F.max("symbol")).alias("differs"))
        .filter("differs")
        .groupBy("row_no")
        .agg(F.min("offset").alias("mismatch"))
    )
    match_end = expr(
        "if(low < high and follows, null, place + coalesce(mismatch, high))"
    )
    last_match_end = last(match_end, ignorenulls=True).over(
        Window.partitionBy(*DOCUMENT_KEY_COLUMNS).orderBy("place")
    )
    return lcp_bounds.join(mismatches, "row_no", "left").select(
        *POSITION_COLUMNS, "row_no", (last_match_end - col("place")).alias("common")
    )


def find_longest_previous_matches(
    lcp_array: DataFrame, fan_in: int = 1024
) -> DataFrame:
    """Return the ``length`` and ``source`` document of each position's longest match with an earlier position.

    The length is the depth of the deepest LCP interval in which the position isn't the earliest. Each block of
    ``fan_in`` rows resolves the intervals it contains and passes only each interval's earliest suffix to a block
    ``fan_in`` times larger. So even an interval with a third of all suffixes is never processed by a single task.
    """
    schema = ", ".join(f"{name} long" for name in _Suffix._fields)
    pending, block_size, matches = stage(lcp_array), 1, []
    n_suffixes = pending.count()
    while not matches or block_size <= n_suffixes:
        block_size *= fan_in
        blocks = pending.repartition(
            expr(f"row_no div {block_size}")
        ).sortWithinPartitions("row_no")
        results = stage(
            blocks.mapInArrow(
                lambda batches, block_size=block_size: _sweep_lcp_intervals(
                    batches, block_size, n_suffixes
                ),
                schema,
            )
        )
        matches.append(results.filter("source is not null"))
        pending = results.filter("source is null").drop("source")
    return reduce(DataFrame.union, matches).select(
        *POSITION_COLUMNS, col("common").alias("length"), "source"
    )


def _rank_pairs(df: DataFrame) -> DataFrame:
    """Append the rank of (``rank``, ``following``). Only distinct pairs are sorted; ranks needn't be dense."""
    pair_columns = ["rank", "following"]
    sorted_pairs = (
        df.select(*pair_columns)
        .distinct()
        .repartitionByRange(*pair_columns)
        .sortWithinPartitions(*pair_columns)
    )
    ranked = skew_join(
        df,
        sorted_pairs.withColumn("name", monotonically_increasing_id()),
        pair_columns,
        "left",
    )
    return ranked.withColumn("ranks", array_append("ranks", col("name"))).drop("name")


def _sweep_lcp_intervals(
    batches: Iterator[pa.RecordBatch], block_size: int, n_suffixes: int
) -> Iterator[pa.RecordBatch]:
    suffixes = (
        _Suffix(*row) for batch in batches for row in zip(*batch.to_pydict().values())
    )
    blocks = (
        block
        for _, block in groupby(suffixes, lambda suffix: suffix.row_no // block_size)
    )
    results = (
        suffix
        for block in blocks
        for suffix in _close_intervals(block, is_whole=block_size > n_suffixes)
    )
    for batch_rows in batched(results, _ROWS_PER_BATCH):
        yield pa.record_batch(
            [pa.array(column, pa.int64()) for column in zip(*batch_rows)],
            list(_Suffix._fields),
        )


def _close_intervals(block: Iterable[_Suffix], is_whole: bool) -> Iterator[_Suffix]:
    """Yield a match for each suffix whose neighbour with the longer LCP occurs earlier, then the unresolved suffixes."""
    stack: list[_Suffix] = []

    def resolve_matches(incoming: _Suffix | None) -> Iterator[_Suffix]:
        lcp = incoming.common if incoming else 0
        while stack:
            top = stack[-1]
            if top.common or lcp:
                if top.common >= lcp and len(stack) > 1 and stack[-2] < top:
                    yield top._replace(source=stack[-2].doc)
                elif lcp >= top.common and incoming < top:
                    yield top._replace(common=lcp, source=incoming.doc)
                else:
                    break
            lcp = min(lcp, stack.pop().common)
        if incoming:
            stack.append(incoming._replace(common=lcp))

    for suffix in block:
        yield from resolve_matches(suffix)
    if is_whole:
        yield from resolve_matches(None)
    yield from stack
