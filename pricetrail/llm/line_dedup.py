"""Deduplicate runs of lines using a suffix array over line ids, keeping the first occurrence."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_size,
    coalesce,
    col,
    expr,
    flatten,
    inline,
    length,
    lit,
    monotonically_increasing_id,
    posexplode_outer,
    sequence,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from pricetrail.functions.binding import let
from pricetrail.llm.frames import (
    DOCUMENT_KEY_COLUMNS,
    WORD_PATTERN,
    document_key,
    slice_outside_spans,
    pack_rows,
    text_or_empty,
    unpack_rows_with_text,
)
from pricetrail.llm.suffix_array import (
    POSITION_COLUMNS,
    build_lcp_array,
    find_longest_previous_matches,
    build_suffix_array,
)
from pricetrail.operators.skew import skew_join
from pricetrail.shipping import ship_library
from pricetrail.workspace import stage


def remove_repeated_lines(
    docs: DataFrame, min_lines: int = 2, min_chars: int = 20
) -> DataFrame:
    """Remove from each text the runs of lines that also start earlier in the corpus, ordered by ``doc_id`` and line.

    A maximal run is removed if it has at least ``min_lines`` lines or ``min_chars`` characters, so a single closing
    brace or "Yes." is kept, as is the first occurrence of every line. Lines are split on line feeds and must match
    exactly. Blank lines neither count towards nor break a run, and are removed only when inside one. ``removed_runs``
    lists each run's 0-based ``start`` line, its exclusive ``end`` and the ``source`` document of an earlier
    occurrence. ``n_removed_lines`` is the number of lines removed.

    Null and empty texts are unchanged, and fully duplicated texts become empty. Texts are searched in full regardless
    of length. Rows with the same id and text are treated as one document and get the same result. Different texts with
    the same id are ordered by hash, and null ids sort last. Other columns are preserved unless an output column has
    the same name.
    """
    docs_with_runs = skew_join(
        pack_rows(docs, *document_key()),
        find_repeated_runs(docs),
        DOCUMENT_KEY_COLUMNS,
        "left",
    )

    def deduplicate_lines(lines: Column) -> Column:
        def build_removal_spans(line_numbers: Column) -> Column:
            def to_span(run: Column) -> Column:
                start = line_numbers[run["start"]]
                end = line_numbers[run["end"] - 1] + 1
                return struct(
                    start.alias("start"),
                    end.alias("end"),
                    run["source"].alias("source"),
                )

            def meets_min_length(run: Column) -> Column:
                indices = sequence(run["start"], run["end"] - 1)
                n_chars = aggregate(
                    indices,
                    lit(0),
                    lambda acc, index: acc + length(lines[line_numbers[index]]),
                )
                return (run["end"] - run["start"] >= min_lines) | (n_chars >= min_chars)

            return transform(
                F.filter(coalesce("runs", array()), meets_min_length), to_span
            )

        def remove_spans(spans: Column) -> Column:
            retained_lines = flatten(
                slice_outside_spans(
                    spans,
                    F.size(lines),
                    lambda start, size: F.slice(lines, start, size),
                )
            )
            n_removed = coalesce(
                array_size(lines) - array_size(retained_lines), lit(0)
            ).cast("long")
            return struct(
                array_join(retained_lines, "\n").alias("text"),
                n_removed.alias("removed"),
                spans.alias("spans"),
            )

        non_blank_indices = array_compact(
            transform(lines, lambda line, index: when(line.rlike(WORD_PATTERN), index))
        )
        return let(let(non_blank_indices, build_removal_spans), remove_spans)

    results = docs_with_runs.select(
        "row", inline(array(let(split("row.text", "\n"), deduplicate_lines)))
    )
    return unpack_rows_with_text(
        results, col("text"), n_removed_lines=col("removed"), removed_runs=col("spans")
    )


def find_repeated_runs(docs: DataFrame) -> DataFrame:
    """Find each document's maximal ``runs`` that also start earlier in the corpus, indexed by non-blank line."""
    ship_library(docs.sparkSession)
    matches = find_longest_previous_matches(
        build_lcp_array(build_suffix_array(_find_repeated_lines(docs)))
    )
    # Every line in a run starts a match with the same end, so the earliest start gives the maximal run.
    maximal_runs = matches.groupBy(
        *DOCUMENT_KEY_COLUMNS, expr("int(place + length) as end")
    ).agg(expr("int(min(place)) as start"), expr("min_by(source, place) as source"))
    return maximal_runs.groupBy(*DOCUMENT_KEY_COLUMNS).agg(
        expr("sort_array(collect_list(struct(start, end, source))) as runs")
    )


def _find_repeated_lines(docs: DataFrame) -> DataFrame:
    """Return the positions of lines that occur more than once, with one ``symbol`` id per 128-bit line digest."""
    non_blank_lines = F.filter(
        split(text_or_empty(), "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    exploded = docs.select(*document_key(), non_blank_lines.alias("lines")).select(
        *DOCUMENT_KEY_COLUMNS, posexplode_outer("lines").alias("place", "line")
    )
    digest = [xxhash64(lit(half), "line").alias(half) for half in ("high", "low")]
    hashed_lines = stage(
        exploded.filter("line is not null").select(*POSITION_COLUMNS, *digest)
    )
    repeated_digests = hashed_lines.groupBy("high", "low").count().filter("count > 1")
    symbol_ids = stage(
        repeated_digests.select(
            "high", "low", monotonically_increasing_id().alias("symbol")
        )
    )
    return (
        skew_join(hashed_lines, symbol_ids, ["high", "low"])
        .select(*POSITION_COLUMNS, "symbol")
        .distinct()
    )
