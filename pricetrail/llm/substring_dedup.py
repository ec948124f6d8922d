"""Substring deduplication using content-defined chunking.

A rolling gear hash is computed over each text, and chunk boundaries are placed at its local maxima. Boundaries
depend only on nearby bytes, so a passage splits into the same chunks wherever it appears, and an insertion
affects only the chunks that it touches. Chunks are then matched by digest.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    count_if,
    expr,
    inline,
    lag,
    length,
    lit,
    rank,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)
from xxhash import xxh3_64_intdigest

from pricetrail.functions.binding import let
from pricetrail.llm.batches import slice_batches_by_bytes
from pricetrail.llm.frames import (
    DOCUMENT_KEY_COLUMNS,
    document_key,
    slice_outside_spans,
    pack_rows,
    text_or_empty,
    unpack_rows_with_text,
)
from pricetrail.operators.skew import skew_join
from pricetrail.shipping import ship_library

# The hash shifts by one bit per byte, so a 16-bit hash covers a 16-byte window.
_GEAR_BYTES = 16
_GEAR_TABLE = np.array(
    [xxh3_64_intdigest(bytes([byte])) % 2**_GEAR_BYTES for byte in range(256)],
    np.uint16,
)
_SLICE_BYTES = 256 << 10
_CHUNK_SCHEMA = (
    "doc long, variant long, start int, end int, digest long, known_copy boolean"
)


def remove_repeated_passages(
    docs: DataFrame, min_bytes: int = 120, radius: int = 18
) -> DataFrame:
    """Remove from each row the passages that occur earlier in the corpus, ordered by ``doc_id`` and then position.

    A passage is at least ``min_bytes`` of adjacent duplicate chunks, so an isolated chance match or digest collision
    is kept. Chunks average twice the ``radius``, and about one chunk at each end of a passage remains unless it is
    at a line boundary. ``removed_spans`` lists each passage's ``start`` and exclusive ``end`` as UTF-8 byte offsets
    into the original text, and ``n_removed_bytes`` is their total length. Characters are never split. A long run of
    one word duplicates its own first chunk, so it is shortened even in the first text that contains it.

    Null and empty texts are unchanged, and a fully duplicated text becomes empty. Long texts are searched in full.
    Rows with the same id and text count as one document and get the same result; other ties on id are broken by text
    hash, and null ids sort last. Other columns are preserved unless an output column has the same name.
    """
    joined = skew_join(
        pack_rows(docs, *document_key()),
        find_repeated_passages(docs, min_bytes, radius),
        DOCUMENT_KEY_COLUMNS,
        "left",
    )

    def deduplicate_text(data: Column) -> Column:
        def preserve_trailing_newline(span: Column) -> Column:
            """Exclude the trailing newline from a span that starts mid-line, to avoid merging two lines."""
            ends_line, follows_newline = (
                substring(data, span[bound], 1) == lit(b"\n")
                for bound in ("end", "start")
            )
            return span.withField(
                "end",
                span["end"]
                - (ends_line & ~follows_newline & (span["start"] > 0)).cast("int"),
            )

        def remove_spans(spans: Column) -> Column:
            kept_segments = slice_outside_spans(
                spans, length(data), lambda start, size: substring(data, start, size)
            )
            return struct(
                array_join(kept_segments.cast("array<string>"), "").alias("text"),
                spans.alias("spans"),
            )

        return let(
            transform(coalesce("passages", array()), preserve_trailing_newline),
            remove_spans,
        )

    results = joined.select(
        "row", inline(array(let(col("row.text").cast("binary"), deduplicate_text)))
    )
    return unpack_rows_with_text(
        results,
        when(col("row.text").isNotNull(), col("text")),
        n_removed_bytes=expr(
            "aggregate(spans, 0L, (total, span) -> total + span.end - span.start)"
        ),
        removed_spans=col("spans"),
    )


def find_repeated_passages(docs: DataFrame, min_bytes: int, radius: int) -> DataFrame:
    """Return the sorted duplicate ``passages`` of each document that has any. Shuffles digests rather than text."""
    ship_library(docs.sparkSession)
    texts = docs.select(*document_key(), text_or_empty().cast("binary").alias("data"))
    chunks = texts.mapInArrow(
        lambda batches: _chunk_batches(batches, radius), _CHUNK_SCHEMA
    )

    # To avoid skew, salt duplicates already found within their batch, leaving at most one row per digest per batch.
    salted_digest = when(
        col("known_copy"), xxhash64(*DOCUMENT_KEY_COLUMNS, "start")
    ).otherwise(col("digest"))
    digest_window = Window.partitionBy("digest").orderBy(*DOCUMENT_KEY_COLUMNS, "start")
    ranked = chunks.withColumn("digest", salted_digest).withColumn(
        "place", rank().over(digest_window)
    )
    duplicates = ranked.filter("known_copy or place > 1")

    doc_window = Window.partitionBy(*DOCUMENT_KEY_COLUMNS).orderBy("start")
    return (
        duplicates.withColumn("after_gap", col("start") > lag("end").over(doc_window))
        .withColumn("passage", count_if("after_gap").over(doc_window))
        .groupBy(*DOCUMENT_KEY_COLUMNS, "passage")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .filter(col("end") - col("start") >= min_bytes)
        .groupBy(*DOCUMENT_KEY_COLUMNS)
        .agg(expr("sort_array(collect_list(struct(start, end))) as passages"))
    )


def find_chunk_starts(data: bytes, text_starts: np.ndarray, radius: int) -> np.ndarray:
    """Return the chunk start offsets in ``data``, a concatenation of UTF-8 texts.

    Every line starts a chunk. Any other boundary must have the highest score within ``radius`` bytes: word starts
    outrank other character starts, and the gear hash breaks ties. Where a repeated short word produces equal
    scores, boundaries are placed at regular intervals.
    """
    current = np.frombuffer(data, np.uint8)
    previous = np.roll(current, 1)
    starts_line = (previous == ord("\n")) & (current != ord("\n"))
    starts_line[text_starts[text_starts < len(data)]] = True

    starts_word = (previous <= ord(" ")) & (current > ord(" "))
    score = _gear_hashes(previous) >> 1 | starts_word.astype(np.uint16) << 15
    # Near the start of a line, the hash window still covers the previous line, which may differ between duplicates.
    score[(current & 0xC0 == 0x80) | _rolling_max(starts_line, _GEAR_BYTES)] = 0
    score[starts_line] = np.iinfo(np.uint16).max

    padded = np.pad(score, radius, constant_values=np.iinfo(np.uint16).max)
    window_max = _rolling_max(padded, radius)
    max_before = window_max[radius - 1 : -radius - 1]
    max_after = window_max[2 * radius :]
    peaks = np.flatnonzero(
        starts_line
        | ((score > max_before) | starts_word & (score == max_before))
        & (score >= max_after)
    )
    return _suppress_nearby_peaks(peaks, starts_line[peaks], radius)


def _suppress_nearby_peaks(
    peaks: np.ndarray, starts_line: np.ndarray, radius: int
) -> np.ndarray:
    """In each run of peaks at most ``radius`` apart, keep the first and then one per average chunk length."""
    gaps = np.diff(peaks, prepend=-1)
    indices = np.arange(len(peaks))
    index_in_run = indices - np.maximum.accumulate(
        np.where(starts_line | (gaps > radius), indices, 0)
    )
    return peaks[index_in_run % np.maximum(2 * radius // gaps, 1) == 0]


def _gear_hashes(values: np.ndarray) -> np.ndarray:
    """Compute ``hash = (hash << 1) + gear[byte]`` at every position, vectorized by doubling the window."""
    hashes, window = _GEAR_TABLE[values], 1
    while window < _GEAR_BYTES:
        hashes[window:] += hashes[:-window] << window
        window *= 2
    return np.minimum(hashes, np.iinfo(np.uint16).max - 2)


def _rolling_max(values: np.ndarray, width: int) -> np.ndarray:
    """Return the maximum over a trailing window of ``width`` values at each position."""
    maxima, window = values.copy(), 1
    while window < width:
        step = min(window, width - window)
        maxima[step:] = np.maximum(maxima[step:], maxima[:-step])
        window += step
    return maxima


def _chunk_batches(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        parts = [
            _chunk_batch(part, radius)
            for part in slice_batches_by_bytes([batch], "data", _SLICE_BYTES)
        ]
        if any(part.num_rows for part in parts):
            chunks = pa.concat_batches(parts).sort_by(
                [
                    (name, "ascending")
                    for name in ("digest", *DOCUMENT_KEY_COLUMNS, "start")
                ]
            )
            columns = {name: chunks[name].to_numpy() for name in chunks.schema.names}
            first_indices = np.searchsorted(columns["digest"], columns["digest"])
            differs_from_first = [
                columns[name] != columns[name][first_indices]
                for name in (*DOCUMENT_KEY_COLUMNS, "start")
            ]
            yield chunks.append_column(
                "known_copy", pa.array(np.logical_or.reduce(differs_from_first))
            )


def _chunk_batch(batch: pa.RecordBatch, radius: int) -> pa.RecordBatch:
    texts = batch["data"].to_pylist()
    data = b"".join(texts)
    text_starts = np.cumsum([0, *map(len, texts[:-1])])
    bounds = np.append(find_chunk_starts(data, text_starts, radius), len(data))
    starts, ends = bounds[:-1], bounds[1:]
    row_indices = np.searchsorted(text_starts, starts, side="right") - 1
    digests = [
        xxh3_64_intdigest(data[start:end].rstrip())
        for start, end in zip(starts.tolist(), ends.tolist())
    ]
    return pa.record_batch(
        {
            **{name: batch[name].take(row_indices) for name in DOCUMENT_KEY_COLUMNS},
            "start": (starts - text_starts[row_indices]).astype(np.int32),
            "end": (ends - text_starts[row_indices]).astype(np.int32),
            "digest": np.array(digests, np.uint64).view(np.int64),
        }
    )
