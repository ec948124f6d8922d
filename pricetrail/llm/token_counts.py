"""Exact token counts from a finite-state transducer, without materializing the tokens.

Texts are split into fixed-length chunks regardless of token boundaries. All chunks are processed in parallel, giving
each a map from entry state to exit state and token count. A prefix scan composes the maps, so one long text
parallelizes as well as many short ones. No shuffle is needed.
"""

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8, octet_length

from pricetrail.llm.batches import slice_batches_by_bytes
from pricetrail.llm.frames import text_or_empty
from pricetrail.llm.transducer import END_OF_TEXT, START_STATE, CountingTransducer
from pricetrail.llm.vocabulary import read_piece_ranks
from pricetrail.shipping import ship_library

_BATCH_BYTES = 4 << 20
_MAX_STATES_PER_WORKER = 500_000
# The transducer converges quickly from any state, so this many characters almost always predict a chunk's entry state.
_WARMUP_CHARS = 16


def count_tokens(docs: DataFrame, model_path: str, chunk_chars: int = 256) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` per row, as the SentencePiece BPE model would encode ``text``.

    BOS and EOS tokens are not counted, and strings such as ``<s>`` are treated as ordinary text. Null or empty text
    has zero tokens, and long texts are not truncated. Each input row yields one output row, even if its id is null
    or duplicated; other columns are ignored. ``chunk_chars`` affects only performance. Executors don't need access
    to ``model_path``.
    """
    ranks = tuple(read_piece_ranks(model_path).items())

    def add_token_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transducer = _get_transducer(ranks)
        for batch in slice_batches_by_bytes(batches, "text", _BATCH_BYTES):
            transducer.trim(_MAX_STATES_PER_WORKER)
            counts = _count_batch_tokens(
                transducer, batch["text"].to_pylist(), chunk_chars
            )
            yield batch.drop_columns("text").append_column("n_tokens", pa.array(counts))

    ship_library(docs.sparkSession)
    texts = docs.select(
        col("doc_id").cast("long").alias("doc_id"),
        octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        make_valid_utf8(text_or_empty()).alias("text"),
    )
    return texts.mapInArrow(
        add_token_counts, "doc_id long, n_bytes long, n_tokens long"
    )


@lru_cache(maxsize=1)
def _get_transducer(ranks: tuple[tuple[str, float], ...]) -> CountingTransducer:
    """Return the transducer, cached per Python worker so that compiled states are reused across tasks."""
    return CountingTransducer(dict(ranks))


def _count_batch_tokens(
    transducer: CountingTransducer, texts: list[str], chunk_chars: int
) -> np.ndarray:
    chunks, first_chunk_indices = _chunk_texts(texts, chunk_chars)
    token_counts, next_entries = _build_state_maps(
        transducer, chunks, first_chunk_indices
    )
    # Pointer jumping: each pass composes every map with its successor, doubling the number of chunks it spans.
    while (active := np.flatnonzero(next_entries >= 0)).size:
        successors = next_entries[active]
        token_counts[active] += token_counts[successors]
        next_entries[active] = next_entries[successors]
    return token_counts[first_chunk_indices]


def _chunk_texts(texts: list[str], chunk_chars: int) -> tuple[np.ndarray, np.ndarray]:
    """Return code points with one chunk per row, padded with ``END_OF_TEXT``, and each text's first chunk index."""
    prefixed_texts = [f" {text}" if text else "" for text in texts]
    chunk_counts = np.array([len(text) // chunk_chars + 1 for text in prefixed_texts])
    first_chunk_indices = np.cumsum(chunk_counts) - chunk_counts
    symbols = np.full(chunk_counts.sum() * chunk_chars, END_OF_TEXT, np.int32)
    for text, start in zip(
        prefixed_texts, (first_chunk_indices * chunk_chars).tolist()
    ):
        symbols[start : start + len(text)] = np.frombuffer(
            text.encode("utf-32-le"), "<i4"
        )
    return symbols.reshape(-1, chunk_chars), first_chunk_indices


def _build_state_maps(
    transducer: CountingTransducer, chunks: np.ndarray, first_chunk_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each state map entry's token count and the index of its successor in the next chunk, or -1 if none.

    Entry ``i`` is chunk ``i`` in its predicted entry state. More entries are added until every chunk's map covers
    all the exit states of the previous chunk.
    """
    n_chunks = len(chunks)
    is_last = np.zeros(n_chunks, bool)
    is_last[first_chunk_indices - 1] = True
    predicted_states = np.roll(
        _run_transducer(
            transducer, np.full(n_chunks, START_STATE), chunks[:, -_WARMUP_CHARS:]
        )[0],
        1,
    )

    # Each entry is keyed by state * n_chunks + chunk index.
    pending_keys = predicted_states * n_chunks + np.arange(n_chunks)
    keys = token_counts = target_keys = np.empty(0, np.int64)
    while pending_keys.size:
        states, chunk_indices = np.divmod(pending_keys, n_chunks)
        exit_states, counts = _run_transducer(transducer, states, chunks[chunk_indices])
        next_keys = np.where(
            is_last[chunk_indices], -1, exit_states * n_chunks + chunk_indices + 1
        )
        keys = np.append(keys, pending_keys)
        token_counts = np.append(token_counts, counts)
        target_keys = np.append(target_keys, next_keys)
        pending_keys = np.setdiff1d(next_keys[next_keys >= 0], keys)

    order = np.argsort(keys)
    return token_counts, np.where(
        target_keys < 0, -1, order[np.searchsorted(keys, target_keys, sorter=order)]
    )


def _run_transducer(
    transducer: CountingTransducer, states: np.ndarray, chunks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    counts = np.zeros(len(chunks), np.int64)
    for symbols in np.ascontiguousarray(chunks.T):
        states, emitted = transducer.step(states, symbols)
        counts += emitted
    return states, counts
