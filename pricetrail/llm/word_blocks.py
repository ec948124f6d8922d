"""Pre-tokenize blocks of documents and dictionary-encode them as distinct words and indices."""

import string
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import regex
from pyspark import SparkFiles

from pricetrail.llm.batches import slice_batches_by_bytes
from pricetrail.llm.vocabulary import merge_by_rank

# The pre-tokenization pattern published with the 50,000-piece byte-level vocabularies. Each match is a word.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# ``places`` indexes into ``known`` (token IDs for runs of known words) followed by ``words`` (still to be merged).
BLOCK_SCHEMA = """known array<array<int>>, words array<array<binary>>,
    docs array<struct<doc_id: long, places: array<int>>>"""

_SLICE_BYTES = 1 << 20
_BYTES_PER_ROW = 128
# The merge fold is quadratic in word length, so longer words are first split at their token boundaries.
_MAX_FOLD_BYTES = 512
# UTF-8 lead bytes of whitespace characters, then the ASCII letter and punctuation bytes.
_WHITESPACE_LEAD_BYTES = [*string.whitespace.encode(), 0xC2, 0xE1, 0xE2, 0xE3]
_LETTERS = list(string.ascii_letters.encode())
_PUNCTUATION = list(string.punctuation.encode())


def words(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield each ``word`` of at most ``_MAX_FOLD_BYTES``, deduplicated within each block."""
    for block in _group_batches(batches, block_bytes):
        distinct, _ = _pretokenize(block)
        yield pa.record_batch(
            {
                "word": distinct.filter(
                    pc.less_equal(pc.binary_length(distinct), _MAX_FOLD_BYTES)
                )
            }
        )


def blocks(
    batches: Iterator[pa.RecordBatch],
    block_bytes: int,
    dictionary_file: str,
    ranks: Mapping[bytes, int],
) -> Iterator[pa.RecordBatch]:
    """Yield one ``BLOCK_SCHEMA`` row for roughly every ``block_bytes`` of (``doc_id``, ``text``) input rows."""
    dictionary = pq.ParquetFile(SparkFiles.get(dictionary_file)).read(use_threads=False)
    for block in _group_batches(batches, block_bytes):
        distinct, indices_by_text = _pretokenize(block)
        match_indices = pc.index_in(dictionary["word"], distinct)
        dict_indices = np.full(len(distinct), -1, np.int32)
        dict_indices[match_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            match_indices.is_valid().combine_chunks()
        )
        known_runs, segment_indices = _lookup_known_words(
            indices_by_text, dict_indices, dictionary["ids"]
        )
        unknown_words = distinct.filter(dict_indices < 0).to_numpy(zero_copy_only=False)
        word_parts = [
            [word] if len(word) <= _MAX_FOLD_BYTES else merge_by_rank(word, ranks)
            for word in unknown_words
        ]
        doc_ids = pa.concat_arrays([batch["doc_id"] for batch in block])
        columns = {
            "known": known_runs,
            "words": pa.array(word_parts, pa.list_(pa.binary())),
            "docs": pa.StructArray.from_arrays(
                [doc_ids, segment_indices], ["doc_id", "places"]
            ),
        }
        yield pa.record_batch(
            {
                name: pa.ListArray.from_arrays([0, len(rows)], rows)
                for name, rows in columns.items()
            }
        )


def _lookup_known_words(
    indices_by_text: pa.ListArray, dict_indices: np.ndarray, token_ids: pa.ChunkedArray
) -> tuple[pa.ListArray, pa.ListArray]:
    """Return the token IDs of each contiguous run of dictionary words, and each text's ``places`` indices."""
    word_indices = indices_by_text.values.to_numpy()
    text_starts = indices_by_text.offsets.to_numpy()
    dict_rows = dict_indices[word_indices]
    is_known = dict_rows >= 0
    is_start = ~(is_known & np.roll(is_known, 1))
    is_start[text_starts[text_starts < len(word_indices)]] = True

    ids_by_word = token_ids.take(dict_rows[is_known]).combine_chunks()
    runs = pa.ListArray.from_arrays(
        ids_by_word.offsets.filter(np.append(is_start[is_known], True)),
        ids_by_word.values,
    )
    starts = np.flatnonzero(is_start)
    unknown_counts = np.cumsum(dict_indices < 0)[word_indices[starts]]
    segment_indices = (
        np.where(
            is_known[starts], np.cumsum(is_known[starts]), len(runs) + unknown_counts
        )
        - 1
    )
    return runs, pa.ListArray.from_arrays(
        np.searchsorted(starts, text_starts), segment_indices.astype(np.int32)
    )


def _group_batches(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[list[pa.RecordBatch]]:
    block, size = [], 0
    for batch in slice_batches_by_bytes(
        batches, "text", min(_SLICE_BYTES, block_bytes)
    ):
        block.append(batch)
        if (
            size := size + batch.nbytes + _BYTES_PER_ROW * batch.num_rows
        ) >= block_bytes:
            yield block
            block, size = [], 0
            # Otherwise Arrow's allocator retains freed memory for the worker's lifetime, and NumPy can't reuse it.
            pa.default_memory_pool().release_unused()
    if block:
        yield block


def _pretokenize(block: list[pa.RecordBatch]) -> tuple[pa.BinaryArray, pa.ListArray]:
    """Return the block's distinct words, and each text as a list of indices into them.

    The split regex is slow, so it runs once per distinct phrase and is skipped for plain runs of letters.
    """
    phrases = _split_phrases(
        [
            text
            for batch in block
            for text in batch["text"].cast(pa.binary()).to_pylist()
        ]
    )
    encoded_phrases = phrases.values.dictionary_encode()
    is_alpha = pc.match_substring_regex(
        encoded_phrases.dictionary, r"^ ?\pL+$"
    ).to_numpy(zero_copy_only=False)
    alpha_words = pa.ListArray.from_arrays(
        np.arange(is_alpha.sum() + 1), encoded_phrases.dictionary.filter(is_alpha)
    )
    regex_words = map(
        regex.compile(SPLIT_PATTERN).findall,
        encoded_phrases.dictionary.filter(~is_alpha).to_pylist(),
    )
    phrase_words = pa.concat_arrays(
        [alpha_words, pa.array(regex_words, alpha_words.type)]
    )

    encoded_words = phrase_words.values.dictionary_encode()
    phrase_order = np.argsort(np.argsort(~is_alpha, kind="stable"))
    indices = (
        pa.ListArray.from_arrays(phrase_words.offsets, encoded_words.indices)
        .take(phrase_order)
        .take(encoded_phrases.indices)
    )
    indices_by_text = pa.ListArray.from_arrays(
        indices.offsets.take(phrases.offsets), indices.values
    )
    return encoded_words.dictionary.cast(pa.binary()), indices_by_text


def _split_phrases(texts: list[bytes]) -> pa.ListArray:
    """Split each text at the ``SPLIT_PATTERN`` boundaries that can be detected from two adjacent bytes.

    These are before a space that precedes a visible character, and between an ASCII letter and punctuation.
    """
    data = np.frombuffer(b"".join(texts), np.uint8)
    text_starts = np.cumsum([0, *map(len, texts)])
    is_start = np.zeros(len(data) + 1, bool)
    is_start[text_starts] = True
    space_offsets = np.flatnonzero((data == ord(" ")) & ~is_start[1:])
    is_start[
        space_offsets[
            ~_byte_membership_mask(data[space_offsets + 1], _WHITESPACE_LEAD_BYTES)
        ]
    ] = True
    punctuation_offsets = np.flatnonzero(_byte_membership_mask(data, _PUNCTUATION))
    is_start[
        punctuation_offsets[
            _byte_membership_mask(data[punctuation_offsets - 1], _LETTERS)
        ]
    ] = True

    starts = np.flatnonzero(is_start).astype(np.int32)
    phrases = pa.StringArray.from_buffers(
        len(starts) - 1, pa.py_buffer(starts), pa.py_buffer(data)
    )
    return pa.ListArray.from_arrays(np.searchsorted(starts, text_starts), phrases)


def _byte_membership_mask(data: np.ndarray, byte_values: list[int]) -> np.ndarray:
    return np.isin(np.arange(256), byte_values)[data]
