"""Byte-level BPE encoding and decoding as Spark higher-order functions.

Tasks extract the distinct words from each block of documents. Spark applies the ranked merges to the bytes of those
words using a literal rank map, then reassembles the documents from the results. Words shared by many blocks are
encoded once and stored in a size-limited dictionary; all other words are encoded within their own block. Document
text is therefore never shuffled.
"""

import base64
import json
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_min,
    array_position,
    array_remove,
    coalesce,
    col,
    concat,
    count,
    expr,
    flatten,
    from_json,
    get,
    inline,
    lit,
    make_valid_utf8,
    shiftright,
    split,
    struct,
    transform,
    when,
)

from pricetrail.functions.binding import let
from pricetrail.llm import word_blocks
from pricetrail.llm.frames import text_or_empty
from pricetrail.llm.vocabulary import read_byte_ranks
from pricetrail.operators.skew import spread
from pricetrail.shipping import ship_library
from pricetrail.workspace import stage

_SIGN_BIT = -(1 << 63)
_RANK_SHIFT = 32
_MERGED_SENTINEL = -1
_INVERSE_GOLDEN_RATIO = 0.618
# Maximum dictionary entry size for an n-byte word: its bytes, n token ids and two offsets.
_ENTRY_BYTES_SQL = "5 * length(word) + 8"


def encode(
    docs: DataFrame,
    ranks_path: str,
    block_bytes: int = 6 << 20,
    dictionary_bytes: int = 80 << 20,
) -> DataFrame:
    """Tokenize each row's ``text`` and return ``doc_id`` and ``token_ids``.

    Each match of the split pattern is encoded independently, and there are no special tokens. Null or empty text
    yields no ids, and texts and words are never truncated. Each input row produces one output row, even if its id is
    null or duplicated; other columns are ignored. ``dictionary_bytes`` limits the dictionary loaded by each executor.
    Both it and ``block_bytes`` only trade memory against repeated merging. Executors do not need access to
    ``ranks_path``.
    """
    ranks = read_byte_ranks(ranks_path)
    rank_map = _build_rank_map(docs.sparkSession, ranks)
    merged_ids = _merge_words(col("words"), col("rank_map"), ranks)
    ship_library(docs.sparkSession)
    texts = docs.select(
        col("doc_id").cast("long").alias("doc_id"),
        make_valid_utf8(text_or_empty()).alias("text"),
    )
    block_words = texts.mapInArrow(
        lambda batches: word_blocks.words(batches, block_bytes), "word binary"
    )
    dictionary_file = _distribute_dictionary(
        block_words, rank_map, merged_ids, dictionary_bytes
    )
    blocks = texts.mapInArrow(
        lambda batches: word_blocks.blocks(
            batches, block_bytes, dictionary_file, ranks
        ),
        word_blocks.BLOCK_SCHEMA,
    )

    def assemble_documents(encoded_words: Column) -> Column:
        def assemble_document(doc: Column) -> Column:
            ids = flatten(transform(doc["places"], lambda index: encoded_words[index]))
            return struct(doc["doc_id"].alias("doc_id"), ids.alias("token_ids"))

        return transform("docs", assemble_document)

    return blocks.withColumn("rank_map", rank_map).select(
        inline(let(concat("known", merged_ids), assemble_documents))
    )


def decode(token_ids: Column, ranks_path: str) -> Column:
    """Decode an array of token ids to bytes. A null array returns null, and unknown ids are skipped."""
    pieces = {
        rank: base64.b64encode(piece).decode()
        for piece, rank in read_byte_ranks(ranks_path).items()
    }
    # Spark concatenates strings bytewise in linear time, even when a token is only part of a character.
    vocabulary = _json_literal(
        [pieces.get(rank) for rank in range(max(pieces) + 1)], "array<binary>"
    ).cast("array<string>")
    return array_join(
        transform(token_ids, lambda token: get(vocabulary, token)), ""
    ).cast("binary")


def _distribute_dictionary(
    block_words: DataFrame, rank_map: Column, merged_ids: Column, max_bytes: int
) -> str:
    """Distribute a file mapping each frequent ``word`` to its ``ids`` to the executors, and return the file name.

    A word must appear in at least two blocks. This threshold is raised as needed to stay within ``max_bytes``.
    """
    shared_words = stage(
        block_words.groupBy("word").agg(count("*").alias("blocks")).filter("blocks > 1")
    )
    sizes_by_frequency = (
        shared_words.groupBy("blocks").agg(expr(f"sum({_ENTRY_BYTES_SQL})")).collect()
    )
    frequency_cutoff = 1
    for block_count, size in sorted(sizes_by_frequency, reverse=True):
        if (max_bytes := max_bytes - size) < 0:
            frequency_cutoff = block_count
            break
    frequent_words = spread(
        shared_words.filter(col("blocks") > frequency_cutoff), ["word"]
    )
    frequent_words = frequent_words.withColumns(
        {"words": array(array("word")), "rank_map": rank_map}
    )
    [path] = stage(
        frequent_words.select("word", merged_ids[0].alias("ids")).repartition(1)
    ).inputFiles()
    block_words.sparkSession.sparkContext.addFile(path)
    return path.rpartition("/")[2]


def _build_rank_map(spark: SparkSession, ranks: Mapping[bytes, int]) -> Column:
    """Build the literal rank map as a scalar subquery, so it is not printed in every query plan description.

    Spark map lookups are linear scans, so the entries are hashed into an array of very small maps. There are more
    buckets than tokens, so the left token alone identifies a pair within its bucket.
    """
    mask, stride = _compute_hash_params(ranks)
    buckets = [""] * (mask + 1)
    for piece, rank in ranks.items():
        for split_index in range(1, len(piece)):
            left = ranks.get(piece[:split_index])
            right = ranks.get(piece[split_index:])
            if left is not None and right is not None:
                buckets[
                    (left * stride ^ right) & mask
                ] += f',"{left}":{_SIGN_BIT | rank << _RANK_SHIFT | left}'
    buckets_json = ",".join(
        f"{{{entries[1:]}}}" if entries else "null" for entries in buckets
    )
    literal = from_json(lit(f"[{buckets_json}]"), "array<map<string, long>>").cast(
        "array<map<long, long>>"
    )
    return spark.sql("values (1)").select(literal.alias("rank_map")).scalar()


def _compute_hash_params(ranks: Mapping[bytes, int]) -> tuple[int, int]:
    """Return a bit mask larger than every token id, and the stride that multiplies the left token in a pair's hash."""
    mask = (1 << (max(ranks.values()) + 1).bit_length()) - 1
    return mask, int(mask * _INVERSE_GOLDEN_RATIO) | 1


def _merge_words(words: Column, rank_map: Column, ranks: Mapping[bytes, int]) -> Column:
    """Return the token ids for each of the ``words``, where each word is an array of its parts."""
    mask, stride = _compute_hash_params(ranks)
    byte_ids = _json_literal(
        [ranks[bytes([byte])] for byte in range(256)], "array<long>"
    )

    def encode_words(buckets: Column) -> Column:
        def pack_cell(left: Column, right: Column) -> Column:
            return coalesce(
                buckets[(left * stride).bitwiseXOR(right).bitwiseAND(mask)][left], left
            )

        def encode_part(part: Column) -> Column:
            return let(
                transform(_to_byte_array(part), lambda byte: byte_ids[byte]),
                lambda ids: _apply_merges(ids, pack_cell, mask),
            )

        return transform(words, lambda parts: flatten(transform(parts, encode_part)))

    return let(rank_map, encode_words)


def _apply_merges(
    ids: Column, pack_cell: Callable[[Column, Column], Column], mask: int
) -> Column:
    """Repeatedly apply a word's lowest-ranked merge, running one iteration per byte.

    ``pack_cell`` stores a token id in the bits covered by ``mask``. If the token can merge with the next one, it also
    stores the merge rank and sets the sign bit, so the minimum cell is the next merge. A given byte sequence always
    reaches its final merge as the same token pair, so cells of equal rank are equal and the leftmost is found first.
    """

    def merge_lowest_rank(cells: Column, _: Column) -> Column:
        def merge_pair(min_cell: Column) -> Column:
            merged_token = shiftright(min_cell, _RANK_SHIFT).bitwiseAND(mask)

            # Inside a lambda, rewriting all cells is twice as fast as slicing and concatenating them.
            def merge_at(right_index: Column) -> Column:
                def update_cell(cell: Column, index: Column) -> Column:
                    return (
                        when((index > right_index) | (index < right_index - 2), cell)
                        .when(index == right_index, _MERGED_SENTINEL)
                        .when(
                            index == right_index - 1,
                            pack_cell(merged_token, get(cells, index + 2)),
                        )
                        .otherwise(pack_cell(cell.bitwiseAND(mask), merged_token))
                    )

                return array_remove(transform(cells, update_cell), _MERGED_SENTINEL)

            return when(
                min_cell < 0, let(array_position(cells, min_cell).cast("int"), merge_at)
            ).otherwise(cells)

        return let(array_min(cells), merge_pair)

    initial_cells = transform(
        ids, lambda left, index: pack_cell(left, get(ids, index + 1))
    )
    return aggregate(ids, initial_cells, merge_lowest_rank).cast("array<int>")


def _to_byte_array(word: Column) -> Column:
    """Convert a binary value to an array of byte values. Latin-1 maps each byte to the code point of equal value."""
    return transform(split(F.decode(word, "ISO-8859-1"), ""), F.ascii)


def _json_literal(value: list, schema: str) -> Column:
    """Build a large literal by sending it to the JVM as a single JSON string, which Catalyst constant-folds."""
    return from_json(lit(json.dumps(value, separators=(",", ":"))), schema)
