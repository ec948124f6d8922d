"""Near-duplicate detection with SimHash, using an exact, tiled comparison of fingerprints.

Fingerprints within Hamming distance r have popcounts that differ by at most r. The bound also holds when the 64
bits are split into fields and the per-field differences are summed. A tile holds fingerprints with the same
popcounts. Tile pairs whose popcounts differ by more than r are never generated; the rest are compared in NumPy.
"""

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    expr,
    format_string,
    pmod,
    shiftleft,
    shiftrightunsigned,
    xxhash64,
)
from xxhash import xxh64_intdigest

from pricetrail.llm.batches import slice_batches_by_bytes
from pricetrail.llm.frames import (
    DOCUMENT_KEY_COLUMNS,
    document_key,
    pack_rows,
    text_or_empty,
    unpack_rows,
)
from pricetrail.operators.graph import connected_components
from pricetrail.operators.picking import first_per_key
from pricetrail.operators.skew import expanding_join, skew_join
from pricetrail.shipping import ship_library
from pricetrail.workspace import stage

_FINGERPRINT_BITS = 64
_SEED = 42
_MAX_FIELDS = 16
_SLICE_BYTES = 1 << 20
_SHINGLES_PER_BATCH = (1 << 16) - 1


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` for every row.

    Fingerprints within Hamming distance ``max_distance`` are connected, and ``component_id`` is the smallest id in
    the connected component. Long texts are not truncated. Null, empty and blank texts have fingerprint zero and are
    matched like any other. Each input row yields one output row, including duplicates. ``component_id`` is null only
    if every id in the component is null. Other columns are ignored.
    """
    members = _assign_components(docs, shingle_words, max_distance)
    component_ids = members.groupBy("component").agg(
        F.min("doc_id").alias("component_id")
    )
    fingerprint = format_string("%016x", "fingerprint").alias("fingerprint")
    return skew_join(members, component_ids, ["component"], "left").select(
        "doc_id", fingerprint, "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the row with the smallest id, with all its columns, in each :func:`find_near_duplicate_groups` group.

    Null ids sort last, and ties on id are broken by text hash. Among rows with the same id and text, an arbitrary
    one is kept.
    """
    representatives = first_per_key(
        _assign_components(docs, shingle_words, max_distance),
        ["component"],
        DOCUMENT_KEY_COLUMNS,
    )
    unique_docs = first_per_key(
        pack_rows(docs, *document_key()), DOCUMENT_KEY_COLUMNS, DOCUMENT_KEY_COLUMNS
    )
    return unpack_rows(
        unique_docs.join(
            representatives.select(*DOCUMENT_KEY_COLUMNS),
            DOCUMENT_KEY_COLUMNS,
            "left_semi",
        )
    )


def simhash(text: bytes, shingle_words: int) -> int:
    """Return the bitwise majority vote of the word shingles' XXH64 hashes, after ASCII lowercasing. Ties give 0."""
    words = text.lower().split()
    n_shingles = max(len(words) - shingle_words + 1, 1) if words else 0
    votes = np.zeros(_FINGERPRINT_BITS, np.int64)
    for start in range(0, n_shingles, _SHINGLES_PER_BATCH):
        shifted = (
            words[offset : offset + _SHINGLES_PER_BATCH]
            for offset in range(start, start + min(shingle_words, len(words)))
        )
        hashes = np.array(
            [
                xxh64_intdigest(shingle, _SEED)
                for shingle in map(b" ".join, zip(*shifted))
            ],
            ">u8",
        )
        votes += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, _FINGERPRINT_BITS)
            .sum(axis=0, dtype=np.uint16)
        )
    return int.from_bytes(np.packbits(2 * votes > n_shingles).tobytes(), signed=True)


def build_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int, tile_size: int = 512
) -> DataFrame:
    """Build edges (``src``, ``dst``) with the same components as all ``fingerprint`` pairs within ``max_distance``.

    ``fingerprints`` must be distinct and is read more than once. Larger inputs are bucketed by the popcounts of more
    fields, which prunes more tile pairs; neither the field count nor ``tile_size`` affects connectivity.
    """
    n_fields = _choose_field_count(fingerprints.count() / tile_size)
    base = math.ceil(_FINGERPRINT_BITS / n_fields) + 1 + max_distance
    popcounts = [
        bit_count(
            shiftrightunsigned(
                shiftleft("fingerprint", low), _FINGERPRINT_BITS - (high - low)
            )
        ).cast("long")
        for low, high in pairwise(
            _FINGERPRINT_BITS * field // n_fields for field in range(n_fields + 1)
        )
    ]
    bucketed = fingerprints.select(
        "fingerprint",
        sum(count * base**field for field, count in enumerate(popcounts)).alias("cell"),
    )
    cells = stage(
        bucketed.groupBy("cell").agg(ceil(F.count("*") / tile_size).alias("tiles"))
    )
    tiles = stage(
        skew_join(bucketed, cells, ["cell"], "left")
        .groupBy("cell", pmod(xxhash64("fingerprint"), col("tiles")).alias("tile"))
        .agg(collect_list("fingerprint").alias("prints"))
    )

    # Generate tile pairs by id first, so that fingerprint arrays are joined only to candidate pairs.
    offsets_sql = ", ".join(
        f"{offset}L"
        for offset in sorted(_neighbour_cell_offsets(n_fields, base, max_distance))
        if offset >= 0
    )
    tile_offsets = tiles.selectExpr(
        "cell as own_cell", "tile as own_tile", f"explode(array({offsets_sql})) as step"
    )
    candidate_pairs = (
        skew_join(
            tile_offsets.withColumn("cell", col("own_cell") + col("step")),
            cells,
            ["cell"],
            "left",
        )
        .withColumn("tile", expr("explode(sequence(0L, tiles - 1))"))
        .filter("step > 0 or tile >= own_tile")
    )
    left_tiles = tiles.selectExpr(
        "cell as own_cell", "tile as own_tile", "prints as own_prints"
    )
    joined = expanding_join(
        expanding_join(candidate_pairs, left_tiles, ["own_cell", "own_tile"]),
        tiles,
        ["cell", "tile"],
    )
    return joined.select("own_prints", "prints").mapInArrow(
        lambda batches: _build_spanning_forests(batches, max_distance),
        "src long, dst long",
    )


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Compute each row's fingerprint and ``component``. Exact duplicates share a fingerprint, so are compared once."""

    def add_fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches_by_bytes(batches, "data", _SLICE_BYTES):
            fingerprints = [
                simhash(text, shingle_words) for text in batch["data"].to_pylist()
            ]
            yield batch.drop_columns("data").append_column(
                "fingerprint", pa.array(fingerprints, pa.int64())
            )

    ship_library(docs.sparkSession)
    texts = docs.select(
        expr("bigint(doc_id) as doc_id"),
        *document_key(),
        text_or_empty().cast("binary").alias("data"),
    )
    fingerprinted = stage(
        texts.mapInArrow(
            add_fingerprints, "doc_id long, doc long, variant long, fingerprint long"
        )
    )
    edges = build_near_duplicate_edges(
        stage(fingerprinted.select("fingerprint").distinct()), max_distance
    )
    components = connected_components(edges).withColumnRenamed("node", "fingerprint")
    joined = skew_join(fingerprinted, components, ["fingerprint"], "left")
    return stage(joined.withColumn("component", coalesce("component", "fingerprint")))


def _choose_field_count(n_tiles: float) -> int:
    """Return the smallest field count that gives a cell per tile. A b-bit field has about sqrt(pi b) likely popcounts."""
    candidates = (
        n_fields
        for n_fields in range(1, _MAX_FIELDS)
        if (math.pi * _FINGERPRINT_BITS / n_fields) ** (n_fields / 2) >= n_tiles
    )
    return next(candidates, _MAX_FIELDS)


def _neighbour_cell_offsets(n_fields: int, base: int, distance: int) -> set[int]:
    """Return the id offsets of cells whose popcounts differ by at most ``distance`` in total."""
    if n_fields == 0:
        return {0}
    deltas = range(-distance, distance + 1)
    return {
        delta + base * offset
        for delta in deltas
        for offset in _neighbour_cell_offsets(n_fields - 1, base, distance - abs(delta))
    }


def _build_spanning_forests(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Yield a spanning forest of each batch's matching pairs, so a dense group emits no more edges than nodes."""
    for batch in batches:
        parents: dict[int, int] = {}
        for left_tile, right_tile in zip(*batch.columns):
            left = left_tile.values.to_numpy()
            right = right_tile.values.to_numpy()
            is_match = (
                np.bitwise_count((left[:, None] ^ right).view(np.uint64))
                <= max_distance
            )
            rows, columns = np.divmod(np.flatnonzero(is_match), len(right))
            for src, dst in zip(left[rows].tolist(), right[columns].tolist()):
                if src != dst and (src := _find_root(parents, src)) != (
                    dst := _find_root(parents, dst)
                ):
                    parents[src] = dst
        edges = {
            "src": list(parents),
            "dst": [_find_root(parents, node) for node in parents],
        }
        yield pa.record_batch(
            {name: pa.array(nodes, pa.int64()) for name, nodes in edges.items()}
        )


def _find_root(parents: dict[int, int], node: int) -> int:
    while node in parents:
        parents[node] = parents.get(parents[node], parents[node])
        node = parents[node]
    return node
