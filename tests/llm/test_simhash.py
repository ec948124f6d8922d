"""Test SimHash near-duplicate groups against a brute-force pairwise comparison."""

import random
import re
import string
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from pricetrail.llm.simhash import (
    build_near_duplicate_edges,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from pricetrail.shipping import ship_library
from tests.builders import make_df
from tests.comparison import rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_clashing_columns,
    make_documents_with_ids,
)

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def plain_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWERCASE_TABLE)
    )
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def label_connected_components(
    num_nodes: int, edges: list[tuple[int, int]]
) -> list[int]:
    labels = list(range(num_nodes))
    for src, dst in edges:
        min_label, max_label = sorted((labels[src], labels[dst]))
        labels = [min_label if label == max_label else label for label in labels]
    return labels


def find_pairs_within_hamming_distance(
    fingerprints: list[int], max_distance: int
) -> list[tuple[int, int]]:
    pairs = combinations(enumerate(fingerprints), 2)
    return [
        (i, j)
        for (i, a), (j, b) in pairs
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


@pytest.mark.parametrize(("distance", "tile_size"), [(2, 512), (2, 1), (3, 8), (0, 4)])
def test_tiled_comparison_yields_same_components_as_brute_force(
    spark, many_slices, distance, tile_size
):
    rng, fingerprints = random.Random(9), {0, 1, 2**64 - 1, 2**63 - 2}
    for _ in range(80):
        value = rng.getrandbits(64)
        for _ in range(8):
            fingerprints.add(
                value := value
                ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
            )
    fingerprints = [value - (value >> 63 << 64) for value in fingerprints]
    ship_library(spark)
    edge_rows = rows(
        build_near_duplicate_edges(
            make_df(spark, "fingerprint long", [(value,) for value in fingerprints]),
            distance,
            tile_size,
        )
    )
    edges = [
        (fingerprints.index(src), fingerprints.index(dst)) for src, dst in edge_rows
    ]
    assert label_connected_components(
        len(fingerprints), edges
    ) == label_connected_components(
        len(fingerprints), find_pairs_within_hamming_distance(fingerprints, distance)
    )


def test_fingerprints_and_groups_match_brute_force(spark):
    near_duplicates = [
        f"{generate_prose(n % 4, 900)} {generate_prose(50 + n, n // 4)}"
        for n in range(40)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "ONE  TWO",
        "Àb",
        "àb",
        *near_duplicates,
        near_duplicates[0].upper(),
        generate_prose(9, 70_000),
    ]
    fingerprints = list(map(plain_simhash, texts))
    groups = label_connected_components(
        len(texts), find_pairs_within_hamming_distance(fingerprints, 2)
    )
    assert len(set(groups)) < len(set(fingerprints))
    expected = [(n, f"{fingerprints[n]:016x}", groups[n]) for n in range(len(texts))]
    assert rows(find_near_duplicate_groups(documents(spark, texts))) == expected


def test_handles_edge_case_rows_and_extra_columns(spark):
    pairs = [
        (None, "a b c"),
        (4, "A b c"),
        (4, "A b c"),
        (None, "alone"),
        (8, None),
        (7, " "),
    ]
    docs_df = with_clashing_columns(make_documents_with_ids(spark, pairs))
    groups = rows(find_near_duplicate_groups(docs_df), "doc_id", "component_id")
    assert groups == [(None, None), (None, 4), (4, 4), (4, 4), (7, 7), (8, 7)]
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert rows(deduped_df, "doc_id", "text") == [
        (None, "alone"),
        (4, "A b c"),
        (7, " "),
    ]


def test_empty_input_returns_no_groups(spark):
    assert rows(find_near_duplicate_groups(documents(spark, []))) == []
