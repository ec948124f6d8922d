"""Test content-defined chunking and chunk-based substring deduplication."""

import random
from itertools import groupby, pairwise

import numpy as np

from pricetrail.llm import substring_dedup
from pricetrail.llm.substring_dedup import find_chunk_starts, remove_repeated_passages
from tests.comparison import rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_clashing_columns,
    make_documents_with_ids,
)

RADIUS = 18


def split_into_chunks(text: str) -> list[bytes]:
    data = text.encode()
    return [
        data[start:end]
        for start, end in pairwise(
            [*find_chunk_starts(data, np.array([0]), RADIUS), len(data)]
        )
    ]


def brute_force_substring_dedup(texts: list[str], min_bytes: int) -> list[str]:
    seen_chunks, deduped_texts = set(), []
    for text in texts:
        flagged_chunks, output = [], b""
        for chunk in split_into_chunks(text):
            flagged_chunks.append((chunk.rstrip() in seen_chunks, chunk))
            seen_chunks.add(chunk.rstrip())
        for is_duplicate, run in groupby(flagged_chunks, lambda pair: pair[0]):
            passage = b"".join(chunk for _, chunk in run)
            if not is_duplicate or len(passage) < min_bytes:
                output += passage
            elif output and passage.endswith(b"\n") and not output.endswith(b"\n"):
                output += b"\n"
        deduped_texts.append(output.decode())
    return deduped_texts


def test_gear_hash_matches_rolling_hash_definition():
    data = generate_prose(1, 30).encode()
    rolling_hash = 0
    expected = []
    for byte in data:
        rolling_hash = (
            2 * rolling_hash + int(substring_dedup._GEAR_TABLE[byte])
        ) % 2**16
        expected.append(rolling_hash)
    assert (
        substring_dedup._gear_hashes(np.frombuffer(data, np.uint8)).tolist() == expected
    )


def test_insertion_changes_only_nearby_chunks():
    text = generate_prose(2, 600)
    before = split_into_chunks(text)
    after = split_into_chunks(f"{text[:2000]} inserted words {text[2000:]}")
    assert len(before) > 80 and len({len(chunk) for chunk in before}) > 20
    assert 1 <= len(set(after) - set(before)) <= 4


def test_substring_dedup_matches_brute_force_across_arrow_batches(
    spark, many_slices, settings
):
    rng = random.Random(7)
    cjk_text = "".join(map(chr, rng.choices(range(0x4E00, 0x9000), k=300)))
    shared_passages = [
        generate_prose(seed, rng.randint(5, 80)) for seed in range(6)
    ] + [cjk_text, "ha " * 200]
    texts = [
        rng.choice(" \n").join(
            rng.choices([*shared_passages, generate_prose(100 + n, 40)], k=4)
        )
        for n in range(60)
    ]
    with settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        actual = rows(
            remove_repeated_passages(documents(spark, texts)),
            "doc_id",
            "text",
            "n_removed_bytes",
        )
    expected = enumerate(zip(texts, brute_force_substring_dedup(texts, 120)))
    assert actual == [
        (n, deduped, len(text.encode()) - len(deduped.encode()))
        for n, (text, deduped) in expected
    ]


def test_detects_duplicate_passages_over_fifty_words_without_false_positives(spark):
    texts = [
        f"{generate_prose(1000 + n, 30 + n % 9)} {generate_prose(n % 300, 51)} {generate_prose(2000 + n, 30)}"
        for n in range(600)
    ]
    deduped_df = remove_repeated_passages(
        documents(spark, [*texts, generate_prose(5000, 60_000)])
    )
    assert rows(deduped_df.filter("n_removed_bytes > 0"), "doc_id") == [
        (n,) for n in range(300, 600)
    ]


def test_deduplicates_repeated_words_but_preserves_horizontal_rules(spark):
    runs = [
        f"{word} " * repeats for word in ("ha", "buy now", "é") for repeats in (90, 131)
    ]
    texts = [
        f"{generate_prose(n, 30)} {run}{generate_prose(50 + n, 30)}"
        for n, run in enumerate([*runs, f"{'=' * 400} "])
    ]
    deduped_texts = [
        text
        for _, text in rows(
            remove_repeated_passages(documents(spark, texts)), "doc_id", "text"
        )
    ]
    assert [run in text for run, text in zip(runs, deduped_texts)] == [False] * len(
        runs
    )
    assert all(
        text.startswith(generate_prose(n, 30))
        and text.endswith(generate_prose(50 + n, 30))
        for n, text in enumerate(deduped_texts)
    )
    assert deduped_texts[-1] == texts[-1]


def test_handles_edge_case_rows_and_extra_columns(spark):
    text = generate_prose(3, 60)
    unchanged_rows = [(0, text), (0, text), *enumerate(EDGE_CASE_TEXTS, start=1)]
    deduped_df = remove_repeated_passages(
        with_clashing_columns(
            make_documents_with_ids(spark, [(None, text), *unchanged_rows])
        )
    )
    expected = [(*row, "extra", "extra") for row in [(None, ""), *unchanged_rows]]
    assert rows(deduped_df, "doc_id", "text", "start", "row") == expected
    assert rows(remove_repeated_passages(documents(spark, [None])), "text") == [(None,)]
    assert rows(remove_repeated_passages(documents(spark, []))) == []
