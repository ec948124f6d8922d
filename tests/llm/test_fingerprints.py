"""Test that fingerprint collision rates approximate generalised Jaccard similarity."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr

from pricetrail.llm.fingerprints import fingerprint_documents, fingerprint_similarity
from tests.comparison import rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_clashing_columns,
    make_documents_with_ids,
)

SLOTS = 64


def jaccard(left: str, right: str) -> float:
    left = Counter(left.lower().split())
    right = Counter(right.lower().split())
    return (left & right).total() / (left | right).total()


def test_collision_rate_approximates_generalised_jaccard_similarity(spark):
    rng = random.Random(10)

    def make_text(trial: int, term_counts: list[int]) -> str:
        return " ".join(
            f"w{trial}x{term} " * count for term, count in enumerate(term_counts)
        )

    count_pairs = [
        ([1], [4]),
        ([3, 1], [1, 3]),
        ([200, 1, 1], [150, 0, 9]),
        ([1] * 900, [1] * 600),
        ([1, 0], [0, 1]),
    ]
    count_pairs.append(tuple([rng.randint(0, 6) for _ in range(300)] for _ in range(2)))
    trials = 100
    texts = [
        make_text(trial, term_counts)
        for count_pair in count_pairs
        for trial in range(trials)
        for term_counts in count_pair
    ]
    pairs_df = (
        fingerprint_documents(documents(spark, texts))
        .groupBy(expr("doc_id div 2 as pair"))
        .agg(F.min("fingerprint").alias("first"), F.max("fingerprint").alias("second"))
    )
    rates_df = pairs_df.groupBy(expr(f"pair div {trials}")).agg(
        avg(fingerprint_similarity(col("first"), col("second")))
    )
    for (_, rate), count_pair in zip(rows(rates_df), count_pairs, strict=True):
        expected = jaccard(*(make_text(0, term_counts) for term_counts in count_pair))
        assert rate == pytest.approx(
            expected,
            abs=4 * math.sqrt(expected * (1 - expected) / (trials * SLOTS)) + 1e-3,
        )


def test_fingerprints_ignore_case_and_word_order_and_do_not_truncate_long_texts(spark):
    prefix = generate_prose(1, 20_000)
    texts = [
        *EDGE_CASE_TEXTS,
        "two\nONE",
        f"{prefix} {'early ' * 60_000}",
        f"{prefix} {'late ' * 60_000}",
    ]
    fingerprints = dict(
        zip(
            texts,
            (
                fingerprint
                for _, fingerprint in rows(
                    fingerprint_documents(documents(spark, texts))
                )
            ),
        )
    )
    assert all(
        re.fullmatch(f"[0-9a-f]{{{4 * SLOTS}}}", fingerprint)
        for fingerprint in fingerprints.values()
    )
    assert {fingerprints[blank] for blank in (None, "", " ", "\n\n")} == {
        "0000" * SLOTS
    }
    assert fingerprints["One two"] == fingerprints["two\nONE"] != fingerprints["one"]
    assert (
        sum(
            map(
                str.__eq__,
                *(re.findall("....", fingerprints[text]) for text in texts[-2:]),
            )
        )
        < SLOTS / 3
    )


def test_handles_edge_case_rows_and_extra_columns_without_python_udfs(spark):
    docs_df = with_clashing_columns(
        make_documents_with_ids(spark, [(1, "a"), (1, "a"), (1, "b"), (None, "a")])
    )
    fingerprints_df = fingerprint_documents(docs_df, ["doc_id", "term"], slots=2)
    assert rows(fingerprints_df, "doc_id", "term") == [
        (None, "extra"),
        (1, "extra"),
        (1, "extra"),
    ]
    assert not re.search(
        "Python|Pandas|Arrow",
        fingerprints_df._jdf.queryExecution().executedPlan().toString(),
    )
    assert rows(fingerprint_documents(documents(spark, []), slots=2)) == []
