"""Test token budgets against hand-computed allocations, and sampling against a sequential scan of each epoch."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from pricetrail.llm import frames
from pricetrail.llm.mixing import (
    ANY,
    LEVELS,
    Mixture,
    allocate_leaf_budgets,
    sample_mixture,
)
from tests.builders import make_df
from tests.comparison import rows
from tests.llm.corpus import DOCUMENTS_SCHEMA, documents, with_clashing_columns

LEAVES_SCHEMA = "domain string, lang string, source string, tokens long"
TREE = [
    ("web", "en", "a", 10),
    ("web", "en", "b", 1000),
    ("web", "de", "c", 40),
    ("books", "en", "d", 1000),
]


@pytest.mark.parametrize(
    ("mixture", "expected"),
    [
        (Mixture(tokens=80), {"a": 10, "b": 10, "c": 20, "d": 40}),
        (Mixture(tokens=160), {"a": 10, "b": 30, "c": 40, "d": 80}),
        (Mixture(tokens=400), {"a": 10, "b": 150, "c": 40, "d": 200}),
        (Mixture(tokens=400, max_epochs=3), {"a": 30, "b": 70, "c": 100, "d": 200}),
        (Mixture({("web",): 9}, tokens=1500), {"a": 10, "b": 1000, "c": 40, "d": 450}),
        (
            Mixture({(ANY, "en"): 0, ("web", "en"): 3}, tokens=41),
            {"a": 10, "b": 21, "c": 10},
        ),
        (Mixture(share=5), {"a": 10, "b": 1000, "c": 40, "d": 1000}),
    ],
)
def test_reallocates_shortfall_to_siblings_before_ancestors(spark, mixture, expected):
    assert (
        dict(
            rows(
                allocate_leaf_budgets(make_df(spark, LEAVES_SCHEMA, TREE), mixture),
                "source",
                "budget",
            )
        )
        == expected
    )


def test_budgets_sum_exactly_to_target_at_large_scale(spark):
    rng = random.Random(4)
    leaves = [
        (f"d{n % 3}", f"l{n % 7}", f"s{n}", rng.randint(1, 10 ** rng.randint(1, 14)))
        for n in range(200)
    ]
    mixture = Mixture({("d0",): 0.1, (ANY, "l3"): 1 / 3}, tokens=10**14 + 1)
    budgets = dict(
        rows(
            allocate_leaf_budgets(make_df(spark, LEAVES_SCHEMA, leaves), mixture),
            "source",
            "budget",
        )
    )
    assert sum(budgets.values()) == mixture.tokens
    assert all(0 <= budgets[source] <= tokens for *_, source, tokens in leaves)


@pytest.mark.parametrize("broadcast_bytes", [frames.BROADCAST_BYTES, 0])
def test_samples_each_leaf_in_seeded_epoch_order_until_budget_is_met(
    spark, many_slices, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(frames, "BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(4)
    leaf_paths = [("web", "en", "hot")] * 8 + [
        ("web", "de", "small"),
        ("web", None, None),
        (None, "en", "small"),
    ]
    records = [
        (n, "word " * rng.randint(1, 30), *rng.choice(leaf_paths)) for n in range(500)
    ]
    docs_df = make_df(
        spark,
        "doc_id long, text string, domain string, lang string, source string",
        records,
    )
    mixture = Mixture({("web",): 4}, share=0.9, max_epochs=3, seed=7)

    tokens_by_leaf = Counter()
    for _, text, *leaf in records:
        tokens_by_leaf[*leaf] += len(text.split())
    budgets = rows(
        allocate_leaf_budgets(
            make_df(
                spark,
                LEAVES_SCHEMA,
                [(*leaf, num_tokens) for leaf, num_tokens in tokens_by_leaf.items()],
            ),
            mixture,
        )
    )
    sort_keys_expr = "transform(sequence(0, 2), epoch -> shiftrightunsigned(xxhash64(7, epoch, doc_id, xxhash64(text)), 1))"
    candidates_df = docs_df.selectExpr(
        f"posexplode({sort_keys_expr})", "doc_id", "length(text) div 5", *LEVELS
    )
    remaining_budgets = {tuple(leaf): budget for *leaf, budget in budgets}
    expected = []
    for epoch, _, doc_id, num_tokens, *leaf in rows(candidates_df):
        if remaining_budgets[*leaf] > 0:
            remaining_budgets[*leaf] -= num_tokens
            expected.append((doc_id, epoch, num_tokens))

    assert {epoch for _, epoch, _ in expected} == {0, 1, 2}
    assert rows(
        sample_mixture(docs_df, mixture), "doc_id", "epoch", "n_tokens"
    ) == sorted(expected)


def test_handles_edge_case_rows_and_extra_columns(spark):
    records = [(None, "a b", None, None, None)] * 2 + [
        (1, None, "en", "x", 0),
        (2, " ", "en", "x", 1),
    ]
    records.append((3, "long " * 100_000, "en", "x", 0))
    docs_df = with_clashing_columns(
        make_df(spark, DOCUMENTS_SCHEMA, records)
    ).withColumn("epoch", lit("mine"))
    sampled_rows = rows(
        sample_mixture(docs_df, Mixture(tokens=2), lit("all")),
        "doc_id",
        "n_tokens",
        "epoch",
        "budget",
    )
    assert sampled_rows == [
        (None, 2, 0, "extra"),
        (None, 2, 0, "extra"),
        (3, 100_000, 0, "extra"),
    ]
    assert rows(sample_mixture(documents(spark, []), Mixture(), lit("all"))) == []


@pytest.mark.parametrize(
    "settings",
    [{"weights": {("web",): -1}}, {"weights": {"web": 1}}, {"max_epochs": 0}],
)
def test_rejects_invalid_mixture_settings(settings):
    with pytest.raises(ValueError):
        Mixture(**settings)
