"""Test quality metrics against a Python reference, and filtering on synthetic low-quality and labelled documents."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import avg, col, lit

from pricetrail.llm import queries
from pricetrail.llm.quality import (
    assess_quality,
    jensen_shannon_distance,
    filter_quality_documents,
    build_language_references,
)
from pricetrail.workspace import stage
from tests.builders import make_df
from tests.comparison import rows
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_clashing_columns,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


@pytest.fixture(scope="module")
def references(spark):
    return stage(
        build_language_references(
            documents(
                spark,
                [generate_prose(seed, 300) for seed in range(30)] + ["A!! " * 99] * 5,
            )
        )
    )


def compute_reference_counts(text: str) -> tuple:
    words = re.findall(WORD_PATTERN, text)
    lines = [line for line in text.split("\n") if re.search(WORD_PATTERN, line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_indices = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    base_failed = len(words) < 50 or 100 * len(repeated_indices) > 50 * len(words)
    num_symbols = len(re.findall("[#*$%&|<>]", text))
    return (
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_indices),
        base_failed,
    )


def test_counts_match_python_reference(spark, references):
    rng = random.Random(5)
    fragments = ["a", "A", "b|", "😀", " ", " ", "\n", "\r\n"]
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randint(1, 80))) for _ in range(80)
    ]
    boundary_cases = [(49, 0), (50, 0), (45, 15), (44, 15)]
    boundary_texts = [
        " ".join(map(str, [*range(num_distinct), *range(num_repeated)]))
        for num_distinct, num_repeated in boundary_cases
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        *boundary_texts,
        "a a a",
        "a a a a",
        generate_prose(1, 60_000),
        "la di da\n" * 30_000,
    ]
    assessed_df = assess_quality(documents(spark, texts), references)
    assert rows(assessed_df, "doc_id", *COUNT_COLUMNS) == [
        (n, *compute_reference_counts(text or "")) for n, text in enumerate(texts)
    ]
    assert not re.search(
        "Python|Pandas|Arrow",
        assessed_df._jdf.queryExecution().executedPlan().toString(),
    )


def test_plan_has_only_two_full_text_regex_scans(spark, references):
    assessed_df = assess_quality(
        stage(documents(spark, [generate_prose(1, 60)])), references
    )
    plan = assessed_df._jdf.queryExecution().optimizedPlan().toString()
    assert len(re.findall(r"regexp_\w+\(coalesce\(", plan)) == 2


def test_jensen_shannon_distance_from_identical_to_disjoint_distributions(spark):
    large_count = 10.0**15
    cases = [
        ([large_count, large_count], [1.0, 1.0]),
        ([large_count, 0.0], [0.0, 1.0]),
        ([large_count, 0.0], [0.5, 0.5]),
        ([3.0, 2.0], [0.5, 0.5]),
    ]
    cases += [([0.0, 0.0], [0.5, 0.5]), ([1.0, 1.0], None)]
    cases_df = make_df(
        spark,
        "n int, own array<double>, usual array<double>",
        [(n, *case) for n, case in enumerate(cases)],
    )
    actual = rows(
        cases_df.select(
            "n", jensen_shannon_distance(col("own"), col("usual")).alias("distance")
        )
    )
    partial_overlap_distance = math.sqrt(1.5 - 0.75 * math.log2(3))
    assert [distance for _, distance in actual] == pytest.approx(
        [0, 1, partial_overlap_distance, 0, None, None]
    )


def test_language_distance_rejects_low_quality_text_that_passes_count_rules(
    spark, references
):
    words = generate_prose(77, 200).split()
    texts = {
        "clean": " ".join(words),
        "short but clean": " ".join(words[:50]),
        "shouting": " ".join(words).upper(),
        "symbols": "### ".join(words),
        "keywords": " ".join(word for word in words if len(word) > 5),
        "numbers": " ".join(str(number * 37) for number in range(200)),
    }
    filtered_df = filter_quality_documents(
        documents(spark, list(texts.values())), references
    )
    assert [list(texts)[doc_id] for (doc_id,) in rows(filtered_df, "doc_id")] == [
        "clean",
        "short but clean",
    ]


def test_handles_edge_case_rows_and_extra_columns(spark):
    text = generate_prose(3, 80)
    records = (
        [(1, text, "rare", None, None)] * 2
        + [(2, None, "en", "web", 0)]
        + [(None, text, None, "web", 0)] * 20
    )
    docs_df = with_clashing_columns(
        make_df(spark, DOCUMENTS_SCHEMA, records)
    ).withColumn("KEPT", lit("mine"))
    assessed_df = assess_quality(docs_df).selectExpr(
        "doc_id", "kept", "class_distance", "word_distance", "words"
    )
    expected = (
        [(None, True, 0.0, None)] * 20
        + [(1, True, None, None)] * 2
        + [(2, False, None, None)]
    )
    assert rows(assessed_df) == [(*row, "extra") for row in expected]
    filtered_df = filter_quality_documents(docs_df)
    assert (filtered_df.columns, rows(filtered_df, "KEPT")) == (
        docs_df.columns,
        [("mine",)] * 22,
    )
    assert rows(assess_quality(documents(spark, []))) == []


def test_filter_decisions_match_quality_labels(spark, data_dir):
    labelled_df = queries.quality_rules(spark, data_dir).join(
        spark.read.parquet(f"{data_dir}/labels.parquet"), "doc_id"
    )
    pass_rate_by_label = dict(
        rows(
            labelled_df.where("not base_failed")
            .groupBy("quality")
            .agg(avg(col("kept").cast("int")))
        )
    )
    assert pass_rate_by_label[1] >= 0.99 and pass_rate_by_label[0] <= 0.05
