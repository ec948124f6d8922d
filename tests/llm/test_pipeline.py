"""Test that each pipeline stage is applied to the full output of the previous stage."""

import pytest
from pyspark.sql.functions import sha2

import corpus_pipeline
from pricetrail.workspace import stage
from tests.builders import make_df
from tests.comparison import rows
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    documents,
    generate_prose,
    with_clashing_columns,
)

NOTICE = "This text was made up for the test."


def test_stages_remove_injected_low_quality_and_duplicate_documents(spark):
    texts = {n: f"{generate_prose(n, 400)}\n{NOTICE}" for n in range(60)}
    injected_texts = {
        100: texts[1].upper(),
        101: None,
        102: texts[2],
        103: f"{generate_prose(3, 400).lower()} {NOTICE}",
    }
    texts[3] = f"{generate_prose(3, 400)} {NOTICE}"
    records = [
        (n, text, "en", f"src{n % 2 * 10}", len(text or ""))
        for n, text in (texts | injected_texts).items()
    ]
    docs_df = with_clashing_columns(make_df(spark, DOCUMENTS_SCHEMA, records))
    results = []
    for _, run_stage in corpus_pipeline.STAGES:
        results.append(
            stage(run_stage(spark, results[-1] if results else docs_df, "unused"))
        )
    assert all(result.dtypes == docs_df.dtypes for result in results[:-1])

    quality_filtered, line_deduped, near_deduped, mixed = (
        dict(rows(result, "doc_id", "text")) for result in results[:-1]
    )
    assert quality_filtered.keys() == {*texts, 102, 103}
    assert line_deduped.keys() == {*texts, 103}
    assert (line_deduped[0], line_deduped[1]) == (texts[0], generate_prose(1, 400))
    assert results[1].filter("n_chars != length(text)").isEmpty()
    assert near_deduped.keys() == texts.keys()
    assert (
        mixed.items() < near_deduped.items()
        and 48 <= len(mixed) == results[3].count() <= 50
    )
    assert rows(results[-1], "doc_id", "decoded_sha256") == rows(
        results[3].select("doc_id", sha2("text", 256))
    )


@pytest.mark.parametrize(("place", "kept"), [(0, 2), (1, 4), (2, 2), (3, 2), (4, 4)])
def test_each_stage_handles_nulls_and_duplicate_rows(spark, place, kept):
    records = [
        (None, None, None, None, None),
        (1, "", "en", "src0", 0),
        *[(2, generate_prose(1, 5000), None, None, None)] * 2,
    ]
    _, run_stage = corpus_pipeline.STAGES[place]
    assert (
        len(rows(run_stage(spark, make_df(spark, DOCUMENTS_SCHEMA, records), "unused")))
        == kept
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert rows(corpus_pipeline.run(spark, str(tmp_path))) == []
