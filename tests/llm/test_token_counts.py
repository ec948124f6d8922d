"""Test token counts against the sentencepiece library."""

import random

import numpy as np
import pytest
import sentencepiece

from pricetrail.llm import transducer
from pricetrail.llm.token_counts import count_tokens
from pricetrail.llm.vocabulary import read_piece_ranks, get_tokenizer_path
from tests.comparison import rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_clashing_columns,
    make_documents_with_ids,
)

MODEL = get_tokenizer_path("piece_bpe_32k.model")
REFERENCE_TOKENIZER = sentencepiece.SentencePieceProcessor(model_file=MODEL)


@pytest.mark.parametrize("chunk_chars", [3, 256])
def test_counts_match_sentencepiece_regardless_of_chunk_boundaries(spark, chunk_chars):
    rng = random.Random(1)
    random_texts = [
        "".join(rng.choices("  \r\n-=*;)tehnié▁東😀", k=rng.randint(1, 60)))
        for _ in range(200)
    ]
    non_synchronising_texts = [
        "a" * 5001,
        "x" + " " * 3000 + "y",
        "-" * 2047,
        "ab" * 1500,
        "z" * 255,
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        *non_synchronising_texts,
        generate_prose(2, 40_000),
    ]
    expected = [
        (n, len((text or "").encode()), len(REFERENCE_TOKENIZER.encode(text or "")))
        for n, text in enumerate(texts)
    ]
    assert rows(count_tokens(documents(spark, texts), MODEL, chunk_chars)) == expected


def test_count_tokens_returns_one_row_per_input_row(spark):
    docs_df = with_clashing_columns(
        make_documents_with_ids(spark, [(1, "the"), (1, "the"), (None, None)])
    )
    assert rows(count_tokens(docs_df, MODEL)) == [(None, 0, 0), (1, 3, 1), (1, 3, 1)]
    assert rows(count_tokens(documents(spark, []), MODEL)) == []


def test_transducer_counts_correctly_after_table_resize_and_reset(monkeypatch):
    monkeypatch.setattr(transducer, "_SLOT_BITS", 3)
    counting_transducer = transducer.CountingTransducer(read_piece_ranks(MODEL))
    text = generate_prose(3, 200)
    for _ in range(2):
        state = np.array([transducer.START_STATE])
        num_tokens = 0
        for symbol in [*map(ord, f" {text}"), transducer.END_OF_TEXT]:
            state, emitted = counting_transducer.step(state, np.array([symbol]))
            num_tokens += emitted[0]
        assert (num_tokens, state[0]) == (
            len(REFERENCE_TOKENIZER.encode(text)),
            transducer.START_STATE,
        )
        counting_transducer.trim(max_states=10)
