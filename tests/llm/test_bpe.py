"""Test byte-level BPE against the tiktoken library."""

import hashlib
import random

import pytest
import tiktoken
from pyspark.sql.functions import col

from pricetrail.llm import bpe
from pricetrail.llm.queries import encode_with_digests
from pricetrail.llm.vocabulary import read_byte_ranks, get_tokenizer_path
from pricetrail.llm.word_blocks import SPLIT_PATTERN
from tests.builders import make_df
from tests.comparison import rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_clashing_columns,
    make_documents_with_ids,
)

RANKS_FILE = get_tokenizer_path("byte_bpe_50k.tiktoken")


@pytest.mark.parametrize(
    ("name", "memory"), [("byte_bpe_50k", 1 << 20), ("byte_bpe_multi_50k", 500)]
)
def test_encoding_matches_tiktoken_and_round_trips(spark, name, memory):
    rng = random.Random(8)
    path = get_tokenizer_path(f"{name}.tiktoken")
    random_texts = [
        "".join(rng.choices("  \n\t\xa0 'stlé1!東", k=rng.randint(1, 30)))
        for _ in range(300)
    ]
    long_words = [
        "a" * 100_001,
        " " * 700 + "x",
        "=" * 512,
        "".join(rng.choices("etaoinsh", k=20_000)),
    ]
    texts = [*EDGE_CASE_TEXTS, *random_texts, *long_words, generate_prose(1, 30_000)]
    reference_tokenizer = tiktoken.Encoding(
        name,
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=read_byte_ranks(path),
        special_tokens={},
    )

    encoded_df = bpe.encode(
        documents(spark, texts), path, block_bytes=memory, dictionary_bytes=memory
    )
    actual = rows(encoded_df.withColumn("decoded", bpe.decode(col("token_ids"), path)))
    assert actual == [
        (n, reference_tokenizer.encode_ordinary(text or ""), (text or "").encode())
        for n, text in enumerate(texts)
    ]


def test_encode_returns_one_row_per_input_row(spark):
    docs_df = with_clashing_columns(
        make_documents_with_ids(spark, [(1, "the"), (1, "the"), (None, None)])
    )
    assert rows(bpe.encode(docs_df, RANKS_FILE)) == [
        (None, []),
        (1, [1169]),
        (1, [1169]),
    ]
    assert rows(bpe.encode(documents(spark, []), RANKS_FILE)) == []


def test_digests_match_sha256_of_space_separated_ids_and_text(spark):
    def sha256(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    actual = rows(
        encode_with_digests(documents(spark, [None, "the the", "the the"])).drop(
            "token_ids"
        )
    )
    assert actual == [
        (0, 0, sha256(""), sha256("")),
        *((n, 2, sha256("1169 262"), sha256("the the")) for n in (1, 2)),
    ]


def test_decode_skips_invalid_token_ids(spark):
    token_ids_df = make_df(
        spark, "ids array<int>", [(None,), ([-1, 1169, None, 10**6],)]
    )
    assert rows(
        token_ids_df.select(bpe.decode(col("ids"), RANKS_FILE).alias("decoded"))
    ) == [(None,), (b"the",)]


def test_rejects_vocabulary_with_missing_byte_tokens(tmp_path):
    (tmp_path / "short.tiktoken").write_text("YQ== 0\n")
    with pytest.raises(ValueError, match="lacks a piece"):
        read_byte_ranks(str(tmp_path / "short.tiktoken"))
