"""Convert raw documents to token ids: quality filtering, line and near-duplicate removal, mixing, and encoding.

Each stage consumes the full output of the previous one. Its result is written to the shared folder as Parquet and
read back, so losing an executor only reruns tasks of the current stage. Nulls, duplicate rows, long texts and empty
tables are handled as documented by each operator; extra columns pass through all stages but the last.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pricetrail.llm.frames import (
    WORD_PATTERN,
    pack_rows,
    unpack_rows,
    unpack_rows_with_text,
)
from pricetrail.llm.line_dedup import remove_repeated_lines
from pricetrail.llm.mixing import sample_mixture
from pricetrail.llm.quality import filter_quality_documents
from pricetrail.llm.queries import (
    TRAINING_MIXTURE,
    encode_with_digests,
    read_table,
    source_domain,
)
from pricetrail.llm.simhash import drop_near_duplicates
from pricetrail.workspace import stage


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive, or atypical for their language."""
    return filter_quality_documents(docs)


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first occurrence of each repeated line, and drop documents left with no words as a result."""
    cleaned = remove_repeated_lines(pack_rows(docs, "doc_id", "text"))
    return unpack_rows_with_text(
        cleaned.filter((col("n_removed_lines") == 0) | col("text").rlike(WORD_PATTERN)),
        col("text"),
    )


def dedup_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each cluster of SimHash near-duplicates."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the training mixture from a single epoch, so no duplicates are added and ``doc_id`` stays unique."""
    packed = pack_rows(docs, "doc_id", "text", "lang", "source")
    return unpack_rows(
        sample_mixture(packed, replace(TRAINING_MIXTURE, max_epochs=1), source_domain())
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as token ids, with checksums for downstream verification."""
    return encode_with_digests(docs)


STAGES = [
    ("quality_rules", filter_by_quality),
    ("line_dedup", dedup_lines),
    ("simhash_near_dedup", dedup_near_copies),
    ("source_mixture", mix_sources),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, step in STAGES:
        docs = stage(step(spark, docs, sf_dir))
    return docs
