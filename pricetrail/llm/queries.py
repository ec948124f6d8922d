"""Queries that run each corpus operator with production settings on a full table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    length,
    lit,
    sha2,
    size,
    substring,
    when,
)

from pricetrail.functions.binding import let
from pricetrail.llm import bpe
from pricetrail.llm.html_extraction import extract_main_text
from pricetrail.llm.line_dedup import remove_repeated_lines
from pricetrail.llm.mixing import ANY, Mixture, sample_mixture
from pricetrail.llm.quality import assess_quality
from pricetrail.llm.simhash import find_near_duplicate_groups
from pricetrail.llm.substring_dedup import remove_repeated_passages
from pricetrail.llm.token_counts import count_tokens
from pricetrail.llm.vocabulary import get_tokenizer_path
from pricetrail.llm.warc_reader import read_index, read_records, resolve_revisits
from pricetrail.llm.warc_writer import write_archives
from pricetrail.workspace import new_folder

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
}

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_RANKS = "byte_bpe_50k.tiktoken"
CONTEXT_TOKENS = 4096

# The sources in each domain, and the training mixture. Unlisted sources map to the domain "other".
DOMAIN_SOURCES = {
    "web": [f"src{number}" for number in range(10)],
    "news": [f"src{number}" for number in range(10, 16)],
    "books": [f"src{number}" for number in range(16, 20)],
}
TRAINING_MIXTURE = Mixture(
    weights={
        ("web",): 9,
        ("news",): 6,
        ("books",): 5,
        (ANY, "en"): 10,
        (ANY, "de"): 4,
        (ANY, "fr"): 3,
        (ANY, "es"): 3,
    },
    share=0.8,
    max_epochs=2,
    seed=1,
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def source_domain() -> Column:
    """Map each row's ``source`` to its domain."""
    domain_cases = [
        when(col("source").isin(sources), domain)
        for domain, sources in DOMAIN_SOURCES.items()
    ]
    return coalesce(*domain_cases, lit("other"))


def encode_with_digests(docs: DataFrame) -> DataFrame:
    """Encode each row as ``token_ids``, with checksums of the ids and of the decoded bytes."""
    ranks_path = get_tokenizer_path(BYTE_RANKS)
    ids = col("token_ids")
    # to_json formats numbers faster than a cast to string, and binary lets us slice off the brackets without a scan.
    bracketed_ids = expr("binary(replace(to_json(token_ids), ',', ' '))")
    serialized_ids = let(
        bracketed_ids, lambda data: substring(data, 2, length(data) - 2)
    )
    return bpe.encode(docs, ranks_path).select(
        "doc_id",
        size(ids).cast("long").alias("n_tokens"),
        sha2(serialized_ids, 256).alias("ids_sha256"),
        sha2(bpe.decode(ids, ranks_path), 256).alias("decoded_sha256"),
        ids,
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents that exceed the context window."""
    counts = count_tokens(
        read_table(spark, data_dir, "documents"), get_tokenizer_path(PIECE_MODEL)
    )
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate repeated runs of lines, keeping the first occurrence, and report what was removed."""
    return remove_repeated_lines(read_table(spark, data_dir, "documents"))


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC archives in the shared directory, then read back the record for each page."""
    archives = write_archives(
        read_table(spark, data_dir, "pages"), new_folder(spark, "archives")
    )
    return resolve_revisits(read_records(read_index(archives)))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample documents for the training mixture, returning one row each time a document is sampled."""
    return sample_mixture(
        read_table(spark, data_dir, "documents"), TRAINING_MIXTURE, source_domain()
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the filters."""
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    assessed = assess_quality(read_table(spark, data_dir, "documents"))
    return assessed.select(
        "doc_id",
        *count_columns,
        "base_failed",
        "kept",
        "class_distance",
        "word_distance",
    )


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    return extract_main_text(read_table(spark, data_dir, "pages"))


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate repeated passages, keeping the first occurrence, and report what was removed."""
    return remove_repeated_passages(read_table(spark, data_dir, "documents"))


def byte_bpe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with checksums of its token ids and decoded bytes."""
    return encode_with_digests(read_table(spark, data_dir, "documents")).drop(
        "token_ids"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    return find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
