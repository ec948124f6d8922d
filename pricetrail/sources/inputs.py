"""Input table schemas and readers. Each table is ``<data_dir>/<table_name>.parquet``, a file or a directory."""

from pyspark.sql import DataFrame, SparkSession

# Streams process a backlog in micro-batches of this size, so a restart reprocesses at most one batch.
BATCH_BYTES = 256 << 30

_RUN_OUTCOME_SCHEMA = """duration_s decimal(10,1), status string, discovery boolean, products int,
    products_with_sellers int, products_without_sellers int, listings int, http string, error string,
    triggered_by string"""

SCHEMAS = {
    "api_responses": """id bigint, run_id string, snapshot_date date, endpoint string, path string,
        params string, status smallint, product_id string, fetched_at timestamp, payload string,
        loaded_at timestamp""",
    "landing_lines": "file_name string, line_no int, line_text string",
    "extract_runs": f"run_id string, started_at timestamp, finished_at timestamp, {_RUN_OUTCOME_SCHEMA}",
    "run_events": f"event_id bigint, run_id string, kind string, event_at timestamp, {_RUN_OUTCOME_SCHEMA}",
    "watchlists": "watchlist_id bigint, body string",
    "watchlist_searches": """entry_id bigint, watchlist_id bigint, name string, query_text string,
        domain_id string, max_products int, include_regex string, exclude_regex string""",
    "watchlist_pins": "pin_id bigint, watchlist_id bigint, url string, product_ref string, group_name string",
    "seller_probes": "product_id string, status smallint, fetched_at timestamp",
    "tracked_products": """product_id string, name string, domain_id string, search string,
        refreshed_at timestamp, watchlist_fingerprint string, watchlist_id bigint""",
    "archived_versions": """product_id string, item_id string, version_n bigint, price decimal(14,2),
        valid_from date, valid_to date, is_current boolean""",
    "price_lookups": "lookup_id bigint, product_id string, item_id string, as_of_date date",
    "usd_rates": "rate_date date, ars_per_usd decimal(12,4), published_at timestamp",
}


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def stream_input(
    spark: SparkSession, data_dir: str, table_name: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Read an input table as a streaming file source."""
    reader = spark.readStream.schema(SCHEMAS[table_name]).option(
        "maxBytesPerTrigger", batch_bytes
    )
    # The file source rejects a literal path to a single file, but accepts a glob that matches it.
    return reader.parquet(f"{data_dir}/{{{table_name}.parquet}}")
