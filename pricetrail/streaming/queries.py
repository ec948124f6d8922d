"""Streaming queries that each process all available data in one input table, then stop.

Given the ``folder`` of an earlier call, a query resumes from its checkpoint and reads only new files.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from pricetrail.plans.models import silver
from pricetrail.sources.inputs import stream_input
from pricetrail.stores.bronze import BronzeStore
from pricetrail.stores.followers import DownstreamStore, HistoryStore, RecordLowStore
from pricetrail.stores.listings import ListingStore
from pricetrail.streaming import jobs, monitors
from pricetrail.workspace import new_folder


def stream_bronze_ingest(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Stream landing lines into bronze exactly once and return load statistics for each file."""
    folder = folder or new_folder(spark, "stream")
    bronze = BronzeStore(spark, folder)
    jobs.run_available_now(
        jobs.ingest(stream_input(spark, data_dir, "landing_lines"), bronze),
        f"{folder}/checkpoint",
    )
    return bronze.file_accounts()


def stream_listing_prices(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Update the silver listing table from a stream of responses."""
    return _stream_responses_to_silver(
        spark, data_dir, folder or new_folder(spark, "stream"), silver.DETAIL_COLUMNS
    ).read()


def stream_scd_listing_prices(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Update the SCD Type 2 listing history from a stream of responses."""
    folder = folder or new_folder(spark, "stream")
    history = HistoryStore(spark, f"{folder}/versions")
    _stream_responses_to_silver(
        spark, data_dir, folder, silver.TRACKED_COLUMNS, history
    )
    return history.read()


def stream_record_lows(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Maintain an alert for each day a product reached a new all-time low. Late responses correct earlier alerts."""
    folder = folder or new_folder(spark, "stream")
    record_lows = RecordLowStore(spark, f"{folder}/record_lows")
    _stream_responses_to_silver(spark, data_dir, folder, (), record_lows)
    return record_lows.read()


def stream_request_windows(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Count responses, 404s and late loads per endpoint and hour from a stream of responses."""
    hourly_counts = monitors.aggregate_hourly_requests(
        stream_input(spark, data_dir, "api_responses")
    )
    return _publish(
        hourly_counts, monitors.WINDOW_KEYS, folder or new_folder(spark, "stream")
    )


def stream_run_state(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Match start and finish events as they arrive, and flag stuck runs."""
    progress = monitors.aggregate_run_progress(
        stream_input(spark, data_dir, "run_events")
    )
    return monitors.derive_run_states(
        _publish(progress, ["run_id"], folder or new_folder(spark, "stream"))
    )


def _stream_responses_to_silver(
    spark: SparkSession,
    data_dir: str,
    folder: str,
    detail_columns: Sequence[str],
    *downstream: DownstreamStore,
) -> ListingStore:
    listings = ListingStore(spark, f"{folder}/listings", detail_columns)
    responses = stream_input(spark, data_dir, "api_responses")
    jobs.run_available_now(
        jobs.build_silver_writer(responses, listings, downstream),
        f"{folder}/checkpoint",
    )
    return listings


def _publish(aggregate: DataFrame, keys: Sequence[str], folder: str) -> DataFrame:
    sink = monitors.UpdateLog(aggregate.sparkSession, f"{folder}/updates", keys)
    jobs.run_available_now(sink.writer(aggregate), f"{folder}/checkpoint")
    return sink.read()
