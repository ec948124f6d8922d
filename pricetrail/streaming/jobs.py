"""Streaming job definitions. Each returns a writer; the caller sets the checkpoint location and trigger.

Spark replays the last micro-batch after a restart. Every sink here commits atomically and is idempotent, so
rows are neither lost nor duplicated.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from pricetrail.stores.bronze import BronzeStore
from pricetrail.stores.followers import DownstreamStore, merge_responses
from pricetrail.stores.listings import ListingStore


def ingest(lines: DataFrame, bronze: BronzeStore) -> DataStreamWriter:
    """Build a writer that loads landing lines. Bronze deduplicates on write, so no streaming state accumulates."""
    return lines.writeStream.foreachBatch(lambda batch, _: bronze.ingest(batch))


def build_silver_writer(
    responses: DataFrame,
    listings: ListingStore,
    downstream: Sequence[DownstreamStore] = (),
) -> DataStreamWriter:
    """Build a writer that keeps silver and its downstream stores equal to a batch run over all responses so far."""
    return responses.writeStream.foreachBatch(
        lambda batch, _: merge_responses(batch, listings, downstream)
    )


def run_available_now(writer: DataStreamWriter, checkpoint_dir: str) -> None:
    """Process all data that has arrived since the last checkpoint in ``checkpoint_dir``, then stop."""
    writer.option("checkpointLocation", checkpoint_dir).trigger(
        availableNow=True
    ).start().awaitTermination()
