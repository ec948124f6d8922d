"""Stateful streaming aggregations, kept in Spark's state store and published to a table.

They have no watermark, because responses can arrive weeks late and must still be counted. State is one small
row per endpoint and hour, or per run. It is never evicted, so it is kept in RocksDB rather than on the heap.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    window,
)
from pyspark.sql.streaming import DataStreamWriter

from pricetrail.functions.times import hours_between
from pricetrail.operators.picking import latest_per_key
from pricetrail.plans.operations.runs import RUNNING
from pricetrail.sources import payloads
from pricetrail.sources.table import Table
from pricetrail.stores.runlog import FINISH, START

WINDOW_KEYS = ("window_start", "endpoint")
LATE_AFTER_HOURS = 1
STUCK_AFTER_HOURS = 1

_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


class UpdateLog:
    """A streaming aggregation sink: each micro-batch appends its updated rows, and reads return the latest per key.

    The table is compacted to drop superseded rows whenever ``compact_after`` micro-batches have accumulated.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        compact_after: int = 100,
    ):
        self.table = Table(spark, path)
        self._keys = keys
        self._compact_after = compact_after

    def writer(self, aggregate: DataFrame) -> DataStreamWriter:
        """Build an update-mode writer for ``aggregate``.

        Spark reads the state store provider from the session config, so RocksDB is set there unless a provider
        is already configured.
        """
        conf = aggregate.sparkSession.conf
        conf.set(_STATE_STORE, conf.get(_STATE_STORE, None) or _ROCKSDB)
        return aggregate.writeStream.outputMode("update").foreachBatch(self._append)

    def read(self) -> DataFrame:
        return self._newest().drop("batch_id")

    def _newest(self) -> DataFrame:
        """Return the latest row per key, which also removes duplicates left by a replayed micro-batch."""
        return latest_per_key(self.table.read(), self._keys, ["batch_id"])

    def _append(self, updates: DataFrame, batch_id: int) -> None:
        self.table.append(updates.withColumn("batch_id", lit(batch_id).cast("long")))
        if len(self.table.version().folders) >= self._compact_after:
            self.table.overwrite(self._newest())


def aggregate_hourly_requests(responses: DataFrame) -> DataFrame:
    """Count responses, 404s and late loads per endpoint in hourly tumbling windows on ``fetched_at``."""
    return (
        responses.groupBy(window("fetched_at", "1 hour"), "endpoint")
        .agg(
            count("*").alias("responses"),
            count_if(col("status") == payloads.NOT_FOUND).alias("not_found"),
            count_if(hours_between("fetched_at", "loaded_at") > LATE_AFTER_HOURS).alias(
                "late"
            ),
            F.max("loaded_at").alias("last_loaded_at"),
        )
        .select(col("window.start").alias("window_start"), "*")
        .drop("window")
    )


def aggregate_run_progress(events: DataFrame) -> DataFrame:
    """Return each run's earliest start time, latest finish event and latest event time."""
    event_type = col("kind")
    return events.groupBy("run_id").agg(
        F.min(when(event_type == START, col("event_at"))).alias("started_at"),
        F.max(
            when(event_type == FINISH, struct("event_at", "event_id", "status"))
        ).alias("finish"),
        F.max("event_at").alias("last_event_at"),
    )


def derive_run_states(progress: DataFrame) -> DataFrame:
    """Derive each run's state from the stored output of :func:`aggregate_run_progress`.

    A run can become stuck without receiving an event, as the stream's maximum event time advances. The state is
    therefore computed at read time, and a late finish event still clears it.
    """
    max_event_time = progress.agg(F.max("last_event_at")).scalar()
    state = (
        when(isnull("started_at"), "orphan")
        .when(isnotnull("finish"), col("finish.status"))
        .when(hours_between("started_at", max_event_time) > STUCK_AFTER_HOURS, "stuck")
        .otherwise(RUNNING)
    )
    return progress.filter("started_at is not null or finish is not null").select(
        "run_id",
        "started_at",
        col("finish.event_at").alias("finished_at"),
        state.alias("state"),
    )
