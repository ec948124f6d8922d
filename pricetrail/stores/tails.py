"""A merge-on-read table of rows by product and date, where each batch replaces the recent rows of a few products."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, trunc

from pricetrail.sources.table import PartitionFilter, Table, build_start_date_filter

# Partition for the tombstones that mark replaced tails. Its name sorts after every date.
_NOTES = "replaced"


class TailTable:
    """A table whose rows have a ``product_id`` and a ``horizon``: the last date whose data can still change the row.

    A product's tail is its rows with a horizon on or after a given date. Replacing tails appends the new rows and
    one range tombstone per product, so write cost scales with the batch size. Reads filter out superseded rows,
    and the affected week partitions are compacted after ``compact_after`` batches.
    """

    def __init__(self, spark: SparkSession, path: str, compact_after: int = 32):
        self.table = Table(spark, path, ["week"])
        self._compact_after = compact_after

    def read(self, since: date = date.min) -> DataFrame:
        """Return the current rows with a horizon on or after ``since``."""
        week_filter = _build_start_week_filter(since)
        df = self.table.read(
            lambda partition: week_filter(partition) and partition["week"] != _NOTES
        )
        if self._batches():
            tombstones = (
                self._notes()
                .groupBy("product_id")
                .agg(expr("collect_list(struct(batch, horizon)) as notes"))
            )
            is_superseded = (
                "exists(notes, note -> note.batch > batch and note.horizon <= horizon)"
            )
            df = df.join(tombstones, "product_id", "left").filter(
                f"notes is null or not {is_superseded}"
            )
        return df.filter(expr(f"horizon >= date'{since}'")).drop(
            "notes", "batch", "week"
        )

    def overwrite(self, df: DataFrame) -> None:
        self.table.overwrite(self._stored(df))

    def replace_tails(self, start_dates: DataFrame, new_rows: DataFrame) -> None:
        """Replace the tail of each ``product_id`` in ``start_dates``, from its ``since`` date, with ``new_rows``."""
        tombstones = start_dates.select(
            "product_id", col("since").alias("horizon"), lit(_NOTES).alias("week")
        )
        changes = self._stored(new_rows).unionByName(
            tombstones, allowMissingColumns=True
        )
        self.table.append(
            changes.withColumn("batch", lit(self.table.version().number).cast("long"))
        )
        if self._batches() >= self._compact_after:
            self.compact()

    def compact(self) -> None:
        if self._batches():
            start_week = self._notes().agg(trunc(F.min("horizon"), "week")).first()[0]
            self.table.replace_partitions(
                self._stored(self.read(start_week)),
                _build_start_week_filter(start_week),
            )

    def _batches(self) -> int:
        return self.table.partitions().count({"week": _NOTES})

    def _notes(self) -> DataFrame:
        return self.table.read(lambda partition: partition["week"] == _NOTES)

    @staticmethod
    def _stored(df: DataFrame) -> DataFrame:
        return df.selectExpr(
            "*", "0L as batch", "string(trunc(horizon, 'week')) as week"
        )


def _build_start_week_filter(start_date: date) -> PartitionFilter:
    return build_start_date_filter(
        "week", start_date - timedelta(days=start_date.weekday())
    )
