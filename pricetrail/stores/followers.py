"""Tables downstream of the silver listing table that recompute only what a batch of responses can affect."""

from collections.abc import Sequence
from datetime import date
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    lead,
    lit,
    struct,
    zeroifnull,
)

from pricetrail.operators.picking import first_per_key
from pricetrail.plans.models import silver
from pricetrail.sources.table import Table
from pricetrail.stores.listings import ListingStore
from pricetrail.stores.tails import TailTable
from pricetrail.workspace import held


class DownstreamStore(Protocol):
    table: Table

    def rebuild(self, daily_listings: DataFrame) -> None:
        """Run a full refresh from all daily listings."""

    def redo(
        self, start_dates: DataFrame, min_date: date, daily_listings: DataFrame
    ) -> None:
        """Recompute each product in ``start_dates`` from its ``since`` date, given its listings from that date on."""


def merge_responses(
    responses: DataFrame,
    listings: ListingStore,
    downstream: Sequence[DownstreamStore] = (),
) -> None:
    """Merge one batch of responses into silver and update the downstream stores.

    The recompute range depends only on the batch, not on what it changed in silver. A batch replayed after
    a failure between the two commits therefore still updates the downstream stores.
    """
    listings.merge(responses)
    affected = (
        silver.filter_price_responses(responses)
        .groupBy("product_id")
        .agg(F.min("snapshot_date").alias("since"))
    )
    for store in downstream:
        if not store.table.exists():
            store.rebuild(listings.read())
            continue
        with held(affected) as start_dates:
            if min_date := start_dates.agg(F.min("since")).first()[0]:
                store.redo(
                    start_dates,
                    min_date,
                    _filter_to_recompute_range(
                        listings.read(min_date), "snapshot_date", start_dates
                    ),
                )


class HistoryStore:
    """SCD Type 2 listing history. Versions closed before a product's earliest new date are final.

    Each version stores its snapshot dates in ``observed_on``, so it can be reopened without reading old listings.
    Each listing also has a sentinel row with null dates and its latest version number, to avoid reading final versions.
    """

    def __init__(self, spark: SparkSession, path: str, compact_after: int = 32):
        self._rows = TailTable(spark, path, compact_after)
        self.table = self._rows.table

    def read(self) -> DataFrame:
        return (
            self._rows.read()
            .filter("valid_from is not null")
            .select(*silver.version_columns())
        )

    def rebuild(self, daily_listings: DataFrame) -> None:
        versions = silver.listing_versions(daily_listings, keep_days=True)
        self._rows.overwrite(self._stored(versions, numbered=versions))

    def redo(
        self, start_dates: DataFrame, min_date: date, daily_listings: DataFrame
    ) -> None:
        tail = (
            self._rows.read(min_date)
            .join(start_dates, "product_id")
            .filter("horizon >= since")
        )
        reopened = tail.withColumn("snapshot_date", explode("observed_on")).filter(
            "snapshot_date < since"
        )
        columns = [
            *silver.LISTING_KEYS,
            "snapshot_date",
            "seller_id",
            *silver.TRACKED_COLUMNS,
        ]
        offsets = tail.groupBy(*silver.LISTING_KEYS).agg(
            expr("min(version_n - nvl2(valid_from, 1, 0)) as finals")
        )
        renumbered = (
            silver.listing_versions(
                reopened.select(*columns).union(daily_listings.select(*columns)),
                keep_days=True,
            )
            .join(offsets, list(silver.LISTING_KEYS), "full")
            .withColumn("version_n", zeroifnull("version_n") + zeroifnull("finals"))
        )
        self._rows.replace_tails(
            start_dates,
            self._stored(renumbered.filter("valid_from is not null"), renumbered),
        )

    @staticmethod
    def _stored(versions: DataFrame, numbered: DataFrame) -> DataFrame:
        max_versions = numbered.groupBy(*silver.LISTING_KEYS).agg(
            F.max("version_n").alias("version_n")
        )
        df = versions.select(*silver.version_columns(), "observed_on")
        return df.unionByName(max_versions, allowMissingColumns=True).withColumn(
            "horizon", _coalesce_to_max_date("valid_to")
        )


class RecordLowStore:
    """The dates on which each product reached a new all-time low price.

    A product's first day is stored as a baseline but is not an alert. A record low stays in the product's tail until
    a lower price replaces it, so the tail always contains the previous low and older rows are never reread.
    """

    def __init__(self, spark: SparkSession, path: str, compact_after: int = 32):
        self._rows = TailTable(spark, path, compact_after)
        self.table = self._rows.table

    def read(self) -> DataFrame:
        """Return the currently valid record-low alerts."""
        return self._rows.read().filter("previous_low is not null").drop("horizon")

    def rebuild(self, daily_listings: DataFrame) -> None:
        self._rows.overwrite(
            self._until_broken(self._records(self._cheapest(daily_listings)))
        )

    def redo(
        self, start_dates: DataFrame, min_date: date, daily_listings: DataFrame
    ) -> None:
        tail = self._rows.read(min_date).join(start_dates, "product_id")
        prior_lows = tail.filter("snapshot_date < since and since <= horizon").drop(
            "since", "horizon"
        )
        daily_lows = self._cheapest(daily_listings)
        record_lows = self._records(
            prior_lows.select(*daily_lows.columns).union(daily_lows)
        )
        recomputed = _filter_to_recompute_range(
            record_lows, "snapshot_date", start_dates
        )
        self._rows.replace_tails(
            start_dates, self._until_broken(recomputed.unionByName(prior_lows))
        )

    @staticmethod
    def _cheapest(daily_listings: DataFrame) -> DataFrame:
        cheapest = first_per_key(
            daily_listings, silver.PRODUCT_DAY_KEYS, ["price", "item_id"]
        )
        return cheapest.selectExpr(
            "product_id", "snapshot_date", "item_id", "price as min_price"
        )

    @staticmethod
    def _records(daily_lows: DataFrame) -> DataFrame:
        window = (
            Window.partitionBy("product_id")
            .orderBy("snapshot_date")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        low = struct(
            col("min_price").alias("previous_low"),
            col("snapshot_date").alias("previous_low_date"),
        )
        return (
            daily_lows.withColumn("low", F.min(low).over(window))
            .filter("low is null or min_price < low.previous_low")
            .select(*daily_lows.columns, "low.*")
        )

    @staticmethod
    def _until_broken(record_lows: DataFrame) -> DataFrame:
        next_low_date = lead("snapshot_date").over(
            Window.partitionBy("product_id").orderBy("snapshot_date")
        )
        return record_lows.withColumn("horizon", _coalesce_to_max_date(next_low_date))


def _filter_to_recompute_range(
    df: DataFrame, date_col: str, start_dates: DataFrame
) -> DataFrame:
    lower_bounds = start_dates.withColumnRenamed("product_id", "touched")
    return df.join(
        lower_bounds, expr(f"product_id = touched and {date_col} >= since"), "left_semi"
    )


def _coalesce_to_max_date(date_col: Column | str) -> Column:
    return coalesce(date_col, lit(date.max))
