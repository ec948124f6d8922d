"""The silver table of daily listings, with a quarantine for rejected records."""

from collections import Counter
from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, expr, lit, nvl2

from pricetrail.operators.picking import leading_rows
from pricetrail.operators.sizing import is_large, is_large_and_clustered, split_by_keys
from pricetrail.plans.models import silver
from pricetrail.sources.table import Table, build_start_date_filter

_LISTING = "listing"
_QUARANTINE = "quarantine"
_MERGED = "merged"


class ListingStore:
    """Daily listings and quarantined records, stored as partitions of one table so one parse and commit writes both.

    If the latest response has no listings, it still writes a tombstone to the quarantine partition. The table thus
    records the source response of every product and date, and an older response cannot restore deleted listings.

    Merges only append to a third partition, and the latest response is selected at read time (merge-on-read).
    A date is compacted once ``compact_after`` merges have written to it.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        details: Sequence[str] = silver.DETAIL_COLUMNS,
        compact_after: int = 32,
    ):
        self.table = Table(spark, path, ["kind", "snapshot_date"])
        self._details = details
        self._compact_after = compact_after

    def read(self, since: date = date.min) -> DataFrame:
        """Return the daily listings dated on or after ``since``."""
        return silver.accepted(self._standing(_LISTING, since))

    def quarantine(self) -> DataFrame:
        """Return the rejected payload elements, with the rejection reason and their location in bronze."""
        return silver.rejected(self._standing(_QUARANTINE, date.min))

    def newest_date(self) -> date | None:
        merge_counts = self._merges()
        dates = {
            part["snapshot_date"]
            for part in self.table.partitions()
            if part["kind"] != _QUARANTINE
        }
        dates_desc = map(date.fromisoformat, sorted(dates, reverse=True))
        return next(
            (
                day
                for day in dates_desc
                if str(day) not in merge_counts or not self.read(day).isEmpty()
            ),
            None,
        )

    def rebuild(self, responses: DataFrame, mark: str | None = None) -> None:
        """Run a full refresh from ``responses``."""
        self._replace_dates(responses, date.min, mark)

    def update(
        self, responses: DataFrame, mark: str, lookback_days: int = silver.LOOKBACK_DAYS
    ) -> None:
        """Recompute from ``lookback_days`` before the latest stored date; earlier dates are neither read nor written.

        Whole date partitions are overwritten, which also removes a product's listings for a date if its latest
        response is now a 404. ``mark`` identifies the version of ``responses``; the update is skipped if the
        table is already at that version.
        """
        if self.table.version().mark == mark:
            return
        latest_date = self.newest_date()
        if latest_date is None:
            self.rebuild(responses, mark)
            return
        cutoff = latest_date - timedelta(days=lookback_days)
        self._replace_dates(
            responses.filter(col("snapshot_date") >= cutoff), cutoff, mark
        )

    def merge(self, responses: DataFrame) -> None:
        """Upsert responses of any age by product and date, replacing stored rows only if the response is newer."""
        version = self.table.version()
        if not version.number:
            self.rebuild(responses)
            return
        batch_cols = {"kind": lit(_MERGED), "batch": lit(version.number).cast("long")}
        self.table.append(
            self._rows(silver.get_latest_price_responses(responses)).withColumns(
                batch_cols
            ),
            version.mark,
        )
        self.compact(self._compact_after)

    def compact(self, min_merges: int = 1) -> None:
        """Rewrite the dates with at least ``min_merges`` uncompacted merges, dropping superseded rows."""
        if dates := {
            day
            for day, merge_count in self._merges().items()
            if merge_count >= min_merges
        }:
            self.table.replace_partitions(
                _add_partition_columns(self._winners(dates)),
                lambda part: part["snapshot_date"] in dates,
                self.table.version().mark,
            )

    def _merges(self) -> Counter[str]:
        return Counter(
            part["snapshot_date"]
            for part in self.table.partitions()
            if part["kind"] == _MERGED
        )

    def _standing(self, kind: str, since: date) -> DataFrame:
        """Return rows of the given ``kind`` for compacted dates, and the latest rows of any kind for other dates."""
        dates = {
            day
            for part in self.table.partitions()
            if (day := part["snapshot_date"]) >= str(since)
        }
        uncompacted_dates = dates & self._merges().keys()
        compacted_dates = dates - uncompacted_dates
        df = self.table.read(
            lambda part: part["kind"] == kind
            and part["snapshot_date"] in compacted_dates
        )
        return (
            df.union(self._winners(uncompacted_dates)) if uncompacted_dates else df
        ).drop("kind", "batch")

    def _winners(self, dates: set[str]) -> DataFrame:
        """Return the rows of the latest response for each product and date.

        If a response was merged twice, such as after a restart, only its first batch is kept.
        """
        df = self.table.read(lambda part: part["snapshot_date"] in dates)
        newest_first = [desc("fetched_at"), desc("response_id"), "batch"]
        if not is_large(df):
            return leading_rows(df, silver.PRODUCT_DAY_KEYS, newest_first)
        # Only keys written by a merge can have multiple responses, so the rest skip deduplication.
        merged = self.table.read(
            lambda part: part["kind"] == _MERGED and part["snapshot_date"] in dates
        )
        affected, unaffected = split_by_keys(
            df, merged.select(*silver.PRODUCT_DAY_KEYS).distinct()
        )
        return unaffected.union(
            leading_rows(affected, silver.PRODUCT_DAY_KEYS, newest_first)
        )

    def _replace_dates(
        self, responses: DataFrame, since: date, mark: str | None
    ) -> None:
        latest = silver.get_latest_price_responses(responses)
        clustered = is_large_and_clustered(latest, ["snapshot_date"])
        self.table.replace_partitions(
            self._rows(latest),
            build_start_date_filter("snapshot_date", since),
            mark,
            clustered,
        )

    def _rows(self, latest_responses: DataFrame) -> DataFrame:
        return _add_partition_columns(
            silver.explode_and_validate(latest_responses, self._details)
        )


def _add_partition_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {"batch": expr("0L"), "kind": nvl2("reason", lit(_QUARANTINE), lit(_LISTING))}
    )
