"""The run log table. Runs are recorded when they start, so a crashed run remains visible as running."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, trunc

from pricetrail.functions.times import local_date
from pricetrail.plans.operations.runs import FAILED, RUNNING, SUCCESS
from pricetrail.sources.table import Table, build_partition_filter
from pricetrail.workspace import materialize

START, FINISH = "start", "finish"

# Columns reported by a finish event, in the log's column order.
_OUTCOME_COLUMN_TYPES = {
    "duration_s": "decimal(10,1)",
    "status": "string",
    "discovery": "boolean",
    "products": "bigint",
    "products_with_sellers": "bigint",
    "products_without_sellers": "bigint",
    "listings": "bigint",
    "http": "string",
    "error": "string",
}
_REPORTED_COLUMN_TYPES = {**_OUTCOME_COLUMN_TYPES, "triggered_by": "string"}
_LOG_COLUMN_TYPES = {
    "run_id": "string",
    "started_at": "timestamp",
    "finished_at": "timestamp",
    **_REPORTED_COLUMN_TYPES,
}
_EVENT_COLUMN_TYPES = {
    "event_id": "bigint",
    "run_id": "string",
    "kind": "string",
    "event_at": "timestamp",
    **_REPORTED_COLUMN_TYPES,
}


class RunLog:
    """One row per run, partitioned by start month so that updates never move a row between partitions."""

    def __init__(self, spark: SparkSession, path: str):
        schema = ", ".join(
            f"{name} {dtype}" for name, dtype in _LOG_COLUMN_TYPES.items()
        )
        self.table = Table(spark, path, ["month"], f"{schema}, month date")

    def read(self) -> DataFrame:
        return self.table.read().drop("month")

    def adopt(self, runs: DataFrame) -> None:
        """Bootstrap the log from existing runs. Does nothing if the table already exists."""
        if not self.table.exists():
            self.table.append(_with_month(_conform_to_schema(runs, _LOG_COLUMN_TYPES)))

    def apply(self, events: DataFrame) -> None:
        """Upsert runs from start and finish events. Columns missing from ``events`` are treated as null."""
        upserts = materialize(
            _with_month(
                build_run_upserts(
                    self.read(), _conform_to_schema(events, _EVENT_COLUMN_TYPES)
                )
            )
        )
        self._upsert(upserts)

    @contextmanager
    def run(self, triggered_by: str, resume: str | None = None) -> Iterator[dict]:
        """Log the ``with`` block as one run. Yields the log row as a dict, for reading the run id and adding metrics.

        Pass an existing run id as ``resume`` to reopen that run's row.
        """
        started_at = datetime.now(UTC)
        run_id = f"{started_at:%Y%m%dT%H%M%SZ}-{uuid.uuid4().hex[:8]}"
        row = {
            "run_id": run_id,
            "started_at": started_at,
            "status": RUNNING,
            "triggered_by": triggered_by,
        }
        if resume:
            existing_run = self.read().filter(col("run_id") == resume).first()
            started_at = existing_run.started_at.astimezone(UTC)
            row.update(
                run_id=resume, started_at=started_at, discovery=existing_run.discovery
            )
            self._upsert(self._one_row(row))
        else:
            self.table.append(self._one_row(row))
        row["status"] = SUCCESS
        try:
            yield row
        except BaseException as error:
            row.update(status=FAILED, error=repr(error))
            raise
        finally:
            finished_at = datetime.now(UTC)
            row.update(
                finished_at=finished_at,
                duration_s=(finished_at - started_at).total_seconds(),
            )
            self._upsert(self._one_row(row))

    def _one_row(self, row: dict) -> DataFrame:
        df = self.table.spark.sql("values (1)").select(
            *(lit(value).alias(name) for name, value in row.items())
        )
        return _with_month(_conform_to_schema(df, _LOG_COLUMN_TYPES))

    def _upsert(self, upserts: DataFrame) -> None:
        month_filter = build_partition_filter(upserts, "month")
        unchanged = self.table.read(month_filter).join(upserts, "run_id", "left_anti")
        self.table.replace_partitions(upserts.unionByName(unchanged), month_filter)


def build_run_upserts(log: DataFrame, events: DataFrame) -> DataFrame:
    """Return the updated log row for each run in ``events``, regardless of event order or duplicates.

    A new run is created from its earliest start event. The latest finish event overwrites all outcome
    columns. Finish events for runs with no known start are dropped.
    """
    events_by_run = events.groupBy("run_id").agg(
        expr(f"""min_by(struct(event_at, triggered_by), struct(event_at, event_id))
                filter (where kind = '{START}') as opening"""),
        expr(
            f"""max_by(struct(event_at as finished_at, {", ".join(_OUTCOME_COLUMN_TYPES)}), struct(event_at, event_id))
                filter (where kind = '{FINISH}') as closing"""
        ),
    )
    return (
        events_by_run.join(log, "run_id", "left")
        .filter("started_at is not null or opening is not null")
        .fillna({"status": RUNNING})
        .selectExpr(
            "run_id",
            "coalesce(started_at, opening.event_at) as started_at",
            *(
                f"nvl2(closing, closing.{name}, {name}) as {name}"
                for name in ("finished_at", *_OUTCOME_COLUMN_TYPES)
            ),
            "nvl2(started_at, triggered_by, opening.triggered_by) as triggered_by",
        )
    )


def _conform_to_schema(df: DataFrame, column_types: dict[str, str]) -> DataFrame:
    source_exprs = {
        name: name if name in df.columns else "null" for name in column_types
    }
    return df.selectExpr(
        *(
            f"cast({source_exprs[name]} as {dtype}) as {name}"
            for name, dtype in column_types.items()
        )
    )


def _with_month(runs: DataFrame) -> DataFrame:
    return runs.withColumn("month", trunc(local_date("started_at"), "month"))
