"""Ingest responses from landing files into tables, logging each run, and export them back to files."""

import logging
import re
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    count_distinct,
    lit,
    now,
    when,
    zeroifnull,
)

from pricetrail.functions.times import local_date
from pricetrail.plans.operations import accounting
from pricetrail.plans.operations.runs import FAILED, RUNNING
from pricetrail.sources import landing
from pricetrail.stores.lake import Lake
from pricetrail.stores.runlog import FINISH, START
from pricetrail.workspace import held

logger = logging.getLogger(__name__)

NO_PRICES_MESSAGE = "The run has no price response."


@contextmanager
def new_lines(lake: Lake, folder: str) -> Iterator[DataFrame]:
    """Yield the lines of new and modified landing files, and mark the files as loaded unless the block raises.

    The file paths are collected to the driver, as in Spark's own file listing.
    """
    files = lake.bronze.new_files(folder)
    paths = [re.sub(r"[][{}*?\\]", r"\\\g<0>", file.path) for file in files.collect()]
    yield landing.read_lines(lake.spark, paths)
    if paths:
        lake.bronze.loaded_files.append(files)


def try_store_runs(lake: Lake, lines: DataFrame, triggered_by: str = "local") -> bool:
    """Call :func:`store_runs`, logging any exception and returning False instead of raising."""
    try:
        return store_runs(lake, lines, triggered_by)
    except Exception:
        logger.exception("The landed responses could not be stored")
        return False


def store_runs(lake: Lake, lines: DataFrame, triggered_by: str = "local") -> bool:
    """Load landed responses into bronze and record each run in the run log. Return whether all runs succeeded.

    Runs are logged as running before any of their data is written. Their metrics are then computed from
    bronze, so they stay correct when a run's files arrive across several loads.
    """
    with held(landing.parse_lines(lines)) as parsed:
        with held(
            parsed.filter("reason is null")
            .groupBy("run_id")
            .agg(F.min("fetched_at").alias("event_at"))
        ) as runs:
            return _store_and_log_runs(lake, parsed, runs, triggered_by)


def _store_and_log_runs(
    lake: Lake, parsed: DataFrame, runs: DataFrame, triggered_by: str
) -> bool:
    run_log = lake.extract_runs
    run_log.apply(
        runs.withColumns({"kind": lit(START), "triggered_by": lit(triggered_by)})
    )
    logged_runs = run_log.read().join(runs, "run_id", "left_semi")

    try:
        lake.bronze.load(parsed)
    except Exception as error:
        failure_columns = {
            "kind": lit(FINISH),
            "event_at": now(),
            "status": lit(FAILED),
            "error": lit(repr(error)),
        }
        run_log.apply(
            logged_runs.filter(col("status") == RUNNING)
            .select("run_id")
            .withColumns(failure_columns)
        )
        raise

    first_date = logged_runs.agg(F.min(local_date("started_at"))).first()[0]
    if first_date is None:
        return True
    stored_responses = lake.bronze.responses(since=first_date).join(
        runs, "run_id", "left_semi"
    )
    is_failed = col("status") == FAILED
    finish_columns = {
        "kind": lit(FINISH),
        "event_at": col("finished_at"),
        "error": when(is_failed, NO_PRICES_MESSAGE),
    }
    run_log.apply(
        accounting.summarize_runs(stored_responses).withColumns(finish_columns)
    )
    return run_log.read().filter(is_failed).join(runs, "run_id", "left_semi").isEmpty()


def export_responses(
    responses: DataFrame, folder: str, compression: str | None = None
) -> DataFrame:
    """Export responses as JSON Lines by date, keeping a run's records for each date in one file, and return a summary.

    The summary is computed only from the written files, so it can be reconciled with the source to detect data loss.
    ``compression`` is a Spark text writer codec, such as ``gzip``; readers infer it from the file extension.
    """
    landing.write_responses(
        responses.repartition("snapshot_date", "run_id"), folder, compression
    )
    exported = landing.read_responses(
        responses.sparkSession, folder, "struct<results:array<string>>"
    )
    return exported.groupBy("snapshot_date", "endpoint", "status").agg(
        count("*").alias("records"),
        count_distinct("run_id").alias("runs"),
        count_distinct("product_id").alias("products"),
        F.sum(zeroifnull(array_size("payload.results"))).alias("elements"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
    )
