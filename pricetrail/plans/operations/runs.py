"""Reports on the run log."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_if,
    desc,
    expr,
    inline,
    lit,
    struct,
    substring_index,
    to_json,
    try_divide,
    when,
)

from pricetrail.functions import formats
from pricetrail.functions.parsing import parse_json
from pricetrail.functions.times import hours_between, local_date
from pricetrail.operators.ordering import exact_median
from pricetrail.operators.picking import top_per_key
from pricetrail.plans.operations.freshness import WARN_AFTER_HOURS

RUNNING = "running"
SUCCESS = "success"
FAILED = "failed"
RECENT_RUNS = 60

# Columns that are safe to expose. Request details and error messages can leak internals, and an
# allowlist also keeps columns added later private by default.
PUBLIC_COLUMNS = (
    "run_id",
    "started_at",
    "finished_at",
    "duration_s",
    "status",
    "discovery",
    "products",
    "products_with_sellers",
    "products_without_sellers",
    "listings",
    "triggered_by",
)

# User-facing display labels.
STATUS_LABELS = {SUCCESS: "Exitosa", FAILED: "Fallida", RUNNING: "En curso"}
ORIGIN_LABELS = {
    "schedule": "Programada",
    "workflow_dispatch": "Manual",
    "local": "Local",
}
UNKNOWN_ORIGIN = "Sin dato"

_HTTP_COUNTERS = ("requests", "retries", "rate_limited")


def select_public_log(runs: DataFrame) -> DataFrame:
    """Select the public columns of the run log."""
    return runs.select(*PUBLIC_COLUMNS)


def recent(runs: DataFrame, limit: int = RECENT_RUNS) -> DataFrame:
    """Return the ``limit`` most recent runs from the public log."""
    latest_runs = top_per_key(
        select_public_log(runs),
        [],
        [desc("started_at"), desc("run_id")],
        limit,
        "row_no",
    )
    return latest_runs.select(
        "run_id",
        "row_no",
        "started_at",
        "duration_s",
        "status",
        "triggered_by",
        "discovery",
        "products",
        "listings",
    )


def compute_health_metrics(runs: DataFrame, now: datetime) -> DataFrame:
    """Compute the success rate, last success time and median duration for recent runs and for all runs.

    Runs still marked as running are excluded from the success rate.
    """
    columns = ["started_at", "status", "duration_s"]
    scoped_runs = recent(runs).select(lit("recent").alias("scope"), *columns)
    scoped_runs = scoped_runs.unionByName(
        runs.select(lit("all").alias("scope"), *columns)
    )

    is_success = col("status") == SUCCESS
    finished_count = count_if(col("status") != RUNNING)
    totals = scoped_runs.groupBy("scope").agg(
        count("*").alias("runs"),
        finished_count.alias("finished"),
        try_divide(count_if(is_success), finished_count).alias("success_rate"),
        F.max(when(is_success, col("started_at"))).alias("last_success_at"),
    )
    durations = exact_median(
        scoped_runs.filter(is_success), "duration_s", ["scope"], "median_duration_s"
    )
    return (
        runs.sparkSession.sql("values ('recent'), ('all') as scopes(scope)")
        .join(totals, "scope", "left")
        .withColumn("hours_since", hours_between("last_success_at", lit(now)))
        .join(durations, "scope", "left")
        .withColumn("is_stale", col("hours_since") > WARN_AFTER_HOURS)
        .fillna({"runs": 0, "finished": 0, "is_stale": False})
    )


def count_daily_runs(runs: DataFrame) -> DataFrame:
    """Count runs per local date and status."""
    return runs.groupBy(
        local_date("started_at").alias("run_date"),
        formats.label(col("status"), STATUS_LABELS).alias("status_label"),
    ).agg(count("*").alias("runs"))


def format_run_log(runs: DataFrame) -> DataFrame:
    """Format the public run log for display."""
    return select_public_log(runs).select(
        "run_id",
        formats.local_minute_text("started_at").alias("started_text"),
        substring_index("run_id", "-", -1).alias("short_id"),
        formats.label(col("triggered_by"), ORIGIN_LABELS, lit(UNKNOWN_ORIGIN)).alias(
            "origin_label"
        ),
        formats.label(col("status"), STATUS_LABELS).alias("status_label"),
        formats.format_seconds(col("duration_s")).alias("duration_text"),
        coalesce("discovery", lit(False)).alias("discovery"),
        formats.null_to_dash(col("products")).alias("products_text"),
        formats.null_to_dash(col("listings")).alias("listings_text"),
    )


def aggregate_http_counters(runs: DataFrame) -> DataFrame:
    """Sum the runs' HTTP counters per day, with one ``error_<status>`` counter per observed error status."""
    counter_schema = ", ".join(f"{name} variant" for name in _HTTP_COUNTERS)
    stats = runs.select(
        local_date("started_at").alias("run_date"),
        inline(
            array(parse_json("http", f"{counter_schema}, errors map<string,variant>"))
        ),
    )
    entries = concat(
        array(
            *(
                struct(lit(name).alias("counter"), col(name).alias("raw"))
                for name in _HTTP_COUNTERS
            )
        ),
        expr(
            "transform(coalesce(map_entries(errors), array()),"
            " error -> named_struct('counter', 'error_' || error.key, 'raw', error.value))"
        ),
    )
    return (
        stats.select("run_date", inline(entries))
        .withColumn("amount", to_json("raw").try_cast("bigint"))
        .filter("amount is not null")
        .groupBy("run_date", "counter")
        .agg(F.sum("amount").alias("total"), count_if(col("amount") > 0).alias("runs"))
    )
