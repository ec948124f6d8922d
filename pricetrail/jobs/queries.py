"""Batch job entry points. Each runs on a directory of input tables, writes to a new lake and reads the results back."""

import logging
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros

from pricetrail.functions.times import MICROS_PER_HOUR
from pricetrail.jobs import audit, daily, discovery, extract, reports
from pricetrail.jobs.warehouse import Warehouse
from pricetrail.operators.differences import find_changed_groups, side_by_side
from pricetrail.operators.sizing import split_by_keys
from pricetrail.plans.dashboard.products import get_most_requested_product
from pricetrail.plans.discovery import tracking
from pricetrail.plans.discovery.queries import discover_products
from pricetrail.plans.discovery.watchlists import DEFAULT_PIN_GROUP
from pricetrail.plans.models import silver
from pricetrail.plans.operations import freshness
from pricetrail.plans.operations.queries import DEFAULT_NOW
from pricetrail.sources.inputs import read_input
from pricetrail.stores.followers import HistoryStore, merge_responses
from pricetrail.stores.lake import Lake
from pricetrail.stores.listings import ListingStore
from pricetrail.workspace import new_folder, stage

logger = logging.getLogger(__name__)

# Maps each main report to the column summed for its control total.
CONTROL_TOTALS = {
    "overview": "sellers",
    "movers_table": "change_pct",
    "products_with_history": "null",
    "product_history": "sellers",
    "product_listings": "price",
    "recent_price_changes": "change_amount",
    "changes_per_day": "changes",
    "changes_kpis": "rises",
    "changes_summary": "drops",
    "price_index": "price_index",
    "daily_grid": "min_price",
    "market_mix": "listings",
    "sellers_by_state": "sellers",
    "recent_runs": "listings",
    "run_health": "finished",
}


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest landing lines into bronze, quarantine malformed lines, and return the stored records."""
    bronze = Lake.scratch(spark).bronze
    bronze.ingest(read_input(spark, data_dir, "landing_lines"))
    return bronze.landed_records()


def bronze_jsonl_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all responses as gzipped JSON Lines by date, and return the exported record counts."""
    return extract.export_responses(
        read_input(spark, data_dir, "api_responses"),
        new_folder(spark, "export"),
        "gzip",
    )


def daily_extract_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the landed runs and return their run log entries."""
    lake = Lake.scratch(spark)
    if not extract.try_store_runs(lake, read_input(spark, data_dir, "landing_lines")):
        logger.warning("Some landed runs failed; their errors are in the run log")
    return lake.extract_runs.read().drop("http", "error", "triggered_by")


def run_log_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert pending start and finish events into the run log, and return the updated log."""
    runs = read_input(spark, data_dir, "extract_runs")
    run_log = Lake.scratch(spark).extract_runs
    run_log.adopt(runs)
    run_log.apply(read_input(spark, data_dir, "run_events"))
    return run_log.read().to(runs.schema)


def tracked_products_refresh(
    spark: SparkSession, data_dir: str, force: bool = False
) -> DataFrame:
    """Refresh the tracked products if due, and report which were added, removed or moved."""
    tracked = Lake.scratch(spark).tracked
    tracked.overwrite(read_input(spark, data_dir, "tracked_products"))
    now = tracking.latest_run_start(read_input(spark, data_dir, "extract_runs"))
    watchlists = read_input(spark, data_dir, "watchlists")
    return discovery.refresh_tracked(
        tracked, watchlists, lambda: discover_products(spark, data_dir), now, force
    )


def stg_listing_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the silver listing-day table and its quarantine table, and return the listing days."""
    listings = Lake.scratch(spark).listings
    listings.rebuild(read_input(spark, data_dir, "api_responses"))
    return listings.read()


def stg_listing_prices_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the last three daily loads as incremental updates, and return the resulting silver table."""
    responses = read_input(spark, data_dir, "api_responses")
    listings = Lake.scratch(spark).listings
    for load_no, load_time in enumerate(_get_daily_load_times(responses, 4)):
        listings.update(
            responses.filter(col("loaded_at") <= load_time), mark=f"load {load_no}"
        )
    return listings.read()


def scd_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the last two daily loads into the existing listing history, and return the updated history."""
    responses = read_input(spark, data_dir, "api_responses")
    base_dir = new_folder(spark, "history")
    listings = ListingStore(spark, f"{base_dir}/listings", silver.TRACKED_COLUMNS)
    history = HistoryStore(spark, f"{base_dir}/versions")
    for load_time in _get_daily_load_times(responses, 3):
        merge_responses(
            responses.filter(col("loaded_at") <= load_time), listings, [history]
        )
        responses = responses.filter(col("loaded_at") > load_time)
    return history.read()


def warehouse_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, store and test all nine models, and return the counts and control total of each."""
    warehouse = Warehouse(Lake.scratch(spark))
    warehouse.build(
        read_input(spark, data_dir, "api_responses"),
        read_input(spark, data_dir, "tracked_products"),
    )
    return warehouse.inventory()


def model_test_results(
    spark: SparkSession, data_dir: str, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Build the models, and return the stored data test results for the models and source responses."""
    warehouse = Warehouse(Lake.scratch(spark))
    responses = read_input(spark, data_dir, "api_responses")
    warehouse.build(responses, read_input(spark, data_dir, "tracked_products"))
    if not warehouse.is_sound(responses, now):
        logger.warning(
            "The data tests found errors, or responses have stopped arriving"
        )
    return warehouse.lake.model_tests.read()


def dashboard_reports(
    spark: SparkSession, data_dir: str, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Return row counts and control totals for the main reports, using a 14-day feed without pinned products."""
    warehouse = Warehouse(Lake.scratch(spark))
    responses = read_input(spark, data_dir, "api_responses")
    warehouse.build(
        responses, read_input(spark, data_dir, "tracked_products"), tested=False
    )
    warehouse.lake.extract_runs.adopt(read_input(spark, data_dir, "extract_runs"))
    params = reports.Choices(
        now,
        14,
        without_searches=[DEFAULT_PIN_GROUP],
        product_id=get_most_requested_product(responses),
    )
    totals = [
        report_df.selectExpr(
            f"'{name}'",
            "count(*)",
            f"sum(cast({CONTROL_TOTALS[name]} as decimal(38,2)))",
        )
        for name, report_df in reports.build_reports(
            warehouse, params, CONTROL_TOTALS
        ).items()
    ]
    return reduce(DataFrame.union, totals).toDF("report", "row_count", "total")


def daily_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job on a lake seeded with the stored responses, and return the updated weekly movers."""
    return _run_daily_job(spark, data_dir).read("mart_weekly_movers")


def full_refresh_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job and a separate full refresh, and return the rows that differ between them."""
    incremental = _run_daily_job(spark, data_dir)
    rebuilt = Warehouse(Lake.scratch(spark))
    rebuilt.build(
        incremental.lake.bronze.responses(),
        read_input(spark, data_dir, "tracked_products"),
        tested=False,
    )
    return incremental.differences(rebuilt)


def late_arrivals_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver without late-arriving responses, backfill them, and return the outcome for each listing day."""
    responses = read_input(spark, data_dir, "api_responses")
    listings = Lake.scratch(spark).listings
    listings.rebuild(
        responses.filter(freshness.load_delay_days() <= silver.LOOKBACK_DAYS)
    )
    before_df = listings.read()
    backfilled_keys = daily.backfill(listings, responses)
    after_df = listings.read()
    # Skip the row-level join for product days that weren't backfilled and are identical in both tables.
    affected_keys = stage(
        find_changed_groups(before_df, after_df, silver.PRODUCT_DAY_KEYS)
        .union(backfilled_keys)
        .distinct()
    )
    (old_df, _), (new_df, unchanged_df) = split_by_keys(
        before_df, affected_keys
    ), split_by_keys(after_df, affected_keys)
    comparison_df = side_by_side(old_df, new_df, "listing_day_id").selectExpr(
        "inline(array(coalesce(new, old)))",
        "old.price as old_price",
        "new is null as gone",
    )
    outcomes_df = comparison_df.join(
        backfilled_keys.withColumn("backfilled", lit(True)),
        list(silver.PRODUCT_DAY_KEYS),
        "left",
    ).selectExpr(
        *before_df.columns,
        """case
            when old_price is null then 'added' when gone then 'removed' when backfilled then 'replaced' else 'kept'
        end as outcome""",
        "old_price",
    )
    return outcomes_df.unionByName(
        unchanged_df.selectExpr("*", "'kept' as outcome", "price as old_price")
    )


def dq_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all data tests on the raw responses and the archive, store the report and log a warning on errors."""
    lake = Lake.scratch(spark)
    responses = read_input(spark, data_dir, "api_responses")
    if not audit.run(lake, responses, read_input(spark, data_dir, "archived_versions")):
        logger.warning("The data tests found errors")
    return lake.audit.read()


def _run_daily_job(spark: SparkSession, data_dir: str) -> Warehouse:
    lake = Lake.scratch(spark)
    daily.adopt(lake, read_input(spark, data_dir, "api_responses"))
    daily.update(
        lake,
        read_input(spark, data_dir, "landing_lines"),
        read_input(spark, data_dir, "tracked_products"),
    )
    return Warehouse(lake)


def _get_daily_load_times(responses: DataFrame, num_loads: int) -> list[Column]:
    """Return ``num_loads`` timestamps one day apart, ending at the latest load time."""
    latest_micros = responses.agg(F.max(unix_micros("loaded_at"))).first()[0] or 0
    return [
        timestamp_micros(lit(latest_micros - days * 24 * MICROS_PER_HOUR))
        for days in reversed(range(num_loads))
    ]
