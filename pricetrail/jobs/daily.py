"""The scheduled daily job, and the backfill for late-arriving data outside its lookback window."""

from pyspark.sql import DataFrame

from pricetrail.jobs import extract
from pricetrail.jobs.warehouse import BuildReport, Warehouse
from pricetrail.operators.sizing import split_by_keys
from pricetrail.plans.models import silver
from pricetrail.plans.operations import freshness
from pricetrail.plans.operations.runs import FAILED
from pricetrail.stores.lake import Lake
from pricetrail.stores.listings import ListingStore
from pricetrail.workspace import stage


def adopt(lake: Lake, responses: DataFrame) -> None:
    """Bootstrap a lake from an existing table of responses. Data already in the lake is left unchanged."""
    lake.bronze.adopt(responses)
    if not lake.listings.table.exists():
        lake.listings.rebuild(lake.bronze.responses(), _get_load_watermark(lake))


def update(
    lake: Lake,
    lines: DataFrame,
    tracked: DataFrame,
    triggered_by: str = "local",
    strict: bool = False,
) -> BuildReport:
    """Load new lines and log their runs, reprocess silver's lookback window, then rebuild and test the other models.

    Data test failures are always stored, but they mark the job run as failed only in ``strict`` mode.
    """
    with lake.job_runs.run(triggered_by) as run_record:
        extract.store_runs(lake, lines, triggered_by)
        report = Warehouse(lake).build(
            lake.bronze.responses(),
            tracked,
            strict=strict,
            load_mark=_get_load_watermark(lake),
        )
        if strict and report.failed:
            run_record.update(
                status=FAILED, error=f"Data tests failed in {', '.join(report.failed)}."
            )
    return report


def backfill(listings: ListingStore, responses: DataFrame) -> DataFrame:
    """Merge the product-days whose selected response was loaded after the lookback window, and return their keys."""
    late_keys = stage(
        freshness.find_late_arrivals(responses)
        .filter("needs_backfill")
        .select(*silver.PRODUCT_DAY_KEYS)
    )
    listings.merge(split_by_keys(responses, late_keys)[0])
    return late_keys


def _get_load_watermark(lake: Lake) -> str:
    return f"bronze version {lake.bronze.table.version().number}"
