"""Daily collection job: run discovery if due, then fetch and store all tracked products' prices in one logged run."""

import json
import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from pricetrail.functions.times import local_date
from pricetrail.jobs.fetch import FetchRun
from pricetrail.plans.discovery import selection, tracking
from pricetrail.plans.operations import accounting
from pricetrail.plans.operations.runs import SUCCESS
from pricetrail.sources.marketplace import Client
from pricetrail.stores.lake import Lake

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Discovery:
    """Inputs for refreshing the tracked products when a watchlist is due at ``now`` or ``force`` is set."""

    watchlists: DataFrame
    entries: DataFrame
    pins: DataFrame
    site_id: str
    now: Column
    force: bool = False


def collect(
    lake: Lake,
    client: Client,
    discovery: Discovery | None = None,
    triggered_by: str = "local",
) -> bool:
    """Run the collection and return whether it succeeded. Its metrics or error are recorded in the run log.

    The run fails if no products are tracked or a request exhausts its retries; any fetched prices are still stored.
    On a same-day rerun, a failed or crashed run resumes with the same run id and sends only the outstanding requests.
    """
    try:
        with lake.extract_runs.run(
            triggered_by, resume=_find_unfinished_run_today(lake)
        ) as run_record:
            run = FetchRun(run_record["run_id"], lake.fetch_journal, client)
            try:
                should_refresh = discovery is not None and (
                    discovery.force or _is_discovery_due(lake, discovery)
                )
                run_record["discovery"] = should_refresh or bool(
                    run_record.get("discovery")
                )
                if should_refresh:
                    _refresh_tracked_products(lake, run, discovery)
                run_record.update(_store_prices(lake, run))
            finally:
                run_record["http"] = json.dumps(run.http_figures())
    except Exception:
        logger.exception("The collection failed")
        return False
    return True


def _find_unfinished_run_today(lake: Lake) -> str | None:
    journal_run = lake.extract_runs.read().filter(
        col("run_id") == lit(lake.fetch_journal.version().mark)
    )
    run = journal_run.filter(
        (col("status") != SUCCESS) & (local_date("started_at") == local_date(F.now()))
    ).first()
    return run.run_id if run else None


def _is_discovery_due(lake: Lake, discovery: Discovery) -> bool:
    return tracking.is_any_refresh_due(
        discovery.watchlists, lake.tracked.read(), discovery.now
    )


def _refresh_tracked_products(lake: Lake, run: FetchRun, discovery: Discovery) -> None:
    responses, probes = run.explore(
        discovery.entries, discovery.pins, discovery.site_id
    )
    lake.bronze.add(responses)
    selected_products = selection.discover(
        discovery.entries, discovery.pins, responses, probes
    )
    lake.tracked.overwrite(
        tracking.add_tracking_metadata(
            selected_products, discovery.watchlists, discovery.now
        )
    )


def _store_prices(lake: Lake, run: FetchRun) -> dict:
    tracked = lake.tracked.read()
    if tracked.isEmpty():
        raise RuntimeError("No product is tracked; see the watchlists.")
    prices = run.prices(tracked)
    lake.bronze.add(prices)
    run.require_all_answers()
    return (
        accounting.summarize_runs(prices)
        .select(*accounting.COUNT_COLUMNS)
        .first()
        .asDict()
    )
