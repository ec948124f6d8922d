"""API requests for a single run. Responses are journalled per batch, so completed requests are never sent again."""

from collections import Counter
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    get_json_object,
    inline,
    lit,
    pmod,
    row_number,
    xxhash64,
)

from pricetrail.functions.parsing import parse_json
from pricetrail.functions.text import null_if_empty
from pricetrail.functions.times import local_date
from pricetrail.operators.picking import latest_per_key
from pricetrail.plans.discovery import selection, watchlists
from pricetrail.sources import marketplace, payloads
from pricetrail.sources.marketplace import REQUEST_COLUMNS, Client
from pricetrail.sources.table import Table
from pricetrail.workspace import held

# A 404 is a valid response: the product has no sellers today, or isn't in the catalogue.
USABLE_STATUSES = (payloads.OK, payloads.NOT_FOUND)


class IncompleteFetchError(RuntimeError):
    """Raised when some requests still fail after all retries."""


class FetchRun:
    """Fetches marketplace data for one run. Given an interrupted run's journal and id, it skips completed requests."""

    def __init__(self, run_id: str, journal: Table, client: Client):
        self.run_id = run_id
        self._journal = journal
        self._client = client
        if journal.version().mark != run_id:
            journal.overwrite(journal.read().limit(0), mark=run_id)
        self._earlier_tries = journal.read()

    def prices(self, products: DataFrame) -> DataFrame:
        """Fetch today's listings for the products. A failure for one product doesn't affect the others."""
        return self._ask(
            marketplace.build_product_requests(
                products.select("product_id"), payloads.ITEMS_ENDPOINT
            )
        )

    def explore(
        self, entries: DataFrame, pins: DataFrame, site_id: str
    ) -> tuple[DataFrame, DataFrame]:
        """Fetch the inputs for product selection, returned as (search and detail responses, price responses).

        Requests are deduplicated across watchlists. Selecting from partial responses would wrongly drop products,
        so this raises ``IncompleteFetchError`` if any is missing, but only after attempting every request.
        """
        pages = self._search_pages(entries, site_id)
        probes = self.prices(
            selection.shortlist_candidates(
                entries, watchlists.build_candidates(entries, pages)
            )
        )
        eligible = selection.get_products_with_sellers(probes).union(
            watchlists.resolve_pins(pins).select("product_id")
        )
        details = self._ask(
            marketplace.build_product_requests(
                eligible.dropna(), payloads.DETAIL_ENDPOINT
            )
        )
        self.require_all_answers()
        return pages.unionByName(details), probes

    def require_all_answers(self) -> None:
        """Raise if any request is still failing, ignoring failures from before a restart that weren't retried since."""
        failed = get_failed_requests(self._journal).join(
            self._earlier_tries, [*REQUEST_COLUMNS, "fetched_at"], "left_anti"
        )
        if failure_counts := dict(failed.groupBy("status").count().collect()):
            raise IncompleteFetchError(
                f"{sum(failure_counts.values())} requests got no usable answer; by last status: {failure_counts}"
            )

    def http_figures(self) -> dict:
        """Return the run's request, retry and rate-limit counts, plus failed request counts by status."""
        metrics = Counter(requests=0, retries=0, rate_limited=0)
        errors = {}
        totals = (
            self._journal.read()
            .groupBy("status")
            .agg(count("*"), F.sum("requests"), F.sum("rate_limited"))
        )
        for status, request_count, attempt_count, rate_limited in totals.collect():
            metrics.update(
                requests=attempt_count,
                retries=attempt_count - request_count,
                rate_limited=rate_limited,
            )
            if status not in USABLE_STATUSES:
                errors[status] = request_count
        return {**metrics, "errors": errors}

    def _search_pages(self, entries: DataFrame, site_id: str) -> DataFrame:
        """Fetch each search's first page to get the total hit count, then all remaining pages at once.

        Results are truncated at the first subsequent page that the marketplace rejects.
        """
        searches = entries.select(
            col("query_text").alias("q"), null_if_empty("domain_id").alias("domain_id")
        )
        first_pages = self._ask(
            marketplace.build_search_requests(
                searches.withColumn("offset", lit(0)), site_id
            )
        )
        offsets = range(
            marketplace.SEARCH_PAGE_SIZE,
            watchlists.MAX_SEARCH_OFFSET + 1,
            marketplace.SEARCH_PAGE_SIZE,
        )
        search_params = parse_json("params", payloads.SEARCH_PARAMS_SCHEMA)
        remaining_offsets = (
            first_pages.select(
                inline(array(search_params)),
                payloads.paging_total("payload").alias("hits"),
            )
            .withColumn("offset", explode(lit(list(offsets))))
            .filter("offset < hits")
        )
        later_pages = self._ask(
            marketplace.build_search_requests(remaining_offsets, site_id)
        ).withColumn("asked", search_params)
        offset = col("asked.offset").cast("int")
        page_number = row_number().over(
            Window.partitionBy("asked.q", "asked.domain_id").orderBy(offset)
        )
        later_pages = later_pages.withColumn(
            "unbroken", offset == page_number * marketplace.SEARCH_PAGE_SIZE
        )
        return first_pages.unionByName(
            later_pages.filter("unbroken").drop("asked", "unbroken")
        )

    def _ask(self, requests: DataFrame) -> DataFrame:
        """Send pending requests in batches, then return the journal's usable responses for all of ``requests``."""
        completed = self._journal.read().filter(_is_terminal_response())
        with held(
            requests.distinct().join(completed, REQUEST_COLUMNS, "left_anti")
        ) as pending:
            num_batches = ceil(pending.count() / self._client.policy.wave_size)
            for batch_index in range(num_batches):
                batch = pending.filter(
                    pmod(xxhash64(*REQUEST_COLUMNS), lit(num_batches)) == batch_index
                )
                self._journal.append(self._client.send(batch), mark=self.run_id)
        responses = self._journal.read().filter(col("status").isin(*USABLE_STATUSES))
        return responses.join(requests, REQUEST_COLUMNS, "left_semi").withColumns(
            {
                "id": xxhash64(*REQUEST_COLUMNS),
                "run_id": lit(self.run_id),
                "snapshot_date": local_date("fetched_at"),
            }
        )


def get_failed_requests(journal: Table) -> DataFrame:
    """Return the journal's requests that have no terminal response, with their product and latest status."""
    attempts = journal.read().drop("payload")
    unresolved = attempts.filter(~_is_terminal_response()).join(
        attempts.filter(_is_terminal_response()), REQUEST_COLUMNS, "left_anti"
    )
    return latest_per_key(unresolved, REQUEST_COLUMNS, ["fetched_at"])


def _is_terminal_response() -> Column:
    """Check for a usable status, or a 400 on a search page after the first, which marks the end of pagination."""
    is_later_page = get_json_object("params", "$.offset").cast("int") > 0
    ends_pagination = (col("status") == marketplace.BAD_REQUEST) & is_later_page
    return col("status").isin(*USABLE_STATUSES) | ends_pagination.eqNullSafe(True)
