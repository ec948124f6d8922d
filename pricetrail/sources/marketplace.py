"""Marketplace API client that sends requests from Spark tasks under a cluster-wide rate limit."""

import json
import random
import time
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from datetime import UTC, datetime
from http.client import HTTPException
from itertools import batched
from typing import NamedTuple
from urllib.error import HTTPError
from urllib.parse import urlencode
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, struct, to_json
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pricetrail.shipping import ship_library
from pricetrail.sources.payloads import SEARCH_ENDPOINT

BAD_REQUEST = 400
UNAUTHORIZED = 401
RATE_LIMITED = 429
# Sentinel status for a request that received no HTTP response.
NO_RESPONSE = 0
# Transient failures that may succeed on retry.
RETRYABLE_STATUSES = frozenset({NO_RESPONSE, RATE_LIMITED, 500, 502, 503, 504})

SEARCH_PAGE_SIZE = 30

# The columns that uniquely identify a request.
REQUEST_COLUMNS = ["path", "params"]
RESPONSE_SCHEMA = """endpoint string, path string, params string, product_id string, status int, fetched_at timestamp,
    payload string, requests int, rate_limited int"""

_RESPONSES_PER_BATCH = 100


class Reply(NamedTuple):
    status: int
    body: str | None = None
    retry_after: float | None = None


# Sends one request, passed as a row with ``path`` and ``params``. It is pickled and runs on the executors.
Transport = Callable[[Mapping], Reply]


@dataclass(frozen=True)
class FetchPolicy:
    """Rate limit and retry settings. ``requests_per_second`` is split evenly across ``connections`` tasks.

    Wait times are in seconds. Responses are persisted roughly every ``wave_size`` requests, which bounds the
    number of requests repeated after an interruption.
    """

    requests_per_second: float = 20.0
    connections: int = 8
    retries: int = 5
    first_wait: float = 1.0
    longest_wait: float = 60.0
    wave_size: int = 10_000

    def wait(self, failure_count: int, retry_after: float | None) -> float:
        """Return the server's ``retry_after`` if set, else a capped exponential backoff, jittered to stagger tasks."""
        backoff = self.first_wait * 2 ** (failure_count - 1) * random.uniform(1, 1.5)
        return min(backoff, self.longest_wait) if retry_after is None else retry_after


@dataclass
class HttpTransport:
    """Sends GET requests with a bearer token. ``token`` is called once per task, and again after a 401 response."""

    base_url: str
    token: Callable[[], str]
    timeout: float = 30.0
    _bearer: str | None = None

    def __call__(self, request: Mapping) -> Reply:
        query = urlencode(json.loads(request["params"]))
        relative_url = f"{request['path']}?{query}" if query else request["path"]
        response = self._get(relative_url) if self._bearer else Reply(UNAUTHORIZED)
        if response.status == UNAUTHORIZED:
            self._bearer = self.token()
            response = self._get(relative_url)
        return response

    def _get(self, relative_url: str) -> Reply:
        request = Request(
            self.base_url.rstrip("/") + relative_url,
            headers={"Accept": "application/json"},
        )
        request.add_unredirected_header("Authorization", f"Bearer {self._bearer}")
        try:
            response = urlopen(request, timeout=self.timeout)
        except HTTPError as error:
            response = error
        with response:
            retry_after = response.headers.get("Retry-After", "")
            body = response.read().decode(errors="replace")
            return Reply(
                response.status,
                body,
                float(retry_after) if retry_after.isdecimal() else None,
            )


class RateLimitedConnection:
    """A per-task connection that throttles requests, including retries, to the task's share of the rate limit."""

    def __init__(self, transport: Transport, policy: FetchPolicy, clock=time):
        self._transport = transport
        self._policy = policy
        self._clock = clock
        self._free_at = clock.monotonic()

    def ask(self, request: Mapping) -> list[Reply]:
        """Send a request with retries and return the response to each attempt, ending with the final one."""
        responses = [self._send(request)]
        while (
            responses[-1].status in RETRYABLE_STATUSES
            and len(responses) <= self._policy.retries
        ):
            self._clock.sleep(
                self._policy.wait(len(responses), responses[-1].retry_after)
            )
            responses.append(self._send(request))
        return responses

    def _send(self, request: Mapping) -> Reply:
        self._clock.sleep(max(self._free_at - self._clock.monotonic(), 0))
        self._free_at = (
            self._clock.monotonic()
            + self._policy.connections / self._policy.requests_per_second
        )
        try:
            return self._transport(request)
        except (OSError, HTTPException) as error:
            return Reply(NO_RESPONSE, repr(error))


def build_product_requests(products: DataFrame, endpoint: str) -> DataFrame:
    """Build a request to ``endpoint`` for each row's ``product_id``."""
    path = expr(
        f"replace('{endpoint}', '{{id}}', replace(url_encode(product_id), '+', '%20'))"
    )
    return products.withColumns(
        {"endpoint": lit(endpoint), "path": path, "params": lit("{}")}
    )


def build_search_requests(pages: DataFrame, site_id: str) -> DataFrame:
    """Build a request for one page of active products from each row's ``q``, ``domain_id`` and ``offset``."""
    static_params = {"status": "active", "site_id": site_id, "limit": SEARCH_PAGE_SIZE}
    params = struct(
        "q",
        "domain_id",
        "offset",
        *(lit(value).alias(name) for name, value in static_params.items()),
    )
    return pages.withColumns(
        {
            "endpoint": lit(SEARCH_ENDPOINT),
            "path": lit(SEARCH_ENDPOINT),
            "params": to_json(params, {"ignoreNullFields": "true"}),
            "product_id": lit(None).cast("string"),
        }
    )


@dataclass(frozen=True)
class Client:
    """Sends a DataFrame of requests from the executors."""

    transport: Transport
    policy: FetchPolicy = FetchPolicy()

    def send(self, requests: DataFrame) -> DataFrame:
        """Return each request's final response as ``RESPONSE_SCHEMA``, with total and rate-limited attempt counts.

        A request that exhausts its retries yields a row with its last status instead of failing the task. Every
        action on the result resends the requests, so it should be written only once.
        """
        schema = StructType.fromDDL(RESPONSE_SCHEMA)
        arrow_schema = to_arrow_schema(schema)
        transport = self.transport
        policy = self.policy

        def fetch_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            connection = RateLimitedConnection(transport, policy)
            pending_requests = (
                request for batch in batches for request in batch.to_pylist()
            )
            for request_batch in batched(pending_requests, _RESPONSES_PER_BATCH):
                records = [
                    _build_response_record(request, connection.ask(request))
                    for request in request_batch
                ]
                yield pa.RecordBatch.from_pylist(records, arrow_schema)

        ship_library(requests.sparkSession)
        return requests.repartition(policy.connections).mapInArrow(
            fetch_partition, schema
        )


def _build_response_record(request: Mapping, responses: list[Reply]) -> dict:
    return {
        **request,
        "status": responses[-1].status,
        "fetched_at": datetime.now(UTC),
        "payload": responses[-1].body,
        "requests": len(responses),
        "rate_limited": sum(response.status == RATE_LIMITED for response in responses),
    }
