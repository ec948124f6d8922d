"""Test fetching against a mocked marketplace API. All tokens and responses are synthetic."""

import io
from urllib.error import HTTPError
from urllib.response import addinfourl

import pytest

from pricetrail.sources import marketplace
from pricetrail.sources.marketplace import (
    RateLimitedConnection,
    FetchPolicy,
    HttpTransport,
    Reply,
)

REQUEST = {"path": "/products/search", "params": '{"q": "ñ 7"}'}


class ScriptedTransport:
    """Fake transport that replays responses and errors. Also a fake clock that advances only on sleep()."""

    def __init__(self, *script):
        self.script = list(script)
        self.now = 0.0
        self.sent_at = []

    def __call__(self, request):
        self.sent_at.append(self.now)
        outcome = self.script.pop(0)
        if isinstance(outcome, Exception):
            raise outcome
        return outcome

    def monotonic(self):
        return self.now

    def sleep(self, seconds):
        self.now += seconds


def test_enforces_per_connection_rate_limit():
    transport = ScriptedTransport(*[Reply(200)] * 3)
    connection = RateLimitedConnection(
        transport, FetchPolicy(requests_per_second=8, connections=4), clock=transport
    )
    for _ in range(3):
        connection.ask(REQUEST)
    assert transport.sent_at == [0, 0.5, 1.0]


def test_uses_exponential_backoff_unless_retry_after_is_set():
    transport = ScriptedTransport(
        TimeoutError(),
        Reply(503),
        Reply(429, retry_after=7),
        Reply(429, retry_after=999),
        Reply(200),
    )
    replies = RateLimitedConnection(transport, FetchPolicy(), clock=transport).ask(
        REQUEST
    )
    first, second, third, fourth = (
        later - earlier
        for earlier, later in zip(transport.sent_at, transport.sent_at[1:])
    )
    assert replies[-1].status == 200
    assert 1 <= first <= 1.5 and 2 <= second <= 3
    assert (third, fourth) == pytest.approx((7, 999))
    assert FetchPolicy().wait(20, None) == 60


@pytest.mark.parametrize(("status", "tries"), [(500, 3), (404, 1), (403, 1)])
def test_retries_only_transient_failures_up_to_limit(status, tries):
    transport = ScriptedTransport(*[Reply(status)] * 9)
    assert (
        len(
            RateLimitedConnection(
                transport, FetchPolicy(retries=2), clock=transport
            ).ask(REQUEST)
        )
        == tries
    )


def test_refreshes_rejected_token_once(monkeypatch):
    tokens = iter(["old", "new", "newer"])
    statuses = iter([200, 401, 429, 401, 401])
    sent_tokens = []

    def fake_urlopen(request, timeout):
        assert request.full_url == "https://api.example/products/search?q=%C3%B1+7"
        sent_tokens.append(request.get_header("Authorization").removeprefix("Bearer "))
        if (status := next(statuses)) != 200:
            raise HTTPError(
                request.full_url, status, "", {"Retry-After": "3"}, io.BytesIO(b"no")
            )
        return addinfourl(io.BytesIO(b"{}"), {}, request.full_url, status)

    monkeypatch.setattr(marketplace, "urlopen", fake_urlopen)
    transport = HttpTransport("https://api.example/", lambda: next(tokens))
    assert [transport(REQUEST) for _ in range(3)] == [
        Reply(200, "{}"),
        Reply(429, "no", 3),
        Reply(401, "no", 3),
    ]
    assert sent_tokens == ["old", "old", "new", "new", "newer"]
