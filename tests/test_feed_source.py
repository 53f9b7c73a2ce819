"""The HTTP feed source: retry policy on a scripted transport, and a read through Spark."""

import json
import os

import pytest

from hirelake.sources import feeds as FD
from hirelake.sources.http import (NO_RETRY, REMOTEOK_POLICY, TransportError, fetch, register, request_for)


class Scripted:
    def __init__(self, *responses):
        self.responses = list(responses)
        self.calls = 0

    def __call__(self, url, params, timeout):
        self.calls += 1
        r = self.responses.pop(0)
        if isinstance(r, Exception):
            raise r
        return r


def test_remoteok_retry_settings():
    assert REMOTEOK_POLICY.retries == 3 and REMOTEOK_POLICY.backoff > 0
    assert REMOTEOK_POLICY.statuses == (429, 500, 502, 503, 504)


@pytest.mark.parametrize("status", [429, 500, 502, 503, 504])
def test_retries_then_succeeds(status):
    t = Scripted((status, {}, ""), (status, {"Retry-After": "0"}, ""), (200, {}, "[]"))
    waits = []
    assert fetch(t, "u", {}, 1, REMOTEOK_POLICY, sleep=waits.append) == (200, "[]")
    assert t.calls == 3 and waits[1] == 0.0 and waits[0] == REMOTEOK_POLICY.backoff


def test_gives_up_after_three_retries():
    t = Scripted(*[(503, {}, "")] * 4)
    assert fetch(t, "u", {}, 1, REMOTEOK_POLICY, sleep=lambda s: None)[0] == 503
    assert t.calls == 4


def test_connection_errors_are_retried():
    t = Scripted(TransportError("reset"), (200, {}, "[]"))
    assert fetch(t, "u", {}, 1, REMOTEOK_POLICY, sleep=lambda s: None) == (200, "[]")


def test_adzuna_does_not_retry_and_needs_credentials():
    t = Scripted((500, {}, ""))
    assert fetch(t, "u", {}, 1, NO_RETRY, sleep=lambda s: None)[0] == 500 and t.calls == 1
    with pytest.raises(ValueError):
        request_for({"source": "adzuna"}, {})
    _, params, _ = request_for({"source": "adzuna", "results_per_page": 500}, {"app_id": "a", "app_key": "b"})
    assert params["results_per_page"] == 50


def test_read_through_spark(spark):
    register(spark)
    spark.sparkContext.addPyFile(os.path.join(os.path.dirname(__file__), "fake_feeds.py"))
    reqs = [{"source": "remoteok", "url": "https://feeds.test/remoteok"},
            {"source": "adzuna", "url": "https://feeds.test/adzuna/1", "search": "data engineer", "page_no": 1}]
    # The credentials below are made up for the test.
    pages = (spark.read.format("feed_pages_http").option("requests", json.dumps(reqs))
             .option("transport", "fake_feeds:serve").option("app_id", "id").option("app_key", "key").load())
    classified = FD.read_feed_pages(pages)
    rows = FD.union_sources(FD.normalize_remoteok(classified), FD.normalize_adzuna(classified)).collect()
    assert sorted(r["job_id"] for r in rows) == ["adzuna:7", "remoteok:1"]
