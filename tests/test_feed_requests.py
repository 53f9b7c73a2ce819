"""Fetching whole request tables from recorded answers, against a plain replay of the retry rules."""

import pytest

from hirelake import queries as Q
from hirelake.schemas import FEED_REQUESTS
from hirelake.sources import http
from hirelake.sources.feeds import EmptyFeedError, read_feed_pages
from hirelake.sources.tables import read_table

AGAIN = (None, 429, 500, 502, 503, 504)


def replay(requests, responses):
    """{request id: (attempts, last status, answer or None)} by sending one attempt after the other."""
    out = {}
    for q in requests:
        attempts, status, page = 0, None, None
        while q.source in ("remoteok", "adzuna"):
            attempts += 1
            answers = [r for r in responses if r.request_id == q.request_id and r.attempt == attempts]
            answer = min(answers, key=lambda r: r.response_id) if answers else None
            status = answer.status if answer else None
            if status is not None and status < 400:
                page = answer
            if page or q.source == "adzuna" or status not in AGAIN or attempts == 4:
                break
        out[q.request_id] = (attempts, status, page)
    return out


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_pages_and_failures(spark, folder, request, tmp_path):
    base = request.getfixturevalue(folder)
    wanted = replay(read_table(spark, base, "feed_requests").collect(), read_table(spark, base, "feed_responses").collect())
    pages = {r.page_id: (r.payload, r.fetched_at) for r in Q.feed_scan(spark, base, str(tmp_path)).collect()}
    assert pages == {i: (page.body or "", page.answered_at) for i, (_, _, page) in wanted.items() if page}
    failed = Q.VersionedTable(spark, f"{tmp_path}/failed_requests").read().collect()
    assert {r.request_id: (r.attempts, r.status) for r in failed} == {i: (n, s) for i, (n, s, page) in wanted.items() if not page}
    assert pages and failed


def test_report_of_every_request(spark, sf001, tmp_path):
    report = {r.request_id: r for r in Q.ingest_feeds(spark, sf001, target=str(tmp_path)).collect()}
    pages = Q.feed_scan(spark, sf001)
    checked = {r.page_id: (r.reason or "ok", r.n_elements) for r in read_feed_pages(pages).collect()}
    assert {i: (r.outcome, r.n_elements) for i, r in report.items()} == {
        r.request_id: checked.get(r.request_id, ("failed", None)) for r in read_table(spark, sf001, "feed_requests").collect()}
    gold = spark.read.parquet(f"{tmp_path}/layers/gold")
    assert sum(r.postings for r in report.values()) == spark.read.parquet(f"{tmp_path}/layers/bronze").count()
    assert sum(r.gold_postings for r in report.values()) >= gold.count() > 0
    assert all(r.gold_postings <= r.postings for r in report.values())
    assert spark.read.parquet(f"{tmp_path}/layers/metrics").first()["gold_rows"] == gold.count()


def test_nothing_is_written_without_postings(spark, sf001, tmp_path):
    fetched = http.fetch_requests(read_table(spark, sf001, "feed_requests"), read_table(spark, sf001, "feed_responses").limit(0))
    with pytest.raises(EmptyFeedError):
        Q.PC.ingest_feeds(spark, fetched, "run", str(tmp_path / "layers"))
    assert not (tmp_path / "layers").exists()


def test_live_requests(spark):
    # The credentials and the request are made up for the test.
    spark.sparkContext.addPyFile(__file__.replace("test_feed_requests", "fake_feeds"))
    asked = spark.createDataFrame([(5, "adzuna", "gb", "data engineer", "", 1, None, None), (6, "other", None, None, None, 1, 1, None)], FEED_REQUESTS)
    rows = http.fetch_requests(asked, tasks=2, transport="fake_feeds:serve", app_id="id", app_key="key").collect()
    assert sorted((r.request_id, r.attempts, r.status) for r in rows) == [(5, 1, 404), (6, 0, None)]
