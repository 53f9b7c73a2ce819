"""Fetching feed pages over HTTP as a Spark Python data source.

``spark.read.format("feed_pages_http").option("requests", json).load()`` returns one
row per request in the ``feed_pages`` schema.  Each request is its own input partition,
so pages are fetched in parallel on executors and never pass through the driver.

Retry policy (per request): the remoteok feed retries connection and read errors and
HTTP 429, 500, 502, 503 and 504 up to 3 times with exponential backoff (factor 0.75),
honouring ``Retry-After``; the adzuna search does not retry and needs ``app_id`` and
``app_key``; its page size is clamped to 1..50.  The transport is pluggable: the option
``transport`` names ``module:function`` taking (url, params, timeout) and returning
(status, headers, body text); the default uses ``urllib``.

``fetch_requests`` runs the same protocol over a whole table of requests, live or against
recorded answers, and reports every request instead of failing on a bad one.
"""

from __future__ import annotations

import datetime as dt
import importlib
import json
import time
import urllib.error
import urllib.parse
import urllib.request
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

RETRY_STATUSES = (429, 500, 502, 503, 504)
REMOTEOK_URL = "https://remoteok.com/api"
ADZUNA_URL = "https://api.adzuna.com/v1/api/jobs/{country}/search/{page}"


@dataclass(frozen=True)
class RetryPolicy:
    retries: int = 3
    backoff: float = 0.75
    statuses: tuple = RETRY_STATUSES

    def delay(self, attempt: int, retry_after: str | None = None) -> float:
        if retry_after:
            try:
                return max(0.0, float(retry_after))
            except ValueError:
                pass
        return self.backoff * (2 ** attempt)


REMOTEOK_POLICY = RetryPolicy()
NO_RETRY = RetryPolicy(retries=0)


class TransportError(Exception):
    """A connection or read failure (retried like a retryable status)."""


def urllib_transport(url: str, params: dict, timeout: float):
    query = urllib.parse.urlencode(params or {})
    full = f"{url}?{query}" if query else url
    req = urllib.request.Request(full, headers={"User-Agent": "hirelake-feed-reader"})
    try:
        with urllib.request.urlopen(req, timeout=timeout) as resp:
            return resp.status, dict(resp.headers), resp.read().decode("utf-8", "replace")
    except urllib.error.HTTPError as e:
        return e.code, dict(e.headers or {}), e.read().decode("utf-8", "replace")
    except (urllib.error.URLError, TimeoutError, OSError) as e:
        raise TransportError(str(e)) from e


def fetch(transport, url: str, params: dict, timeout: float, policy: RetryPolicy, sleep=time.sleep):
    """GET with the retry policy; returns (status, body) of the final attempt."""
    attempt = 0
    while True:
        try:
            status, headers, body = transport(url, params, timeout)
        except TransportError:
            if attempt >= policy.retries:
                raise
            sleep(policy.delay(attempt))
            attempt += 1
            continue
        if status in policy.statuses and attempt < policy.retries:
            sleep(policy.delay(attempt, (headers or {}).get("Retry-After")))
            attempt += 1
            continue
        return status, body


def request_for(spec: dict, options: dict) -> tuple[str, dict, RetryPolicy]:
    """URL, query parameters and retry policy of one request spec."""
    if spec["source"] == "remoteok":
        return spec.get("url") or REMOTEOK_URL, {}, REMOTEOK_POLICY
    if spec["source"] == "adzuna":
        app_id, app_key = options.get("app_id"), options.get("app_key")
        if not app_id or not app_key:
            raise ValueError("adzuna requests need the app_id and app_key options")
        size = spec.get("results_per_page")
        size = max(1, min(50, 50 if size is None else int(size)))
        params = {"app_id": app_id, "app_key": app_key, "what": spec.get("search") or "",
                  "results_per_page": size, "content-type": "application/json"}
        if spec.get("where"):
            params["where"] = spec["where"]
        url = spec.get("url") or ADZUNA_URL.format(country=spec.get("country", "us"), page=int(spec.get("page_no", 1)))
        return url, params, NO_RETRY
    raise ValueError(f"unknown feed source {spec['source']!r}")


def resolve_transport(name: str | None):
    if not name:
        return urllib_transport
    module, _, func = name.partition(":")
    return getattr(importlib.import_module(module), func)


class _Partition(InputPartition):
    def __init__(self, index: int, spec: dict):
        super().__init__(index)
        self.spec = spec


class FeedPageReader(DataSourceReader):
    def __init__(self, options: dict):
        self.options = dict(options)
        self.specs = json.loads(self.options.get("requests", "[]"))

    def partitions(self):
        return [_Partition(i, s) for i, s in enumerate(self.specs)]

    def read(self, partition):
        spec = partition.spec
        transport = resolve_transport(self.options.get("transport"))
        timeout = float(self.options.get("timeout", 30))
        url, params, policy = request_for(spec, self.options)
        status, body = fetch(transport, url, params, timeout, policy)
        if status >= 400:
            raise RuntimeError(f"{spec['source']} request {partition.value} failed with HTTP {status}")
        fetched = dt.datetime.now(dt.timezone.utc)
        page_id = int(spec.get("page_id", partition.value + 1))
        yield (page_id, spec["source"], spec.get("search"), int(spec.get("page_no", 1)), body, fetched)


class FeedPageSource(DataSource):
    """``feed_pages_http``: one landed page per request, in the feed_pages schema."""

    @classmethod
    def name(cls):
        return "feed_pages_http"

    def schema(self):
        return "page_id bigint, source string, search string, page_no int, payload string, fetched_at timestamp"

    def reader(self, schema):
        return FeedPageReader(self.options)


class Recorded:
    """A transport that replays the answers recorded for one request, attempt by attempt."""

    def __init__(self, answers):
        self.answers = {a["attempt"]: a for a in answers if a is not None}
        self.attempt = 0

    def __call__(self, url, params, timeout):
        self.attempt += 1
        answer = self.answers.get(self.attempt)
        if answer is None or answer["status"] is None:
            raise TransportError("no answer")
        self.answered_at = answer["answered_at"]
        return answer["status"], {"Retry-After": answer["retry_after"]}, answer["body"]


def _fetch_one(row: dict, options: dict) -> tuple:
    """(attempts, last status, body, time of the answer) of one request; no body unless it succeeded."""
    if row["source"] not in ("remoteok", "adzuna"):
        return 0, None, None, None
    recorded = Recorded(row["answers"]) if "answers" in row else None
    send = recorded or resolve_transport(options.get("transport"))
    spec = {"source": row["source"], "search": row["search"], "where": row["place"], "country": row["country"] or "us",
            "page_no": row["page_no"], "results_per_page": row["results_per_page"]}
    url, params, policy = request_for(spec, options)
    attempts, status = 0, None

    def counted(*request):
        nonlocal attempts, status
        attempts, status = attempts + 1, None
        answer = send(*request)
        status = answer[0]
        return answer

    try:
        _, body = fetch(counted, url, params, float(options.get("timeout", 30)), policy, sleep=(lambda s: None) if recorded else time.sleep)
    except TransportError:
        return attempts, None, None, None
    if status >= 400:
        return attempts, status, None, None
    return attempts, status, body or "", recorded.answered_at if recorded else dt.datetime.now(dt.timezone.utc)


FETCHED = ("request_id long, source string, search string, page_no int, requested_at timestamp, attempts int, status int, "
           "payload string, fetched_at timestamp")
FETCHED_ARROW = pa.schema([
    ("request_id", pa.int64()), ("source", pa.string()), ("search", pa.string()), ("page_no", pa.int32()),
    ("requested_at", pa.timestamp("us", "UTC")), ("attempts", pa.int32()), ("status", pa.int32()), ("payload", pa.string()),
    ("fetched_at", pa.timestamp("us", "UTC"))])


def fetch_requests(requests: DataFrame, responses: DataFrame | None = None, tasks: int | None = None, **options) -> DataFrame:
    """Fetch every row of a request table, retrying as its feed allows; one row per request.

    With ``responses``, recorded answers stand in for the servers: attempt n of a request gets the answer
    recorded for it, the one of smallest ``response_id`` if there are several.  Otherwise requests go out over
    HTTP from ``tasks`` tasks at once, with the options that ``feed_pages_http`` takes.  A failed request has a
    null ``payload``, the number of ``attempts`` made (0 if its feed is unknown) and the last ``status``.
    """
    if responses is None:
        asked = requests.repartition(tasks) if tasks else requests
    else:
        options = {"app_id": "recorded", "app_key": "recorded", **options}
        # Later attempts are never made, and only an answer that succeeds needs its body.
        made = responses.where(F.col("attempt").between(1, REMOTEOK_POLICY.retries + 1))
        answer = F.struct("attempt", "status", "retry_after", F.when(F.col("status") < 400, F.col("body")).alias("body"), "answered_at")
        by_attempt = made.groupBy("request_id", "attempt").agg(F.min_by(answer, "response_id").alias("answer"))
        asked = requests.join(by_attempt.groupBy("request_id").agg(F.collect_list("answer").alias("answers")), "request_id", "left") \
            .withColumn("answers", F.coalesce("answers", F.array().cast(T.ArrayType(by_attempt.schema["answer"].dataType))))

    def run(batches):
        for batch in batches:
            for row in batch.to_pylist():
                # One page at a time, as pages may be large.
                given = [row[c] for c in FETCHED_ARROW.names[:5]]
                columns = [pa.array([v], f.type) for v, f in zip([*given, *_fetch_one(row, options)], FETCHED_ARROW, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, schema=FETCHED_ARROW)

    return asked.mapInArrow(run, FETCHED)


def fetched_pages(fetched: DataFrame) -> DataFrame:
    """The pages of successful requests in the ``feed_pages`` schema; a page has the id of its request."""
    return fetched.where(F.col("payload").isNotNull()).select(
        F.col("request_id").alias("page_id"), "source", "search", "page_no", "payload", "fetched_at")


def failed_requests(fetched: DataFrame) -> DataFrame:
    """Requests that gave no page, with the attempts made and the last status (null: no answer)."""
    return fetched.where(F.col("payload").isNull()).select("request_id", "source", "search", "page_no", "requested_at", "attempts", "status")


def register(spark) -> None:
    spark.dataSource.register(FeedPageSource)
