"""The change log against Gold built anew for every day, and copies that catch up from any version."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from hirelake import queries as Q
from hirelake.functions.time import parse_iso_timestamp
from hirelake.operators import curation as C
from hirelake.operators.change_log import GoldChangeLog
from hirelake.operators.sync import RUN_COLUMNS, gold_changes
from hirelake.sources.tables import read_table

VALUES = ["job_id", "change", "dedup_key", "title", "company", "location", "quality_score", "description_text"]


def content(gold):
    columns = [c for c in gold.columns if c not in RUN_COLUMNS]
    return sorted(map(repr, gold.select(*sorted(columns)).collect()))


@pytest.fixture(scope="module")
def days(spark, sf0001):
    """All postings, the column of the day on which each was fetched, and those days in order."""
    day = F.to_date(parse_iso_timestamp(F.col("ingested_at")))
    postings = read_table(spark, sf0001, "job_postings")
    found = [r[0] for r in postings.select(day).distinct().collect() if r[0]]
    return postings, day, sorted(found)


def test_every_version_equals_gold_built_anew(spark, days):
    postings, day, found = days
    log = GoldChangeLog(spark, tempfile.mkdtemp())
    log.update(postings, "r")
    changes = log.changes().cache()
    old, held = None, {}
    checked = {0, 1, len(found) // 2, len(found) - 2, len(found) - 1}
    for version, until in enumerate(found, 1):
        if version - 1 not in checked and version not in checked:
            continue
        gold = C.gold_jobs(C.bronze_jobs(postings.where(day.isNull() | (day <= F.lit(until))), "r"))
        held[version] = C.gold_by_job(gold).checkpoint()
        if version == 1 or version - 1 in held:
            old = held.get(version - 1, gold.limit(0))
            expected = sorted(map(tuple, gold_changes(old, held[version]).select(*VALUES).collect()))
            rows = changes.where(F.col("version") == version)
            assert sorted(map(tuple, rows.select(*VALUES).collect())) == expected
            assert {r[0] for r in rows.select("fetched_on").collect()} <= {until}
    for version, copy in held.items():
        assert content(log.catch_up(copy, version)) == content(held[len(found)]), version


def test_a_log_kept_day_by_day_also_takes_in_late_postings(spark, days):
    postings, day, found = days
    root = tempfile.mkdtemp()
    late = (F.crc32("job_id") % 10 == 0) & (day < F.lit(found[-2]))
    log = GoldChangeLog(spark, root)
    log.update(postings.where((day <= F.lit(found[-3])) & ~late), "first")
    for _ in range(2):
        log.update(postings, "second")
        assert log.changes().agg(F.max("version")).first()[0] <= len(found)
        assert len(log.log._committed()) == 2
    latest = C.gold_by_job(C.gold_jobs(C.bronze_jobs(postings, "r")))
    assert content(log.catch_up(latest.limit(0), 0)) == content(latest)


def test_no_postings_and_no_readable_time(spark, days):
    postings = days[0]
    log = GoldChangeLog(spark, tempfile.mkdtemp())
    log.update(postings.limit(0), "r")
    assert not log.log.exists()
    log.update(postings.withColumn("ingested_at", F.lit("soon")), "r")
    assert [tuple(r) for r in log.changes().select("version", "fetched_on", "change").distinct().collect()] == [(1, None, "insert")]


def test_rerun_of_the_job_adds_nothing(spark, odd):
    target = os.path.join(tempfile.mkdtemp(), "log")
    first, second = (Q.gold_change_log(spark, odd, target=target) for _ in range(2))
    assert first.count() == second.count() == second.select("version", "job_id").distinct().count() > 0
