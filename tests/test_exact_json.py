"""Feed and profile JSON: numbers as written, text after the end, very large pages, chained new profiles."""

import datetime as dt
import json

from hirelake.operators import profiles as P
from hirelake.schemas import FEED_PAGES, PROFILE_UPDATES, PROFILES
from hirelake.sources import feeds as FD

AT = dt.datetime(2025, 8, 1)
BASE = 1_000_000_000_000


def classified(spark, *payloads, source="remoteok"):
    rows = [(i, source, None, 1, p, AT) for i, p in enumerate(payloads)]
    return FD.read_feed_pages(spark.createDataFrame(rows, FEED_PAGES))


def test_numbers_stay_as_written(spark):
    # The descriptions hold digits, quotes and backslashes that must not pass for numbers.
    page = ('[{"id": 1.0, "tags": [1.50, 1e2, " 7 ", null, "", true], "salary_min": 9007199254740993, "salary_max": 9223372036854775808,'
            ' "description": "say \\"5, 6\\" or \\\\"}, {"id": 1, "salary_min": "-7.9", "salary_max": 1e-2000000000},'
            ' {"id": "0", "salary_min": "9223372036854775807", "salary_max": "1e3"}, {"id": 0}, "{\\"id\\": 3}"]')
    rows = FD.normalize_remoteok(classified(spark, page)).orderBy("item_pos").collect()
    assert [(r.source_native_id, r.tags, r.salary_min, r.salary_max) for r in rows] == [
        ("1.0", ["1.50", "1e2", "7", "true"], 9007199254740993, 0), ("1", [], -7, 0), ("0", [], 2 ** 63 - 1, 1000)]
    assert rows[0].description_html == 'say "5, 6" or \\'


def test_reasons_of_rejected_pages(spark):
    payloads = ['[{"id":1}] trailing', "[1,", "", None, "[NaN]", "[1],[2]", '{"results": []}', "null", "[]", '[{"a":1,"a":2}]']
    found = [r.reason for r in classified(spark, *payloads).orderBy("page_id").collect()]
    assert found == ["bad_json"] * 6 + ["bad_shape"] * 2 + [None] * 2
    found = [(r.reason, r.n_elements) for r in classified(spark, '{"results": [1, {}]}', '{"results": 5}', "[]", "{} {}", source="adzuna")
             .orderBy("page_id").collect()]
    assert found == [(None, 2), ("bad_shape", None), ("bad_shape", None), ("bad_json", None)]


def test_page_above_the_size_limit_of_one_value(spark):
    item = json.dumps({"id": "ID", "description": "x" * 1_000_000})
    pages = spark.range(1).selectExpr("id page_id", "'remoteok' source", "cast(null as string) search", "1 page_no",
                                      f"concat('[', array_join(transform(sequence(1, 140), i -> replace('{item}', 'ID', i)), ','), ']') payload",
                                      "timestamp'2025-08-01' fetched_at")
    rows = FD.remoteok_tags(FD.read_feed_pages(pages))
    assert rows.count() == 140


def test_a_profile_that_was_never_created_is_inserted(spark):
    profiles = spark.createDataFrame([], PROFILES)
    rows = [(3, None), (5, BASE + 3), (7, BASE + 5), (8, BASE + 7), (9, BASE + 8), (10, BASE + 11), (11, None)]
    updates = spark.createDataFrame([(u, p, AT + dt.timedelta(minutes=u), "{}") for u, p in rows], PROFILE_UPDATES)
    written = {}
    for u, p in rows:
        written[u] = p if p in written.values() else BASE + u
    found = {r.update_id: r._target for r in P.accepted_with_targets(profiles, updates).collect()}
    assert found == written
    assert {r.profile_id for r in P.upsert_profiles(profiles, updates).collect()} == set(written.values())
