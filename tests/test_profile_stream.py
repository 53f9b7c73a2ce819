"""Profile requests in any arrival order, repeated and across restarts, give the result of one batch."""

import pytest
from pyspark.sql import functions as F

from hirelake.operators.profiles import rejected_updates, replace_skills, upsert_profiles
from hirelake.sources.storage import BatchLog
from hirelake.sources.tables import read_table
from hirelake.streaming.jobs import stream_profile_updates


def plain(rows):
    return sorted(str(r.asDict()) for r in rows.collect())


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_any_arrival_order_gives_one_result(spark, folder, request, tmp_path):
    base = request.getfixturevalue(folder)
    profiles, skills = read_table(spark, base, "profiles"), read_table(spark, base, "profile_skills")
    requests = read_table(spark, base, "queued_profile_updates")
    first = requests.agg(F.min("update_id")).first()[0]
    # Made up for the test: a profile created last of all, two requests that name it, and one that comes too early for that.
    new = 1_000_000_000_000 + first + 900_002
    made = spark.createDataFrame([(first + 900_001, new, "2020-01-01", '{"headline": "early"}'), (first + 900_002, None, "2021-01-01", '{"headline": "new"}'),
                                  (first + 900_003, new, "2022-01-01", '{"skills": ["b", "a"]}'), (first + 900_004, new, "2021-06-01", '{"skills": ["c"]}')],
                                 "update_id long, profile_id long, ts string, body string").withColumn("ts", F.col("ts").cast("timestamp"))
    requests = requests.unionByName(made).cache()
    source, work = str(tmp_path / "landed"), str(tmp_path / "work")
    for part in (2, 0, 1):  # each part lands and is drained before the next one comes; the last part comes twice
        piece = requests.where(F.pmod(F.xxhash64("update_id"), F.lit(3)) == part)
        piece.coalesce(1).write.mode("append").parquet(source)
        result = stream_profile_updates(spark, source, work, profiles, skills)
    piece.coalesce(1).write.mode("append").parquet(source)
    result = stream_profile_updates(spark, source, work, profiles, skills)
    assert plain(result.drop("skills")) == plain(upsert_profiles(profiles, requests.distinct()))
    names = {}
    for r in replace_skills(profiles, skills, requests.distinct()).collect():
        names.setdefault(r.profile_id, []).append(r.skill_name)
    assert {r.profile_id: r.skills for r in result.collect()} == {r.profile_id: sorted(names.get(r.profile_id, [])) for r in result.collect()}
    assert plain(BatchLog(spark, f"{work}/rejected").read().distinct()) == plain(rejected_updates(requests))
