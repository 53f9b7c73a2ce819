"""Tracker folds on small action tables: channel rules, order, splits, replays and boundaries."""

import datetime as dt
import json

from pyspark.sql import functions as F

from hirelake.operators import profiles as P
from hirelake.rules import DemoProfile
from hirelake.operators.reports import stale_applications
from hirelake.schemas import (APPLICATIONS, PROFILE_SKILLS, PROFILE_UPDATES, PROFILES,
                              )

T0 = dt.datetime(2025, 8, 1, 12, 0, 0)


def ts(hours):
    return T0 + dt.timedelta(hours=hours)


def gold(spark):
    return spark.createDataFrame([("remoteok:1", "k1", "Acme", "Data Engineer", 100),
                                  ("remoteok:2", "k2", "Beta", "Analyst", 90)],
                                 "job_id string, dedup_key string, company string, title string, quality_score int")


def profiles(spark):
    return spark.createDataFrame([(1, "Demo Candidate", None, [], [], True, None, None, T0, T0),
                                  (2, "Other", None, [], [], True, None, None, T0, T0)], PROFILES)


def act(seq, hours, channel, action, profile=1, job="remoteok:1", stage=None, note=None, follow=None):
    return (seq, ts(hours), channel, action, profile, job, stage, note, follow)


def test_stale_boundary(spark):
    as_of = "2026-01-01T00:00:00Z"
    now = dt.datetime(2026, 1, 1)
    apps = spark.createDataFrame([
        (1, 1, "j1", None, None, "applied", None, now, now - dt.timedelta(days=7)),
        (2, 1, "j2", None, None, "applied", None, now, now - dt.timedelta(days=7, seconds=1)),
        (3, 1, "j3", None, None, "offer", None, now, now - dt.timedelta(days=30))], APPLICATIONS)
    rows = stale_applications(apps, as_of, 7).collect()
    assert [(r["application_id"], r["days_stale"]) for r in rows] == [(2, 7)]


def test_skill_replacement_first_spelling_wins(spark):
    body = json.dumps({"display_name": "Ana", "skills": ["SQL", " sql ", "", "Python"]})
    updates = spark.createDataFrame([(1, 1, T0, body)], PROFILE_UPDATES)
    skills = spark.createDataFrame([(9, 1, "Old", "old", T0), (10, 2, "Kept", "kept", T0)], PROFILE_SKILLS)
    rows = sorted((r["profile_id"], r["skill_name"]) for r in P.replace_skills(profiles(spark), skills, updates).collect())
    assert rows == [(1, "Python"), (1, "SQL"), (2, "Kept")]


def test_profile_updates_defaults_and_inserts(spark):
    updates = spark.createDataFrame([
        (1, 1, ts(1), json.dumps({"headline": "H", "remote_only": None, "target_roles": "Data Engineer"})),
        (2, None, ts(2), json.dumps({"display_name": "", "min_salary": "85000"})),
        (3, 2, ts(3), json.dumps({"min_salary": 1.5})),
        (4, 2, ts(4), "[1, 2]")], PROFILE_UPDATES)
    out = {r["profile_id"]: r for r in P.upsert_profiles(profiles(spark), updates).collect()}
    one = out[1]
    assert (one["display_name"], one["headline"], one["remote_only"], one["target_roles"], one["created_at"],
            one["updated_at"]) == ("Candidate", "H", False, ["Data Engineer"], T0, ts(1))
    new = out[1_000_000_000_002]
    assert (new["display_name"], new["min_salary"], new["remote_only"], new["created_at"]) == \
        ("Candidate", 85000, True, ts(2))
    assert out[2]["display_name"] == "Other"
    reasons = {r["update_id"]: r["reason"] for r in P.rejected_updates(updates).collect()}
    assert reasons == {3: "bad_min_salary", 4: "not_an_object"}


def test_seed_profile(spark):
    skills = spark.createDataFrame([], PROFILE_SKILLS)
    found, _, _ = P.seed_profile(spark, profiles(spark), skills)
    assert tuple(found.first()) == (1, False)
    made, nxt, nxt_skills = P.seed_profile(spark, profiles(spark).where(F.col("profile_id") == 2), skills)
    assert tuple(made.first()) == (3, True)
    assert nxt.where(F.col("profile_id") == 3).count() == 1
    assert sorted(r["skill_name"] for r in nxt_skills.collect()) == sorted(DemoProfile().skills)
