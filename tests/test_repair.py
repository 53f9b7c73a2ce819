"""Repaired state tables meet every constraint, lose no row unreported, and need no second repair."""

import datetime as dt

from hirelake import queries as Q
from hirelake.operators.integrity import PARENTS, constraint_violations, repair_state
from hirelake.schemas import TABLES
from hirelake.sources.tables import read_table

NOW = dt.datetime(2025, 7, 1)


def test_repaired_tables_meet_all_constraints(spark, data_root):
    # The largest folder has repeated keys as well as broken rows.
    tables = {name: read_table(spark, f"{data_root}/sf0.1", name) for name in PARENTS}
    report, repaired, aside = repair_state(tables)
    vectors = spark.createDataFrame([], TABLES["job_vectors"])
    assert constraint_violations({**repaired, "job_vectors": vectors}).isEmpty()
    assert repair_state(repaired)[0].isEmpty()
    merged = {r.table_name: r["count"] for r in report.where("action = 'merged'").groupBy("table_name").count().collect()}
    assert merged
    for name, rows in tables.items():
        assert rows.count() == repaired[name].count() + aside[name].count() + merged.get(name, 0)


def test_notes_follow_a_merged_application_and_fall_with_a_broken_one(spark):
    # All rows are made up for this test.
    rows = {
        "profiles": [(1, "Ada", None, [], [], False, None, None, NOW, NOW), (2, None, None, [], [], False, None, None, NOW, NOW)],
        "profile_skills": [(1, 2, "Go", "go", NOW)],
        "saved_jobs": [],
        "applications": [(10, 1, "a", None, None, "applied", None, NOW, NOW), (11, 1, "a", None, None, "offer", None, NOW, NOW),
                         (12, 1, "b", None, None, "lost", None, NOW, NOW), (9, 2, "a", None, None, "applied", None, NOW, NOW)],
        "interview_notes": [(20, 11, "kept", NOW), (21, 12, "gone", NOW), (22, 9, "gone", NOW), (23, 10, "stays", NOW)],
    }
    report, repaired, aside = repair_state({n: spark.createDataFrame(r, TABLES[n]) for n, r in rows.items()})
    assert {tuple(r) for r in report.collect()} == {
        ("profiles", 2, "set_aside", "not_null", None), ("profile_skills", 1, "set_aside", "foreign_key", None),
        ("applications", 9, "set_aside", "foreign_key", None), ("applications", 12, "set_aside", "check", None),
        ("applications", 11, "merged", "unique", 10), ("interview_notes", 20, "moved", "unique", 10),
        ("interview_notes", 21, "set_aside", "foreign_key", None), ("interview_notes", 22, "set_aside", "foreign_key", None)}
    assert {(r.note_id, r.application_id) for r in repaired["interview_notes"].collect()} == {(20, 10), (23, 10)}
    assert {(r.note_id, r.reason) for r in aside["interview_notes"].collect()} == {(21, "foreign_key"), (22, "foreign_key")}


def test_all_tables_are_written_as_one_version(spark, odd, tmp_path):
    report = Q.repair_state(spark, odd, str(tmp_path))
    assert report.count() > 0
    version, = tmp_path.glob("v*")
    assert {p.name for p in version.iterdir()} == {"repairs", *PARENTS, *(f"rejected_{name}" for name in PARENTS)}
    assert len([p for p in (tmp_path / "_commits").iterdir() if not p.name.startswith(".")]) == 1
