"""Profile write requests and purges checked against a sequential plain-Python replay."""

import datetime as dt
import json
import os

import pyarrow.parquet as pq
import pytest

from hirelake import queries as Q

NEW_BASE = 1_000_000_000_000


def _rows(base, name):
    return pq.read_table(os.path.join(base, f"{name}.parquet")).to_pylist()


def _naive(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _text(v):
    if v is None:
        return None
    return v if isinstance(v, str) else json.dumps(v, separators=(",", ":"))


def _list(v):
    if isinstance(v, list):
        return [_text(x) for x in v]
    if isinstance(v, str):
        return [v]
    return []


def _salary(v):
    """(value, ok)."""
    if v is None:
        return None, True
    if isinstance(v, bool) or isinstance(v, float):
        return None, False
    if isinstance(v, int):
        return (v, True) if -(2 ** 31) <= v < 2 ** 31 else (None, False)
    if isinstance(v, str):
        try:
            n = int(v.strip())
        except ValueError:
            return None, False
        return (n, True) if -(2 ** 31) <= n < 2 ** 31 else (None, False)
    return None, False


def replay(base):
    profiles = {p["profile_id"]: dict(p) for p in _rows(base, "profiles")}
    skills = {}
    for s in _rows(base, "profile_skills"):
        skills.setdefault(s["profile_id"], []).append((s["skill_name"], s["normalized_skill"], s["created_at"]))
    touched = set()
    for u in sorted(_rows(base, "profile_updates"), key=lambda u: (u["ts"], u["update_id"])):
        try:
            body = json.loads(u["body"])
        except ValueError:
            continue
        if not isinstance(body, dict):
            continue
        salary, ok = _salary(body.get("min_salary"))
        if not ok:
            continue
        name = body.get("display_name")
        fields = {
            "display_name": name if isinstance(name, str) and name != "" else "Candidate",
            "headline": _text(body.get("headline")),
            "target_roles": _list(body.get("target_roles")),
            "preferred_locations": _list(body.get("preferred_locations")),
            "remote_only": True if "remote_only" not in body else bool(body["remote_only"]),
            "min_salary": salary,
            "resume_text": _text(body.get("resume_text")),
        }
        pid = u["profile_id"]
        if pid is None or pid not in profiles:
            pid = NEW_BASE + u["update_id"]
            profiles[pid] = {"profile_id": pid, "created_at": u["ts"]}
        profiles[pid].update(fields)
        profiles[pid]["updated_at"] = u["ts"]
        items, seen = [], set()
        for raw in _list(body.get("skills")):
            if raw is None:
                continue
            s = raw.strip()
            if s and s.lower() not in seen:
                seen.add(s.lower())
                items.append((s, s.lower(), u["ts"]))
        skills[pid] = items
        touched.add(pid)
    return profiles, skills


@pytest.fixture(params=["sf0.01", "odd"])
def base(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} folder")
    return path


COLS = ["profile_id", "display_name", "headline", "target_roles", "preferred_locations", "remote_only", "min_salary",
        "resume_text", "created_at", "updated_at"]


def test_profile_updates_match_sequential_replay(spark, base):
    profiles, _ = replay(base)
    want = sorted(tuple(_naive(p.get(c)) if not isinstance(p.get(c), list) else tuple(p.get(c)) for c in COLS)
                  for p in profiles.values())
    got = sorted(tuple(_naive(r[c]) if not isinstance(r[c], list) else tuple(r[c]) for c in COLS)
                 for r in Q.upsert_profiles(spark, base).collect())
    assert got == want


def test_skill_replacement_matches_sequential_replay(spark, base):
    _, skills = replay(base)
    want = sorted((pid, n, s, _naive(t)) for pid, items in skills.items() for n, s, t in items)
    got = sorted((r["profile_id"], r["skill_name"], r["normalized_skill"], _naive(r["created_at"]))
                 for r in Q.replace_skills(spark, base).collect())
    assert got == want


def test_purge_counts(spark, base):
    profiles = _rows(base, "profiles")
    skills, saved = _rows(base, "profile_skills"), _rows(base, "saved_jobs")
    apps, notes = _rows(base, "applications"), _rows(base, "interview_notes")
    gone_apps = {a["application_id"] for a in apps if a["profile_id"] == 1}
    want = {
        "profiles": sum(p["profile_id"] == 1 for p in profiles),
        "profile_skills": sum(s["profile_id"] == 1 for s in skills),
        "saved_jobs": sum(s["profile_id"] == 1 for s in saved),
        "applications": len([a for a in apps if a["profile_id"] == 1]),
        "interview_notes": sum(n["application_id"] in gone_apps for n in notes),
    }
    sizes = {"profiles": len(profiles), "profile_skills": len(skills), "saved_jobs": len(saved),
             "applications": len(apps), "interview_notes": len(notes)}
    got = {r["table_name"]: (r["rows_removed"], r["rows_kept"]) for r in Q.purge_profiles(spark, base).collect()}
    assert got == {t: (n, sizes[t] - n) for t, n in want.items()}


def test_purge_reaches_contacts_and_the_audit_log(spark, sf0001, tmp_path):
    for name in ("profiles", "profile_skills", "saved_jobs", "applications", "interview_notes", "job_vectors"):
        (tmp_path / f"{name}.parquet").symlink_to(f"{sf0001}/{name}.parquet")
    # Made up for the test.
    for name in ("contacts", "agent_action_log"):
        rows = spark.createDataFrame([(1,), (2,)], "profile_id long")
        rows.write.parquet(str(tmp_path / f"{name}.parquet"))
    Q.purge_profiles(spark, str(tmp_path), target=str(tmp_path / "next")).collect()

    def left(name):
        return {r.profile_id for r in Q.VersionedTable(spark, f"{tmp_path}/next/{name}").read().collect()}
    assert left("contacts") == {2} and left("agent_action_log") == {None, 2}
