"""Helpers that run a reference SQL query in DuckDB and compare it with a DataFrame."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ("feed_pages", "job_postings", "job_vectors", "search_requests", "profiles", "profile_skills",
          "profile_updates", "tracker_actions", "saved_jobs", "applications", "interview_notes")


def duck(base: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(base, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v, digits: int = 6):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x, digits) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(norm(x, digits) for x in v)
    return v


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def diff(df, base: str, sql: str, digits: int = 6, limit: int = 5) -> list[str]:
    """Multiset difference between a DataFrame and the SQL result (empty when equal)."""
    scols, srows = spark_rows(df)
    dcols, drows = duck(base, sql)
    problems = []
    if [c.lower() for c in scols] != [c.lower() for c in dcols]:
        problems.append(f"columns differ: {scols} vs {dcols}")
        return problems
    a = Counter(tuple(norm(x, digits) for x in r) for r in srows)
    b = Counter(tuple(norm(x, digits) for x in r) for r in drows)
    only_s = list((a - b).elements())
    only_d = list((b - a).elements())
    if only_s or only_d:
        problems.append(f"rows: spark={len(srows)} duckdb={len(drows)} only_spark={len(only_s)} only_duckdb={len(only_d)}")
        for r in only_s[:limit]:
            problems.append(f"  spark only: {str(r)[:600]}")
        for r in only_d[:limit]:
            problems.append(f"  duckdb only: {str(r)[:600]}")
    return problems
