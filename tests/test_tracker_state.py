"""Tracker tables kept under a stream of actions equal one run over all of them."""

import tempfile

import pytest

from hirelake import queries as Q
from hirelake.sources.tables import read_table
from hirelake.streaming.jobs import TrackerState, stream_tracker_state


def rows(table):
    return sorted(map(repr, table.select(*sorted(table.columns)).collect()))


def tables(spark, base):
    return [read_table(spark, base, name) for name in ("profiles", "saved_jobs", "applications", "interview_notes")]


def test_actions_are_validated_once_for_all_tables(spark, sf0001):
    profiles, saved, applications, notes = tables(spark, sf0001)
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(len(batch))
            yield batch

    state = TrackerState(spark, tempfile.mkdtemp(), saved, applications, notes)
    known = profiles.select("profile_id")
    state.apply(read_table(spark, sf0001, "tracker_actions"), 0, Q.gold(spark, sf0001).checkpoint(), known.mapInArrow(counted, known.schema))
    assert read.value == profiles.count()
