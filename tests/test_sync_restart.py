"""The serving copy stays right when a run stops between its two writes."""

import pytest

from hirelake.operators.curation import gold_by_job
from hirelake.queries import RUN_ID, gold
from hirelake.sources.storage import VersionedTable
from hirelake.sources.tables import read_table
from hirelake.streaming.jobs import incremental_sync


def test_restart_after_the_state_was_merged(spark, sf0001, tmp_path, monkeypatch):
    landed = str(tmp_path / "landed")
    read_table(spark, sf0001, "job_postings").repartitionByRange(2, "ingested_at").write.parquet(landed)
    commit, calls = VersionedTable.commit, []

    def stop_at_second(self, rows):
        calls.append(1)
        if len(calls) == 2:
            raise RuntimeError("stopped before the serving copy was written")
        return commit(self, rows)

    monkeypatch.setattr(VersionedTable, "commit", stop_at_second)
    with pytest.raises(Exception, match="stopped before"):
        incremental_sync(spark, landed, str(tmp_path / "work"), RUN_ID)
    served = incremental_sync(spark, landed, str(tmp_path / "work"), RUN_ID)
    wanted = gold_by_job(gold(spark, sf0001)).select(*served.columns)
    assert sorted(map(str, served.collect())) == sorted(map(str, wanted.collect()))
