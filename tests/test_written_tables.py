"""Jobs leave their tables, rejects and quarantines behind; the reports agree with plain Python."""

import pytest

from hirelake import queries as Q
from hirelake.sources.storage import VersionedTable
from hirelake.sources.tables import read_table


@pytest.mark.parametrize("job, table", [
                                        ("upsert_profiles", "profiles"),
                                        ("replace_skills", "profile_skills"), ("upsert_embeddings", "job_vectors"),
                                        ("rejected_updates", "rejected_updates"), ("rejected_requests", "rejected_requests")])
def test_result_is_written(spark, sf0001, tmp_path, job, table):
    result = getattr(Q, job)(spark, sf0001, target=str(tmp_path))
    written = VersionedTable(spark, f"{tmp_path}/{table}").read()
    assert written.columns == result.columns and written.count() == result.count() > 0


def test_quarantines_hold_what_the_reports_reject(spark, sf001, tmp_path):
    pages = Q.read_feed_pages(spark, sf001, target=str(tmp_path)).where("status = 'rejected'").count()
    assert VersionedTable(spark, f"{tmp_path}/rejected_pages").read().count() == pages
    vectors = Q.validate_vectors(spark, sf001, target=str(tmp_path)).where("not valid").count()
    assert VersionedTable(spark, f"{tmp_path}/rejected_vectors").read().count() == vectors > 0


def test_a_web_search_is_refused_or_ranked(spark, sf0001):
    refused = {r.query_id for r in Q.rejected_requests(spark, sf0001).where("table_name = 'search_requests'").collect()}
    web = {r.query_id for r in read_table(spark, sf0001, "search_requests").where("channel = 'web'").collect()}
    assert {r.query_id for r in Q.search_jobs(spark, sf0001).select("query_id").distinct().collect()} == web - refused
