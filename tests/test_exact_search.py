"""Exact search returns the same pools whether the queries travel to the chunks or meet them in shuffled blocks."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from hirelake.operators import retrieval as RT


def _rows(spark, rng, count, dim=8):
    # Small whole numbers make many equal similarities.
    vectors = rng.integers(-1, 2, (count, dim)).astype(float)
    vectors[:, 0] = 1
    return [(i, f"job-{i % 50}", i % 3, "ab"[i % 2], v.tolist()) for i, v in enumerate(vectors)]


@pytest.mark.parametrize("partitions", [1, 7])
def test_both_ways_equal_a_full_sort(spark, partitions, monkeypatch):
    monkeypatch.setattr(RT, "CHUNKS_AT_ONCE", 100)
    monkeypatch.setattr(RT, "QUERIES_AT_ONCE", 4)
    rng = np.random.default_rng(5)
    stored, asked = _rows(spark, rng, 900), _rows(spark, rng, 11)
    chunks = spark.createDataFrame(stored, "embedding_id bigint, job_id string, chunk_index int, model_name string, embedding array<float>") \
        .repartition(partitions)
    queries = spark.createDataFrame([(i, m, v, 1 + 5 * i) for i, _, _, m, v in asked],
                                    "query_id bigint, model_name string, embedding array<float>, wanted int")
    expected = set()
    for qid, _, _, model, q in asked:
        near = sorted((-round(float(np.dot(q, v) / np.linalg.norm(q) / np.linalg.norm(v)), 9), i) for i, _, _, m, v in stored if m == model)
        expected |= {(qid, rank, -s) for rank, (s, _) in enumerate(near[:1 + 5 * qid], 1)}
    for limit in (RT.MAX_QUERY_BYTES, 0):
        found = RT.vector_topk(chunks, queries, F.col("wanted"), max_query_bytes=limit).collect()
        assert {(r.query_id, r.rank, round(r.similarity, 9)) for r in found} == expected


def test_no_queries_and_no_chunks(spark):
    chunks = spark.createDataFrame([(1, "a", 0, "m", [1.0])], "embedding_id bigint, job_id string, chunk_index int, model_name string, embedding array<float>")
    queries = spark.createDataFrame([(1, "m", [1.0])], "query_id bigint, model_name string, embedding array<float>")
    assert RT.vector_topk(chunks, queries.where("false")).isEmpty()
    assert RT.vector_topk(chunks.where("false"), queries).isEmpty()
