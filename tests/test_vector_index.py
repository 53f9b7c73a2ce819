"""The stored search index after any batches equals the folded vector table, in settled cells."""

import numpy as np
from pyspark.sql import functions as F

from hirelake import queries as Q
from hirelake.operators import retrieval as RT
from hirelake.operators.embedding import upsert_embeddings
from hirelake.sources.tables import read_table
from hirelake.sources.vector_index import VectorIndex


def covered(rows):
    return sorted((r.embedding_id, r.model_name, r.job_id, r.chunk_index, tuple(r.embedding)) for r in rows.collect())


def test_batches_in_any_order_give_the_folded_table(spark, sf001, tmp_path):
    log = read_table(spark, sf001, "job_vectors").cache()
    wanted = covered(upsert_embeddings(log))
    index = VectorIndex(spark, str(tmp_path / "index"))
    for n, part in enumerate((3, 0, 4, 1, 2)):
        batch = log.where(F.pmod(F.xxhash64("embedding_id"), F.lit(5)) == part)
        index.add(batch, f"batch-{n}")
        index.add(batch, f"batch-{n}")  # delivered again
    assert len(index._current()) > 1  # the last batches were appended, not merged
    assert covered(index.entries()) == wanted

    centroids = {}
    for r in index.centroids().orderBy("cell").collect():
        centroids.setdefault(r.model_name, []).append(r.centroid)
    for r in index.entries().collect():
        near = np.array(centroids[r.model_name]) @ np.array(r.embedding)
        assert near[r.cell] >= near.max() - 1e-9

    queries = RT.usable_queries(read_table(spark, sf001, "search_requests"))
    entries = index.entries().cache()
    exact = {(r.query_id, r.embedding_id) for r in RT.vector_topk(entries.drop("cell", "spill"), queries).collect()}

    def search(probes):
        return {(r.query_id, r.embedding_id) for r in RT.ann_topk(entries, entries, index.centroids(), queries, probes=probes).collect()}
    assert search(10_000) == exact
    assert len(search(8) & exact) >= 0.9 * len(exact)


def test_odd_writes(spark, odd, tmp_path):
    log = read_table(spark, odd, "job_vectors")
    index = VectorIndex(spark, str(tmp_path / "index"))
    index.add(log, "all")
    index.add(log.limit(0), "none")
    assert covered(index.entries()) == covered(upsert_embeddings(log))


def test_searches_share_the_stored_index(spark, sf0001, tmp_path):
    Q.ann_topk(spark, sf0001).count()
    steps = len(Q._index(spark, sf0001)._steps())
    recall = Q.ann_recall(spark, sf0001, target=str(tmp_path)).collect()
    assert all(r.mean_recall >= 0.9 for r in recall) and recall
    assert len(Q._index(spark, sf0001)._steps()) == steps
