"""What keeps searches and index builds small on large tables: blocks, settled cells, and cells fitted on few vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from hirelake.operators import retrieval as RT

STORED = "embedding_id bigint, job_id string, chunk_index int, model_name string, embedding array<float>"


@pytest.fixture(scope="module")
def vectors():
    return np.random.default_rng(2).normal(size=(1500, 384)).astype(np.float32)


@pytest.fixture(scope="module")
def chunks(spark, vectors):
    return spark.createDataFrame([(i, f"job-{i}", 0, "m", v.tolist()) for i, v in enumerate(vectors)], STORED).cache()


def test_equal_vectors_rank_by_id_in_blocks(spark, vectors):
    copies = spark.createDataFrame([(i, "job", 0, "m", vectors[i % 3].tolist()) for i in range(3000)], STORED)
    query = spark.createDataFrame([(1, "m", vectors[0].tolist())], "query_id bigint, model_name string, embedding array<float>")
    found = RT.vector_topk(copies, query, pool=40, max_query_bytes=0, chunk_block=700).orderBy("rank").collect()
    assert [r.embedding_id for r in found] == list(range(0, 120, 3))


def test_a_chunk_is_copied_only_for_queries_of_its_cell(spark, chunks):
    """Each of 50 cells is probed by 10 queries, so one block of 10 queries holds them all."""
    cells = chunks.withColumn("cell", (F.col("embedding_id") % 50).cast("int"))
    asked = cells.where("embedding_id < 500").select("model_name", "cell", F.col("embedding_id").alias("query_id"), F.col("embedding").alias("qvec"),
                                                     F.lit(3).alias("pool"))
    found = RT.block_scores(cells, asked, query_block=10)
    assert found.count() == 500 * 3  # more blocks would each give local winners of their own
    assert found.where("query_id = embedding_id AND similarity > 0.999999").count() == 500


def test_cells_that_kept_their_members_are_not_fetched_again(spark, chunks, vectors):
    centroids = {"m": vectors[:20].astype(float) / np.linalg.norm(vectors[:20], axis=1)[:, None]}
    members = {}
    first, total = RT._round(spark, chunks, centroids, members)
    again, same = RT._round(spark, chunks, centroids, members)
    assert all(v is not None for v in first["m"].values()) and set(again["m"].values()) == {None}
    assert same["m"] == pytest.approx(total["m"])


def test_centroids_reach_the_driver_only_once(spark, chunks, vectors, monkeypatch):
    """However many rounds the cells take to settle, their vectors are collected at the end alone."""
    fetched, collect = [], type(chunks).collect

    def counted(df):
        rows = collect(df)
        fetched.extend(r for r in rows if any(isinstance(value, list) for value in r))
        return rows
    monkeypatch.setattr(type(chunks), "collect", counted)
    start = vectors[:20].astype(float) / np.linalg.norm(vectors[:20], axis=1)[:, None]
    found, _ = RT._lloyd(spark, chunks, {"m": start}, 1e-10)
    assert found["m"].shape == start.shape and len(fetched) == 20


def test_cells_fitted_on_few_vectors_settle_on_all(spark, chunks, vectors):
    found, centroids = RT.build_ann_index(chunks, cells=4, seeding=100)
    cell = np.array([r.cell for r in found.orderBy("embedding_id").collect()])
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1)[:, None]
    centres = RT.centroid_arrays(centroids)["m"]
    assert len(cell) == 1500 and (cell == (unit @ centres.T).argmax(axis=1)).all()
    for i, centre in enumerate(centres):
        mean = unit[cell == i].sum(axis=0)
        assert np.allclose(mean / np.linalg.norm(mean), centre, atol=1e-8)
