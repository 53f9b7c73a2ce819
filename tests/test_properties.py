"""Properties over the real tables: partitioning, idempotence, round trips, plans, encoder, index."""

import json
import os

import numpy as np
from pyspark.sql import functions as F

from hirelake import queries as Q
from hirelake.functions.time import parse_iso_timestamp
from hirelake.operators import curation as C
from hirelake.operators import embedding as E
from hirelake.operators import retrieval as RT
from hirelake.operators.sync import apply_changes, export_json, gold_changes
from hirelake.plans.embedding import embed_backfill
from hirelake.session import new_work_dir
from hirelake.sources.tables import read_table, table_path
from hirelake.sources.vector_store import VectorStore


def rows(df):
    return sorted(json.dumps([str(v) for v in r]) for r in df.collect())


def test_gold_does_not_depend_on_partitioning(spark, sf001):
    postings = read_table(spark, sf001, "job_postings")
    one = C.to_gold(C.silver_jobs(C.bronze_jobs(postings.repartition(1), "r")))
    many = C.to_gold(C.silver_jobs(C.bronze_jobs(postings.repartition(7, "title"), "r")))
    assert rows(one) == rows(many)


def test_gold_shortcut_equals_silver_then_filter(spark, sf001):
    bronze = C.bronze_jobs(read_table(spark, sf001, "job_postings"), "r")
    assert rows(C.gold_jobs(bronze)) == rows(C.to_gold(C.silver_jobs(bronze)))


def test_scan_prunes_columns(spark, sf001):
    plan = Q.quality_score(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "salary_min" not in plan.split("ReadSchema")[-1].split("\n")[0]


def test_second_backfill_embeds_nothing(spark, sf0001):
    gold = Q.gold(spark, sf0001)
    store = VectorStore(spark, new_work_dir(spark, "t-vectors"), base=table_path(sf0001, "job_vectors"))
    first = embed_backfill(spark, gold, store, batch_id="one").first()
    again = embed_backfill(spark, gold, store, batch_id="two").first()
    assert first["jobs_processed"] > 0 and first["chunks_embedded"] >= first["jobs_processed"]
    assert (again["jobs_processed"], again["chunks_embedded"]) == (0, 0)
    rerun = embed_backfill(spark, gold, store, batch_id="one").first()
    assert rerun["chunks_embedded"] == first["chunks_embedded"]
    assert E.pending_rows(gold, store.log()).count() == 0


def test_encoder_unit_length_and_deterministic(spark, sf0001):
    chunks = Q.chunk_text(spark, sf0001)
    a = {(r["dedup_key"], r["chunk_index"]): r["embedding"] for r in E.embed_chunks(chunks.repartition(1)).collect()}
    b = {(r["dedup_key"], r["chunk_index"]): r["embedding"] for r in E.embed_chunks(chunks.repartition(5)).collect()}
    assert a.keys() == b.keys()
    for k, v in a.items():
        assert len(v) == 384 and abs(np.linalg.norm(v) - 1) < 1e-5 and v == b[k]


def test_changes_turn_old_gold_into_new(spark, sf001):
    postings = read_table(spark, sf001, "job_postings")
    ts = parse_iso_timestamp(F.col("ingested_at"))
    old = C.to_gold(C.silver_jobs(C.bronze_jobs(postings.where(ts < F.lit("2025-10-01").cast("timestamp")), "r")))
    new = C.to_gold(C.silver_jobs(C.bronze_jobs(postings, "r")))
    cols = ["job_id", "dedup_key", "title", "company", "location", "quality_score", "description_text"]
    changes = gold_changes(old, new)
    applied = apply_changes(C.gold_by_job(old, cols), changes.select("job_id", "change", *cols[1:]))
    assert rows(applied) == rows(C.gold_by_job(new, cols))


def test_export_round_trip(spark, sf0001):
    gold = Q.gold(spark, sf0001)
    docs = export_json(gold)
    back = spark.read.schema(gold.schema).json(docs.select("json").rdd.map(lambda r: r[0]))
    assert rows(back.select(*gold.columns)) == rows(gold)


def test_ann_recall_and_full_probe(spark, sf001):
    vectors = Q.current_vectors(spark, sf001)
    assignments, centroids = RT.build_ann_index(vectors)
    chunks = RT.gold_chunks(vectors, Q.gold(spark, sf001))
    queries = RT.usable_queries(read_table(spark, sf001, "search_requests"))
    exact = RT.vector_topk(chunks, queries, pool=40)
    approx = RT.ann_topk(chunks, assignments, centroids, queries, pool=40, probes=8)
    from hirelake.operators.reports import recall
    for r in recall(exact, approx, queries).collect():
        assert r["mean_recall"] >= 0.9
    cells = centroids.groupBy("model_name").count().agg(F.max("count")).first()[0]
    full = RT.ann_topk(chunks, assignments, centroids, queries, pool=40, probes=int(cells))
    assert rows(full.select("query_id", "rank", "embedding_id")) == rows(exact.select("query_id", "rank", "embedding_id"))


def test_index_cells_are_a_fixed_point(spark, sf001):
    vectors = Q.current_vectors(spark, sf001)
    assignments, centroids = RT.build_ann_index(vectors)
    cents = {}
    for r in centroids.collect():
        cents.setdefault(r["model_name"], {})[r["cell"]] = np.asarray(r["centroid"])
    members = assignments.join(vectors.select("embedding_id", "embedding"), "embedding_id").collect()
    by_cell = {}
    for r in members:
        c = cents[r["model_name"]]
        mat = np.stack([c[i] for i in sorted(c)])
        v = np.asarray(r["embedding"], dtype=np.float64)
        v /= np.linalg.norm(v)
        assert int(np.argmax(mat @ v)) == r["cell"]
        by_cell.setdefault((r["model_name"], r["cell"]), []).append(v)
    for (model, cell), vs in by_cell.items():
        mean = np.sum(vs, axis=0)
        assert np.allclose(mean / np.linalg.norm(mean), cents[model][cell], atol=1e-6)
    for model, c in cents.items():
        assert all((model, i) in by_cell for i in c)


def test_index_build_runs_until_the_cells_are_settled(spark):
    angles = np.sort(np.random.default_rng(0).random(3000)) * 1.5
    x = np.c_[np.cos(angles), np.sin(angles)]
    vectors = spark.createDataFrame([(i, "m", v.tolist()) for i, v in enumerate(x)], "embedding_id long, model_name string, embedding array<double>")
    assignments, centroids = RT.build_ann_index(vectors, cells=40, max_iter=1, restarts=1)
    cell = np.array([r["cell"] for r in assignments.orderBy("embedding_id").collect()])
    for r in centroids.collect():
        mean = x[cell == r["cell"]].sum(axis=0)
        assert np.allclose(mean / np.linalg.norm(mean), r["centroid"], atol=1e-8)


def test_index_build_ends_with_fewer_directions_than_cells(spark):
    vectors = spark.createDataFrame([(i, "m", [float(i), 2.0 * i]) for i in range(1, 6)] + [(9, "m", [1.0, 0.0])],
                                    "embedding_id long, model_name string, embedding array<double>")
    assignments, _ = RT.build_ann_index(vectors, cells=4)
    cell = {r["embedding_id"]: r["cell"] for r in assignments.collect()}
    assert len({cell[i] for i in range(1, 6)}) == 1 and cell[9] != cell[1]


def test_a_pool_given_by_a_column_is_returned_whole(spark):
    chunks = spark.range(1, 1301).selectExpr("id AS embedding_id", "string(id) AS job_id", "0 AS chunk_index", "'m' AS model_name",
                                             "array(float(id), 1f) AS embedding")
    queries = spark.createDataFrame([(1, "m", [1.0, 0.0], 1200), (2, "m", [0.0, 1.0], 3)],
                                    "query_id long, model_name string, embedding array<float>, wanted int")
    cells = chunks.selectExpr("embedding_id", "model_name", "0 AS cell")
    centroids = spark.createDataFrame([("m", 0, [1.0, 0.0])], "model_name string, cell int, centroid array<double>")
    for found in (RT.vector_topk(chunks, queries, F.col("wanted")), RT.ann_topk(chunks, cells, centroids, queries, F.col("wanted"))):
        assert {r["query_id"]: r["count"] for r in found.groupBy("query_id").count().collect()} == {1: 1200, 2: 3}


def _land(spark, df, order_col, folder, pieces=3):
    df.repartitionByRange(pieces, order_col).write.mode("overwrite").parquet(folder)
    names = sorted(n for n in os.listdir(folder) if n.endswith(".parquet"))
    for i, n in enumerate(names):
        os.utime(os.path.join(folder, n), (1_700_000_000 + i, 1_700_000_000 + i))
    return folder


def test_sliced_backfill_resumes_without_reembedding(spark, sf0001):
    gold = Q.gold(spark, sf0001)
    store = VectorStore(spark, new_work_dir(spark, "t-slices"), base=table_path(sf0001, "job_vectors"))
    whole = VectorStore(spark, new_work_dir(spark, "t-whole"), base=table_path(sf0001, "job_vectors"))
    first = embed_backfill(spark, gold, store, batch_id="run", slices=3).first()
    one = embed_backfill(spark, gold, whole, batch_id="run").first()
    assert (first["jobs_processed"], first["chunks_embedded"]) == (one["jobs_processed"], one["chunks_embedded"])
    committed = store.batches()
    again = embed_backfill(spark, gold, store, batch_id="run", slices=3).first()
    assert store.batches() == committed
    assert again["chunks_embedded"] == first["chunks_embedded"]
