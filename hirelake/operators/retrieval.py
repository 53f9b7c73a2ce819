"""Vector retrieval: exact cosine scoring, per-query top pools and an inverted-file index.

Exact search sends a query table of limited size to the chunks: every task reads its chunks once,
keeps each query's local top pool, and only those winners are shuffled.

Larger query tables, and searches of single cells, are scored in blocks.  The chunks and the queries of a
(model, cell) are cut into blocks of limited size, and each pair of blocks meets in one group.  Its task scores a
few queries at a time and keeps only each query's local top pool, or passes all pairs on piece by piece.  Only local
winners cross the final shuffle, where a ``row_number`` window (with a partial group limit) cuts the global pool.
No group is unbounded: a hot cell or model is split into more blocks, and a task holds the vectors of one pair of
blocks.

The inverted-file index (Jégou et al., 2011) assigns every chunk to the cosine cell of
its nearest centroid, with a spill copy in its second-nearest cell; approximate search
scores only the cells nearest each query.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Normalizer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (DoubleType, IntegerType, LongType, StringType, StructField, StructType)

from ..rules import VECTOR_DIM
from ..session import cut_lineage
from .embedding import vector_problem

SCORE_SCHEMA = StructType([StructField("query_id", LongType()), StructField("embedding_id", LongType()),
                           StructField("job_id", StringType()), StructField("chunk_index", IntegerType()),
                           StructField("similarity", DoubleType())])
MAX_CENTROID_BYTES = 256 * 1024 * 1024
#: Query vectors of at most this size in all are sent to every task that reads chunks; a task holds a pool for each.
MAX_QUERY_BYTES = 4 * 1024 * 1024
#: Largest blocks of chunks and queries that meet in one group, and the smallest that a table is cut into for more tasks.
CHUNK_BLOCK, QUERY_BLOCK, SMALL_BLOCK = 65_536, 32_768, 2_048
#: Most vectors that meet the centroids in one group while cells are settled.
CELL_BLOCK = 32_768
#: Similarities that a task computes at once while it scores a pair of blocks.
PAIRS_AT_ONCE = 4_000_000
#: Vectors per model, about, on which cells are fitted before they settle on all.
SEEDING_VECTORS = 65_536
#: Bound on the error of a cosine computed in single precision from 384 dimensions.
SINGLE_ERROR = 2.5e-5
#: Queries and chunks scored by one matrix product while chunks are read.
QUERIES_AT_ONCE, CHUNKS_AT_ONCE = 512, 1024
#: Two vectors have one direction when their cosine falls short of 1 by less than this.
SAME_DIRECTION = 1e-12


def usable_queries(requests: DataFrame, dim: int = VECTOR_DIM) -> DataFrame:
    """Requests whose embedding is present, of the right size, finite and non-zero."""
    return requests.where(F.col("embedding").isNotNull() & vector_problem(F.col("embedding"), dim).isNull())


def gold_chunks(vectors: DataFrame, gold: DataFrame) -> DataFrame:
    """Chunks of postings present in Gold (orphans removed before any cut)."""
    return vectors.join(gold.select("job_id").distinct(), "job_id", "left_semi")


def _norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("ij,ij->i", vectors, vectors, dtype=np.float64))


def _first_copies(vectors: np.ndarray, most: int) -> np.ndarray:
    """Places of the first ``most`` rows of every distinct vector."""
    copy_of = np.unique(vectors.view(np.dtype((np.void, vectors.strides[0]))).ravel(), return_inverse=True)[1]
    order = np.argsort(copy_of, kind="stable")
    place = np.arange(len(order)) - np.searchsorted(copy_of[order], copy_of[order])
    return np.sort(order[place < most])


def _nearest(queries: np.ndarray, pools: np.ndarray, chunks: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Places of queries and of the chunks in their pools, and the cosines; ties go to the earlier chunk.

    Single precision finds every chunk that can be in a pool, given its largest error; double precision ranks them.
    """
    most = int(pools.max())
    few = _first_copies(chunks, most)
    if len(few) < len(chunks):
        chunks = chunks[few]
    lengths, sizes = _norms(queries), _norms(chunks)
    x = chunks / sizes[:, None].astype(np.float32)
    # The best of each group of chunks: as many of them as a pool takes are a lower bound for the pool's last place.
    group = max(1, min(64, len(x) // (8 * most)))
    step = max(1, PAIRS_AT_ONCE // len(x))
    for at in range(0, len(queries), step):
        near = queries[at:at + step] / lengths[at:at + step, None].astype(np.float32) @ x.T
        best = near[:, :len(x) // group * group].reshape(len(near), -1, group).max(axis=2)
        bar = np.partition(best, -most, axis=1)[:, -most] - 2 * SINGLE_ERROR if best.shape[1] > most else np.full(len(near), -np.inf)
        query, chunk = np.nonzero(near >= bar[:, None])
        query += at
        cosine = np.concatenate([np.einsum("ij,ij->i", queries[query[i:i + 8192]], chunks[chunk[i:i + 8192]], dtype=np.float64)
                                 for i in range(0, len(query), 8192)]) / (lengths[query] * sizes[chunk])
        np.clip(cosine, -1.0, 1.0, out=cosine)
        order = np.lexsort((chunk, -cosine, query))
        query = query[order]
        kept = np.arange(len(query)) - np.searchsorted(query, query) < pools[query]
        yield query[kept], few[chunk[order[kept]]], cosine[order[kept]]


def _two_sides(batches: Iterator[pa.RecordBatch]) -> list[tuple[pa.Table, np.ndarray]]:
    """The queries and the chunks of a group, each by ascending id and with their vectors as one array."""
    rows, vectors = ([], []), ([], [])
    for batch in batches:
        asked = batch.column("asked")
        for side, own in enumerate((asked, pc.invert(asked))):
            part = batch.filter(own)
            rows[side].append(part.drop_columns(["vector", "model_name"]))
            if len(part):
                vectors[side].append(part.column("vector").flatten().to_numpy().reshape(len(part), -1))
    out = []
    for side in (0, 1):
        table = pa.Table.from_batches(rows[side])
        order = np.argsort(table["id"].to_numpy(), kind="stable")
        found = np.empty((len(table), vectors[side][0].shape[1] if vectors[side] else 0), np.float32)
        place, at = np.argsort(order), 0
        while vectors[side]:
            part = vectors[side].pop(0)
            found[place[at:at + len(part)]] = part
            at += len(part)
        out.append((table.take(order), found))
    return out


def _block_pools(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each query's local top pool among the chunks of its group."""
    (queries, q), (chunks, x) = _two_sides(batches)
    if len(q) and len(x):
        ids, pools = queries["id"].to_numpy(), queries["pool"].to_numpy()
        stored = chunks.select(["id", "job_id", "chunk_index"]).combine_chunks()
        for query, chunk, cosine in _nearest(q, pools, x):
            found = stored.take(pa.array(chunk)).combine_chunks()
            yield pa.RecordBatch.from_arrays([pa.array(ids[query]), *(c.combine_chunks() for c in found.columns), pa.array(cosine)],
                                             names=SCORE_SCHEMA.names)


def _block_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The cosine of every query and every chunk of a group."""
    (queries, q), (chunks, x) = _two_sides(batches)
    if len(q) and len(x):
        ids, stored = queries["id"].to_numpy(), chunks["id"].to_numpy()
        lengths, sizes = _norms(q), _norms(x)
        for start in range(0, len(x), SMALL_BLOCK):
            part = slice(start, start + SMALL_BLOCK)
            vectors = x[part].astype(np.float64).T
            for at in range(0, len(q), QUERIES_AT_ONCE):
                some = slice(at, at + QUERIES_AT_ONCE)
                cosine = np.clip(q[some].astype(np.float64) @ vectors / np.outer(lengths[some], sizes[part]), -1.0, 1.0)
                yield pa.RecordBatch.from_arrays([pa.array(np.repeat(ids[some], cosine.shape[1])), pa.array(np.tile(stored[part], len(cosine))),
                                                  pa.array(cosine.ravel())], names=["query_id", "embedding_id", "similarity"])


def block_scores(chunks: DataFrame, queries: DataFrame, keep_all: bool = False, chunk_block: int = CHUNK_BLOCK,
                 query_block: int = QUERY_BLOCK, count_from: DataFrame | None = None) -> DataFrame:
    """Score queries against chunks of the same model and cell, block by block.

    ``chunks``: model_name, cell, embedding_id, job_id, chunk_index, embedding.
    ``queries``: model_name, cell, query_id, qvec, pool (cells the query probes, one row each).
    ``count_from``: a cheaper superset of ``chunks`` (model_name, cell) used only to size
    the blocks, so block sizing does not run the chunk plan's filters twice.
    Returns the local top ``pool`` per query and block, or with ``keep_all`` only the ids and similarity of every pair.
    A chunk is copied once per block of queries that probe its cell, a query once per block of chunks.
    """
    spark = chunks.sparkSession
    cell = ["model_name", "cell"]
    stored, asked = ({(r["model_name"], r["cell"]): r["count"] for r in rows.groupBy(*cell).count().collect()}
                     for rows in (count_from if count_from is not None else chunks, queries))
    # Smaller tables are cut finer, so that every core gets work.
    chunk_block = min(chunk_block, max(SMALL_BLOCK, sum(stored.values()) // spark.sparkContext.defaultParallelism))
    blocks = F.broadcast(spark.createDataFrame([(*c, math.ceil(n / chunk_block), math.ceil(asked[c] / query_block)) for c, n in stored.items() if c in asked],
                                               "model_name string, cell int, chunk_blocks int, query_blocks int"))

    def dealt(rows: DataFrame, row_id: str, own: str, other: str) -> DataFrame:
        """``rows`` in their own block, once for each block of the other side."""
        return rows.join(blocks, cell).withColumn(own, F.pmod(F.xxhash64(row_id), F.col(f"{own}s")).cast("int")).withColumn(
            other, F.explode(F.sequence(F.lit(0), F.col(f"{other}s") - 1)))

    keys = [*cell, "chunk_block", "query_block"]
    both = dealt(chunks, "embedding_id", "chunk_block", "query_block").select(
        *keys, F.lit(False).alias("asked"), F.col("embedding_id").alias("id"), F.col("embedding").alias("vector"), F.lit(None).cast("int").alias("pool"),
        "job_id", "chunk_index").unionByName(dealt(queries, "query_id", "query_block", "chunk_block").select(
            *keys, F.lit(True).alias("asked"), F.col("query_id").alias("id"), F.col("qvec").alias("vector"), F.col("pool").cast("int")), allowMissingColumns=True)
    if keep_all:
        return both.drop("pool", "job_id", "chunk_index").groupBy(*keys).applyInArrow(_block_pairs, "query_id bigint, embedding_id bigint, similarity double")
    return both.groupBy(*keys).applyInArrow(_block_pools, SCORE_SCHEMA)


class _LocalPools:
    """The nearest chunks of a block of queries among all chunks seen so far; ties go to the smaller embedding id."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, pools: np.ndarray):
        self.ids, self.pools = ids, pools
        self.vectors = vectors.astype(np.float64)
        self.norms = np.linalg.norm(self.vectors, axis=1)
        self.bars = np.full(len(ids), -np.inf)
        self.kept: list[pd.DataFrame] = []
        self.waiting = 0

    def add(self, chunks: pd.DataFrame, vectors: np.ndarray) -> None:
        """Take in ``chunks`` (embedding_id, job_id, chunk_index) with their vectors."""
        sims = np.clip((self.vectors @ vectors.T) / np.outer(self.norms, np.linalg.norm(vectors, axis=1)), -1.0, 1.0)
        query, chunk = np.nonzero(sims >= self.bars[:, None])
        self.kept.append(chunks.iloc[chunk].assign(query=query, similarity=sims[query, chunk]))
        self.waiting += len(query)
        if self.waiting > self.pools.sum():
            self.cut()

    def cut(self) -> pd.DataFrame:
        """Drop chunks outside their query's pool, and raise the bar of queries whose pool is full."""
        rows = pd.concat(self.kept)
        rows = rows.iloc[np.lexsort((rows["embedding_id"], -rows["similarity"], rows["query"]))]
        query = rows["query"].to_numpy()
        place = np.arange(len(rows)) - np.searchsorted(query, query)
        last = place == self.pools[query] - 1
        self.bars[query[last]] = rows["similarity"].to_numpy()[last]
        rows = rows[place < self.pools[query]]
        self.kept, self.waiting = [rows], 0
        return rows

    def result(self) -> pd.DataFrame:
        rows = self.cut()
        return rows.assign(query_id=self.ids[rows["query"]])[[f.name for f in SCORE_SCHEMA.fields]]


def scan_scores(chunks: DataFrame, queries: DataFrame) -> DataFrame:
    """Each task's local top ``pool`` per query of the same model, without a shuffle of ``chunks``.

    ``queries`` (model_name, query_id, qvec, pool) is sent to every task, so its size must be bounded.
    """
    asked = queries.toPandas()
    blocks = {model: [(part["query_id"].to_numpy()[i:i + QUERIES_AT_ONCE], np.stack(part["qvec"].to_numpy()[i:i + QUERIES_AT_ONCE]),
                       part["pool"].to_numpy()[i:i + QUERIES_AT_ONCE]) for i in range(0, len(part), QUERIES_AT_ONCE)]
              for model, part in asked.groupby("model_name")}
    shared = chunks.sparkSession.sparkContext.broadcast(blocks)

    def score(batches):
        pools = {model: [_LocalPools(*block) for block in found] for model, found in shared.value.items()}
        for batch in batches:
            for model, part in batch.groupby("model_name"):
                for start in range(0, len(part), CHUNKS_AT_ONCE):
                    rows = part.iloc[start:start + CHUNKS_AT_ONCE]
                    vectors = np.stack(rows["embedding"].to_numpy()).astype(np.float64)
                    for block in pools.get(model, []):
                        block.add(rows[["embedding_id", "job_id", "chunk_index"]], vectors)
        for block in (b for found in pools.values() for b in found if b.kept):
            yield block.result()

    return chunks.select("model_name", "embedding_id", "job_id", "chunk_index", "embedding").mapInPandas(score, SCORE_SCHEMA)


def top_pool(scores: DataFrame, pools: DataFrame, max_pool: int) -> DataFrame:
    """Global per-query pool: best ``pool`` candidates by similarity, then embedding id."""
    w = Window.partitionBy("query_id").orderBy(F.col("similarity").desc(), F.col("embedding_id").asc())
    ranked = scores.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= max_pool)
    return ranked.join(pools, "query_id").where(F.col("rank") <= F.col("pool")) \
                 .select("query_id", F.col("rank").cast("int"), "embedding_id", "job_id", "chunk_index",
                         "similarity")


def _query_side(queries: DataFrame, pool_col) -> DataFrame:
    return queries.select("query_id", "model_name", F.col("embedding").alias("qvec"),
                          pool_col.cast("int").alias("pool"))


def largest_pool(queries: DataFrame, pool) -> int:
    """The largest pool any query asks for; ``pool`` is an int or a Column of ``queries``."""
    return pool if isinstance(pool, int) else queries.agg(F.max(pool)).first()[0] or 1


def cosine_similarity(chunks: DataFrame, queries: DataFrame, **blocks) -> DataFrame:
    """Similarity of every usable query to every chunk of the same model."""
    c = chunks.withColumn("cell", F.lit(0))
    q = _query_side(queries, F.lit(0)).withColumn("cell", F.lit(0))
    return block_scores(c, q, keep_all=True, **blocks)


def vector_topk(chunks: DataFrame, queries: DataFrame, pool=40, max_pool: int | None = None,
                count_from: DataFrame | None = None, max_query_bytes: int = MAX_QUERY_BYTES, **blocks) -> DataFrame:
    """Exact nearest chunks per query; ``pool`` is an int or a Column of ``queries``.

    Queries whose vectors take more than ``max_query_bytes`` meet the chunks in shuffled blocks.
    """
    pool_col = pool if not isinstance(pool, int) else F.lit(pool)
    q = _query_side(queries, pool_col).withColumn("cell", F.lit(0))
    max_pool = max_pool or largest_pool(queries, pool)
    if 4 * (q.agg(F.sum(F.size("qvec"))).first()[0] or 0) <= max_query_bytes:
        scores = scan_scores(chunks, q)
    else:
        sizing = count_from.select("model_name", F.lit(0).alias("cell")) if count_from is not None else None
        scores = block_scores(chunks.withColumn("cell", F.lit(0)), q, count_from=sizing, **blocks)
    return top_pool(scores, q.select("query_id", "pool"), max_pool)


# ---------------------------------------------------------------- inverted-file index

def _assigner(spark: SparkSession, centroids: dict):
    """mapInPandas function assigning each vector to its best cell (ties to the smaller)."""
    bc = spark.sparkContext.broadcast({m: c for m, c in centroids.items()})

    def assign(batches):
        cents = bc.value
        for pdf in batches:
            if pdf.empty:
                continue
            out = []
            for model, part in pdf.groupby("model_name", sort=False):
                x = np.stack(part["embedding"].to_numpy()).astype(np.float64)
                x /= np.linalg.norm(x, axis=1)[:, None]
                sims = x @ cents[model].T
                best = np.argmax(sims, axis=1)
                if sims.shape[1] > 1:
                    masked = sims.copy()
                    masked[np.arange(len(best)), best] = -np.inf
                    spill = np.argmax(masked, axis=1)
                else:
                    spill = best
                out.append(pd.DataFrame({"embedding_id": part["embedding_id"].to_numpy(), "model_name": model,
                                         "cell": best.astype(np.int32),
                                         "cos": sims[np.arange(len(best)), best],
                                         "spill": spill.astype(np.int32)}))
            if out:
                yield pd.concat(out, ignore_index=True)
    return assign


ASSIGN_SCHEMA = "embedding_id bigint, model_name string, cell int, cos double, spill int"


def _nearest_cells(vectors: pd.Series, centroids: np.ndarray) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray]]:
    """Unit vectors with their nearest cells and the cosines to them, ``CHUNKS_AT_ONCE`` rows at a time."""
    for start in range(0, len(vectors), CHUNKS_AT_ONCE):
        part = slice(start, start + CHUNKS_AT_ONCE)
        x = np.stack(vectors.to_numpy()[part]).astype(np.float64)
        x /= np.linalg.norm(x, axis=1)[:, None]
        near = x @ centroids.T
        best = np.argmax(near, axis=1)
        yield part, x, best, near[np.arange(len(best)), best]


class _CellSums:
    """Each cell's sum of unit vectors and of cosines, and number and digest of its members."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        self.total, self.n, self.cos = np.zeros(centroids.shape), np.zeros(len(centroids), np.int64), np.zeros(len(centroids))
        self.digest = np.zeros(len(centroids), np.uint64)

    def add(self, units: pd.DataFrame) -> None:
        ids = pd.util.hash_array(units["embedding_id"].to_numpy())
        for part, x, best, cosine in _nearest_cells(units["embedding"], self.centroids):
            order = np.argsort(best, kind="stable")
            hit, start = np.unique(best[order], return_index=True)
            self.total[hit] += np.add.reduceat(x[order], start)
            self.n += np.bincount(best, minlength=len(self.n))
            self.cos += np.bincount(best, weights=cosine, minlength=len(self.n))
            self.digest[hit] ^= np.bitwise_xor.reduceat(ids[part][order], start)

    def rows(self, model: str) -> pd.DataFrame:
        hit = np.nonzero(self.n)[0]
        return pd.DataFrame({"model_name": model, "cell": hit.astype(np.int32), "s": list(self.total[hit]), "n": self.n[hit], "cos": self.cos[hit],
                             "digest": self.digest[hit].view(np.int64)})


def _cell_sums(spark: SparkSession, centroids: dict):
    """mapInPandas function emitting the sums of each cell of ``centroids``, which every task gets whole.

    One round therefore shuffles at most cells rows per model and task, never the vectors themselves.
    """
    shared = spark.sparkContext.broadcast(centroids)

    def run(batches):
        found: dict = {}
        for pdf in batches:
            for model, part in pdf.groupby("model_name", sort=False):
                if model not in found:
                    found[model] = _CellSums(shared.value[model])
                found[model].add(part)
        for model, sums in found.items():
            yield sums.rows(model)
    return run


SUMS_SCHEMA = "model_name string, cell int, s array<double>, n bigint, cos double, digest bigint"


def _round(spark: SparkSession, units: DataFrame, centroids: dict, members: dict | None = None):
    """One Lloyd round: per model, {cell: summed unit vector} and the total cosine.

    ``members`` carries number and digest of each cell's members from round to round.  The sum of a cell that
    kept its members is not fetched again: it is None.
    """
    known = [(*cell, *seen) for cell, seen in (members or {}).items()]
    same = F.broadcast(spark.createDataFrame(known, "model_name string, cell int, n bigint, digest bigint").withColumn("same", F.lit(True)))
    rows = (units.select("embedding_id", "model_name", "embedding").mapInPandas(_cell_sums(spark, centroids), SUMS_SCHEMA)
            .groupBy("model_name", "cell")
            .agg(vector_to_array(Summarizer.sum(array_to_vector("s"))).alias("s"), F.sum("cos").alias("cos"), F.sum("n").alias("n"),
                 F.bit_xor("digest").alias("digest"))
            .join(same, ["model_name", "cell", "n", "digest"], "left")
            .select("model_name", "cell", "n", "digest", "cos", F.when(F.col("same").isNull(), F.col("s")).alias("s")).collect())
    sums: dict = {}
    objective: dict = {}
    for r in rows:
        sums.setdefault(r["model_name"], {})[int(r["cell"])] = None if r["s"] is None else np.asarray(r["s"], dtype=np.float64)
        objective[r["model_name"]] = objective.get(r["model_name"], 0.0) + float(r["cos"])
    if members is not None:
        members.clear()
        members.update({(r["model_name"], r["cell"]): (r["n"], r["digest"]) for r in rows})
    return sums, objective


def _block_sums(units: pd.DataFrame, cells: pd.DataFrame) -> pd.DataFrame:
    sums = _CellSums(np.stack(cells.sort_values("cell")["centroid"].to_numpy()))
    sums.add(units)
    return sums.rows(cells["model_name"].iloc[0])


def _block_outliers(units: pd.DataFrame, cells: pd.DataFrame) -> pd.DataFrame:
    """The vectors farthest from their centroids, as many as there are empty cells."""
    centroids, wanted, found = np.stack(cells.sort_values("cell")["centroid"].to_numpy()), int(cells["empty"].sum()), []
    for part, x, _, cosine in _nearest_cells(units["embedding"], centroids):
        rows = pd.DataFrame({"model_name": cells["model_name"].iloc[0], "embedding_id": units["embedding_id"].to_numpy()[part], "cos": cosine, "seed": list(x)})
        found = [pd.concat([*found, rows[rows["cos"] < 1 - SAME_DIRECTION]]).sort_values(["cos", "embedding_id"]).head(wanted)]
    return found[0] if found else pd.DataFrame({"model_name": [], "embedding_id": [], "cos": [], "seed": []})


def _lloyd(spark: SparkSession, units: DataFrame, centroids: dict, tol: float):
    """Lloyd rounds to a fixed point, however many it takes; returns (centroids, objective per model).

    The vectors stay in blocks, and every block gets a copy of the centroids by a shuffle.  From round to round
    the centroids pass from task to task: the driver sees three numbers per model, and the centroids once at the end.
    Joins are merged, as a broadcast would gather its side in the driver.
    A cell stays empty only if every vector already has the direction of its centroid.
    """
    key, cell = ["model_name", "block"], ["model_name", "cell"]
    size = units.count()
    blocks = max(1, min(spark.sparkContext.defaultParallelism, size // SMALL_BLOCK), math.ceil(size / CELL_BLOCK))
    dealt = units.select("embedding_id", "model_name", "embedding", F.pmod(F.xxhash64("embedding_id"), F.lit(blocks)).cast("int").alias("block")) \
        .repartition(blocks, *key).sortWithinPartitions(*key).persist()
    now = spark.createDataFrame([(m, i, v.tolist()) for m, c in centroids.items() for i, v in enumerate(c)], "model_name string, cell int, centroid array<double>")
    length = F.sqrt(F.aggregate("s", F.lit(0.0), lambda total, x: total + x * x))

    def met(cells: DataFrame):
        copies = cells.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
        return dealt.groupBy(*key).cogroup(copies.groupBy(*key))

    while True:
        # Members that are opposite have no mean direction; their cell keeps its centroid.
        totals = met(now).applyInPandas(_block_sums, SUMS_SCHEMA).groupBy(*cell).agg(
            vector_to_array(Summarizer.sum(array_to_vector("s"))).alias("s"), F.sum("cos").alias("cos")).withColumn("length", length).select(
            *cell, "cos", F.when(F.col("length") > tol, F.transform("s", lambda x: x / F.col("length"))).alias("mean"))
        moved = F.coalesce(F.array_max(F.zip_with("mean", "centroid", lambda x, y: F.abs(x - y))) > tol, F.lit(False))
        after = cut_lineage(now.join(totals.hint("merge"), cell, "left").select(
            *cell, "centroid", "cos", F.col("cos").isNull().alias("empty"), moved.alias("moved"), F.when(moved, F.col("mean")).otherwise(F.col("centroid")).alias("next")))
        state = after.groupBy("model_name").agg(F.sum("cos").alias("cos"), F.max("moved").alias("moved"), F.max("empty").alias("empty")).collect()
        now, reseeded = after.select(*cell, F.col("next").alias("centroid")), False
        if any(r["empty"] for r in state):
            far = met(after.select(*cell, "centroid", "empty")).applyInPandas(
                _block_outliers, "model_name string, embedding_id bigint, cos double, seed array<double>")
            place = Window.partitionBy("model_name")
            seeds = far.withColumn("place", F.row_number().over(place.orderBy("cos", "embedding_id"))).select("model_name", "place", "seed")
            empty = after.where("empty").withColumn("place", F.row_number().over(place.orderBy("cell"))).select(*cell, "place")
            seeds = cut_lineage(empty.join(seeds.hint("merge"), ["model_name", "place"]).select(*cell, "seed"))
            reseeded = not seeds.isEmpty()
            now = now.join(seeds.hint("merge"), cell, "left").select(*cell, F.coalesce("seed", "centroid").alias("centroid"))
        if not reseeded and not any(r["moved"] for r in state):
            dealt.unpersist()
            return centroid_arrays(now), {r["model_name"]: r["cos"] or 0.0 for r in state}


def build_ann_index(vectors: DataFrame, cells: int | None = None, seed: int = 7, max_iter: int = 10,
                    tol: float = 1e-10, restarts: int = 2, seeding: int = SEEDING_VECTORS):
    """Assign each model's chunks to cosine cells; returns (assignments, centroids).

    Cells default to round(sqrt(chunk count)) per model.  Each of ``restarts`` runs seeds
    centroids with Spark ML's k-means (cosine distance) and settles them by distributed Lloyd
    rounds, on about ``seeding`` vectors per model, drawn by a hash of their id; no cell gets
    fewer than 32 of them on average.  The run with the highest total cosine wins, per model.
    Its centroids go through more rounds on all vectors, until every chunk sits in the cell of
    its most similar centroid and every centroid is the normalized mean of its members.  An
    empty cell is re-seeded with the chunk farthest from its own centroid.  Centroids are
    cells x dim doubles per model and are broadcast to the assignment tasks; their size is
    checked against a fixed budget.
    """
    spark = vectors.sparkSession
    units = vectors.select("embedding_id", "model_name", "embedding").persist()
    counts = {r["model_name"]: int(r["n"]) for r in units.groupBy("model_name").agg(F.count(F.lit(1)).alias("n")).collect()}
    ks = {m: (cells if cells else max(1, int(round(math.sqrt(n))))) for m, n in counts.items()}
    for model, k in ks.items():
        if k * VECTOR_DIM * 8 > MAX_CENTROID_BYTES:
            raise ValueError(f"{k} cells of model {model} exceed the centroid broadcast budget")
    share = spark.createDataFrame([(m, min(1.0, max(seeding, 32 * ks[m]) / n)) for m, n in counts.items()], "model_name string, share double")
    drawn = units.join(F.broadcast(share), "model_name").where(
        F.pmod(F.xxhash64("embedding_id"), F.lit(1_000_000)) < F.col("share") * 1_000_000).select(
        "embedding_id", "model_name", "embedding", array_to_vector("embedding").alias("_v"))
    drawn = Normalizer(inputCol="_v", outputCol="_u").transform(drawn).drop("_v").persist()
    best: dict = {}
    for attempt in range(restarts):
        seeds = {}
        for model, k in ks.items():
            if k == 1:
                seeds[model] = np.ones((1, VECTOR_DIM)) / math.sqrt(VECTOR_DIM)
                continue
            km = KMeans(k=k, seed=seed + attempt, maxIter=max_iter, tol=1e-9, distanceMeasure="cosine",
                        initMode="k-means||" if attempt % 2 == 0 else "random",
                        featuresCol="_u", predictionCol="_c").fit(drawn.where(F.col("model_name") == model))
            c = np.asarray([np.asarray(v, dtype=np.float64) for v in km.clusterCenters()])
            if c.shape[0] < k:
                c = np.vstack([c, np.tile(c[:1], (k - c.shape[0], 1))])
            seeds[model] = c / np.linalg.norm(c, axis=1)[:, None]
        fitted, objective = _lloyd(spark, drawn, seeds, tol)
        for model, c in fitted.items():
            if model not in best or objective.get(model, 0.0) > best[model][0]:
                best[model] = (objective.get(model, 0.0), c)
        if all(ks[m] == 1 for m in ks):
            break
    drawn.unpersist()
    centroids = {m: c for m, (_, c) in best.items()}
    if any(n > max(seeding, 32 * ks[m]) for m, n in counts.items()):
        centroids, _ = _lloyd(spark, units, centroids, tol)
    assigned = cut_lineage(units.select("embedding_id", "model_name", "embedding").mapInPandas(
        _assigner(spark, centroids), ASSIGN_SCHEMA))
    units.unpersist()
    centroid_rows = [(m, int(i), [float(x) for x in c[i]]) for m, c in centroids.items() for i in range(c.shape[0])]
    centroid_df = spark.createDataFrame(centroid_rows, "model_name string, cell int, centroid array<double>")
    return assigned.select("embedding_id", "model_name", "cell", "spill"), centroid_df


def _prober(spark: SparkSession, centroids: dict, probes: int):
    """Pandas function from (model, query vector) to the ``probes`` nearest cells; none for a model without cells."""
    bc = spark.sparkContext.broadcast(centroids)

    @F.pandas_udf("array<int>")
    def probe(model: pd.Series, vector: pd.Series) -> pd.Series:
        out = pd.Series([np.empty(0, np.int32)] * len(model), dtype=object)
        for name, rows in model.groupby(model).groups.items():
            if name in bc.value:
                q = np.stack(vector[rows].to_numpy()).astype(np.float64)
                near = np.argsort(-(q / np.linalg.norm(q, axis=1)[:, None]) @ bc.value[name].T, axis=1, kind="stable")[:, :probes]
                out[rows] = pd.Series(list(near.astype(np.int32)), index=rows)
        return out
    return probe


def centroid_arrays(centroids: DataFrame) -> dict:
    """Each model's centroids as one array, by cell."""
    found: dict = {}
    for r in centroids.orderBy("model_name", "cell").collect():
        found.setdefault(r["model_name"], []).append(r["centroid"])
    return {model: np.array(c, dtype=np.float64) for model, c in found.items()}


def probes_for_recall(entries: DataFrame, centroids: DataFrame, queries: DataFrame, pool: int = 40, recall: float = 0.95,
                      sample: int = 64) -> int:
    """How many cells to search so that ``recall`` of the true pools is found, measured on ``sample`` queries.

    ``entries`` are indexed chunks with their ``cell`` and ``spill``.  The sampled queries are searched exactly;
    a neighbour is found once its nearer cell is among those searched.
    """
    asked = cut_lineage(queries.orderBy(F.xxhash64("query_id")).limit(sample))
    exact = vector_topk(entries.drop("cell", "spill"), asked, pool=pool).select("query_id", "embedding_id")
    cells = exact.join(entries.select("embedding_id", "cell", "spill"), "embedding_id").collect()
    arrays = centroid_arrays(centroids)
    place = {q["query_id"]: np.argsort(np.argsort(-(arrays[q["model_name"]] @ np.array(q["embedding"], dtype=np.float64)), kind="stable"))
             for q in asked.collect() if q["model_name"] in arrays}
    needed = [1 + min(place[r["query_id"]][r["cell"]], place[r["query_id"]][r["spill"]]) for r in cells]
    return int(np.quantile(needed, recall, method="higher")) if needed else 1


def ann_topk(chunks: DataFrame, assignments: DataFrame, centroids: DataFrame, queries: DataFrame,
             pool=40, probes: int = 8, **blocks) -> DataFrame:
    """Approximate top pool: exact similarity over the ``probes`` cells nearest each query.

    Each chunk is listed in its own cell and, as a spill copy, in its second-nearest cell,
    so a neighbour just across a cell boundary is still found; a chunk reached through
    both of its cells is scored once per block and de-duplicated before the cut.  ``chunks``
    read from a stored index bring their cells along; ``assignments`` then only size the blocks.
    """
    spark = chunks.sparkSession
    cents = centroid_arrays(centroids)
    pool_col = pool if not isinstance(pool, int) else F.lit(pool)
    q = _query_side(queries, pool_col)
    probed = q.withColumn("cell", F.explode(_prober(spark, cents, probes)("model_name", "qvec")))
    cells = F.array_distinct(F.array("cell", F.coalesce("spill", "cell"))) if "spill" in assignments.columns \
        else F.array("cell")
    if "cell" in chunks.columns:
        c = chunks.withColumn("cell", F.explode(cells))
    else:
        c = chunks.join(assignments.select("embedding_id", F.explode(cells).alias("cell")), "embedding_id")
    sizing = assignments.select("model_name", F.explode(cells).alias("cell"))
    # Dealt by query alone, the winners need no second shuffle for the cut.
    scores = block_scores(c, probed, count_from=sizing, **blocks).repartition("query_id").dropDuplicates(["query_id", "embedding_id"])
    return top_pool(scores, q.select("query_id", "pool"), largest_pool(queries, pool))
