"""Approximate nearest neighbours in a hierarchical k-means tree.

The tree is fitted on a bounded sample; every vector is then put into a leaf.  A query walks the tree
best bin first: a priority queue holds the branches seen so far, and the most promising one is opened next.
How many leaves a query visits is calibrated: for some queries the true neighbours are found among all rows,
and visits are widened until the leaves visited would have held the wanted share of them.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from hirelake.llm.words import saved

#: Vectors the tree is fitted on, and sampled vectors in a leaf at most.
TREE_SAMPLE = 20_000
LEAF_SAMPLE = 512
BRANCHES = 12
#: Queries whose true neighbours are looked up, and the share of them to be found.
CALIBRATION_QUERIES = 200
RECALL = 0.97
#: Vectors, and queries, compared in one task.
BLOCK = 4096


class Tree:
    """Node n has ``children[n]`` (empty for a leaf) and ``centres[n]``; ``leaf[n]`` numbers the leaves."""

    def __init__(self, sample: np.ndarray, seed: int = 1) -> None:
        rng = np.random.default_rng(seed)
        self.centres = [sample.mean(axis=0) if len(sample) else np.zeros(sample.shape[1])]
        self.children: list[np.ndarray] = [np.empty(0, dtype=np.int64)]
        open_nodes = [(0, sample)]
        while open_nodes:
            node, rows = open_nodes.pop()
            if len(rows) <= LEAF_SAMPLE:
                continue
            centres, label = k_means(rows, BRANCHES, rng)
            if len(centres) < 2 or np.bincount(label).max() > 0.9 * len(rows):
                continue  # copies and near copies of one vector, which splitting would peel off one by one
            self.children[node] = np.arange(len(self.centres), len(self.centres) + len(centres))
            for i, centre in enumerate(centres):
                open_nodes.append((len(self.centres), rows[label == i]))
                self.centres.append(centre)
                self.children.append(np.empty(0, dtype=np.int64))
        self.centres = np.array(self.centres)
        leaves = [n for n, c in enumerate(self.children) if not len(c)]
        self.leaf = np.full(len(self.centres), -1)
        self.leaf[leaves] = np.arange(len(leaves))
        self.leaves = len(leaves)

    def place(self, vectors: np.ndarray) -> np.ndarray:
        """Leaf of each vector: the nearest centre at every branching."""
        node = np.zeros(len(vectors), dtype=np.int64)
        todo = [(0, np.arange(len(vectors)))]
        while todo:
            at, rows = todo.pop()
            if len(self.children[at]) and len(rows):
                nearest = nearest_centre(vectors[rows], self.centres[self.children[at]])
                todo += [(child, rows[nearest == i]) for i, child in enumerate(self.children[at])]
            else:
                node[rows] = at
        return self.leaf[node]

    def visits(self, query: np.ndarray) -> Iterator[int]:
        """All leaves, best bin first."""
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            if not len(self.children[node]):
                yield int(self.leaf[node])
            else:
                for score, child in zip((self.centres[self.children[node]] @ query).tolist(), self.children[node].tolist(), strict=True):
                    heapq.heappush(queue, (-score, child))


def nearest_centre(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (vectors @ centres.T - (centres ** 2).sum(axis=1) / 2).argmax(axis=1)


def k_means(rows: np.ndarray, k: int, rng: np.random.Generator, rounds: int = 10) -> tuple[np.ndarray, np.ndarray]:
    """Centres and the centre of each row; fewer than ``k`` where rows repeat."""
    centres = np.unique(rows[rng.choice(len(rows), min(k, len(rows)), replace=False)], axis=0)
    for _ in range(rounds):
        label = nearest_centre(rows, centres)
        centres = np.array([rows[label == i].mean(axis=0) for i in np.unique(label)])
    label = nearest_centre(rows, centres)
    used, label = np.unique(label, return_inverse=True)
    return centres[used], label


def usable(column: str) -> Column:
    """Whether a vector has finite components only, and not just zeros."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce(F.forall(column, finite) & F.exists(column, lambda x: x != 0), F.lit(False))


def nearest(queries: np.ndarray, own: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> pd.DataFrame:
    """The ``k`` largest inner products of every query with other ids' vectors, ties to the smaller id."""
    rough = queries @ vectors.T
    rough[own[:, None] == ids] = -np.inf
    if rough.shape[1] > k:
        # Everything that could tie with the k-th stays, to be compared exactly.
        edge = np.partition(rough, -k, axis=1)[:, -k]
        slack = 1e-12 * np.sqrt((queries ** 2).sum(axis=1) * (vectors ** 2).sum(axis=1).max())
        q, v = np.nonzero((rough >= (edge - slack)[:, None]) & (rough > -np.inf))
    else:
        q, v = np.nonzero(rough > -np.inf)
    score = np.empty(len(q))
    for at in range(0, len(q), 100_000):
        part = slice(at, at + 100_000)
        score[part] = (queries[q[part]] * vectors[v[part]]).sum(axis=1)
    order = np.lexsort((ids[v], -score, q))
    q, v, score = q[order], v[order], score[order]
    rank = np.arange(len(q)) - np.searchsorted(q, q)
    top = rank < k
    return pd.DataFrame({"query_id": own[q[top]], "vec_id": ids[v[top]], "score": score[top]})


def _matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy()).astype(np.float64)


def _calibrate(index: DataFrame, tree: Tree, sample: pd.DataFrame, k: int, recall: float) -> int:
    """Leaves to visit so that ``recall`` of the true neighbours of the sampled queries lie in them."""
    queries, own = _matrix(sample["embedding"]), sample["vec_id"].to_numpy()

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for at in range(0, len(frame), BLOCK):
                part = frame.iloc[at:at + BLOCK]
                ids = part["vec_id"].to_numpy()
                found = nearest(queries, own, _matrix(part["embedding"]), ids, k)
                yield found.merge(part[["vec_id", "leaf"]].drop_duplicates("vec_id"), on="vec_id")

    best = W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    true = index.mapInPandas(run, "query_id bigint, vec_id bigint, score double, leaf int").withColumn(
        "rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("query_id", "leaf").toPandas()
    if true.empty:
        return 1
    place = {q: {leaf: i for i, leaf in enumerate(tree.visits(v))} for q, v in zip(own, queries, strict=True)}
    needed = np.sort([place[q][leaf] + 1 for q, leaf in true.itertuples(index=False)])
    return int(needed[int(np.ceil(recall * len(needed))) - 1])


def nearest_vectors(vectors: DataFrame, is_query: Callable[[str], Column], k: int = 20, recall: float = RECALL) -> DataFrame:
    """Nearest other rows of every query row: ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``.

    ``vectors`` has ``vec_id`` and ``embedding``; ``is_query`` picks queries by the id column.  Nearness is the
    inner product in double precision, ties go to the smaller id, and all candidates are returned where there
    are fewer than ``k``.  Vectors that are null, zero, hold null or non-finite components, or differ in length
    from most others take no part, nor do null ids.  Rows repeated with one id answer once.
    """
    spark = vectors.sparkSession
    good = vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding")).filter(
        F.col("vec_id").isNotNull() & usable("embedding")).dropDuplicates(["vec_id"])
    good = saved(good, "vectors")
    size = good.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if size is None:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    good = good.filter(F.size("embedding") == size["n"])
    drawn = good.orderBy(F.xxhash64("vec_id"), "vec_id").limit(TREE_SAMPLE).toPandas()
    tree = Tree(_matrix(drawn["embedding"]))
    shared = spark.sparkContext.broadcast(tree)

    def assign(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield frame.assign(leaf=shared.value.place(_matrix(frame["embedding"])) if len(frame) else [])

    index = saved(good.mapInPandas(assign, "vec_id bigint, embedding array<double>, leaf int"), "vector-index")
    asked = index.filter(is_query("vec_id"))
    sizes = {r["leaf"]: r["count"] for r in index.groupBy("leaf").count().collect()}
    sample = asked.orderBy(F.xxhash64("vec_id", F.lit(1)), "vec_id").limit(CALIBRATION_QUERIES).toPandas()
    if sample.empty:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    least = _calibrate(index, tree, sample, k, recall)

    def walk(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for at in range(0, len(frame), 64):
                part = frame.iloc[at:at + 64]
                visits = []
                for query in _matrix(part["embedding"]):
                    seen, rows = [], 0
                    for leaf in shared.value.visits(query):
                        seen.append(leaf)
                        rows += sizes.get(leaf, 0)
                        if len(seen) >= least and rows > k:
                            break
                    visits.append(seen)
                yield pd.DataFrame({"vec_id": part["vec_id"], "embedding": part["embedding"], "leaf": visits}).explode("leaf")

    visits = saved(asked.select("vec_id", "embedding").mapInPandas(walk, "vec_id bigint, embedding array<double>, leaf int"), "leaf-visits")
    # Large leaves are cut into blocks of vectors and blocks of queries; every pair of blocks is one group.
    blocks = index.groupBy("leaf").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("v")).join(
        visits.groupBy("leaf").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("q")), "leaf")
    blocks = F.broadcast(saved(blocks, "leaf-blocks"))  # one row per leaf, and leaves are as many as the sample allows

    def dealt(side: DataFrame, own: str, other: str) -> DataFrame:
        return side.join(blocks, "leaf").select(
            "vec_id", "embedding", "leaf", F.pmod(F.xxhash64("vec_id"), F.col(own)).cast("int").alias(own),
            F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(other))

    def compare(asking: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        if asking.empty or held.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        rows, ids = _matrix(held["embedding"]), held["vec_id"].to_numpy()
        return pd.concat([nearest(_matrix(part["embedding"]), part["vec_id"].to_numpy(), rows, ids, k)
                          for part in (asking.iloc[at:at + 512] for at in range(0, len(asking), 512))])

    keys = ["leaf", "q", "v"]
    found = dealt(visits, "q", "v").groupBy(*keys).cogroup(dealt(index, "v", "q").groupBy(*keys)).applyInPandas(
        compare, "query_id bigint, vec_id bigint, score double")
    best = W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
