"""The stored search index: chunk vectors in cells, kept current batch by batch.

A batch of vector writes is placed in the cells of the index and appended as a segment; what a segment holds
replaces earlier writes of the same chunk when the index is read.  Once the segments hold as many rows as
the table they were added to, everything is merged: cells that have grown too full are split, the centroids
are settled anew from where they stand, and the merged table becomes the new start.  A vector is therefore
rewritten only as often as the index doubles.

An empty marker created last commits each step.  It names the folders and the batch, so a stopped step leaves
no trace and a batch that comes again changes nothing.
"""

from __future__ import annotations

import math
import uuid
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import retrieval as RT
from ..operators.embedding import VECTOR_KEY, valid_vectors
from ..session import cut_lineage
from .storage import COMMITS, mark, marks

SEP = "~"
#: Passes over the vectors that settle the centroids after cells were split.
SETTLING_ROUNDS = 6


class _Step(NamedTuple):
    number: int
    whole: bool
    rows: str
    cells: str
    size: int
    batch: str


def _first() -> Column:
    return F.struct(F.col("first_at").alias("at"), F.col("embedding_id").alias("id"))


def _placer(spark: SparkSession, centroids: dict):
    """Pandas function from (model, vector) to the nearest and second-nearest cell; null without cells."""
    shared = spark.sparkContext.broadcast(centroids)

    @F.pandas_udf("cell int, spill int")
    def place(model: pd.Series, vector: pd.Series) -> pd.DataFrame:
        out = pd.DataFrame({"cell": pd.array([None] * len(model), "Int32"), "spill": pd.array([None] * len(model), "Int32")})
        for name, rows in model.groupby(model).groups.items():
            if name in shared.value:
                x = np.stack(vector[rows].to_numpy()).astype(np.float64)
                near = x / np.linalg.norm(x, axis=1)[:, None] @ shared.value[name].T
                best = near.argmax(axis=1)
                out.loc[rows, "cell"] = best
                if near.shape[1] > 1:
                    near[np.arange(len(best)), best] = -np.inf
                out.loc[rows, "spill"] = near.argmax(axis=1)
        return out
    return place


class VectorIndex:
    """Chunk vectors by cell under ``root``, on storage that every executor reaches.  One writer at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _steps(self) -> list[_Step]:
        found = []
        for name in marks(self.spark, f"{self.root}/{COMMITS}"):
            number, whole, rows, cells, size, batch = name.split(SEP, 5)
            found.append(_Step(int(number), whole == "all", rows, cells, int(size), batch))
        return sorted(found)

    def _current(self) -> list[_Step]:
        """The last merged table and the segments since."""
        steps = self._steps()
        start = max((i for i, s in enumerate(steps) if s.whole), default=0)
        return steps[start:]

    def exists(self) -> bool:
        return bool(self._steps())

    def _centroids(self) -> dict:
        if not self.exists():
            return {}
        return RT.centroid_arrays(self.centroids())

    def centroids(self) -> DataFrame:
        """``model_name``, ``cell`` and its unit-length ``centroid``."""
        return self.spark.read.parquet(f"{self.root}/{self._current()[0].cells}")

    def _fold(self, rows: DataFrame) -> DataFrame:
        """One row per chunk and model: the id of its first write, the vector and cells of its last."""
        written = F.struct("written_at", "written_id")
        return rows.groupBy(*VECTOR_KEY).agg(
            F.min(_first()).alias("_first"), F.max_by(F.struct("embedding", "cell", "spill", "written_at", "written_id"), written).alias("_last"),
        ).select(F.col("_first.id").alias("embedding_id"), *VECTOR_KEY, F.col("_first.at").alias("first_at"), "_last.*")

    def entries(self) -> DataFrame:
        """Every indexed chunk: ids, vector, ``cell`` and the second-nearest cell ``spill``."""
        steps = self._current()
        rows = self.spark.read.parquet(*[f"{self.root}/{s.rows}" for s in steps])
        return rows if len(steps) == 1 else self._fold(rows)

    def _commit(self, rows: DataFrame, whole: bool, batch: str, centroids: dict | None = None) -> int:
        """Write ``rows`` in the cells of ``centroids`` (the current ones by default); returns their number."""
        steps, attempt = self._steps(), uuid.uuid4().hex[:12]
        cells = self._current()[0].cells if centroids is None else f"cells-{attempt}"
        if centroids is not None:
            self.spark.createDataFrame([(m, i, v.tolist()) for m, c in centroids.items() for i, v in enumerate(c)],
                                       "model_name string, cell int, centroid array<double>").write.parquet(f"{self.root}/{cells}")
        place = _placer(self.spark, self._centroids() if centroids is None else centroids)
        placed = rows.withColumn("_p", place("model_name", "embedding")).withColumn("cell", F.col("_p.cell")) \
            .withColumn("spill", F.col("_p.spill")).drop("_p")
        placed.write.parquet(f"{self.root}/rows-{attempt}")
        size = self.spark.read.parquet(f"{self.root}/rows-{attempt}").count()
        number = steps[-1].number + 1 if steps else 1
        mark(self.spark, f"{self.root}/{COMMITS}",
             SEP.join([f"{number:08d}", "all" if whole else "new", f"rows-{attempt}", cells, str(size), batch]))
        return size

    def build(self, vectors: DataFrame, cells: int | None = None) -> None:
        """Index a folded vector table from nothing, with k-means cells that are settled completely."""
        _, centroids = RT.build_ann_index(vectors, cells=cells)
        self._commit(self._as_rows(vectors), True, f"build-{uuid.uuid4().hex[:8]}", RT.centroid_arrays(centroids))

    def _as_rows(self, writes: DataFrame) -> DataFrame:
        return writes.select("embedding_id", *VECTOR_KEY, F.col("created_at").alias("first_at"), "embedding",
                             F.lit(None).cast("int").alias("cell"), F.lit(None).cast("int").alias("spill"),
                             F.col("created_at").alias("written_at"), F.col("embedding_id").alias("written_id"))

    def add(self, writes: DataFrame, batch: str) -> None:
        """Take in a batch of vector writes, late and repeated ones included; invalid vectors stay out."""
        if any(s.batch == batch for s in self._steps()):
            return
        rows = self._fold(self._as_rows(valid_vectors(writes)))
        steps = self._current()
        if steps:
            new_models = rows.select("model_name").distinct().join(self.centroids().select("model_name").distinct(), "model_name", "left_anti")
            rows = cut_lineage(rows)
            if new_models.isEmpty() and sum(s.size for s in steps[1:]) + rows.count() < steps[0].size:
                self._commit(rows, False, batch)
                return
            rows = self._fold(self.entries().unionByName(rows))
        rows = cut_lineage(rows)
        self._commit(rows, True, batch, self._split_cells(rows))

    def _split_cells(self, rows: DataFrame) -> dict:
        """Centroids for ``rows``: about one cell per square root of a model's vectors, none of them overfull."""
        centroids, sizes = self._centroids(), {}
        for r in rows.groupBy("model_name", "cell").count().collect():
            sizes.setdefault(r["model_name"], {})[r["cell"]] = r["count"]
        shares = []
        for model, by_cell in sizes.items():
            full = math.sqrt(sum(by_cell.values()))
            shares += [(model, -1 if cell is None else cell, (n / full - (cell is not None)) / n) for cell, n in by_cell.items() if n > full or cell is None]
        if shares:
            # Members drawn by a hash of their id become the centres of the cells split off.
            share = self.spark.createDataFrame(shares, "model_name string, _cell int, share double")
            drawn = rows.withColumn("_cell", F.coalesce("cell", F.lit(-1))).join(F.broadcast(share), ["model_name", "_cell"]).where(
                F.pmod(F.xxhash64("embedding_id"), F.lit(1_000_000)) < F.col("share") * 1_000_000).select("model_name", "embedding")
            for r in drawn.collect():
                v = np.array(r["embedding"], dtype=np.float64)
                centroids[r["model_name"]] = np.vstack([*centroids.get(r["model_name"], np.empty((0, len(v)))), v / np.linalg.norm(v)])
        for model in sizes.keys() - centroids.keys():
            v = np.array(rows.where(F.col("model_name") == model).select("embedding").first()[0], dtype=np.float64)
            centroids[model] = (v / np.linalg.norm(v))[None]
        centroids = {model: centroids[model] for model in sizes}
        for _ in range(SETTLING_ROUNDS):
            sums, _ = RT._round(self.spark, rows, centroids)
            # A cell without members, or whose members cancel out, is given up.
            means = {m: [v / np.linalg.norm(v) for _, v in sorted(found.items()) if np.linalg.norm(v) > 1e-9] for m, found in sums.items()}
            centroids = {m: np.array(c) if c else centroids[m][:1] for m, c in means.items()}
        return centroids
