"""The chunk-vector table as an append-only log of batches plus a fold.

Every write (a backfill run, a streaming batch) lands in its own attempt folder; an
empty marker naming the batch and its folder is created last.  The current table is
``upsert_embeddings`` over the log, so a batch that was written but not committed is
invisible, re-running a committed batch id is a no-op, existing vectors of other
postings are never rewritten, and nothing is deleted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ..operators.embedding import upsert_embeddings
from ..schemas import JOB_VECTORS
from .storage import mark, marks

COMMITTED = "_committed"
SEP = "@"


class VectorStore:
    def __init__(self, spark: SparkSession, root: str, base: str | None = None):
        """``base``: an existing vector table (Parquet path) that seeds the log."""
        self.spark = spark
        self.root = root.rstrip("/")
        self.base = base

    def _committed(self) -> dict:
        out = {}
        for name in marks(self.spark, f"{self.root}/{COMMITTED}"):
            batch_id, _, attempt = name.rpartition(SEP)
            out[batch_id] = f"{self.root}/attempts/{attempt}"
        return out

    def batches(self) -> list[str]:
        return sorted(self._committed())

    def has_batch(self, batch_id: str) -> bool:
        return str(batch_id) in self._committed()

    def log(self) -> DataFrame:
        paths = ([self.base] if self.base else []) + list(self._committed().values())
        if not paths:
            return self.spark.createDataFrame([], JOB_VECTORS)
        return self.spark.read.schema(JOB_VECTORS).parquet(*paths)

    def batch(self, batch_id: str) -> DataFrame:
        """The rows of one committed batch."""
        return self.spark.read.schema(JOB_VECTORS).parquet(self._committed()[str(batch_id)])

    def current(self) -> DataFrame:
        return upsert_embeddings(self.log())

    def append(self, rows: DataFrame, batch_id: str) -> DataFrame:
        """Write ``rows`` as batch ``batch_id`` and commit it; returns the batch read back.

        A committed batch id is never written again; each attempt writes its own folder.
        """
        batch_id = str(batch_id)
        committed = self._committed()
        if batch_id not in committed:
            attempt = uuid.uuid4().hex[:12]
            path = f"{self.root}/attempts/{attempt}"
            rows.select(*JOB_VECTORS.fieldNames()).write.mode("errorifexists").parquet(path)
            mark(self.spark, f"{self.root}/{COMMITTED}", f"{batch_id}{SEP}{attempt}")
            committed[batch_id] = path
        return self.spark.read.schema(JOB_VECTORS).parquet(committed[batch_id])
