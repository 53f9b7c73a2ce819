"""Versioned Parquet tables and commit markers on any Hadoop-compatible file system.

Parquet cannot be updated in place, and overwriting a table that is being read fails.
Each new state of a table is therefore written to its own, uniquely named version
folder; an empty marker file naming that folder is created last.  Readers take the
highest committed version, so a reader never sees a half-written version, a stopped job
leaves the previous version current, and nothing is ever deleted or renamed.  Only one
writer per table is assumed.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

COMMITS = "_commits"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hpath.getFileSystem(conf), hpath, jvm


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath, _ = _fs(spark, path)
    return bool(fs.exists(hpath))


def table_state(spark: SparkSession, path: str) -> str:
    """A text that changes whenever files of the table at ``path`` are added, removed or rewritten."""
    fs, hpath, _ = _fs(spark, path)
    files = sorted(f"{f.getPath().getName()} {f.getLen()} {f.getModificationTime()}" for f in fs.listStatus(hpath))
    return hashlib.sha256("\n".join([path, *files]).encode()).hexdigest()[:16]


def mark(spark: SparkSession, folder: str, name: str) -> None:
    """Create the empty marker ``folder/name`` unless it already exists."""
    fs, hpath, jvm = _fs(spark, f"{folder.rstrip('/')}/{name}")
    if not fs.exists(hpath):
        fs.create(hpath, False).close()


def marks(spark: SparkSession, folder: str) -> list[str]:
    """Names of the markers in ``folder`` (empty when the folder does not exist)."""
    fs, hpath, _ = _fs(spark, folder)
    if not fs.exists(hpath):
        return []
    names = [st.getPath().getName() for st in fs.listStatus(hpath)]
    return sorted(n for n in names if not n.startswith("."))


class VersionedTable:
    """A Parquet table whose every state is a new version folder plus a commit marker."""

    def __init__(self, spark: SparkSession, root: str, schema: StructType | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema

    def _latest(self) -> tuple[int, str] | None:
        best = None
        for name in marks(self.spark, f"{self.root}/{COMMITS}"):
            version = int(name.split("-", 1)[0])
            if best is None or version > best[0]:
                best = (version, name)
        return best

    def current_version(self) -> int | None:
        latest = self._latest()
        return latest[0] if latest else None

    def exists(self) -> bool:
        return self._latest() is not None

    def current_path(self) -> str | None:
        latest = self._latest()
        return f"{self.root}/v{latest[1]}" if latest else None

    def read(self) -> DataFrame:
        path = self.current_path()
        if path is None:
            if self.schema is None:
                raise FileNotFoundError(f"no committed version under {self.root}")
            return self.spark.createDataFrame([], self.schema)
        reader = self.spark.read
        if self.schema is not None:
            reader = reader.schema(self.schema)
        return reader.parquet(path)

    def commit(self, df: DataFrame) -> int:
        """Write ``df`` as the next version and create its commit marker last."""
        version = (self.current_version() or 0) + 1
        name = f"{version:08d}-{uuid.uuid4().hex[:8]}"
        df.write.mode("errorifexists").parquet(f"{self.root}/v{name}")
        mark(self.spark, f"{self.root}/{COMMITS}", name)
        return version


def commit_together(spark: SparkSession, target: str, frames: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Write ``frames`` as the next version of the tables under ``target`` and return them as written.

    Each goes to ``<target>/v<N>-<id>/<table>``.  One commit marker, created last, makes all of them current.
    """
    versions = [int(name.split("-", 1)[0]) for name in marks(spark, f"{target}/{COMMITS}")]
    name = f"{max(versions, default=0) + 1:08d}-{uuid.uuid4().hex[:8]}"
    for table, rows in frames.items():
        rows.write.mode("errorifexists").parquet(f"{target}/v{name}/{table}")
    mark(spark, f"{target}/{COMMITS}", name)
    return {table: spark.read.parquet(f"{target}/v{name}/{table}") for table in frames}


class BatchLog:
    """Rows that each batch of a stream adds to a table, once per batch however often it is replayed."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _committed(self) -> dict:
        return dict(reversed(name.split("-", 1)) for name in marks(self.spark, f"{self.root}/{COMMITS}"))

    def exists(self) -> bool:
        return bool(self._committed())

    def add(self, batch_id: int, rows: DataFrame) -> None:
        if str(batch_id) not in self._committed().values():
            attempt = uuid.uuid4().hex[:12]
            rows.write.parquet(f"{self.root}/{attempt}")
            mark(self.spark, f"{self.root}/{COMMITS}", f"{batch_id}-{attempt}")

    def read(self) -> DataFrame:
        """All rows of committed batches; there must be one."""
        return self.spark.read.parquet(*[f"{self.root}/{attempt}" for attempt in self._committed()])


def overwrite_table(df: DataFrame, path: str, fmt: str = "parquet", table: str | None = None) -> None:
    """Replace the data and schema at ``path`` (or the catalog table ``table``)."""
    writer = df.write.format(fmt).mode("overwrite").option("overwriteSchema", "true")
    if table:
        writer.saveAsTable(table)
    else:
        writer.save(path)


class BucketedState:
    """Keyed state split into hash buckets, each committed on its own.

    A micro-batch rewrites only the buckets its keys fall in: the touched buckets' current
    rows and the batch's rows are merged in one job, written partitioned by bucket to a new
    folder, and each touched bucket gets a commit marker pointing at it.  Untouched buckets
    keep their earlier folders.  Reading unions the latest committed folder of every bucket.
    """

    def __init__(self, spark: SparkSession, root: str, key, buckets: int = 16,
                 schema: StructType | None = None):
        """``key``: the key column name, or a list of names for a compound key."""
        self.spark = spark
        self.root = root.rstrip("/")
        self.key = [key] if isinstance(key, str) else list(key)
        self.buckets = buckets
        self.schema = schema

    def bucket_of(self, df: DataFrame) -> DataFrame:
        from pyspark.sql import functions as F
        return df.withColumn("bucket", F.pmod(F.xxhash64(*self.key), F.lit(self.buckets)).cast("int"))

    def _latest(self) -> dict:
        """bucket -> folder of its latest committed version."""
        out: dict = {}
        for name in marks(self.spark, f"{self.root}/{COMMITS}"):
            bucket, version, folder = name.split("-", 2)
            b, v = int(bucket), int(version)
            if b not in out or v > out[b][0]:
                out[b] = (v, folder)
        return {b: f"{self.root}/{folder}/bucket={b}" for b, (_, folder) in out.items()}

    def exists(self) -> bool:
        return bool(self._latest())

    def read(self, buckets=None) -> DataFrame:
        latest = self._latest()
        paths = [p for b, p in latest.items() if buckets is None or b in buckets]
        if not paths:
            if self.schema is None:
                raise FileNotFoundError(f"no committed bucket under {self.root}")
            return self.spark.createDataFrame([], self.schema)
        reader = self.spark.read
        if self.schema is not None:
            reader = reader.schema(self.schema)
        return reader.parquet(*paths)

    def merge(self, rows: DataFrame, combine) -> None:
        """Merge ``rows`` into the buckets they touch; ``combine(df)`` reduces to one row per key.

        ``combine`` must keep at least one row per key, so every touched bucket is rewritten.
        """
        staged = self.bucket_of(rows).persist()
        touched = sorted(r[0] for r in staged.select("bucket").distinct().collect())
        if not touched:
            staged.unpersist()
            return
        committed = marks(self.spark, f"{self.root}/{COMMITS}")
        versions: dict = {}
        for name in committed:
            bucket, version, _ = name.split("-", 2)
            versions[int(bucket)] = max(versions.get(int(bucket), 0), int(version))
        current = self.read(set(touched)) if committed else None
        merged = staged.drop("bucket") if current is None else current.unionByName(staged.drop("bucket"))
        folder = f"f{uuid.uuid4().hex[:12]}"
        self.bucket_of(combine(merged)).write.mode("errorifexists").partitionBy("bucket") \
            .parquet(f"{self.root}/{folder}")
        staged.unpersist()
        for b in touched:
            mark(self.spark, f"{self.root}/{COMMITS}", f"{b}-{versions.get(b, 0) + 1:08d}-{folder}")
