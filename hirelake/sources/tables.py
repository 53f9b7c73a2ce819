"""Reading input tables with their declared schemas, and the state-table scan."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schemas import TABLES
from .storage import path_exists


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read ``<base>/<name>.parquet`` with the declared schema of ``name`` (never inferred)."""
    schema = TABLES[name]
    df = spark.read.schema(schema).parquet(table_path(base, name))
    return df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


def read_or_empty(spark: SparkSession, base: str, name: str) -> tuple[DataFrame, bool]:
    """Read a state table, or create it empty with its declared schema when absent."""
    path = table_path(base, name)
    if path_exists(spark, path):
        return read_table(spark, base, name), True
    return spark.createDataFrame([], TABLES[name]), False


class Tables:
    """Lazy access to the tables of one data folder."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            return read_table(self.spark, self.base, name)
        raise AttributeError(name)


# State tables reported by the scan: (reported name, file name).
STATE_TABLES = (("profiles", "profiles"), ("skills", "profile_skills"), ("saved_jobs", "saved_jobs"),
                ("applications", "applications"), ("interview_notes", "interview_notes"),
                ("contacts", "contacts"), ("agent_action_log", "agent_action_log"),
                ("job_embeddings", "job_vectors"))


def state_scan(spark: SparkSession, base: str, gold_builder=None) -> DataFrame:
    """Open every tracker state table, creating absent ones empty, and report their sizes.

    ``gold_builder`` is a callable returning the Gold DataFrame; a failure to build it is
    reported as ``present = false``.  Row counts are one aggregate per table.
    """
    rows = []
    for reported, name in STATE_TABLES:
        df, present = read_or_empty(spark, base, name)
        rows.append((reported, present, df.count() if present else 0))
    if gold_builder is not None:
        try:
            rows.append(("gold", True, gold_builder().count()))
        except AnalysisException:  # Gold unreadable: reported, never fatal
            rows.append(("gold", False, 0))
    return spark.createDataFrame(rows, "table_name string, present boolean, row_count bigint")
