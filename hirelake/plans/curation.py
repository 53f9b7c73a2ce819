"""The curation job: landed feed pages to Bronze, Silver and Gold tables.

pages -> classify (quarantine bad pages) -> flatten both feeds -> union (fail if empty)
-> Bronze -> Silver (one shuffle, on ``dedup_key``) -> Gold.  Each layer is written
once and read back, so the metrics are counts over what was written, not recomputations
of the plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import curation as C
from ..sources import feeds as FD
from ..session import cut_lineage
from ..sources.http import fetched_pages
from ..sources.storage import overwrite_table


def flatten_pages(classified: DataFrame) -> DataFrame:
    """Normalized postings of all well-formed pages, with the ``page_id`` that each comes from."""
    columns = ["page_id", *FD.NORMALIZED_COLUMNS]
    return FD.normalize_remoteok(classified).select(*columns).unionByName(FD.normalize_adzuna(classified).select(*columns))


def write_layers(spark: SparkSession, normalized: DataFrame, run_id: str, target: str,
                 fmt: str = "parquet", namespace: str | None = None) -> dict:
    """Write Bronze, Silver and Gold, replacing data and schema, and return them read back.

    Layers go to ``<target>/<layer>`` paths, or, with ``namespace``, to the catalog tables
    ``<namespace>.<layer>_jobs`` (the namespace is created when absent).  Nothing is
    written when the input is empty.  Each layer is built from the previous one as written.
    """
    if normalized.isEmpty():
        raise FD.EmptyFeedError("no posting to curate; nothing written")
    if namespace:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {namespace}")
    layers = {}

    def write(name: str, df: DataFrame) -> DataFrame:
        if namespace:
            overwrite_table(df, None, fmt, table=f"{namespace}.{name}_jobs")
            return spark.table(f"{namespace}.{name}_jobs")
        overwrite_table(df, f"{target}/{name}", fmt)
        return spark.read.format(fmt).load(f"{target}/{name}")

    layers["bronze"] = write("bronze", C.bronze_jobs(normalized, run_id))
    layers["silver"] = write("silver", C.silver_jobs(layers["bronze"]))
    layers["gold"] = write("gold", C.to_gold(layers["silver"]))
    return layers


def layer_counts(spark: SparkSession, layers: dict) -> DataFrame:
    rows = [(name, layers[name].count()) for name in ("bronze", "silver", "gold")]
    return spark.createDataFrame(rows, "layer string, rows_written bigint")


def curation_metrics(bronze: DataFrame, silver: DataFrame, gold: DataFrame, run_id: str) -> DataFrame:
    """One row: layer counts plus low-quality and Data/AI counts over Silver.

    Three small aggregate jobs over the written layers; only five numbers reach the driver.
    """
    s = silver.agg(F.count(F.lit(1)).alias("n"), F.count_if(~F.col("is_high_quality")).alias("low"),
                   F.count_if(F.col("is_data_ai_role")).alias("ai")).first()
    row = (run_id, bronze.count(), int(s["n"]), gold.count(), int(s["low"]), int(s["ai"]))
    return bronze.sparkSession.createDataFrame(
        [row], "pipeline_run_id string, bronze_rows bigint, silver_rows bigint, gold_rows bigint, "
               "low_quality_rows bigint, data_ai_rows bigint")


def _curate(spark: SparkSession, pages: DataFrame, run_id: str, target: str) -> tuple[DataFrame, DataFrame, dict]:
    """Write layers, quarantine and metrics of all ``pages``; returns (checked pages, their postings, layers).

    Pages are parsed once, into a table of postings that every layer is built from.  If no posting
    survives, the run fails before it writes anything to ``target``.
    """
    classified = FD.read_feed_pages(pages)
    flat = cut_lineage(flatten_pages(classified))
    layers = write_layers(spark, flat.select(*FD.NORMALIZED_COLUMNS), run_id, target)
    overwrite_table(FD.rejected_pages(classified), f"{target}/quarantine")
    overwrite_table(curation_metrics(layers["bronze"], layers["silver"], layers["gold"], run_id), f"{target}/metrics")
    return classified, flat, layers


def curation_run(spark: SparkSession, pages: DataFrame, run_id: str, target: str) -> tuple[DataFrame, DataFrame]:
    """Run the whole job; returns (Gold, metrics row), both as written."""
    _, _, layers = _curate(spark, pages, run_id, target)
    return layers["gold"], spark.read.parquet(f"{target}/metrics")


def ingest_feeds(spark: SparkSession, fetched: DataFrame, run_id: str, target: str) -> DataFrame:
    """Curate all pages that ``fetched`` requests gave, in one run; returns what became of each request.

    ``outcome`` is ``failed`` without a page, the reason for a page set aside, or ``ok``; ``postings`` counts
    the page's postings and ``gold_postings`` its distinct job identities that Gold holds.
    """
    classified, flat, layers = _curate(spark, fetched_pages(fetched), run_id, target)
    keys = flat.select("page_id", C.dedup_key_col(F.col("company"), F.col("title"), F.col("location")).alias("dedup_key"))
    counts = keys.groupBy("page_id").agg(F.count("*").alias("postings"))
    trusted = keys.distinct().join(layers["gold"].select("dedup_key"), "dedup_key", "left_semi").groupBy("page_id").agg(
        F.count("*").alias("gold_postings"))
    found = FD.page_report(classified).select("page_id", F.coalesce("reason", F.lit("ok")).alias("outcome"), "n_elements")
    return (fetched.select("request_id", "source", "attempts").join(found, F.col("request_id") == F.col("page_id"), "left").drop("page_id")
            .join(counts.withColumnRenamed("page_id", "request_id"), "request_id", "left")
            .join(trusted.withColumnRenamed("page_id", "request_id"), "request_id", "left")
            .select("request_id", "source", "attempts", F.coalesce("outcome", F.lit("failed")).alias("outcome"), "n_elements",
                    F.coalesce("postings", F.lit(0)).alias("postings"), F.coalesce("gold_postings", F.lit(0)).alias("gold_postings")))
