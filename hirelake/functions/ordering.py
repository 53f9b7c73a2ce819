"""A 1-based global position over a sorted DataFrame without a single-partition window."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import cut_lineage


def with_position(df: DataFrame, order: list[Column], name: str = "pos") -> DataFrame:
    """Add ``name`` = 1-based place of each row in ``order`` (ties broken as sorted).

    The sort is range-partitioned across tasks.  Rows are numbered inside each sorted
    partition, and per-partition offsets (one small count per partition) are added; no
    window without ``partitionBy`` funnels the table into one task.  The sorted data is
    checkpointed once so both passes see the same partitioning.
    """
    sorted_df = cut_lineage(df.orderBy(*order).withColumn("_pid", F.spark_partition_id())
                            .withColumn("_mid", F.monotonically_increasing_id()))
    counts = sorted_df.groupBy("_pid").count().orderBy("_pid").collect()
    offsets, running = [], 0
    for r in counts:
        offsets.append((int(r["_pid"]), running))
        running += int(r["count"])
    spark = df.sparkSession
    off_df = spark.createDataFrame(offsets or [(0, 0)], "_pid int, _off bigint")
    in_part = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    return sorted_df.join(F.broadcast(off_df), "_pid") \
                    .withColumn(name, (F.col("_off") + in_part + 1).cast("bigint")) \
                    .drop("_pid", "_mid", "_off")


def with_group_position(df: DataFrame, group: list[str], order: list[Column], name: str = "pos",
                        partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1-based place of each row within its ``group`` in ``order``.

    Unlike a window partitioned by the group, a very large group is not numbered in one
    task: rows are range-partitioned and sorted by (group, order), so a hot group spans
    many partitions.  Each partition numbers its rows with ``monotonically_increasing_id``;
    a small table of (partition, group) counts gives each group's offset in every
    partition (a running sum over at most as many rows as partitions the group spans), and
    is joined back on (partition, group), a key that splits the hot group.  The sorted
    rows are checkpointed once so both passes see the same partitioning.
    """
    keys = [F.col(g).asc() for g in group] + list(order)
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sorted_df = cut_lineage(df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
                            .withColumn("_pid", F.spark_partition_id())
                            .withColumn("_mid", F.monotonically_increasing_id()))
    counts = sorted_df.groupBy("_pid", *group).agg(F.min("_mid").alias("_first"), F.count(F.lit(1)).alias("_n"))
    running = Window.partitionBy(*group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_n").over(running), F.lit(0)))
    return sorted_df.join(offsets.select("_pid", *group, "_first", "_off"), ["_pid", *group]) \
                    .withColumn(name, (F.col("_off") + F.col("_mid") - F.col("_first") + 1).cast("int")) \
                    .drop("_pid", "_mid", "_first", "_off")
