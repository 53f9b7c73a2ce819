"""Batches of a stream are worked on in partitions of limited size."""

import tempfile

from pyspark.sql import functions as F

from hirelake.streaming.jobs import spread


def test_one_large_file_becomes_several_partitions(spark):
    folder = tempfile.mkdtemp() + "/rows"
    spark.range(400_000).select("id", F.sha2(F.col("id").cast("string"), 256).alias("text")).coalesce(1).write.parquet(folder)
    largest = lambda rows: max(r["count"] for r in rows.groupBy(F.spark_partition_id()).agg(F.count("*").alias("count"), F.max("text")).collect())
    landed = spark.read.parquet(folder)
    assert largest(landed) == 400_000
    assert largest(spread(landed)) <= 400_000 / 3
    assert spread(landed).count() == 400_000
