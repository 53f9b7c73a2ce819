"""Connected components of a link table, by joins and minima only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.llm.words import saved


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable id of every linked id.

    ``links`` has two BIGINT columns, ``a`` and ``b``; direction, repeats, self links and null
    ends make no difference.  Returns ``id`` and ``component_id`` for ids with a link to another id.
    Each round points every neighbour of an id at the smallest id next to it, which at least
    halves long chains; the links end as stars around the smallest id of each component.
    """
    edges = saved(
        links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
        "links")
    seen = None
    while True:
        both = edges.select("a", "b").unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        moved = both.join(lowest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = saved(
            moved.unionAll(lowest.select("a", F.col("m").alias("b"))).filter("a <> b")
            .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
            "links")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            stars = edges.select(F.col("a").alias("id"), F.col("b").alias("component_id"))
            return stars.unionAll(stars.select(F.col("component_id").alias("id"), "component_id").distinct())
        seen = state
