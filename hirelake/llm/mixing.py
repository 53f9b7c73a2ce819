"""Sampling documents so that sources, languages and topics reach target shares of all tokens.

Documents are counted into cells of one source, language and topic.  Iterative proportional fitting scales the
cells' token weights until every margin has its target share; a document is then kept with a probability in
proportion to its cell's scaling.  Everything runs in built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelake.llm.words import saved

#: What a document is about, by what it mentions most; ``prose`` where it mentions none of it.
TOPICS = {
    "contact": r"[\w.]+@[\w.]+",
    "legal": r"(?i)licen[cs]e|copyright|reserved",
    "tables": r" \| ",
    "web": r"https?://",
}
#: Target share of each value: its share of tokens to this power.  Below 1, small values gain.
TEMPER = {"source": 0.7, "lang": 0.9, "topic": 0.9}
#: Largest relative distance of a margin from its target at which fitting ends.
TOLERANCE = 1e-3


def topic_of(text: Column) -> Column:
    """The topic whose pattern occurs most often, ties to the first in alphabetical order."""
    counts = F.array(*[F.struct(F.regexp_count(text, F.lit(pattern)).alias("n"), F.lit(-i).alias("order"), F.lit(name).alias("name"))
                       for i, (name, pattern) in enumerate(sorted(TOPICS.items()))])
    return F.when(F.array_max(counts)["n"] > 0, F.array_max(counts)["name"]).otherwise("prose")


def tempered_targets(cells: DataFrame, margin: str, power: float) -> DataFrame:
    """``margin`` and its ``target`` share: the share of tokens to a power, scaled to add up to 1."""
    tokens = cells.groupBy(margin).agg(F.sum("tokens").cast("double").alias("tokens"))
    raised = tokens.select(margin, F.pow("tokens", F.lit(power)).alias("target"))
    total = raised.agg(F.sum("target")).first()[0]
    return raised.withColumn("target", F.col("target") / F.lit(total))


def rake(cells: DataFrame, targets: dict[str, DataFrame], tolerance: float = TOLERANCE) -> DataFrame:
    """``cells`` with ``weight``: their share of tokens, scaled until each margin has its target share.

    ``cells`` has the margins and ``tokens``, which are above 0.  Values without a target, and targets without a
    value, take no part.  Fitting ends within ``tolerance``, or when a round comes no nearer because the
    targets contradict each other.
    """
    for margin, target in targets.items():
        cells = cells.join(target.withColumnRenamed("target", f"{margin}_target"), margin)
    now = saved(cells.withColumn("weight", F.col("tokens").cast("double")), "cells")
    before = float("inf")
    while True:
        off = []
        for margin in targets:
            sums = now.groupBy(margin).agg(F.sum("weight").alias("sum"))
            now = now.join(sums, margin).withColumn("step", F.col(f"{margin}_target") / F.col("sum")).withColumn(
                "weight", F.col("weight") * F.col("step")).withColumn(f"{margin}_step", F.col("step")).drop("sum", "step")
            off.append(F.max(F.abs(F.col(f"{margin}_step") - 1)))
        now = saved(now, "cells")
        distance = now.agg(F.greatest(*off) if len(off) > 1 else off[0]).first()[0]
        now = now.drop(*[f"{m}_step" for m in targets])
        if distance is None or distance <= tolerance or distance >= before * 0.999:
            return now.drop(*[f"{m}_target" for m in targets])
        before = distance


def sampling_rate(cells: DataFrame, keep: float) -> float:
    """The factor c at which documents kept with probability min(1, c * weight / tokens) hold ``keep`` of all tokens."""
    low, high = 0.0, 1.0
    kept = lambda c: cells.agg(F.sum(F.least(F.col("tokens"), c * F.col("weight"))) / F.sum("tokens")).first()[0]
    total = cells.agg(F.sum("tokens").cast("double")).first()[0]
    if total is None:
        return 0.0
    while (kept(high * total) or 0) < keep and high < 1e6:
        low, high = high, high * 2
    for _ in range(10):
        middle = (low + high) / 2
        low, high = (middle, high) if kept(middle * total) < keep else (low, middle)
    return high * total


def mixed(docs: DataFrame, keep: float = 0.7, temper: dict[str, float] = TEMPER, seed: int = 17) -> DataFrame:
    """Every document with its cell, ``n_tokens``, ``probability`` of being kept and whether it is ``selected``.

    ``docs`` has ``doc_id``, ``text``, ``source`` and ``lang``; extra columns are ignored.  ``keep`` is the share of all
    tokens (words between blanks) to keep.  Cells that would have to give more than they hold are kept whole.
    The choice depends on the id and ``seed`` only, so a task that runs again chooses the same, and repeated
    rows stay or go together.  Null sources and languages count as ``unknown``; texts without words have
    probability 1, as they change no share.
    """
    facts = saved(docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce(F.col("source").cast("string"), F.lit("unknown")).alias("source"),
        F.coalesce(F.col("lang").cast("string"), F.lit("unknown")).alias("lang"),
        F.coalesce(topic_of(F.col("text")), F.lit("prose")).alias("topic"),
        F.coalesce(F.regexp_count("text", F.lit(r"\S+")), F.lit(0)).cast("bigint").alias("n_tokens")), "document-facts")
    cells = saved(facts.groupBy(*temper).agg(F.sum("n_tokens").alias("tokens")).filter("tokens > 0"), "cells")
    raked = rake(cells, {margin: tempered_targets(cells, margin, power) for margin, power in temper.items()})
    rate = sampling_rate(raked, keep)
    chance = raked.select(*temper, F.least(F.lit(1.0), rate * F.col("weight") / F.col("tokens")).alias("probability"))
    draw = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 52)) / float(1 << 52)
    return facts.join(chance, list(temper), "left").select(
        "doc_id", "source", "lang", "topic", "n_tokens", F.when(F.col("n_tokens") > 0, F.col("probability")).otherwise(1.0).alias("probability")
    ).withColumn("selected", draw < F.col("probability"))
