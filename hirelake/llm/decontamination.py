"""Benchmark passages in training documents, found by spaced seeds.

A seed reads some words of a short window and ignores the others, so a passage is still found after words in
it were replaced.  Seeds of benchmark items and documents are joined; around each hit the two texts are laid
side by side and the words that agree are counted.  Items too short for that are looked up as a whole.
Everything runs in built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelake.llm.words import saved

#: Places that each mask reads, from the start of its window.  Whichever two of 13 words are replaced, one mask misses both.
MASKS = ((0, 1, 3, 4, 7, 9), (0, 2, 3, 6, 7, 8), (0, 1, 2, 5, 6, 9), (0, 1, 4, 6, 7, 9))
WINDOW = 1 + max(map(max, MASKS))
#: Words of a verified overlap, and how many of them have to agree.  Shorter items are also looked up as a whole.
OVERLAP = 13
SAME = 0.8
#: Benchmark seeds sent to every executor at once; a larger benchmark is searched in slices of this size.
SEEDS_AT_ONCE = 1_000_000
#: Hits sent to every executor at once to pick out their documents; more are joined by a shuffle.
HITS_AT_ONCE = 100_000


def _word_codes(text: Column) -> Column:
    """Hashes of the lower-case words, which are runs of letters and digits; empty for null."""
    words = F.split(F.lower(F.coalesce(text.cast("string"), F.lit(""))), r"[^\p{L}\p{N}]+")
    return F.transform(F.filter(words, lambda w: w != ""), lambda w: F.xxhash64(w))


def _seeded(texts: DataFrame, key: str) -> DataFrame:
    """``key``, ``seed`` and ``at`` for each mask at every word that a whole window follows.

    The explode is an outer one because Spark would filter before an inner one by the size of the list, and
    split every text twice for it.
    """
    coded = texts.select(F.col(key).cast("bigint").alias(key), _word_codes(F.col("text")).alias("codes"))
    placed = coded.select(key, "codes", F.posexplode_outer("codes").alias("at", "code")).filter(F.col("at") <= F.size("codes") - WINDOW)
    seeds = [F.xxhash64(F.lit(n), *[F.get("codes", F.col("at") + place) for place in mask]) for n, mask in enumerate(MASKS)]
    return placed.select(key, "at", F.stack(F.lit(len(seeds)), *seeds).alias("seed"))


def _agreement(item: Column, text: Column, shift: Column, span: Column) -> Column:
    """For every window of the item, its start and how many words the text has at the same places, ``shift`` further on."""

    def same(i: Column) -> Column:
        return F.coalesce((F.when(i + shift >= 0, F.get(text, i + shift)) == F.get(item, i)).cast("int"), F.lit(0))

    return F.transform(F.sequence(F.lit(0), F.size(item) - span), lambda start: F.struct(
        start.alias("start"), F.aggregate(F.sequence(start, start + span - 1), F.lit(0), lambda n, i: n + same(i)).alias("same")))


def _whole_items(docs: DataFrame, items: DataFrame) -> DataFrame | None:
    """Documents that hold all words of an item shorter than ``OVERLAP`` in a row; None without such items."""
    short = items.select("item_id", F.size("item").alias("words"), F.xxhash64("item").alias("run")).filter(
        F.col("words").between(1, OVERLAP - 1)).distinct()
    lengths = {n: count for n, count in short.groupBy("words").count().collect()}
    if not lengths:
        return None
    placed = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), _word_codes(F.col("text")).alias("codes")).select(
        "doc_id", "codes", F.posexplode_outer("codes").alias("at", "code")).filter(F.col("at") <= F.size("codes") - min(lengths))
    runs = placed.select("doc_id", "at", F.size("codes").alias("size"), F.explode(F.array(*[
        F.struct(F.lit(n).alias("words"), F.xxhash64(F.slice("codes", F.col("at") + 1, n)).alias("run")) for n in sorted(lengths)])).alias("r"))
    runs = runs.filter(F.col("at") + F.col("r.words") <= F.col("size")).select("doc_id", "at", "r.*")
    few = sum(lengths.values()) <= SEEDS_AT_ONCE
    return runs.join(F.broadcast(short) if few else short, ["words", "run"]).groupBy("doc_id", "item_id").agg(
        F.min("at").alias("first_word"), F.max(F.col("at") + F.col("words") - 1).alias("last_word"), F.max("words").alias("same_words"))


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that hold a passage of a benchmark item, words replaced here and there included.

    Returns one row per ``doc_id`` and ``item_id`` with the first and last word of the overlap in the document and
    ``same_words``, the most words that agree in any ``OVERLAP`` consecutive ones.  Null and empty texts overlap
    with nothing, repeated rows count once, rows with a null id are left out, and extra columns are ignored.  An item of
    under ten words is found only where all its words stand in a row, which a very short one may do by chance.
    """
    named = benchmark.filter("item_id IS NOT NULL")
    seeds = saved(_seeded(named, "item_id").withColumnRenamed("at", "item_at"), "benchmark-seeds")
    slices = max(1, -(-seeds.count() // SEEDS_AT_ONCE))
    lines = None
    for part in range(slices):
        own = seeds.filter(F.pmod(F.xxhash64("item_id"), F.lit(slices)) == part)
        hits = _seeded(docs.filter("doc_id IS NOT NULL"), "doc_id").join(F.broadcast(own), "seed").select(
            "doc_id", "item_id", (F.col("at") - F.col("item_at")).alias("shift"))
        lines = hits if lines is None else lines.unionAll(hits)
    lines = saved(lines.distinct(), "seed-hits")
    items = named.select(F.col("item_id").cast("bigint").alias("item_id"), _word_codes(F.col("text")).alias("item"))
    sized = lines.join(items.select("item_id", F.size("item").alias("size")), "item_id")
    places = sized.groupBy("doc_id").agg(F.collect_list(F.struct("item_id", "shift", "size")).alias("places"))
    # Few documents are hit as a rule; then their texts are picked out where they are read.
    few = F.broadcast(places) if lines.count() <= HITS_AT_ONCE else places
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").join(few, "doc_id")
    # Written down once per document, or the words would be split anew for every comparison.
    hit = saved(texts.select("doc_id", _word_codes(F.col("text")).alias("codes"), "places"), "hit-documents")
    # Each comparison takes along only the words that lie beside its item.
    beside = F.transform("places", lambda p: F.struct(
        p["item_id"].alias("item_id"), p["shift"].alias("shift"),
        F.slice("codes", F.greatest(p["shift"], F.lit(0)) + 1, p["size"] + F.least(p["shift"], F.lit(0))).alias("beside")))
    pairs = hit.select("doc_id", F.size("codes").alias("words"), F.explode(beside).alias("p")).select("doc_id", "words", "p.*").join(items, "item_id")
    span = F.least(F.lit(OVERLAP), F.size("item"))
    agreeing = _agreement(F.col("item"), F.col("beside"), F.least("shift", F.lit(0)), span)
    compared = pairs.select("doc_id", "item_id", "shift", "words", span.alias("span"),
                            F.filter(agreeing, lambda w: w["same"] >= F.ceil(span * SAME)).alias("good"))
    found = compared.filter(F.size("good") > 0).groupBy("doc_id", "item_id").agg(
        F.min(F.greatest(F.lit(0), F.col("good")[0]["start"] + F.col("shift"))).alias("first_word"),
        F.max(F.least(F.element_at("good", -1)["start"] + F.col("shift") + F.col("span"), F.col("words")) - 1).alias("last_word"),
        F.max(F.array_max(F.transform("good", lambda w: w["same"]))).alias("same_words"))
    whole = _whole_items(docs.filter("doc_id IS NOT NULL"), items)
    if whole is None:
        return found
    return found.unionAll(whole).groupBy("doc_id", "item_id").agg(
        F.min("first_word").alias("first_word"), F.max("last_word").alias("last_word"), F.max("same_words").alias("same_words"))
