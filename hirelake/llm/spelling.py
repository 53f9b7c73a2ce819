"""Spelling variants: words one edit away from a far more frequent word.

Two words one edit apart are found by asymmetric chunks.  One word is cut in two disjoint chunks, and a
single edit leaves one of them whole; the other word offers its positional grams, which a preserved chunk
must equal at the same place or, behind an inserted or deleted letter, one place further.  Half a short word
would match too many others, so the broken chunk is cut in two by the same rule: a key holds the preserved
chunk and the preserved half of the broken one.  Matches are verified by their edit distance.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelake.llm.words import saved

LETTERS = "A-Za-zÀ-ÿ"
#: Distinct words that a task counts before it passes them on.
HELD = 400_000


def count_words(docs: DataFrame, min_length: int = 7, slip: int | None = 31) -> DataFrame:
    """Occurrences ``n`` of each ``word`` of at least ``min_length`` letters over all whole texts.

    Words are maximal runs of Latin letters with A-Z in lower case.  With ``slip``, the checksum h of
    ``<doc_id>:<word>`` deletes letter h % length from those words whose h is divisible by ``slip``, which
    sows typing errors that any reader of the table can find again.
    """
    # A run is maximal whenever the pattern may take as many letters as it finds.
    runs = re.compile(f"[{LETTERS}]{{{min_length},}}").findall

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter = Counter()
        for batch in batches:
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                if not text.is_valid:
                    continue
                # Lower-casing bytes changes A-Z alone.
                found = Counter(runs(text.as_buffer().to_pybytes().lower().decode("utf-8", "replace")))
                start = zlib.crc32(f"{'' if doc is None else doc}:".encode())
                for word, n in found.items():
                    h = zlib.crc32(word.encode(), start)
                    if slip and h % slip == 0:
                        at = h % len(word)
                        word = word[:at] + word[at + 1:]
                        if len(word) < min_length:
                            continue
                    total[word] += n
                if len(total) > HELD:
                    yield pa.RecordBatch.from_pydict({"word": list(total), "n": list(total.values())})
                    total.clear()
        if total:
            yield pa.RecordBatch.from_pydict({"word": list(total), "n": list(total.values())})

    kept = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return kept.mapInArrow(run, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def _part_ends(length: Column) -> list[Column]:
    """Where the four parts of a word end: its two chunks, each cut in two."""
    half = F.floor(length / 2)
    return [F.floor(half / 2), half, half + F.floor((length - half) / 2), length]


def _key(length: Column, broken: int, grown: int = 0) -> Column:
    """What stays whole of ``word`` when part ``broken`` of its ``length`` letters is edited.

    A word that is ``grown`` letters longer offers the same letters, those behind the edit shifted by ``grown``.
    """
    ends = [end.cast("int") for end in _part_ends(length)]
    before = F.substring("word", F.lit(1), ends[broken - 1] if broken else F.lit(0))
    behind = F.substring("word", ends[broken] + grown + 1, length - ends[broken])
    return F.struct(F.lit(broken).alias("broken"), F.xxhash64(length, F.lit(broken), before, behind).alias("key"))


def near_pairs(words: DataFrame) -> DataFrame:
    """Every ordered pair of words exactly one inserted, deleted or replaced letter apart, once.

    ``words`` has distinct values of ``word``, of at least four letters, and their count ``n``.  Returns
    ``word``, ``near`` and ``near_n``.
    """
    length = F.length("word")
    # The shorter word brings the chunks, the other one the grams; words of one length do both.
    chunks = words.select(F.col("word").alias("a"), F.col("n").alias("a_n"),
                          F.inline(F.array(*[_key(length, broken) for broken in range(4)])))
    grams = words.select(F.col("word").alias("b"), F.col("n").alias("b_n"), F.explode(F.array(*[
        _key(length - grown, broken, grown)["key"] for broken in range(4) for grown in (0, 1)])).alias("key"))
    # A pair may match by several keys; the one whose broken part holds the first difference counts.
    end = F.element_at(F.array(*_part_ends(F.length("a"))), F.col("broken") + 1).cast("int")
    differs = (F.col("broken") == 3) | (F.substring("a", F.lit(1), end) != F.substring("b", F.lit(1), end))
    found = chunks.join(grams, "key").where(differs & (F.levenshtein("a", "b", 1) == 1))
    forth = F.struct(F.col("a").alias("word"), F.col("b").alias("near"), F.col("b_n").alias("near_n"))
    back = F.struct(F.col("b").alias("word"), F.col("a").alias("near"), F.col("a_n").alias("near_n"))
    return found.select(F.inline(F.when(F.length("a") < F.length("b"), F.array(forth, back)).otherwise(F.array(forth))))


def follow_forms(forms: DataFrame) -> DataFrame:
    """The last word that each ``word`` leads to when its ``form`` is followed on and on: ``word``, ``root``.

    Forms must not run in circles.  Every round doubles the steps taken at once.
    """
    links = saved(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("further"))
        joined = links.join(onward, "root", "left")
        if joined.where("further IS NOT NULL").isEmpty():
            return links
        links = saved(joined.select("word", F.coalesce("further", "root").alias("root")), "forms")


def spelling_variants(docs: DataFrame, min_count: int = 2, ratio: int = 10, min_length: int = 7,
                      slip: int | None = 31) -> DataFrame:
    """Group the words of all documents by the frequent word that they are a misspelling of.

    One row per word of at least ``min_length`` letters and ``min_count`` occurrences: ``word``, ``form`` (the
    most frequent word one edit away, ties to the smallest, if at least ``ratio`` times as frequent), ``root``
    (the last word on the way from form to form; the word itself without one), its count ``n``, ``n_near``
    words one edit away and the form's count ``form_n``.  ``slip`` is described at ``count_words``.

    A null or empty text has no words; a null id counts as an empty one; repeated rows count each time;
    extra columns are ignored; an empty table gives no rows.
    """
    words = saved(count_words(docs, min_length, slip).where(F.col("n") >= min_count), "words")
    best = near_pairs(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("order"), "near")).alias("best"))
    form_n = -F.col("best.order")
    chosen = form_n >= ratio * F.col("n")
    table = saved(words.join(best, "word", "left").select(
        "word", F.when(chosen, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(chosen, form_n).alias("form_n")), "near-words")
    roots = follow_forms(table.where("form IS NOT NULL"))
    return table.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
