"""Licence wordings in texts, by templates with optional and replaceable regions.

A template is compiled into an automaton over words.  A text matches where its words lead the automaton
from start to end, so all mandatory wording has to be there, in order and with nothing in between.  Every
match holds the template's longest run of mandatory words; the automaton runs only around places where
that run stands.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.llm.license_templates import NOTICES, PHRASES
from hirelake.llm.words import ALPHANUMERIC, find_words, text_blocks

ANY = None


class Automaton(NamedTuple):
    """``steps[s]`` lists (word or ANY, next state); ``skips[s]`` the states reached without a word.

    ``anchor`` are consecutive mandatory words, which at least ``least`` and at most ``most`` words precede.
    """

    steps: list[list[tuple[str | None, int]]]
    skips: list[list[int]]
    anchor: list[str]
    least: int
    most: int

    def reach(self, states: set[int]) -> set[int]:
        todo = list(states)
        while todo:
            for s in self.skips[todo.pop()]:
                if s not in states:
                    states.add(s)
                    todo.append(s)
        return states

    def longest(self, words: list[str], at: int) -> int | None:
        """End of the longest match that starts at word ``at``."""
        states, end, last = self.reach({0}), None, len(self.steps) - 1
        while states:
            if last in states:
                end = at
            if at == len(words):
                break
            states = self.reach({n for s in states for w, n in self.steps[s] if w is ANY or w == words[at]})
            at += 1
        return end


def compile_template(template: str) -> Automaton:
    """Build the automaton of a template; raises ValueError if it has no mandatory word or open brackets."""
    steps: list[list[tuple[str | None, int]]] = [[]]
    skips: list[list[int]] = [[]]

    def state() -> int:
        steps.append([])
        skips.append([])
        return len(steps) - 1

    opened: list[int] = []
    runs: list[tuple[list[str], int, int]] = [([], 0, 0)]
    least = most = 0
    for part in re.findall(r"\[\[|\]\]|\{\{\d+-\d+\}\}|[^\W_]+", template.lower()):
        here = len(steps) - 1
        if part == "[[":
            opened.append(here)
            runs.append(([], least, most))
        elif part == "]]":
            skips[opened.pop()].append(here)
            runs.append(([], least, most))
        elif part[0] == "{":
            low, high = map(int, part[2:-2].split("-"))
            places = [here, *(state() for _ in range(high))]
            for i in range(high):
                steps[places[i]].append((ANY, places[i + 1]))
                if i >= low:
                    skips[places[i]].append(places[-1])
            least, most = least + low * (not opened), most + high
            runs.append(([], least, most))
        else:
            steps[here].append((part, state()))
            if not opened:
                runs[-1][0].append(part)
            least, most = least + (not opened), most + 1
    anchor, before, upto = max(runs, key=lambda r: len(r[0]))
    if opened or not anchor:
        raise ValueError(f"no mandatory wording or unclosed region in {template!r}")
    return Automaton(steps, skips, anchor, before, upto)


def find_matches(text: bytes, starts: np.ndarray, machine: Automaton) -> list[tuple[int, int]]:
    """(first word, end word) of every place where the template stands; of places with one end, the longest."""
    anchor = b" " + " ".join(machine.anchor).encode() + b" "
    found: dict[int, int] = {}
    words: list[str] = []
    tried: set[int] = set()
    at = text.find(anchor)
    while at >= 0:
        place = int(np.searchsorted(starts, at + 1))
        words = words or text.decode("utf-8", "replace").split(" ")[1:-1]
        for first in range(max(0, place - machine.most), place - machine.least + 1):
            if first not in tried:
                tried.add(first)
                end = machine.longest(words, first)
                if end is not None:
                    found[end] = min(first, found.get(end, first))
        at = text.find(anchor, at + 1)
    return sorted((first, end) for end, first in found.items())


MATCHES = "array<struct<label:string,phrase:boolean,first_word:bigint,words:int>>"


def license_matches(docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES) -> DataFrame:
    """Every place where a template stands in a whole text: ``doc_id``, ``n_words`` and ``matches``.

    A match has its ``label``, whether it is a bare ``phrase``, its ``first_word`` (from 0) and its length in
    ``words``.  Null and empty texts have no words and no matches; repeated rows and null ids are kept and
    extra columns ignored.
    """
    machines = [(compile_template(t), label, kind) for kind, group in ((True, phrases), (False, notices))
                for t, label in group.items()]

    def scan(block: list[bytes]) -> Iterator[tuple[int, list[dict]]]:
        words = find_words(block, ALPHANUMERIC)
        flat = words.text.tobytes()
        for low, high in zip(words.first[:-1], words.first[1:], strict=True):
            if low == high:
                yield 0, []
                continue
            begin = words.starts[low]
            text = b" " + flat[begin:words.ends[high - 1] + 1]
            starts = words.starts[low:high] - begin + 1
            yield high - low, [
                {"label": label, "phrase": kind, "first_word": a, "words": b - a}
                for machine, label, kind in machines for a, b in find_matches(text, starts, machine)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("label", pa.string()), ("phrase", pa.bool_()), ("first_word", pa.int64()), ("words", pa.int32())]))
        for batch in batches:
            rows = [row for block in text_blocks(batch.column("text")) for row in scan(block)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([n for n, _ in rows], pa.int64()), pa.array([m for _, m in rows], kind)],
                names=["doc_id", "n_words", "matches"])

    kept = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return kept.mapInArrow(run, f"doc_id bigint, n_words bigint, matches {MATCHES}")


def license_report(matches: DataFrame) -> DataFrame:
    """One summary row per scanned document.

    ``n_base`` counts the places of bare phrases, ``first_word`` and ``last_word`` are their smallest and largest
    start (null without any), ``base_labels`` and ``labels`` name phrases and everything found.  ``score`` is
    1 - 2^(-w/2) for the longest wording found, of w words: longer wording stands there less likely by chance.
    """
    base = F.filter("matches", lambda m: m["phrase"])
    names = lambda found: F.array_join(F.array_sort(F.array_distinct(F.transform(found, lambda m: m["label"]))), ",")
    starts = F.transform(base, lambda m: m["first_word"])
    longest = F.coalesce(F.array_max(F.transform("matches", lambda m: m["words"])), F.lit(0))
    return matches.select(
        "doc_id", "n_words", F.size(base).cast("bigint").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), names(base).alias("base_labels"), names(F.col("matches")).alias("labels"),
        (1 - F.pow(F.lit(2.0), -longest / 2)).alias("score"))
