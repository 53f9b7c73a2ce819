"""Chat conversations rendered into one training text, with the span of every turn.

The renderer is a black box: a function from a list of turns to a text.  Prefixes of a conversation are
rendered one turn longer each time, and consecutive outputs compared.  What is new belongs to the newest
turn; where a longer output changes text that an earlier turn already had, the template rewrites history,
and the conversation is marked so.  Two renderings that differ only in the newest turn's text show where
that text starts.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from hashlib import sha256

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Turn = tuple[str, str]
Renderer = Callable[[list[Turn]], str]

#: Control strings of this template and of other common ones.
CONTROLS = ("<|turn|>", "<|text|>", "<|end|>", "<|im_start|>", "<|im_end|>", "<|endoftext|>", "<s>", "</s>",
            "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
_ESCAPE = re.compile("|".join(f"{re.escape(c[0])}~*{re.escape(c[1:])}" for c in CONTROLS))
_UNESCAPE = re.compile("|".join(f"{re.escape(c[0])}~+{re.escape(c[1:])}" for c in CONTROLS))
_TURN = re.compile(r"<\|turn\|>(.*?)<\|text\|>(.*?)<\|end\|>", re.DOTALL)


@lru_cache(256)
def escape(text: str) -> str:
    """Break every control string by one more ``~`` after its first character."""
    return _ESCAPE.sub(lambda m: f"{m[0][0]}~{m[0][1:]}", text)


def unescape(text: str) -> str:
    """Take back ``escape``."""
    return _UNESCAPE.sub(lambda m: m[0][0] + m[0][2:], text)


def marked_turns(turns: list[Turn]) -> str:
    """The library's own template: every turn between control strings, role and text escaped."""
    return "".join(f"<|turn|>{escape(role)}<|text|>{escape(text)}<|end|>" for role, text in turns)


def read_turns(formatted: str) -> list[Turn]:
    """Roles and texts back from ``marked_turns``."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def common_start(a: str, b: str) -> int:
    """Length of the longest common beginning of two texts."""
    size = min(len(a), len(b))
    if a[:size] == b[:size]:
        return size
    low, high = 0, size
    while high - low > 1:
        middle = (low + high) // 2
        low, high = (middle, high) if a[low:middle] == b[low:middle] else (low, middle)
    return low


def locate_turns(turns: list[Turn], render: Renderer) -> tuple[str, list[tuple[int, int, int, int]], bool]:
    """The rendered conversation, (start, end, text start, text end) of each turn, and whether history was rewritten.

    Positions count code points of the whole output.  A closing that the template moves along behind the newest
    turn belongs to no turn but the last.
    """
    spans: list[tuple[int, int, int, int]] = []
    before, rewritten = render([]), False
    for i, (role, text) in enumerate(turns):
        now = render(turns[:i + 1])
        start = common_start(before, now)
        if spans and start < spans[-1][3]:
            rewritten = True
        if spans:
            spans[-1] = (spans[-1][0], max(start, spans[-1][3]), *spans[-1][2:])
        probes = [render([*turns[:i], (role, p)]) for p in ("x", "y", "")]
        text_start = common_start(probes[0], probes[1])
        after = len(probes[2]) - text_start
        spans.append((start, len(now), text_start, max(text_start, len(now) - after)))
        before = now
    return before, spans, rewritten


FORMATTED = ("conv_id bigint, formatted string, rewrites_history boolean, "
             "turns array<struct<role:string,start:int,end:int,text_start:int,text_end:int>>")


def format_conversations(turns: DataFrame, render: Renderer = marked_turns) -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted``, ``rewrites_history`` and the spans of its ``turns``.

    Rows of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``) are taken by turn, ties by role and text;
    repeated rows are turns of their own.  Null roles and texts are empty, null turns come first, rows with a
    null conv_id form one conversation, and extra columns are ignored.
    """
    whole = turns.select(
        F.col("conv_id").cast("bigint").alias("conv_id"), F.col("turn").cast("bigint").alias("turn"),
        F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    ).groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("rows"))

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            out = []
            for conv_id, roles, texts in frame.itertuples(index=False):
                formatted, spans, rewritten = locate_turns(list(zip(roles, texts, strict=True)), render)
                out.append((conv_id, formatted, rewritten, [
                    dict(zip(("role", "start", "end", "text_start", "text_end"), (role, *span), strict=True))
                    for role, span in zip(roles, spans, strict=True)]))
            yield pd.DataFrame(out, columns=["conv_id", "formatted", "rewrites_history", "turns"]).astype({"conv_id": "Int64"})

    return whole.select("conv_id", F.col("rows.role").alias("roles"), F.col("rows.text").alias("texts")).mapInPandas(run, FORMATTED)


def read_back(formatted: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """Digest of what the formatted text of ``marked_turns`` says, to compare with the input.

    ``turns_sha256`` covers role, line end, text, line end of every turn as read back; ``loss_chars`` and
    ``loss_sha256`` cover the texts under the loss mask: the text spans of ``learned_role``, unescaped.
    """
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            out = []
            for row in frame.itertuples(index=False):
                turns = read_turns(row.formatted)
                learned = "".join(unescape(row.formatted[t["text_start"]:t["text_end"]])
                                  for t in row.turns if t["role"] == learned_role)
                out.append((row.conv_id, len(turns), sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest(),
                            len(learned), sha256(learned.encode()).hexdigest(), len(row.formatted)))
            yield pd.DataFrame(out, columns=["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256",
                                             "formatted_chars"]).astype({"conv_id": "Int64"})

    return formatted.select("conv_id", "formatted", "turns").mapInPandas(
        run, "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint")
