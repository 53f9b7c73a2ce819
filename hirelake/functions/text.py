"""String Column builders that stay inside the JVM (except entity decoding)."""

from __future__ import annotations

import html

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

# Python's str.isspace() set: Unicode White_Space plus the four ASCII separators.
UNICODE_SPACE = r"[\s\x1c-\x1f]"
# The six ASCII white-space characters: space, tab, newline, CR, form feed, vertical tab.
ASCII_SPACE_RUN = r"[ \t\n\r\f\x0B]+"
# Not an ASCII letter, digit or underscore: the boundary of a whole word.
WORD_BEFORE = r"(?<![A-Za-z0-9_])"
WORD_AFTER = r"(?![A-Za-z0-9_])"


def strip_unicode(col: Column) -> Column:
    """Remove Unicode white space at both ends, as Python's ``str.strip()`` does."""
    return F.regexp_replace(col, rf"(?U)^{UNICODE_SPACE}+|{UNICODE_SPACE}+\z", "")


def collapse_unicode_spaces(col: Column) -> Column:
    """Replace every run of Unicode white space by one space."""
    return F.regexp_replace(col, rf"(?U){UNICODE_SPACE}+", " ")


def collapse_ascii_spaces(col: Column) -> Column:
    """Replace every run of space, tab, newline, CR, FF or VT by one space (no trim)."""
    return F.regexp_replace(col, ASCII_SPACE_RUN, " ")


def is_blank(col: Column) -> Column:
    """True for null or Unicode-white-space-only text."""
    return col.isNull() | (F.length(strip_unicode(col)) == 0)


def whole_word_regex(alternatives) -> str:
    """A regex matching any alternative as a whole word (ASCII word boundaries)."""
    return WORD_BEFORE + "(?:" + "|".join(alternatives) + ")" + WORD_AFTER


def _literal_prefix(alternative: str) -> tuple[str, str]:
    i = 0
    while i < len(alternative) and (alternative[i].isalnum() or alternative[i] in " _"):
        i += 1
    return alternative[:i], alternative[i:]


def has_whole_word(col: Column, alternatives) -> Column:
    """True when lower-case ``col`` holds any alternative as a whole word.

    Each alternative is its own pattern that starts with its literal prefix and checks the
    preceding character with a fixed-length look-behind after it, so the JVM regex engine
    can skip ahead with a literal search instead of trying every position.
    """
    tests = []
    for alt in alternatives:
        prefix, rest = _literal_prefix(alt)
        tests.append(col.rlike(f"{prefix}(?<![A-Za-z0-9_]{prefix}){rest}{WORD_AFTER}"))
    out = tests[0]
    for t in tests[1:]:
        out = out | t
    return F.coalesce(out, F.lit(False))


def round_half_up(col: Column, digits: int) -> Column:
    """Round half up on the decimal value: floor(x * 10^d + 0.5) / 10^d."""
    scale = float(10 ** digits)
    return (F.floor(col * F.lit(scale) + F.lit(0.5)) / F.lit(scale)).cast("double")


@pandas_udf(StringType())
def _unescape_html(values: pd.Series) -> pd.Series:
    return values.map(lambda v: html.unescape(v) if isinstance(v, str) and "&" in v else v)


def decode_entities(col: Column) -> Column:
    """Decode HTML5 character references once (named, decimal, hex, legacy forms).

    Runs in an Arrow-batched Python UDF because the JVM has no HTML5 decoder.
    """
    return _unescape_html(col)


def clean_html(col: Column) -> Column:
    """Turn HTML into plain text: decode entities, break lines, drop tags, squeeze spaces.

    Null gives ''.  Decoding comes first, so an encoded tag vanishes as a tag.
    """
    text = decode_entities(F.coalesce(col, F.lit("")))
    text = F.regexp_replace(text, r"(?i)<br\s*/?>", "\n")
    text = F.regexp_replace(text, r"<[^>]+>", " ")
    text = F.regexp_replace(text, r"[ \t\r\f\x0B]+", " ")
    text = F.regexp_replace(text, r"(?U)\n[\s\x1c-\x1f]*\n+", "\n")
    return strip_unicode(text)
