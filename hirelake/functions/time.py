"""Timestamp parsing and formatting Column builders."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 date-time: date, 'T' or one space, hh:mm[:ss[.fraction]], optional Z or +hh:mm / -hh:mm.
_ISO = r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2})(?::(\d{2})(?:\.(\d+))?)?(Z|[+-]\d{2}:\d{2})?\z"


def parse_iso_timestamp(col: Column) -> Column:
    """Parse ISO-8601 text into a timestamp; no offset means UTC; anything else is null."""
    date = F.regexp_extract(col, _ISO, 1)
    hm = F.regexp_extract(col, _ISO, 2)
    sec = F.regexp_extract(col, _ISO, 3)
    frac = F.regexp_extract(col, _ISO, 4)
    zone = F.regexp_extract(col, _ISO, 5)
    canonical = F.concat(
        date, F.lit("T"), hm, F.lit(":"),
        F.when(sec == "", F.lit("00")).otherwise(sec), F.lit("."),
        F.rpad(F.substring(frac, 1, 6), 6, "0"),
        F.when((zone == "") | (zone == "Z"), F.lit("+00:00")).otherwise(zone))
    parsed = F.try_to_timestamp(canonical, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx"))
    return F.when(col.rlike(_ISO), parsed)


def iso_text(col: Column) -> Column:
    """Render a timestamp as ISO-8601 text with a numeric UTC offset."""
    return F.date_format(col, "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx")


def utc_text(col: Column) -> Column:
    """Render a timestamp as ``yyyy-MM-ddTHH:mm:ss.SSSSSSZ`` in UTC."""
    return F.date_format(col, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")
