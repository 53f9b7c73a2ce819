"""Landed feed pages: validation, quarantine and flattening into normalized postings.

Each item of a page becomes a ``VARIANT`` of its own, so it keeps its JSON types (a number
0 is not the text "0") and no page is too large to parse.  A second reading, with every
number put in quotes, keeps numbers as the feed wrote them (1.50, 1e2, or more digits than
a double holds).  Items are exploded with their array position on the executors.

Feed field rules follow Python truthiness: ``A or B`` takes the first value that is not
null, '', 0, false or an empty list or object.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import clean_html, strip_unicode
from ..functions.time import iso_text

SOURCES = ("remoteok", "adzuna")
NUMERIC_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")
# An optionally signed decimal or exponent number; single underscores may sit between digits.
_DIGITS = r"[0-9](?:_?[0-9])*"
NUMBER_TEXT = rf"(?U)^\s*[+-]?(?:{_DIGITS}(?:\.(?:{_DIGITS})?)?|\.{_DIGITS})(?:[eE][+-]?{_DIGITS})?\s*$"

# What stands before the next number outside of strings, and that number.
NEXT_NUMBER = r'\G((?:"[^"\\]*+(?:\\.[^"\\]*+)*+"|[^"0-9-]++)*+)(-?[0-9][0-9.eE+-]*+)'
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
ITEM_TEXTS = "id string, salary_min string, salary_max string, tags string"

NORMALIZED_COLUMNS = ["job_id", "source", "source_native_id", "source_url", "apply_url", "company", "title",
                      "location", "salary_min", "salary_max", "tags", "description_html", "description_text",
                      "published_at", "ingested_at"]


# ---------------------------------------------------------------- variant helpers

def vtype(v: Column) -> Column:
    """The variant's type name (``STRING``, ``BIGINT``, ``OBJECT<...>``, ``VOID``...)."""
    return F.schema_of_variant(v)


def _is_numeric(t: Column) -> Column:
    return t.isin(*NUMERIC_TYPES) | t.startswith("DECIMAL")


def as_object(v: Column) -> Column:
    """The variant as a ``map<string, variant>`` when it is a JSON object, else null."""
    return F.try_variant_get(v, "$", "map<string,variant>")


def as_array(v: Column) -> Column:
    """The variant as an ``array<variant>`` when it is a JSON array, else null."""
    return F.try_variant_get(v, "$", "array<variant>")


def parse_whole(text: Column, schema: str) -> tuple[Column, Column]:
    """(value, valid): JSON text read as ``schema``; valid only if nothing else stands in the text.

    Spark's JSON functions stop after the first value and ignore what follows.  The text is
    therefore read as a member of an object that closes with the text's own hash.
    """
    mark = F.xxhash64(text)
    wrapped = F.concat(F.lit('{"value":'), text, F.lit(',"end":'), mark.cast("string"), F.lit("}"))
    read = F.from_json(wrapped, f"value {schema}, end bigint", STRICT_JSON)
    return read["value"], F.coalesce(read["end"] == mark, F.lit(False))


def quote_numbers(text: Column) -> Column:
    """JSON text with every number turned into a string of the same characters."""
    return F.regexp_replace(text, NEXT_NUMBER, '$1"$2"')


def vtext(v: Column) -> Column:
    """Text of a JSON value: strings as they are, anything else as its JSON text."""
    t = vtype(v)
    return (F.when(v.isNull() | F.is_variant_null(v), F.lit(None).cast("string"))
            .when(t == "STRING", F.try_variant_get(v, "$", "string"))
            .otherwise(F.to_json(v)))


def truthy(v: Column) -> Column:
    """Python truthiness of a JSON value (absent counts as null)."""
    t = vtype(v)
    return (F.when(v.isNull() | F.is_variant_null(v), F.lit(False))
            .when(t == "STRING", F.try_variant_get(v, "$", "string") != "")
            .when(t == "BOOLEAN", F.try_variant_get(v, "$", "boolean"))
            .when(_is_numeric(t), F.try_variant_get(v, "$", "double") != 0)
            .when(t.startswith("ARRAY"), F.array_size(as_array(v)) > 0)
            .when(t.startswith("OBJECT"), F.size(as_object(v)) > 0)
            .otherwise(F.lit(False)))


def first_text(*values: Column, default: str = "") -> Column:
    """``str(a or b or ... or default)`` over JSON values."""
    out = F.lit(default)
    for v in reversed(values):
        out = F.when(truthy(v), vtext(v)).otherwise(out)
    return out


# ---------------------------------------------------------------- loose values

def coerce_salary(v: Column, written: Column) -> Column:
    """A loose salary value as a 64-bit integer truncated toward zero; bad or missing -> 0.

    ``written`` is the value's text as the feed wrote it.  Numbers and numeric text (optional
    sign, decimals, exponent, single underscores between digits, surrounding white space)
    keep their value to the last digit; booleans give 1 or 0; null, '', NaN, infinity,
    '1,000', other text, lists, objects and out-of-range values give 0.
    """
    t = vtype(v)
    digits = F.regexp_replace(strip_unicode(written), "_", "")
    size = F.abs(digits.try_cast("double"))
    # Numbers far outside the range never reach the decimal type, which would write out their zeros.
    exact = F.when((size >= 1) & (size < 1e19), digits.try_cast("decimal(38,18)").try_cast("bigint"))
    value = (F.when(t == "BOOLEAN", F.try_variant_get(v, "$", "boolean").cast("bigint"))
             .when((_is_numeric(t) | (t == "STRING")) & written.rlike(NUMBER_TEXT), exact))
    return F.coalesce(value, F.lit(0).cast("bigint"))


def clean_tags(v: Column, written: Column) -> Column:
    """Tag list of a feed item: non-lists give []; elements rendered as text and stripped;
    null and blank elements dropped; order, case and repeats kept.

    ``written`` is the list's JSON text with quoted numbers, which stay as they are there.
    """
    texts = F.from_json(written, "array<string>")
    items = F.zip_with(as_array(v), texts, lambda e, t: strip_unicode(F.when(_is_numeric(vtype(e)), t).otherwise(vtext(e))))
    kept = F.filter(items, lambda x: x.isNotNull() & (F.length(x) > 0))
    return F.coalesce(kept, F.array().cast("array<string>"))


# ---------------------------------------------------------------- pages

def read_feed_pages(pages: DataFrame) -> DataFrame:
    """Classify each landed page: ``ok`` or ``rejected`` with a reason.

    Reasons are checked in order: ``unknown_source`` (not an exact known feed name),
    ``bad_json`` (does not parse, or has text after its end), ``bad_shape`` (remoteok needs
    an array, adzuna an object whose ``results`` is an array).  ``n_elements`` counts array
    or results items.
    """
    payload = F.col("payload")
    remote, remote_valid = parse_whole(payload, "array<variant>")
    adzuna, adzuna_valid = parse_whole(payload, "struct<results: array<variant>>")
    is_remote, is_adzuna = F.col("source") == "remoteok", F.col("source") == "adzuna"
    items = F.when(is_remote, remote).when(is_adzuna, adzuna["results"])
    # An array without items read from it held something that is no JSON.
    broken = F.col("_items").isNull() & F.ltrim(payload).startswith("[") & is_remote
    reason = (F.when(~F.coalesce(F.col("source").isin(*SOURCES), F.lit(False)), F.lit("unknown_source"))
              .when(~F.col("_valid") | broken | payload.isNull(), F.lit("bad_json"))
              .when(F.col("_items").isNull(), F.lit("bad_shape")))
    out = pages.withColumn("_items", items).withColumn("_valid", F.when(is_remote, remote_valid).otherwise(adzuna_valid))
    out = out.withColumn("reason", reason).drop("_valid")
    return out.withColumn("status", F.when(F.col("reason").isNull(), "ok").otherwise("rejected")) \
              .withColumn("n_elements", F.when(F.col("reason").isNull(), F.array_size("_items")).cast("int"))


def rejected_pages(classified: DataFrame) -> DataFrame:
    """Quarantine rows: rejected pages with their reason and payload."""
    return classified.where(F.col("status") == "rejected").select(
        "page_id", "source", "search", "page_no", "fetched_at", "reason", "payload")


def page_report(classified: DataFrame) -> DataFrame:
    return classified.select("page_id", "source", "fetched_at", "status", "reason", "n_elements")


def _items(classified: DataFrame, source: str) -> DataFrame:
    """One row per element of the ok pages of ``source``: its position, its object map ``_m``
    and the texts ``_t`` of fields whose numbers matter as written."""
    ok = classified.where((F.col("status") == "ok") & (F.col("source") == source))
    quoted = quote_numbers(F.col("payload"))
    texts = (F.from_json(quoted, "array<string>") if source == "remoteok"
             else F.from_json(quoted, "results array<string>")["results"])
    exploded = ok.select("page_id", "fetched_at", F.posexplode(
        F.arrays_zip(F.col("_items").alias("item"), texts.alias("text"))).alias("item_pos", "_e"))
    return exploded.select("page_id", "fetched_at", F.col("item_pos").cast("int"), as_object(F.col("_e.item")).alias("_m"),
                           F.from_json(F.col("_e.text"), ITEM_TEXTS).alias("_t"))


def object_items(classified: DataFrame, source: str) -> DataFrame:
    """Object elements of the ok pages of ``source`` (non-objects dropped)."""
    return _items(classified, source).where(F.col("_m").isNotNull())


def _field(name: str) -> Column:
    return F.col("_m")[name]


def _ident() -> Column:
    """The item's stripped id; a number keeps the digits it was written with."""
    v = _field("id")
    return strip_unicode(F.when(_is_numeric(vtype(v)) & truthy(v), F.col("_t.id")).otherwise(first_text(v)))


def _salary(name: str) -> Column:
    return coerce_salary(_field(name), F.col(f"_t.{name}")).alias(name)


def normalize_remoteok(classified: DataFrame) -> DataFrame:
    """Flatten remoteok arrays into normalized rows (``page_id``, ``item_pos`` kept).

    Dropped: the terms element and any object with a ``legal`` key, non-objects, blank ids.
    """
    items = object_items(classified, "remoteok").where(~F.map_contains_key("_m", "legal"))
    ident = _ident()
    description = first_text(_field("description"))
    out = items.select(
        "page_id", "item_pos",
        F.concat(F.lit("remoteok:"), ident).alias("job_id"),
        F.lit("remoteok").alias("source"),
        ident.alias("source_native_id"),
        first_text(_field("url"), _field("apply_url")).alias("source_url"),
        first_text(_field("apply_url"), _field("url")).alias("apply_url"),
        strip_unicode(first_text(_field("company"))).alias("company"),
        strip_unicode(first_text(_field("position"))).alias("title"),
        strip_unicode(first_text(_field("location"), default="Remote")).alias("location"),
        _salary("salary_min"),
        _salary("salary_max"),
        clean_tags(_field("tags"), F.col("_t.tags")).alias("tags"),
        description.alias("description_html"),
        first_text(_field("date")).alias("published_at"),
        iso_text(F.col("fetched_at")).alias("ingested_at"),
    ).where(F.length("source_native_id") > 0)
    out = out.withColumn("description_text", clean_html(F.col("description_html")))
    return out.select("page_id", "item_pos", *NORMALIZED_COLUMNS)


def normalize_adzuna(classified: DataFrame) -> DataFrame:
    """Flatten adzuna ``results`` into normalized rows, reading nested company and location."""
    items = object_items(classified, "adzuna")
    ident = _ident()
    company = as_object(_field("company"))["display_name"]
    location = as_object(_field("location"))["display_name"]
    description = strip_unicode(first_text(_field("description")))
    redirect = first_text(_field("redirect_url"))
    out = items.select(
        "page_id", "item_pos",
        F.concat(F.lit("adzuna:"), ident).alias("job_id"),
        F.lit("adzuna").alias("source"),
        ident.alias("source_native_id"),
        redirect.alias("source_url"),
        redirect.alias("apply_url"),
        strip_unicode(first_text(company)).alias("company"),
        strip_unicode(first_text(_field("title"))).alias("title"),
        strip_unicode(first_text(location)).alias("location"),
        _salary("salary_min"),
        _salary("salary_max"),
        F.array().cast("array<string>").alias("tags"),
        description.alias("description_html"),
        description.alias("description_text"),
        first_text(_field("created")).alias("published_at"),
        iso_text(F.col("fetched_at")).alias("ingested_at"),
    ).where(F.length("source_native_id") > 0)
    return out.select("page_id", "item_pos", *NORMALIZED_COLUMNS)


def salaries(classified: DataFrame) -> DataFrame:
    """Coerced salaries of every object element of ok pages of both feeds."""
    items = object_items(classified, "remoteok").unionByName(object_items(classified, "adzuna"))
    return items.select("page_id", "item_pos", _salary("salary_min"),
                        _salary("salary_max"))


def remoteok_tags(classified: DataFrame) -> DataFrame:
    """Cleaned tags of every object element of ok remoteok pages (terms element included)."""
    return object_items(classified, "remoteok").select("page_id", "item_pos",
                                                       clean_tags(_field("tags"), F.col("_t.tags")).alias("tags"))


class EmptyFeedError(RuntimeError):
    """Raised when no feed item survives mapping; nothing is written."""


def union_sources(*normalized: DataFrame, check_empty: bool = True) -> DataFrame:
    """Multiset union of normalized rows from every feed; fails when the total is empty."""
    out = None
    for df in normalized:
        df = df.select(*NORMALIZED_COLUMNS)
        out = df if out is None else out.unionByName(df)
    if check_empty and out.isEmpty():
        raise EmptyFeedError("no posting survived feed mapping")
    return out
