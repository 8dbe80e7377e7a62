"""Column expressions over post text, tags and trend values.

All are built-in Spark expressions, so they run inside whole-stage code
generation (higher-order array functions are evaluated by the JVM too).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from surgeline import config

# A hashtag or mention is the sigil followed by ASCII letters, digits or
# underscores.  There is no left boundary, and the whole match is kept.
HASHTAG_PATTERN = r"#[A-Za-z0-9_]+"
MENTION_PATTERN = r"@[A-Za-z0-9_]+"

# Java's whitespace class (Character.isWhitespace): tab to carriage return,
# the file/group/record/unit separators and Unicode space, line and
# paragraph separators other than the no-break spaces.
JAVA_EDGE_WHITESPACE = r"^\p{javaWhitespace}+|\p{javaWhitespace}+$"

# Leading text of every alert message (U+1F525 FIRE, then a space).
ALERT_PREFIX = "\U0001F525 "
ALERT_INFIX = " spiked to "


def _matches(text: Column, pattern: str) -> Column:
    found = F.regexp_extract_all(text, F.lit(pattern), 0)
    return F.array_sort(F.array_distinct(F.coalesce(found, F.array().cast("array<string>"))))


def hashtags(text: Column) -> Column:
    """Distinct hashtags of ``text`` as written, sorted by code point."""
    return _matches(text, HASHTAG_PATTERN)


def mentions(text: Column) -> Column:
    """Distinct @mentions of ``text`` as written, sorted by code point."""
    return _matches(text, MENTION_PATTERN)


def keywords(tags: Column, handles: Column) -> Column:
    """Distinct, lower-cased union of hashtags and mentions, sorted.

    Only ASCII letters occur in matches, so ``lower`` is locale-free here.
    """
    empty = F.array().cast("array<string>")
    merged = F.concat(F.transform(F.coalesce(tags, empty), F.lower),
                      F.transform(F.coalesce(handles, empty), F.lower))
    return F.array_sort(F.array_distinct(merged))


def detect_language(text: Column) -> Column:
    """Placeholder detector of the post pipeline: every text is English."""
    return F.lit("en")


def score_sentiment(text: Column) -> Column:
    """Placeholder scorer of the post pipeline: every text scores 0.0."""
    return F.lit(0.0).cast("float")


def normalize_tag(tag: Column) -> Column:
    """Lower-case, then strip Java whitespace at both ends; no '#' added."""
    return F.regexp_replace(F.lower(tag), JAVA_EDGE_WHITESPACE, "")


def normalize_tags(tags: Column) -> Column:
    """:func:`normalize_tag` over a list, keeping its length and order."""
    return F.transform(tags, normalize_tag)


def utf16_units(text: Column) -> Column:
    """Length of ``text`` in UTF-16 code units (astral characters count 2)."""
    return (F.octet_length(F.encode(text, "UTF-16BE")) / 2).cast("long")


def java_hash(text: Column) -> Column:
    """Java ``String.hashCode`` of ``text``: h = 31*h + unit over UTF-16 units,
    modulo 2^32, read as a signed 32-bit integer.

    Evaluated in the JVM by calling the static ``java.util.Objects.hashCode``.
    """
    return F.call_function("reflect", F.lit("java.util.Objects"), F.lit("hashCode"), text).cast("int")


def alert_message(hashtag: Column, count: Column) -> Column:
    """``🔥 <keyword> spiked to <count>``."""
    return F.concat(F.lit(ALERT_PREFIX), hashtag, F.lit(ALERT_INFIX), count.cast("string"))


def window_start(ts_ms: Column, size_ms: int = config.WINDOW_MS) -> Column:
    """Start of the epoch-aligned, half-open window holding ``ts_ms``."""
    return ts_ms - F.pmod(ts_ms, F.lit(size_ms))


def surge_score(count: Column, start: Column, end: Column) -> Column:
    """Posts per whole second of window length, as float; 0 under a second."""
    secs = F.floor((end - start) / 1000)
    return F.when(secs == 0, F.lit(0.0)).otherwise(count / secs).cast("float")


def post_id(seq: Column) -> Column:
    """Stable post id: the MD5 of the request's arrival number, UUID-shaped."""
    h = F.md5(F.concat(F.lit("post:"), seq.cast("string")))
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))
