"""Validation of post requests and interest commands as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from surgeline import config
from surgeline.functions.text import utf16_units

# Reasons a post request is refused, in the order they are checked.
POST_ERRORS = ("malformed", "blank_user", "blank_text", "too_long", "bad_characters", "duplicate")

# Reasons an interest command is refused, in the order they are checked.
COMMAND_ERRORS = ("malformed", "no_hashtags", "empty_hashtags", "null_tag")

# Text made only of Unicode letters, numbers, punctuation and separators.
ALLOWED_TEXT = r"\A[\p{L}\p{N}\p{P}\p{Z}]+\z"


def not_blank(value: Column) -> Column:
    """Has at least one character above U+0020."""
    return value.isNotNull() & value.rlike(r"[^\x00-\x20]")


def post_error(user: Column, text: Column, malformed: Column,
               max_units: int = config.MAX_POST_UNITS) -> Column:
    """First validation error of a post request, or null when it is valid."""
    return (
        F.when(malformed, F.lit("malformed"))
        .when(~not_blank(user), F.lit("blank_user"))
        .when(~not_blank(text), F.lit("blank_text"))
        # No text has more UTF-16 units than UTF-8 bytes, so only the few long ones are counted.
        .when((F.octet_length(text) > max_units) & (utf16_units(text) > max_units), F.lit("too_long"))
        .when(~text.rlike(ALLOWED_TEXT), F.lit("bad_characters"))
    )


def command_error(hashtags: Column, malformed: Column) -> Column:
    """First reason an interest command is refused, or null when valid."""
    return (
        F.when(malformed, F.lit("malformed"))
        .when(hashtags.isNull(), F.lit("no_hashtags"))
        .when(F.size(hashtags) == 0, F.lit("empty_hashtags"))
        .when(F.exists(hashtags, lambda t: t.isNull()), F.lit("null_tag"))
    )
