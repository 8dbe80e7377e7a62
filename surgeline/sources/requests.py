"""Binding of raw JSON request bodies to typed columns.

Bodies are parsed with a fixed schema by ``from_json``: a non-string scalar
in a string field comes back as its JSON text, extra fields are ignored and
escapes are resolved.  A body is *malformed* when it is null, empty, not
valid JSON, or valid JSON that is not an object.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Stands after the body in the parsed array: if it is not read, neither was all of the body.
_END = "end of body"


def distinct_lines(log: DataFrame) -> DataFrame:
    """One row per arrival: lines repeating an arrival number are whole-row
    copies, so removing equal rows (a hash aggregate) keeps one of each."""
    return log.distinct()


def _parsed(log: DataFrame, keep: list[str], *fields: str) -> DataFrame:
    """The log with ``_body``: its bodies as structs of strings, null where malformed.

    A body is parsed as the first element of an array with an end mark
    behind it.  So text after the object, or a second object, shows.
    """
    schema = T.ArrayType(T.StructType([*(T.StructField(f, T.StringType()) for f in fields),
                                       T.StructField(_END, T.StringType())]))
    parsed = F.from_json(F.concat(F.lit("["), F.col("body"), F.lit(f',{{"{_END}":"1"}}]')), schema,
                         {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    # Exploding an array of one keeps Catalyst from copying the parser into
    # every filter and column that reads its result.
    found = log.select(*keep, F.explode(F.array(parsed)).alias("_found"))
    whole = (F.size("_found") == 2) & F.col("_found")[1][_END].isNotNull()
    return found.select(*keep, F.when(whole, F.col("_found")[0]).alias("_body"))


def parse_post_requests(requests: DataFrame) -> DataFrame:
    """``seq, ts_ms, body`` -> ``seq, ts_ms, userId, text, malformed``.

    Fields of a malformed body are null.  Repeated lines are not removed
    here; callers apply :func:`distinct_lines` where the log may hold copies.
    """
    return _parsed(requests, ["seq", "ts_ms"], "userId", "text").select(
        "seq", "ts_ms", "_body.userId", "_body.text", F.col("_body").isNull().alias("malformed"))


def parse_interest_commands(commands: DataFrame) -> DataFrame:
    """Decode the ``hashtags`` list of each follow or unfollow body.

    ``hashtags`` is the array as decoded (order, repeats and null elements
    kept), or null when the body is malformed or the field is missing, null
    or not an array.
    """
    hashtags = F.from_json("_body.hashtags", T.ArrayType(T.StringType()))
    return _parsed(commands, ["seq", "ts_ms", "userId", "action"], "hashtags").select(
        "seq", "ts_ms", "userId", "action",
        F.explode(F.array(hashtags)).alias("hashtags"),  # an array of one, as in _parsed
        F.col("_body").isNull().alias("malformed"))
