"""Fixed record schemas of the engine (field names and order kept)."""

import json

from pyspark.sql import types as T

POST_REQUESTS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("ts_ms", T.LongType()),
    T.StructField("body", T.StringType()),
])

INTEREST_COMMANDS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("ts_ms", T.LongType()),
    T.StructField("userId", T.StringType()),
    T.StructField("action", T.StringType()),
    T.StructField("body", T.StringType()),
])

INTEREST_SNAPSHOT = T.StructType([
    T.StructField("userId", T.StringType()),
    T.StructField("hashtags", T.ArrayType(T.StringType())),
    T.StructField("updatedMs", T.LongType()),
])

POST_CREATED = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("postId", T.StringType()),
    T.StructField("userId", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("timestamp", T.LongType()),
])

POST_ENRICHED = T.StructType(POST_CREATED.fields + [
    T.StructField("hashtags", T.ArrayType(T.StringType())),
    T.StructField("mentions", T.ArrayType(T.StringType())),
    T.StructField("language", T.StringType()),
    T.StructField("sentimentScore", T.FloatType()),
])

TREND_SCORE = T.StructType([
    T.StructField("hashtag", T.StringType()),
    T.StructField("windowStart", T.LongType()),
    T.StructField("windowEnd", T.LongType()),
    T.StructField("count", T.IntegerType()),
    T.StructField("surgeScore", T.FloatType()),
])

TREND_ALERT = T.StructType([
    T.StructField("userId", T.StringType()),
    T.StructField("hashtag", T.StringType()),
    T.StructField("windowStart", T.LongType()),
    T.StructField("windowEnd", T.LongType()),
    T.StructField("surgeScore", T.FloatType()),
    T.StructField("count", T.IntegerType()),
    T.StructField("msg", T.StringType()),
])

ALERT_RECORDS = T.StructType([
    T.StructField("recordOffset", T.LongType()),
    T.StructField("recordTs", T.LongType()),
] + TREND_ALERT.fields)

CHANGELOG = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("ts_ms", T.LongType()),
    T.StructField("userId", T.StringType()),
    T.StructField("hashtags", T.ArrayType(T.StringType())),
    T.StructField("deleted", T.BooleanType()),
])

TREND_RULES = T.StructType([
    T.StructField("hashtag", T.StringType()),
    T.StructField("minSurge", T.DoubleType()),
    T.StructField("minCount", T.LongType()),
])

USER_INTEREST = T.StructType([
    T.StructField("userId", T.StringType()),
    T.StructField("hashtags", T.ArrayType(T.StringType())),
])

_AVRO_TYPES = {
    T.StringType(): "string", T.LongType(): "long", T.IntegerType(): "int", T.FloatType(): "float",
    T.ArrayType(T.StringType()): {"type": "array", "items": "string"},
}


def avro_schema(name: str, fields: T.StructType) -> str:
    """The Avro schema of a record in which every field and array element is required."""
    return json.dumps({"type": "record", "name": name, "namespace": "surgeline",
                       "fields": [{"name": f.name, "type": _AVRO_TYPES[f.dataType]} for f in fields]})


def _without_seq(fields: T.StructType) -> T.StructType:
    return T.StructType([f for f in fields if f.name != "seq"])


#: The records that the stages hand on, by the name of their Avro schema.
RECORDS = {
    "PostCreated": _without_seq(POST_CREATED),
    "PostEnriched": _without_seq(POST_ENRICHED),
    "TrendScore": TREND_SCORE,
    "UserInterest": USER_INTEREST,
    "TrendAlert": TREND_ALERT,
}
