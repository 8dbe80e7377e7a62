"""Post ingest: validation, dedup, post creation and enrichment."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surgeline import config
from surgeline.functions import text as tx
from surgeline.functions.validation import post_error
from surgeline.operators.dedup import dedupe_in_order
from surgeline.sources.requests import distinct_lines, parse_post_requests


def checked_requests(requests: DataFrame, max_units: int = config.MAX_POST_UNITS,
                     distinct: bool = True) -> DataFrame:
    """Request lines, parsed, with their first validation ``error``.

    With ``distinct=False`` repeated lines are kept; callers that
    deduplicate by fingerprint remove them there.
    """
    parsed = parse_post_requests(distinct_lines(requests) if distinct else requests)
    return parsed.withColumn(
        "error", post_error(F.col("userId"), F.col("text"), F.col("malformed"), max_units))


def valid_posts(checked: DataFrame) -> DataFrame:
    """Requests that pass validation: ``seq, ts_ms, userId, text``."""
    return checked.filter(F.col("error").isNull()).select("seq", "ts_ms", "userId", "text")


def with_fingerprint(valid: DataFrame) -> DataFrame:
    """Add ``java_hash``, the 32-bit Java string hash of the exact text."""
    return valid.withColumn("java_hash", tx.java_hash(F.col("text")))


def dedupe_posts(valid: DataFrame, java_hash: bool = False,
                 period_ms: int = config.DEDUP_MS) -> DataFrame:
    """Add ``duplicate``: a repeat of the user's exact text (or of its Java
    hash with ``java_hash=True``) within ``period_ms`` of the last accepted."""
    if java_hash:
        keyed = with_fingerprint(valid)
        return dedupe_in_order(keyed, ["userId", "java_hash"], period_ms=period_ms).drop("java_hash")
    return dedupe_in_order(valid, ["userId", "text"], period_ms=period_ms)


def create_posts(accepted: DataFrame) -> DataFrame:
    """Accepted requests as posts with a stable id and the arrival time."""
    return accepted.select(
        "seq", tx.post_id(F.col("seq")).alias("postId"), "userId", "text",
        F.col("ts_ms").alias("timestamp"))


def rejected_posts(checked: DataFrame, deduped: DataFrame) -> DataFrame:
    """One row per refused request with its reason (validation or duplicate)."""
    invalid = checked.filter(F.col("error").isNotNull()).select("seq", "ts_ms", "userId", "text", "error").distinct()
    dupes = deduped.filter("duplicate").select("seq", "ts_ms", "userId", "text",
                                               F.lit("duplicate").alias("error"))
    return invalid.unionByName(dupes)


def ingest(requests: DataFrame, java_hash: bool = False) -> tuple[DataFrame, DataFrame]:
    """Request log -> (accepted posts, refused requests with reasons)."""
    checked = checked_requests(requests, distinct=False)
    deduped = dedupe_posts(valid_posts(checked), java_hash=java_hash)
    posts = create_posts(deduped.filter(~F.col("duplicate")))
    return posts, rejected_posts(checked, deduped)


def enrich_posts(posts: DataFrame, language=tx.detect_language,
                 sentiment=tx.score_sentiment) -> DataFrame:
    """Add hashtags, mentions, language and sentiment, one row per post.

    ``language`` and ``sentiment`` map the text column to a column; the
    defaults are the pipeline's placeholders.
    """
    text = F.col("text")
    return posts.select(
        *posts.columns,
        tx.hashtags(text).alias("hashtags"),
        tx.mentions(text).alias("mentions"),
        language(text).alias("language"),
        sentiment(text).cast("float").alias("sentimentScore"),
    )
