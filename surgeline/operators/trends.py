"""Keyword rows, event-time windows, counts, lateness and top-N ranking."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from surgeline import config
from surgeline.functions import text as tx
from surgeline.operators.scan import running_max_before


def post_keywords(enriched: DataFrame) -> DataFrame:
    """Add ``keywords``: the lower-cased, distinct hashtags and mentions."""
    return enriched.withColumn("keywords", tx.keywords(F.col("hashtags"), F.col("mentions")))


def explode_keywords(enriched: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per post and keyword: ``seq, postId, timestamp, keyword``
    (plus the ``carry`` columns of the post).

    Posts without keywords yield nothing (``explode``, not ``explode_outer``).
    """
    return enriched.select(
        "seq", "postId", "timestamp", *carry,
        F.explode(tx.keywords(F.col("hashtags"), F.col("mentions"))).alias("keyword"))


def with_window(rows: DataFrame, ts_col: str = "timestamp",
                size_ms: int = config.WINDOW_MS) -> DataFrame:
    """Add ``windowStart`` and ``windowEnd`` of the tumbling window."""
    start = tx.window_start(F.col(ts_col), size_ms)
    return rows.withColumn("windowStart", start).withColumn("windowEnd", start + size_ms)


def keyword_counts(windowed: DataFrame) -> DataFrame:
    """Posts per window and keyword (keyword rows are distinct per post)."""
    return windowed.groupBy("windowStart", "windowEnd", "keyword").agg(F.count(F.lit(1)).alias("count"))


def mark_late(windowed: DataFrame, splits: list[float], grace_ms: int = config.GRACE_MS) -> DataFrame:
    """Add ``late`` and ``closed`` to windowed keyword rows.

    A row is late when a keyword row of an earlier arrival (smaller ``seq``)
    had a time at or past its window end plus the grace.  A window is closed
    once the largest time over all keyword rows reaches its end plus grace.
    Only posts with keywords advance time, and rows of one post share a
    ``seq``, so they never make each other late.  ``splits`` are ranges of
    ``seq`` to work on in parallel (see ``order_splits``).
    """
    marked = running_max_before(windowed, splits, order_col="seq", value_col="timestamp",
                                out_col="_prev_max", total_col="_max_ts")
    deadline = F.col("windowEnd") + grace_ms
    return (
        marked.withColumn("late", F.coalesce(F.col("_prev_max") >= deadline, F.lit(False)))
        .withColumn("closed", F.col("_max_ts") >= deadline)
        .drop("_prev_max", "_max_ts")
    )


def score_counts(counts: DataFrame) -> DataFrame:
    """Window counts as trend scores: ``hashtag, windowStart, windowEnd, count, surgeScore``."""
    return counts.select(
        F.col("keyword").alias("hashtag"), "windowStart", "windowEnd",
        F.col("count").cast("int").alias("count"),
        tx.surge_score(F.col("count"), F.col("windowStart"), F.col("windowEnd")).alias("surgeScore"),
    )


def rank_top_n(scored: DataFrame, n: int = config.TOP_N, key_col: str = "hashtag",
               part_col: str = "windowStart", count_col: str = "count") -> DataFrame:
    """Keep the ``n`` largest counts per window, ties by keyword; add ``rank``.

    ``row_number`` with a limit lets Spark plan a partial per-window limit
    before the shuffle, so each task ships at most ``n`` rows per window.
    """
    w = Window.partitionBy(part_col).orderBy(F.col(count_col).desc(), F.col(key_col).asc())
    return scored.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)


def leaders(ranked: DataFrame, key_col: str = "keyword") -> DataFrame:
    """Per window, the ranked rows as an ordered array of (keyword, count)."""
    entry = F.struct(F.col("rank"), F.col(key_col).alias("keyword"), F.col("count").cast("long").alias("count"))
    return ranked.groupBy("windowStart", "windowEnd").agg(
        F.transform(F.array_sort(F.collect_list(entry)),
                    lambda e: F.struct(e["keyword"].alias("keyword"), e["count"].alias("count"))).alias("leaders"))
