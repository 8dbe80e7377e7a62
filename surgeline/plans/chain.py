"""The batch chain shared by the queries: requests -> posts -> keywords ->
window counts -> leaders, and commands -> interest state.

Each function returns a lazy DataFrame; a query built from several of them
is one Catalyst plan, so shared steps are planned together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surgeline import config
from surgeline.operators import interests as it
from surgeline.operators import posts as po
from surgeline.operators import trends as tr
from surgeline.operators.scan import default_chunks, order_splits
from surgeline.sources.tables import read_table


def requests(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "post_requests")


def checked(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct request lines, parsed, with ``malformed`` and ``error``."""
    return po.checked_requests(requests(spark, base_dir))


def deduped(spark: SparkSession, base_dir: str, java_hash: bool = False) -> DataFrame:
    """Valid requests with the ``duplicate`` flag, one row per arrival."""
    lines = po.checked_requests(requests(spark, base_dir), distinct=False)
    return po.dedupe_posts(po.valid_posts(lines), java_hash=java_hash)


def accepted_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    """``seq, postId, userId, text, timestamp`` of every accepted post."""
    return po.create_posts(deduped(spark, base_dir).filter(~F.col("duplicate")))


def enriched(spark: SparkSession, base_dir: str) -> DataFrame:
    return po.enrich_posts(accepted_posts(spark, base_dir))


def keyword_rows(spark: SparkSession, base_dir: str, posts: DataFrame | None = None) -> DataFrame:
    """Windowed keyword rows: ``seq, postId, timestamp, keyword, windowStart, windowEnd``.

    ``posts``, here and below, are the enriched posts of ``base_dir`` where a
    job has already written them.
    """
    return tr.with_window(tr.explode_keywords(enriched(spark, base_dir) if posts is None else posts))


def marked_keyword_rows(spark: SparkSession, base_dir: str,
                        grace_ms: int = config.GRACE_MS, posts: DataFrame | None = None) -> DataFrame:
    """Keyword rows, without ``postId``, with ``late`` and ``closed`` flags."""
    splits = order_splits(requests(spark, base_dir), default_chunks(spark))
    # The rows are stored on the way, so the long ids of their posts, which nothing needs from here on, are left out.
    return tr.mark_late(keyword_rows(spark, base_dir, posts).drop("postId"), splits, grace_ms)


def all_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts per window and keyword, nothing dropped, open windows included."""
    return tr.keyword_counts(keyword_rows(spark, base_dir))


def score_feed(spark: SparkSession, base_dir: str, posts: DataFrame | None = None) -> DataFrame:
    """Scores of closed windows from rows that were not late."""
    kept = marked_keyword_rows(spark, base_dir, posts=posts).filter(F.col("closed") & ~F.col("late"))
    return tr.score_counts(tr.keyword_counts(kept))


def top_feed(spark: SparkSession, base_dir: str, n: int = config.TOP_N) -> DataFrame:
    """The ``n`` leaders of each closed window with their rank."""
    return tr.rank_top_n(score_feed(spark, base_dir), n)


# ---- interests -------------------------------------------------------------

def commands(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "interest_commands")


def snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "interest_snapshot")


def checked_commands(spark: SparkSession, base_dir: str) -> DataFrame:
    return it.checked_commands(commands(spark, base_dir))


def tagged_commands(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid commands with their normalised ``tags``."""
    return it.with_tags(it.valid_commands(checked_commands(spark, base_dir)))


def current_edges(spark: SparkSession, base_dir: str) -> DataFrame:
    return it.final_edges(tagged_commands(spark, base_dir), snapshot(spark, base_dir))


def ever_edges(spark: SparkSession, base_dir: str) -> DataFrame:
    return it.ever_edges(tagged_commands(spark, base_dir), snapshot(spark, base_dir))
