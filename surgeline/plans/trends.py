"""Trend queries: windows, counts, lateness, scores, leaders and their history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from surgeline import config
from surgeline.functions import text as tx
from surgeline.operators import sketches
from surgeline.operators import trends as tr
from surgeline.plans import chain
from surgeline.plans.io import write_and_read


def tumbling_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every keyword row with its epoch-aligned five-minute window."""
    return chain.keyword_rows(spark, base_dir).select("seq", "keyword", "timestamp", "windowStart", "windowEnd")


def keyword_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Posts per window and keyword, no lateness rule, open windows too."""
    return chain.all_counts(spark, base_dir).select("windowStart", "windowEnd", "keyword", "count")


def surge_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every window count with its rate in posts per second."""
    counts = chain.all_counts(spark, base_dir)
    return counts.select(
        "windowStart", "windowEnd", "keyword", F.col("count").cast("int").alias("count"),
        tx.surge_score(F.col("count"), F.col("windowStart"), F.col("windowEnd")).alias("surgeScore"))


def drop_late_keywords(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keyword rows that arrived before their window's grace passed."""
    rows = chain.marked_keyword_rows(spark, base_dir)
    return rows.filter(~F.col("late")).select("seq", "keyword", "timestamp", "windowStart")


def final_window_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts of windows already closed by event time (late rows kept)."""
    counts = chain.keyword_rows(spark, base_dir).groupBy("windowStart", "windowEnd", "keyword").agg(
        F.count(F.lit(1)).alias("count"), F.max("timestamp").alias("latest"))
    counts = write_and_read(spark, counts, "window_counts")
    newest = counts.agg(F.max("latest")).first()[0]
    return (counts.filter(F.col("windowEnd") + config.GRACE_MS <= F.lit(newest))
            .select("windowStart", "windowEnd", "keyword", "count"))


def late_keyword_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per window: keyword rows, rows the grace drops and posts affected."""
    rows = chain.marked_keyword_rows(spark, base_dir)
    return rows.groupBy("windowStart", "windowEnd").agg(
        F.count(F.lit(1)).alias("keyword_rows"),
        F.count_if("late").alias("late_rows"),
        F.count_distinct(F.when(F.col("late"), F.col("seq"))).alias("late_posts"),
    )


def trend_score_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Writes the trend-score table: closed windows, late rows dropped."""
    return write_and_read(spark, chain.score_feed(spark, base_dir), "trend_score_feed",
                          sort_within=["windowStart", "hashtag"])


def top_trend_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Writes the leaders table: ten leading keywords of each closed window."""
    top = chain.top_feed(spark, base_dir).drop("rank")
    return write_and_read(spark, top, "top_trend_feed", sort_within=["windowStart", "hashtag"])


def top_trends(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scored top ten of every window, open windows included, nothing dropped."""
    scored = tr.score_counts(chain.all_counts(spark, base_dir))
    return tr.rank_top_n(scored).withColumn("rank", F.col("rank").cast("int"))


def top_n_by_window(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per window, the ordered list of its ten leaders and their counts."""
    ranked = tr.rank_top_n(chain.all_counts(spark, base_dir), key_col="keyword")
    return tr.leaders(ranked)


def mention_leaders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten most mentioned accounts per closed window."""
    feed = chain.score_feed(spark, base_dir).filter(F.col("hashtag").startswith("@"))
    ranked = tr.rank_top_n(feed)
    return ranked.select("windowStart", "windowEnd", F.col("hashtag").alias("mention"), "count",
                         F.col("rank").cast("int").alias("rank"))


def trend_leaderboard_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per keyword: windows in the top ten, best rank, peak count, first and last."""
    top = chain.top_feed(spark, base_dir)
    return top.groupBy("hashtag").agg(
        F.count(F.lit(1)).alias("windows"),
        F.min("rank").cast("int").alias("best_rank"),
        F.max("count").alias("peak_count"),
        F.min("windowStart").alias("first_window"),
        F.max("windowStart").alias("last_window"),
    )


def trend_streaks(spark: SparkSession, base_dir: str, window_ms: int = config.WINDOW_MS) -> DataFrame:
    """Runs of consecutive windows a keyword stays in the top ten (gaps and islands)."""
    top = chain.top_feed(spark, base_dir)
    w = Window.partitionBy("hashtag").orderBy("windowStart")
    island = F.floor(F.col("windowStart") / window_ms) - F.row_number().over(w)
    return (
        top.withColumn("_island", island)
        .groupBy("hashtag", "_island").agg(
            F.min("windowStart").alias("streak_start"),
            F.max("windowEnd").alias("streak_end"),
            F.count(F.lit(1)).alias("windows"),
            F.sum("count").cast("long").alias("total_count"),
            F.max("count").alias("peak_count"),
        ).drop("_island")
    )


def keyword_timeline(spark: SparkSession, base_dir: str, window_ms: int = config.WINDOW_MS) -> DataFrame:
    """Per keyword, its count in every window from first to last appearance."""
    counts = chain.all_counts(spark, base_dir)
    following = F.lead("windowStart").over(Window.partitionBy("keyword").orderBy("windowStart"))
    last = F.coalesce(following - window_ms, "windowStart")
    return (
        counts.withColumn("_filled", F.sequence("windowStart", last, F.lit(window_ms)))
        .select("keyword", F.posexplode("_filled").alias("_gap", "_start"), "count")
        .select("keyword", F.col("_start").alias("windowStart"),
                F.when(F.col("_gap") == 0, F.col("count")).otherwise(0).cast("long").alias("count"))
    )


def distinct_posters_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct posters per window and keyword (HyperLogLog++)."""
    rows = tr.with_window(tr.explode_keywords(chain.enriched(spark, base_dir), carry=("userId",)))
    return sketches.distinct_per_group(rows, ["windowStart", "keyword"], "userId", "posters")


def heavy_keywords_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keywords holding at least 1% of a window's keyword rows, found with a
    bounded-memory frequent-items summary per window."""
    rows = chain.keyword_rows(spark, base_dir).select("windowStart", "keyword")
    return sketches.heavy_hitters(rows, "windowStart", "keyword", share=0.01, slack=0.001)
