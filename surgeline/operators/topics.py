"""Keywords that share posts, joined into topics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surgeline.plans.io import write_and_read


def keyword_links(rows: DataFrame, min_posts: int, min_share: float) -> DataFrame:
    """(windowStart, a, b), both ways round: keywords that share enough of a window's posts.

    ``rows`` has windowStart, seq and keyword.  A post is short, so the pairs
    of its keywords are few.
    """
    counts = rows.groupBy("windowStart", "keyword").agg(F.count(F.lit(1)).alias("n"))
    posts = rows.groupBy("windowStart", "seq").agg(F.collect_set("keyword").alias("all")).filter(F.size("all") > 1)
    pairs = (posts.select("windowStart", "all", F.explode("all").alias("a"))
             .select("windowStart", "a", F.explode("all").alias("b")).filter("a < b")
             .groupBy("windowStart", "a", "b").agg(F.count(F.lit(1)).alias("both")).filter(F.col("both") >= min_posts))
    for side in ("a", "b"):
        pairs = pairs.join(counts.select("windowStart", F.col("keyword").alias(side), F.col("n").alias(f"n_{side}")), ["windowStart", side])
    linked = pairs.filter(F.col("both") >= min_share * (F.col("n_a") + F.col("n_b") - F.col("both")))
    return linked.select("windowStart", F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("link")
                         ).select("windowStart", "link.a", "link.b")


def topics(links: DataFrame) -> DataFrame:
    """(windowStart, keyword, topic) of all linked keywords; ``topic`` is the first keyword that can be reached.

    Each round hands on the first keyword known and looks up what that one
    knows, so few rounds are needed even for long chains of links.
    """
    spark = links.sparkSession
    links = write_and_read(spark, links, "links")
    known = links.groupBy("windowStart", F.col("a").alias("keyword")).agg(F.least(F.min("b"), F.first("a")).alias("topic"))
    known, changed = write_and_read(spark, known, "topics"), True
    while changed:
        label = known.select("windowStart", F.col("keyword").alias("b"), "topic")
        heard = links.join(label, ["windowStart", "b"]).groupBy("windowStart", F.col("a").alias("keyword")).agg(F.min("topic").alias("heard"))
        jump = known.select("windowStart", F.col("keyword").alias("topic"), F.col("topic").alias("further"))
        step = (known.join(heard, ["windowStart", "keyword"]).join(jump, ["windowStart", "topic"])
                .select("windowStart", "keyword", F.least("topic", "heard", "further").alias("next"), "topic"))
        step = write_and_read(spark, step, "topics")
        changed = not step.filter("next != topic").isEmpty()
        known = step.select("windowStart", "keyword", F.col("next").alias("topic"))
    return known
