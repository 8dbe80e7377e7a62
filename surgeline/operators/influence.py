"""Influence of accounts by who mentions them.

An account passes 85% of its influence on to the accounts it mentions, in
proportion to the posts that mention them, and all accounts share the rest
alike.  Influence of accounts that mention nobody goes to all alike too, which
only scales the scores, so it is left out until they are made to sum to one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surgeline.plans.io import write_and_read

DAMPING = 0.85
#: Rounds that are computed before their result is written to the shared folder.
ROUNDS = 6


def account(name: Column) -> Column:
    """An account's name, without regard to the case of ASCII letters."""
    return F.translate(name, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def mention_links(posts: DataFrame) -> DataFrame:
    """(source, target, posts): how many posts of an account mention another; ``posts`` has userId and mentions."""
    named = F.array_distinct(F.transform("mentions", lambda m: account(F.substring(m, 2, 1 << 30))))
    return (posts.select(account(F.col("userId")).alias("source"), F.explode(named).alias("target"))
            .filter("source != target").groupBy("source", "target").agg(F.count(F.lit(1)).alias("posts")))


def influence(accounts: DataFrame, links: DataFrame, tolerance: float = 1e-3) -> DataFrame:
    """(account, mentions, score) of all ``accounts``, each score within ``tolerance`` of its limit.

    Only accounts that are mentioned ever change their score.  What they gain
    in a round shrinks by the damping each time, so all that is still to come
    is at most 0.85 / 0.15 of the last round's gain, and no score is below
    one before it is scaled.
    """
    spark = accounts.sparkSession
    out = links.groupBy("source").agg(F.sum("posts").alias("all_posts"))
    shares = write_and_read(spark, links.join(out, "source").select(
        "source", "target", "posts", (DAMPING * F.col("posts") / F.col("all_posts")).alias("share")), "shares")
    gains = shares.groupBy("target").agg(F.sum("share").alias("gain"))
    scores = write_and_read(spark, gains.select("target", "gain", (1 + F.col("gain")).alias("score")), "scores")
    inner = write_and_read(spark, shares.join(scores.select(F.col("target").alias("source")), "source")
                           .select("source", "target", "share"), "shares")
    while (scores.agg(F.sum("gain")).first()[0] or 0) * DAMPING / (1 - DAMPING) > tolerance / 2:
        for _ in range(ROUNDS):
            gains = (inner.join(scores.select(F.col("target").alias("source"), "gain"), "source")
                     .groupBy("target").agg(F.sum(F.col("share") * F.col("gain")).alias("next")))
            scores = scores.join(gains, "target", "left").select(
                "target", F.coalesce("next", F.lit(0.0)).alias("gain"),
                (F.col("score") + F.coalesce("next", F.lit(0.0))).alias("score"))
        scores = write_and_read(spark, scores, "scores")
    mentions = shares.groupBy("target").agg(F.sum("posts").alias("mentions"))
    found = (accounts.join(scores.join(mentions, "target").withColumnRenamed("target", "account"), "account", "left")
             .select("account", F.coalesce("mentions", F.lit(0)).cast("long").alias("mentions"),
                     F.coalesce("score", F.lit(1.0)).alias("score")))
    found = write_and_read(spark, found, "influence")
    total = found.agg(F.sum("score")).first()[0] or 1.0
    return found.withColumn("score", F.col("score") / total)
