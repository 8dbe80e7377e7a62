"""Rules, thresholds and the fan-out of leading trends to followers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surgeline import config
from surgeline.functions.text import alert_message
from surgeline.operators.scan import default_chunks

#: So many trends at most are sent to every task; more are joined by keyword.
SENT_TRENDS = 500_000


def resolve_rules(trends: DataFrame, rules: DataFrame | None,
                  default_min_surge: float = config.DEFAULT_MIN_SURGE,
                  default_min_count: int = config.DEFAULT_MIN_COUNT) -> DataFrame:
    """Add ``rule_key, minSurge, minCount``: the exact-keyword rule, else the default.

    A matching rule replaces both thresholds.  ``rules`` is
    ``hashtag, minSurge, minCount`` with unique keys; ``None`` means no rule.
    """
    if rules is None:
        return trends.select("*", F.lit(None).cast("string").alias("rule_key"),
                             F.lit(float(default_min_surge)).alias("minSurge"),
                             F.lit(int(default_min_count)).cast("long").alias("minCount"))
    r = rules.select(F.col("hashtag").alias("rule_key"), F.col("minSurge").alias("_surge"),
                     F.col("minCount").alias("_count"))
    joined = trends.join(r, trends["hashtag"] == r["rule_key"], "left")
    matched = F.col("rule_key").isNotNull()
    return joined.select(
        *[trends[c] for c in trends.columns], "rule_key",
        F.when(matched, F.col("_surge")).otherwise(F.lit(float(default_min_surge))).alias("minSurge"),
        F.when(matched, F.col("_count")).otherwise(F.lit(int(default_min_count))).cast("long").alias("minCount"),
    )


def passes_rule() -> F.Column:
    return (F.col("surgeScore") >= F.col("minSurge")) & (F.col("count") >= F.col("minCount"))


def filter_by_rules(trends: DataFrame, rules: DataFrame | None, **defaults) -> DataFrame:
    """Trends meeting their rule's surge and count thresholds (both inclusive)."""
    return resolve_rules(trends, rules, **defaults).filter(passes_rule()).select(*trends.columns)


def fan_out(trends: DataFrame, edges: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """One alert per trend and follower of its exact keyword, with the trend's ``carry`` columns.

    ``edges`` is ``hashtag, userId``.  The join is on the keyword; a hot
    keyword's followers are split across tasks by adaptive skew handling,
    never gathered into one row.
    """
    joined = trends.join(edges, "hashtag")
    return joined.select(
        "userId", "hashtag", "windowStart", "windowEnd", "surgeScore", "count",
        alert_message(F.col("hashtag"), F.col("count")).alias("msg"), *carry)


def fan_out_by_user(trends: DataFrame, edges: DataFrame, carry: tuple[str, ...] = (), sent: int = SENT_TRENDS) -> DataFrame:
    """:func:`fan_out` with all alerts of a user in one partition.

    There are far more alerts than follower edges, so the edges are dealt out
    by user and meet up to ``sent`` trends where they lie; only with more
    trends are the alerts themselves shuffled.  ``trends`` are counted first,
    so they should be a stored table.
    """
    parts = default_chunks(trends.sparkSession)
    if trends.count() <= sent:
        return fan_out(F.broadcast(trends), edges.repartition(parts, "userId"), carry)
    return fan_out(trends, edges, carry).repartition("userId")


def held_at_end() -> F.Column:
    """Whether an interval of :func:`surgeline.operators.interests.asof_intervals` holds just before the window's end."""
    e = F.col("windowEnd")
    return (F.col("held_after") < e) & (F.col("held_until").isNull() | (e <= F.col("held_until")))


def fan_out_asof(trends: DataFrame, intervals: DataFrame) -> DataFrame:
    """Alerts to the users holding the keyword just before the window's end.

    ``intervals`` is ``hashtag, userId, held_after, held_until`` from
    :func:`surgeline.operators.interests.asof_intervals`.
    """
    joined = trends.join(intervals, "hashtag").filter(held_at_end())
    return joined.select(
        "userId", "hashtag", "windowStart", "windowEnd", "surgeScore", "count",
        alert_message(F.col("hashtag"), F.col("count")).alias("msg"))
