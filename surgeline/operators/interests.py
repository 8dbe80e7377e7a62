"""Interest state: follow and unfollow commands applied to stored tag sets.

The service applies each user's commands in order: follow adds the
normalised tags (an unknown user starts empty) and always emits the set;
unfollow by an unknown user emits nothing, otherwise removes the tags and
emits the set, or a tombstone that forgets the user when it becomes empty.

Membership of one tag never depends on other tags, so instead of folding
each user's history in one task, the jobs here work per (user, tag): the
set after a command is every tag whose latest touch up to that command was
a follow (or a stored tag never touched).  Emission only needs to know
whether the set before the command was empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from surgeline.functions.text import normalize_tags
from surgeline.operators.numbering import number_within
from surgeline.functions.validation import command_error
from surgeline.sources.requests import distinct_lines, parse_interest_commands

# Order value placed before every command, for stored tags.
BEFORE_ALL = -(2 ** 63)


def checked_commands(commands: DataFrame, distinct: bool = True) -> DataFrame:
    """Command lines, parsed, with their first refusal ``error`` (repeated
    lines removed unless ``distinct=False``)."""
    parsed = parse_interest_commands(distinct_lines(commands) if distinct else commands)
    return parsed.withColumn("error", command_error(F.col("hashtags"), F.col("malformed")))


def valid_commands(checked: DataFrame) -> DataFrame:
    return checked.filter(F.col("error").isNull()).select("seq", "ts_ms", "userId", "action", "hashtags")


def with_tags(valid: DataFrame) -> DataFrame:
    """Add ``tags``: the normalised list, same length and order."""
    return valid.withColumn("tags", normalize_tags(F.col("hashtags")))


def stored_sets(snapshot: DataFrame) -> DataFrame:
    """``userId, stored`` -- the stored list as a distinct set."""
    return snapshot.select("userId", F.array_distinct("hashtags").alias("stored"))


def follow_tags(tagged: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Each follow applied alone to its user's stored set."""
    follows = tagged.filter(F.col("action") == "follow")
    joined = follows.join(stored_sets(snapshot), "userId", "left")
    merged = F.concat(F.coalesce("stored", F.array().cast("array<string>")), F.col("tags"))
    return joined.select("seq", "userId", F.array_sort(F.array_distinct(merged)).alias("hashtags"))


def unfollow_tags(tagged: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Each unfollow applied alone to its user's stored set (known users only)."""
    unfollows = tagged.filter(F.col("action") == "unfollow")
    joined = unfollows.join(stored_sets(snapshot), "userId", "inner")
    left = F.array_sort(F.array_except("stored", "tags"))
    return joined.select(
        "seq", "userId",
        F.when(F.size(left) > 0, left).alias("hashtags"),
        (F.size(left) == 0).alias("deleted"))


def touches(tagged: DataFrame) -> DataFrame:
    """One row per command and distinct normalised tag: ``userId, tag, seq, ts_ms, follow``."""
    return tagged.select(
        "userId", "seq", "ts_ms", (F.col("action") == "follow").alias("follow"),
        F.explode(F.array_distinct("tags")).alias("tag"))


def stored_touches(snapshot: DataFrame) -> DataFrame:
    """Stored tags as follows placed before every command."""
    return snapshot.select(
        "userId", F.lit(BEFORE_ALL).alias("seq"), F.lit(BEFORE_ALL).alias("ts_ms"),
        F.lit(True).alias("follow"), F.explode(F.array_distinct("hashtags")).alias("tag"))


def final_edges(tagged: DataFrame, snapshot: DataFrame) -> DataFrame:
    """``hashtag, userId`` pairs held after the whole command log.

    A tag is held when its latest touch is a follow; a user whose set ends
    empty has been forgotten by a tombstone, so holds nothing.
    """
    events = touches(tagged).unionByName(stored_touches(snapshot))
    last = events.groupBy("userId", "tag").agg(F.max_by("follow", "seq").alias("held"))
    return last.filter("held").select(F.col("tag").alias("hashtag"), "userId")


def ever_edges(tagged: DataFrame, snapshot: DataFrame) -> DataFrame:
    """``hashtag, userId`` pairs ever held: stored tags and every followed tag.

    Every follow emits a set holding its tags, and unfollows never add, so
    these are exactly the pairs of the stored and emitted sets.
    """
    follows = touches(tagged).filter("follow").select("tag", "userId")
    stored = stored_touches(snapshot).select("tag", "userId")
    return follows.unionByName(stored).distinct().withColumnRenamed("tag", "hashtag")


def followers_by_tag(edges: DataFrame) -> DataFrame:
    """``hashtag, userIds, followers`` from tag-user pairs."""
    return edges.groupBy("hashtag").agg(
        F.array_sort(F.collect_set("userId")).alias("userIds")
    ).withColumn("followers", F.size("userIds").cast("long"))


def upserted_snapshot(tagged: DataFrame, snapshot: DataFrame) -> DataFrame:
    """The stored table after the command log: ``userId, hashtags, updatedMs``.

    A user with commands ends with the tags held after them, stamped with the
    time of the last command (while the set is not empty, every command
    emits, so the last one wrote the row); an empty end means a tombstone
    removed the user.  Users without commands keep their stored row.
    """
    events = touches(tagged).unionByName(stored_touches(snapshot))
    held = (
        events.groupBy("userId", "tag").agg(F.max_by("follow", "seq").alias("held"))
        .filter("held").groupBy("userId").agg(F.array_sort(F.collect_list("tag")).alias("hashtags"))
    )
    last = tagged.groupBy("userId").agg(F.max_by("ts_ms", "seq").alias("updatedMs"),
                                        F.max("seq").alias("last_seq"))
    changed = last.join(held, "userId", "inner").select("userId", "hashtags", "updatedMs", "last_seq")
    untouched = (
        snapshot.join(last, "userId", "left_anti")
        .select("userId", F.array_sort(F.array_distinct("hashtags")).alias("hashtags"), "updatedMs",
                F.lit(None).cast("long").alias("last_seq"))
    )
    return changed.unionByName(untouched)


def changelog(tagged: DataFrame, snapshot: DataFrame, bucket: int = 64) -> DataFrame:
    """The service's output: one row per emitting command.

    ``seq, ts_ms, userId, hashtags, deleted`` with the whole set after the
    command (sorted) or a tombstone (null, ``deleted``).

    Commands are numbered per user (``idx``, by a balanced numbering that
    splits a very active user); each held tag is an interval of command
    numbers, and the set after a command is every interval that covers it.
    Intervals are joined to commands by (user, block of ``bucket``
    numbers), so the join emits only pairs of nearby rows instead of all
    pairs of a user.
    """
    cmds = number_within(tagged, "userId", [F.col("seq")], "idx").withColumn("idx", F.col("idx").cast("long"))
    sizes = cmds.groupBy("userId").agg(F.max("idx").alias("n"))

    cmd_touches = cmds.select(
        "userId", "idx", (F.col("action") == "follow").alias("follow"),
        F.explode(F.array_distinct("tags")).alias("tag"))
    stored = snapshot.select("userId", F.lit(0).cast("long").alias("idx"), F.lit(True).alias("follow"),
                             F.explode(F.array_distinct("hashtags")).alias("tag"))
    per_tag = Window.partitionBy("userId", "tag").orderBy("idx")
    intervals = (
        cmd_touches.unionByName(stored)
        .withColumn("until", F.lead("idx").over(per_tag))
        .filter("follow")
        .join(sizes, "userId")
        .select("userId", "tag", F.col("idx").alias("since"),
                F.coalesce("until", F.col("n") + 1).alias("until"))
        .filter(F.col("since") < F.col("until"))
    )
    blocks = intervals.withColumn(
        "block", F.explode(F.sequence(F.floor(F.col("since") / bucket).cast("long"),
                                      F.floor((F.col("until") - 1) / bucket).cast("long"))))
    probes = cmds.select("userId", "idx", "seq", F.floor(F.col("idx") / bucket).cast("long").alias("block"))
    held = (
        probes.join(blocks, ["userId", "block"])
        .filter((F.col("since") <= F.col("idx")) & (F.col("idx") < F.col("until")))
        .groupBy("userId", "seq").agg(F.array_sort(F.collect_list("tag")).alias("held"))
    )
    has_stored = snapshot.select("userId", F.lit(True).alias("stored"))
    sized = (cmds.join(held, ["userId", "seq"], "left")
             .withColumn("held", F.coalesce("held", F.array().cast("array<string>"))))
    before = sized.select("userId", (F.col("idx") + 1).alias("idx"), F.size("held").alias("prev_size"))
    after = sized.join(before, ["userId", "idx"], "left").join(has_stored, "userId", "left")
    known_before = F.when(F.col("idx") == 1, F.coalesce("stored", F.lit(False))).otherwise(F.col("prev_size") > 0)
    is_follow = F.col("action") == "follow"
    tombstone = ~is_follow & (F.size("held") == 0)
    return (
        after.filter(is_follow | known_before)
        .select("seq", "ts_ms", "userId",
                F.when(~tombstone, F.col("held")).alias("hashtags"),
                tombstone.alias("deleted"))
    )


def latest_from_changelog(log: DataFrame) -> DataFrame:
    """Read a changelog as a table: the last row per user wins, a tombstone deletes."""
    last = log.groupBy("userId").agg(
        F.max_by(F.struct("hashtags", "deleted"), "seq").alias("row"), F.max("seq").alias("seq"))
    return last.filter(~F.col("row.deleted")).select(
        "userId", F.array_sort(F.array_distinct("row.hashtags")).alias("hashtags"), "seq")


def asof_intervals(tagged: DataFrame, snapshot: DataFrame) -> DataFrame:
    """When each (user, tag) pair is held, as a function of a cut-off time E.

    The set at E applies, in arrival order, exactly the commands with
    ``ts_ms < E``; so a tag is held at E when the latest-arriving of its
    touches before E is a follow.  Touches are grouped by time; a time whose
    latest arrival beats all earlier times changes the answer from just
    after it.  Output: ``hashtag, userId, held_after, held_until`` meaning
    ``held_after < E <= held_until`` (``held_until`` null: still held).
    """
    events = touches(tagged).unionByName(stored_touches(snapshot))
    at_time = events.groupBy("userId", "tag", "ts_ms").agg(
        F.max("seq").alias("seq"), F.max_by("follow", "seq").alias("follow"))
    by_time = Window.partitionBy("userId", "tag").orderBy("ts_ms")
    changes = (
        at_time.withColumn("_prior", F.max("seq").over(by_time.rowsBetween(Window.unboundedPreceding, -1)))
        .filter(F.col("_prior").isNull() | (F.col("seq") > F.col("_prior")))
        .withColumn("held_until", F.lead("ts_ms").over(by_time))
    )
    return changes.filter("follow").select(
        F.col("tag").alias("hashtag"), "userId", F.col("ts_ms").alias("held_after"), "held_until")
