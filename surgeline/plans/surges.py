"""What lies behind and around the leading keywords: baselines, related keywords,
topics, phrases, mood, forecasts, changes and corrections."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from surgeline import config
from surgeline.operators import influence
from surgeline.operators import topics as tp
from surgeline.operators import trends as tr
from surgeline.operators.forecast import forecast_counts
from surgeline.plans import chain
from surgeline.plans.enrichment import post_sentiments
from surgeline.plans.io import write_and_read


def keyword_baseline_surge(spark: SparkSession, base_dir: str, window_ms: int = config.WINDOW_MS) -> DataFrame:
    """Each window count against the keyword's average over all windows since its first.

    Windows without the keyword count as zero but are never built: the sum of
    earlier counts is divided by the number of windows passed.
    """
    earlier = Window.partitionBy("keyword").orderBy("windowStart").rowsBetween(Window.unboundedPreceding, -1)
    passed = (F.col("windowStart") - F.min("windowStart").over(earlier)) / window_ms
    return (chain.all_counts(spark, base_dir).withColumn("baseline", F.sum("count").over(earlier) / passed)
            .select("windowStart", "windowEnd", "keyword", "count", "baseline",
                    (F.col("count") / F.col("baseline")).alias("surge")))


def _marked(spark: SparkSession, base_dir: str, posts: DataFrame | None = None) -> DataFrame:
    rows = chain.marked_keyword_rows(spark, base_dir, posts=posts)
    return write_and_read(spark, rows.select("seq", "timestamp", "keyword", "windowStart", "windowEnd", "late", "closed"), "marked")


def _leaders(rows: DataFrame) -> DataFrame:
    """Ranked leaders of each closed window of marked keyword rows."""
    ranked = tr.rank_top_n(tr.score_counts(tr.keyword_counts(rows.filter("closed"))))
    return ranked.select("windowStart", "hashtag", F.col("rank").cast("int").alias("rank"), "count")


def trend_related_keywords(spark: SparkSession, base_dir: str) -> DataFrame:
    """The keywords that share posts with each leading keyword, and in how many of its posts.

    Posts are found through the few leaders, so pairs of other keywords are never built.
    """
    kept = _marked(spark, base_dir).filter(~F.col("late"))
    top = _leaders(kept).withColumnRenamed("hashtag", "keyword").drop("rank")
    leading = kept.join(top, ["windowStart", "keyword"]).select("seq", "windowStart", F.col("keyword").alias("hashtag"), "count")
    return (leading.join(kept.select("seq", F.col("keyword").alias("related")), "seq").filter("related != hashtag")
            .groupBy("windowStart", "hashtag", "related")
            .agg(F.count(F.lit(1)).alias("posts"), F.first("count").alias("count"))
            .select("windowStart", "hashtag", "related", "posts", (F.col("posts") / F.col("count")).alias("share")))


def trend_feed_changes(spark: SparkSession, base_dir: str, window_ms: int = config.WINDOW_MS) -> DataFrame:
    """Keywords that entered, left or moved within the leaders from one closed window to the next."""
    rows = _marked(spark, base_dir)
    newest = rows.agg(F.max("timestamp")).first()[0]
    now = write_and_read(spark, _leaders(rows.filter(~F.col("late"))), "leaders")
    before = now.select((F.col("windowStart") + window_ms).alias("windowStart"), "hashtag", F.col("rank").alias("previous_rank"))
    change = (F.when(F.col("previous_rank").isNull(), "entered").when(F.col("rank").isNull(), "left")
              .when(F.col("rank") < F.col("previous_rank"), "up").when(F.col("rank") > F.col("previous_rank"), "down"))
    return (now.join(before, ["windowStart", "hashtag"], "full")
            .filter(F.col("windowStart") + window_ms + config.GRACE_MS <= F.lit(newest))
            .withColumn("change", change).filter("change IS NOT NULL")
            .select("windowStart", "hashtag", "change", "rank", "count", "previous_rank"))


def trend_corrections(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where the published leaders differ from those recounted with the posts that came too late."""
    rows = _marked(spark, base_dir)
    sides = [_leaders(part).select("windowStart", "hashtag", F.col("rank").alias(f"{name}_rank"), F.col("count").alias(f"{name}_count"))
             for name, part in (("published", rows.filter(~F.col("late"))), ("corrected", rows))]
    same = F.col("published_rank").eqNullSafe(F.col("corrected_rank")) & F.col("published_count").eqNullSafe(F.col("corrected_count"))
    return sides[0].join(sides[1], ["windowStart", "hashtag"], "full").filter(~same)


def mention_influence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every account that posted or was mentioned, by how much influential accounts mention it."""
    posts = write_and_read(spark, chain.enriched(spark, base_dir).select("userId", "mentions"), "mentions")
    names = F.concat(F.array("userId"), F.transform("mentions", lambda m: F.substring(m, 2, 1 << 30)))
    accounts = posts.select(F.explode(F.transform(names, influence.account)).alias("account")).distinct()
    return influence.influence(accounts, influence.mention_links(posts))


def top_topics(spark: SparkSession, base_dir: str, min_posts: int = 3, min_share: float = 0.1, n: int = config.TOP_N) -> DataFrame:
    """The ``n`` leading topics of each closed window; keywords that share enough posts are one topic.

    Two keywords are linked by at least ``min_posts`` common posts that are at
    least ``min_share`` of the posts with either.
    """
    kept = _marked(spark, base_dir).filter("closed AND NOT late").select("windowStart", "seq", "keyword")
    found = tp.topics(tp.keyword_links(kept, min_posts, min_share))
    rows = kept.join(found, ["windowStart", "keyword"], "left").withColumn("topic", F.coalesce("topic", "keyword"))
    names = rows.groupBy("windowStart", "topic", "keyword").agg(F.count(F.lit(1)).alias("posts"))
    first = F.min(F.struct((-F.col("posts")).alias("posts"), "keyword"))["keyword"]
    named = names.groupBy("windowStart", "topic").agg(first.alias("name"), F.array_sort(F.collect_list("keyword")).alias("keywords"))
    sizes = rows.groupBy("windowStart", "topic").agg(F.count_distinct("seq").alias("count"))
    ranked = tr.rank_top_n(sizes.join(named, ["windowStart", "topic"]), n, key_col="name")
    return ranked.select("windowStart", F.col("name").alias("topic"), "keywords", "count", F.col("rank").cast("int").alias("rank"))


def trend_mood(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each leading keyword with the sentiment of the posts behind it."""
    posts = write_and_read(spark, chain.enriched(spark, base_dir), "posts")
    kept = _marked(spark, base_dir, posts).filter("closed AND NOT late")
    top = _leaders(kept).select("windowStart", "hashtag")
    behind = kept.withColumnRenamed("keyword", "hashtag").join(top, ["windowStart", "hashtag"]).select("seq", "windowStart", "hashtag")
    behind = write_and_read(spark, behind, "behind")
    score = F.col("sentimentScore")
    scored = post_sentiments(spark, base_dir, posts.join(behind, "seq", "left_semi"))
    return (behind.join(scored, "seq").groupBy("hashtag", "windowStart")
            .agg(F.count(F.lit(1)).alias("posts"), F.count_if(score > 0).alias("positive"), F.count_if(score < 0).alias("negative"),
                 F.avg(score).alias("mood")))


def trend_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each keyword's count in the coming window, and how the forecasts of earlier windows fared."""
    scores = write_and_read(spark, chain.score_feed(spark, base_dir).select("windowStart", "hashtag", "count"), "scores")
    return forecast_counts(scores, config.WINDOW_MS)


def word_pairs(text: Column) -> Column:
    """Lower-cased pairs of words with only separators between them; hashtags and mentions part words."""
    plain = F.regexp_replace(text, r"[#@][A-Za-z0-9_]+", ".")
    runs = F.transform(F.split(plain, r"[^\p{L}\p{N}\p{Z}]+"), lambda run: F.regexp_extract_all(run, F.lit(r"[\p{L}\p{N}]+"), F.lit(0)))
    return F.flatten(F.transform(runs, lambda words: F.transform(
        F.slice(words, 2, F.size(words)), lambda word, i: F.lower(F.concat(F.get(words, i), F.lit(" "), word)))))


def trending_phrases(spark: SparkSession, base_dir: str, period_ms: int = 3_600_000, n: int = config.TOP_N) -> DataFrame:
    """The word pairs that gained most users from one hour to the next."""
    hour = (F.floor(F.col("timestamp") / period_ms) * period_ms).alias("hourStart")
    posts = write_and_read(spark, chain.accepted_posts(spark, base_dir).select(hour, "userId", "text"), "posts")
    # Posts are gathered by user before their phrases multiply, so only counts of phrases are shuffled after that.
    by_user = posts.repartition("hourStart", "userId").distinct()
    users = (by_user.select("hourStart", "userId", F.explode(word_pairs(F.col("text"))).alias("phrase")).distinct()
             .groupBy("hourStart", "phrase").agg(F.count(F.lit(1)).alias("users")))
    by_phrase = Window.partitionBy("phrase").orderBy("hourStart")
    last_hour = F.lag("hourStart").over(by_phrase) == F.col("hourStart") - period_ms
    before = F.coalesce(F.when(last_hour, F.lag("users").over(by_phrase)), F.lit(0))
    risen = (users.withColumn("users_before", before.cast("long"))
             .withColumn("rise", (F.col("users") - F.col("users_before")) / F.sqrt(F.col("users_before") + 1)).filter("rise > 0"))
    comparable = posts.select((F.col("hourStart") + period_ms).alias("hourStart")).distinct()
    order = Window.partitionBy("hourStart").orderBy(F.desc("rise"), F.desc("users"), "phrase")
    return (risen.join(comparable, "hourStart", "left_semi").withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= n)
            .select("hourStart", "phrase", "users", "users_before", "rise", "rank"))
