"""Physical plans: pruned scans, no row-at-a-time Python, bounded top-k."""

import re

from pyspark.sql import functions as F

from surgeline.plans import chain, trends


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_reads_only_needed_columns(spark, small):
    plan = _plan(chain.requests(spark, small).select("seq"))
    assert "ReadSchema: struct<seq:bigint>" in plan


def test_top_trends_plan_is_jvm_side(spark, small):
    df = trends.top_trends(spark, small)
    df.count()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan
    assert "ArrowEvalPython" not in plan


def test_top_n_uses_group_limit(spark, small):
    text = chain.all_counts(spark, small)
    from surgeline.operators import trends as tr
    ranked = tr.rank_top_n(text, key_col="keyword")
    assert "WindowGroupLimit" in ranked._jdf.queryExecution().sparkPlan().toString()


def test_late_keyword_rows_are_stored_without_post_ids(spark, small):
    assert "postId" not in chain.marked_keyword_rows(spark, small).columns


def test_phrases_are_counted_per_user_without_a_shuffle_of_them(spark, small):
    from surgeline.plans import surges

    assert "hashpartitioning(hourStart, phrase, userId" not in re.sub(r"#\d+L?", "", _plan(surges.trending_phrases(spark, small)))


def test_alerts_are_keyed_by_user_without_a_shuffle_of_them(spark):
    from surgeline.operators import alerts as al

    top = spark.createDataFrame([("#a", 0, 300_000, 1.0, 7), ("#b", 0, 300_000, 1.0, 5)],
                                "hashtag string, windowStart long, windowEnd long, surgeScore float, count int")
    edges = spark.createDataFrame([(tag, f"u{i}") for i in range(50) for tag in ("#a", "#b")], "hashtag string, userId string")
    sent, shuffled = al.fan_out_by_user(top, edges), al.fan_out_by_user(top, edges, sent=0)
    assert "SortMergeJoin" not in _plan(sent)
    assert sent.count() == 100 and sent.exceptAll(shuffled).count() == 0
    for alerts in (sent, shuffled):
        places = alerts.select("userId", F.spark_partition_id().alias("place")).distinct()
        assert places.count() == 50


def test_only_long_texts_are_counted_in_utf16_units(spark):
    from surgeline.functions.validation import post_error

    texts = spark.createDataFrame([("é" * 280,), ("é" * 281,), ("a" * 280,), ("a" * 281,)], "text string")
    checked = texts.select(post_error(F.lit("u"), F.col("text"), F.lit(False)).alias("error"))
    assert [r["error"] for r in checked.collect()] == [None, "too_long", None, "too_long"]
    assert "octet_length(text" in _plan(checked)


def test_only_posts_behind_leaders_are_scored(spark, small, monkeypatch):
    from surgeline.plans import surges

    scored = []
    original = surges.post_sentiments
    monkeypatch.setattr(surges, "post_sentiments", lambda s, d, posts: scored.append(posts.count()) or original(s, d, posts))
    surges.trend_mood(spark, small)
    assert 0 < scored[0] < chain.accepted_posts(spark, small).count()
