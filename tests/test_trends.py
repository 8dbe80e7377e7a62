"""Windows, lateness, counts and leaders against plain Python."""

from collections import Counter, defaultdict

from pyspark.sql import functions as F

from surgeline.operators import trends as tr
from surgeline.operators.scan import order_splits, running_max_before
from surgeline.plans import chain, trends

W, GRACE = 300_000, 10_000


def test_running_max_before(spark):
    data = [(s, (s * 7919) % 1000) for s in range(1, 400)] + [(s, 5) for s in range(1, 400, 50)]
    df = spark.createDataFrame(data, "seq long, timestamp long")
    got = running_max_before(df, order_splits(df, 7)).collect()
    for r in got:
        earlier = [t for s, t in data if s < r["seq"]]
        assert r["prev_max"] == (max(earlier) if earlier else None)


def test_outlying_order_leaves_ranges_balanced(spark):
    df = spark.createDataFrame([(s, s) for s in [*range(1000), 10**15]], "seq long, timestamp long")
    inner = order_splits(df, 8)[1:-1]
    sizes = Counter(sum(s >= b for b in inner) for s in range(1000))
    assert len(sizes) == 8 and max(sizes.values()) < 250
    assert running_max_before(df, order_splits(df, 8)).filter("prev_max = seq - 1").count() == 999


def test_ranges_of_an_empty_table(spark):
    df = spark.createDataFrame([], "seq long, timestamp long")
    assert running_max_before(df, order_splits(df, 8)).count() == 0


def test_late_rule_and_closing(spark):
    # Times are seconds from a window boundary at 3,000,000 ms.
    base = 3_000_000
    posts = [(1, 1, "a"), (2, 2, "a"), (3, 3, "b"), (4, 4, "c"), (5, 309, "z"), (6, 5, "b"),
             (7, 310, "z"), (8, 6, "c"), (9, 7, "c"), (10, 2000, "end")]
    df = spark.createDataFrame([(s, base + t * 1000, k) for s, t, k in posts],
                               "seq long, timestamp long, keyword string")
    marked = tr.mark_late(tr.with_window(df), order_splits(df, 3))
    kept = marked.filter(F.col("closed") & ~F.col("late"))
    counts = {(r["windowStart"] - base, r["keyword"]): r["count"] for r in tr.keyword_counts(kept).collect()}
    assert counts == {(0, "a"): 2, (0, "b"): 2, (0, "c"): 1, (300_000, "z"): 2}


def _exact_feed(rows):
    """rows: (seq, ts, keyword) -> {(windowStart, keyword): count} of closed windows."""
    rows = sorted(rows)
    best, kept = None, []
    i = 0
    while i < len(rows):
        j = i
        while j < len(rows) and rows[j][0] == rows[i][0]:
            j += 1
        for seq, ts, kw in rows[i:j]:
            start = ts - ts % W
            if best is None or best < start + W + GRACE:
                kept.append((start, kw))
        top = max(ts for _, ts, _ in rows[i:j])
        best = top if best is None else max(best, top)
        i = j
    latest = max(ts for _, ts, _ in rows)
    return Counter(k for k in kept if latest >= k[0] + W + GRACE)


def test_score_feed_matches_python(spark, small):
    rows = [(r["seq"], r["timestamp"], r["keyword"]) for r in chain.keyword_rows(spark, small).collect()]
    expected = _exact_feed(rows)
    got = {(r["windowStart"], r["hashtag"]): r["count"] for r in chain.score_feed(spark, small).collect()}
    assert got == dict(expected)


def test_top_ten_ties_and_order(spark):
    data = [(0, f"k{i:02d}", i) for i in range(1, 13)] + [(W, f"t{i:02d}", 5) for i in range(11)]
    df = spark.createDataFrame(data, "windowStart long, hashtag string, count long")
    ranked = tr.rank_top_n(df).collect()
    first = sorted(r["count"] for r in ranked if r["windowStart"] == 0)
    assert first == list(range(3, 13))
    second = sorted(r["hashtag"] for r in ranked if r["windowStart"] == W)
    assert second == [f"t{i:02d}" for i in range(10)]


def test_keyword_counts_sum_to_rows(spark, small):
    rows = chain.keyword_rows(spark, small)
    assert trends.keyword_counts(spark, small).agg(F.sum("count")).first()[0] == rows.count()


def test_leaders_and_streaks_agree(spark, small):
    top = {(r["windowStart"], r["hashtag"]) for r in trends.top_trend_feed(spark, small).collect()}
    streaks = trends.trend_streaks(spark, small).collect()
    assert sum(r["windows"] for r in streaks) == len(top)
    by_kw = defaultdict(set)
    for start, kw in top:
        by_kw[kw].add(start)
    for r in streaks:
        run = set(range(r["streak_start"], r["streak_end"], W))
        assert run <= by_kw[r["hashtag"]]
        assert r["streak_start"] - W not in by_kw[r["hashtag"]]
        assert r["streak_end"] not in by_kw[r["hashtag"]]


def test_top_n_by_window_is_top_trends(spark, small):
    flat = {(r["windowStart"], r["rank"]): (r["hashtag"], r["count"]) for r in trends.top_trends(spark, small).collect()}
    for r in trends.top_n_by_window(spark, small).collect():
        for i, leader in enumerate(r["leaders"], start=1):
            assert flat[(r["windowStart"], i)] == (leader["keyword"], leader["count"])
