"""Approximate summaries against exact answers."""

from pyspark.sql import functions as F
from surgeline.plans import chain, trends


def test_heavy_keywords_on_data(spark, small):
    counts = trends.keyword_counts(spark, small)
    totals = counts.groupBy("windowStart").agg(F.sum("count").alias("total"))
    exact = {(r["windowStart"], r["keyword"]): (r["count"], r["total"])
             for r in counts.join(totals, "windowStart").collect()}
    got = {(r["windowStart"], r["keyword"]): r["est_count"] for r in trends.heavy_keywords_approx(spark, small).collect()}
    for key, (n, total) in exact.items():
        if n >= 0.01 * total:
            assert key in got
    for key, est in got.items():
        n, total = exact[key]
        assert n - 0.001 * total <= est <= n and n >= 0.009 * total


def test_distinct_posters_close(spark, small):
    rows = chain.keyword_rows(spark, small).join(chain.accepted_posts(spark, small).select("seq", "userId"), "seq")
    exact = {(r["windowStart"], r["keyword"]): r["n"] for r in
             rows.groupBy("windowStart", "keyword").agg(F.count_distinct("userId").alias("n")).collect()}
    got = {(r["windowStart"], r["keyword"]): r["posters"] for r in trends.distinct_posters_approx(spark, small).collect()}
    assert set(got) == set(exact)
    for key, n in exact.items():
        assert abs(got[key] - n) <= 0.1 * n
