"""Repeats, mood and forecasts against plain versions."""

import random

import pytest
from conftest import rows

from surgeline import config
from surgeline.operators.forecast import forecast_counts
from surgeline.operators.topics import topics
from surgeline.plans import trends


def test_forecasts_beat_the_last_count_and_do_not_look_ahead(spark, data_root):
    scores = trends.trend_score_feed(spark, f"{data_root}/sf0.01").select("windowStart", "hashtag", "count").persist()
    got = forecast_counts(scores, config.WINDOW_MS).collect()
    starts = sorted({r["windowStart"] for r in got})
    assert {r["actual"] for r in got if r["windowStart"] == starts[-1]} == {None}
    judged = [r for r in got if starts[11] <= r["windowStart"] < starts[-1]]
    assert sum((r["forecast"] - r["actual"]) ** 2 for r in judged) < 0.9 * sum((r["last_count"] - r["actual"]) ** 2 for r in judged)
    counts = {(r["windowStart"], r["hashtag"]): r["count"] for r in scores.collect()}
    expected = {(w + i * config.WINDOW_MS, h) for w, h in counts for i in range(1, 13)}
    assert {(r["windowStart"], r["hashtag"]) for r in got} == {(w, h) for w, h in expected if w <= starts[-1]}
    assert all(r["last_count"] == counts.get((r["windowStart"] - config.WINDOW_MS, r["hashtag"]), 0) for r in got)

    middle = starts[len(starts) // 2]
    earlier = forecast_counts(scores.filter(scores["windowStart"] < middle), config.WINDOW_MS)
    known = {(r["windowStart"], r["hashtag"]): r["forecast"] for r in got}
    assert all(r["forecast"] == pytest.approx(known[r["windowStart"], r["hashtag"]]) for r in earlier.collect())
    scores.unpersist()


def test_topics_of_a_long_chain(spark):
    names = [f"k{i * 7 % 40:02d}" for i in range(40)]
    chain = [(0, a, b) for a, b in zip(names, names[1:])] + [(1, "x", "y")]
    links = spark.createDataFrame(chain + [(w, b, a) for w, a, b in chain], "windowStart long, a string, b string")
    assert rows(topics(links)) == sorted([(0, n, "k00") for n in names] + [(1, "x", "x"), (1, "y", "x")], key=repr)
