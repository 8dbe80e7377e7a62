"""The quiet-period dedup against a plain sequential fold."""

import random

from pyspark.sql import functions as F

from surgeline.operators.dedup import dedupe_in_order

PERIOD = 600_000


def fold(rows):
    """Plain sequential fold: rows are (seq, key, ts); returns {seq: duplicate}."""
    last = {}
    out = {}
    for seq, key, ts in sorted(rows):
        prev = last.get(key)
        dup = prev is not None and prev > ts - PERIOD
        out[seq] = dup
        if not dup:
            last[key] = ts
    return out


def _run(spark, rows):
    df = spark.createDataFrame(rows, "seq long, k string, ts_ms long")
    got = dedupe_in_order(df, ["k"], period_ms=PERIOD).collect()
    return {r["seq"]: r["duplicate"] for r in got}


def test_examples(spark):
    minutes = [(1, "a", 0), (2, "a", 6 * 60_000), (3, "a", 12 * 60_000),
               (4, "b", 0), (5, "b", 599_999), (6, "b", 600_000),
               (7, "c", 100), (8, "C", 100)]
    assert _run(spark, minutes) == {1: False, 2: True, 3: False, 4: False, 5: True, 6: False, 7: False, 8: False}


def test_late_rows_and_dense_keys(spark):
    rng = random.Random(7)
    rows, seq = [], 0
    for key in ["hot", "warm", "cold"]:
        ts = 0
        for _ in range({"hot": 3000, "warm": 200, "cold": 20}[key]):
            seq += rng.randint(1, 3)
            ts += rng.randint(0, 90_000)
            lag = rng.choice([0] * 9 + [rng.randint(5_000, 1_200_000)])
            rows.append((seq, key, ts - lag))
    rng.shuffle(rows)
    assert _run(spark, rows) == fold([(s, k, t) for s, k, t in rows])


def test_chain_carries_across_arrow_batches(spark):
    rng = random.Random(11)
    rows, seq = [], 0
    for key in ["x", "y"]:
        ts = 0
        for _ in range(400):
            seq += 1
            ts += rng.randint(0, 120_000)
            rows.append((seq, key, ts - rng.choice([0, 0, 0, rng.randint(1, 900_000)])))
    previous = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        assert _run(spark, rows) == fold(rows)
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", previous)


def test_a_hot_key_is_split_and_equals_the_fold(spark):
    rng = random.Random(5)
    rows, ts = [], 0
    for seq in range(8000):
        ts += rng.randint(0, 9_000)
        late = rng.choice([0] * 9 + [rng.randint(1, 1_500_000)])
        rows.append((seq, "hot" if seq % 10 else f"k{seq % 70}", ts - late))
    frame = spark.createDataFrame(rows + rows[:500], "seq long, k string, ts_ms long")
    changed = {"spark.sql.shuffle.partitions": "64", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    previous = {key: spark.conf.get(key) for key in changed}
    try:
        for key, value in changed.items():
            spark.conf.set(key, value)
        got = dedupe_in_order(frame, ["k"], sample=1, range_rows=200).withColumn("part", F.spark_partition_id()).collect()
    finally:
        for key, value in previous.items():
            spark.conf.set(key, value)
    assert len(got) == len(rows) and {r["seq"]: r["duplicate"] for r in got} == fold(rows)
    assert len({r["part"] for r in got if r["k"] == "hot"}) >= 8


def test_only_open_rows_reach_python(spark):
    rows = [(i, f"k{i % 50}", i * 1000) for i in range(500)]
    plan = dedupe_in_order(spark.createDataFrame(rows, "seq long, k string, ts_ms long"), ["k"])
    decided, walked = plan._jdf.queryExecution().optimizedPlan().toString().split("MapInPandas")
    assert "Filter" in walked and "Python" not in decided and "InPandas" not in decided
