"""Relays between formats, and alerts by rules, across a stop and a resume."""

import os

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from surgeline.streaming import jobs

# Made-up bodies: each must come out of a JSON file as it went in.
BODIES = [None, "", "null", '{"userId": "a", "text": "q\\"uote \\\\ \\u00e9"}', "line\nbreak\r\n\ttab\x00\x01\x1f\x7f", "😀 \u0085é é",
          " spaced ", "{broken", "[1, 2]", "﻿mark"]


def _add_part(folder, name, table, i):
    """One more file of a log, stamped i seconds later than the first."""
    os.makedirs(f"{folder}/{name}.parquet", exist_ok=True)
    path = f"{folder}/{name}.parquet/part-{i:03d}.parquet"
    pq.write_table(table, path)
    os.utime(path, (1_700_000_000 + i,) * 2)


def test_alerts_by_rules_over_a_resume(spark, small, tmp_path):
    folder, work = tmp_path / "in", str(tmp_path / "work")
    logs = {n: pq.read_table(f"{small}/{n}.parquet").sort_by("seq") for n in ("post_requests", "interest_commands")}
    for name in ("interest_snapshot", "trend_rules"):
        os.makedirs(folder, exist_ok=True)
        os.symlink(f"{small}/{name}.parquet", folder / f"{name}.parquet")
    for part in range(2):
        for name, log in logs.items():
            half = log.num_rows // 2
            _add_part(folder, name, log.slice(part * half, half if part == 0 else None), part)
        alerts = jobs.live_rule_alerts(spark, str(folder), work, thresholds=(0.00001, 2))
        if part == 0:
            before = set(map(tuple, alerts.collect()))
    found = list(map(tuple, alerts.collect()))
    assert before and before < set(found) and len(set(found)) == len(found)
    rules = {r["hashtag"]: (r["minSurge"], r["minCount"]) for r in spark.read.parquet(f"{small}/trend_rules.parquet").collect()}
    passes = lambda t: t["surgeScore"] >= rules.get(t["hashtag"], (0.00001, 2))[0] and t["count"] >= rules.get(t["hashtag"], (0, 2))[1]
    top = [t for t in spark.read.parquet(f"{work}/top").collect()]
    assert {(t["hashtag"], t["windowStart"]) for t in top if not passes(t)}
    steady = spark.read.parquet(f"{small}/interest_snapshot.parquet").join(
        spark.read.parquet(f"{small}/interest_commands.parquet"), "userId", "left_anti").select("userId", F.explode("hashtags").alias("hashtag"))
    followers = {tuple(r) for r in steady.distinct().collect()}
    alerted = {(a[0], a[1], a[2]) for a in found}
    assert {(u, t["hashtag"], t["windowStart"]) for t in top if passes(t) for u, tag in followers if tag == t["hashtag"]} <= alerted
    assert {(a[1], a[2]) for a in found} <= {(t["hashtag"], t["windowStart"]) for t in top if passes(t)}
