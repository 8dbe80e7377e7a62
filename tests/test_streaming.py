"""Continuous jobs: equal to the batch jobs, across micro-batches and restarts."""

import os

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from surgeline.plans import chain
from surgeline.streaming import  jobs


def _split_table(src, dst_dir, name, parts):
    """Copy a table as ``parts`` files in arrival order, so a stream sees several batches."""
    table = pq.read_table(src).sort_by("seq" if "seq" in pq.read_schema(src).names else "recordOffset")
    os.makedirs(f"{dst_dir}/{name}.parquet", exist_ok=True)
    step = -(-table.num_rows // parts)
    for i in range(parts):
        _write_in_order(table.slice(i * step, step), f"{dst_dir}/{name}.parquet/part-{i:03d}.parquet", i)


def _write_in_order(table, path, i):
    """Write one part and stamp it i seconds later than the first, since a
    file stream takes files in modification order and the log must arrive
    in seq order."""
    pq.write_table(table, path)
    stamp = 1_700_000_000 + i
    os.utime(path, (stamp, stamp))


@pytest.fixture()
def split_input(tmp_path, small):
    for name in ["post_requests", "interest_commands", "alert_records"]:
        _split_table(f"{small}/{name}.parquet", str(tmp_path / "in"), name, 4)
    for name in ["interest_snapshot", "trend_rules"]:
        os.symlink(f"{small}/{name}.parquet", tmp_path / "in" / f"{name}.parquet")
    return str(tmp_path / "in")


def _bag(df, cols):
    return sorted(tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in df.select(*cols).collect())


def test_ingest_stream_parses_the_log_once(spark, small, tmp_path, capsys):
    query = jobs.start_ingest(spark, small, str(tmp_path / "work"))
    query.awaitTermination()
    query.explain()
    assert capsys.readouterr().out.count("from_json") == 1


def _buckets_kept(query):
    return {op["operatorName"]: op["numRowsTotal"] for op in query.lastProgress["stateOperators"]}["applyInPandasWithState"]


def test_trend_stream_counts_lie_in_range(spark, split_input, tmp_path):
    work = str(tmp_path / "work")
    jobs.start_ingest(spark, split_input, work, max_files=1).awaitTermination()
    jobs.start_enrichment(spark, work).awaitTermination()
    jobs.start_trends(spark, work).awaitTermination()
    scores = {(r["windowStart"], r["hashtag"]): r["count"] for r in spark.read.parquet(f"{work}/scores").collect()}
    exact = {(r["windowStart"], r["hashtag"]): r["count"] for r in chain.score_feed(spark, split_input).collect()}
    closed = chain.marked_keyword_rows(spark, split_input).filter("closed")
    upper = {(r["windowStart"], r["keyword"]): r["count"] for r in
             closed.groupBy("windowStart", "keyword").agg(F.count(F.lit(1)).alias("count")).collect()}
    assert set(scores) <= set(upper)
    assert set(exact) <= set(scores)
    for key, n in scores.items():
        assert exact.get(key, 0) <= n <= upper[key]


def _write_parts(src, dst_dir, name, parts, which):
    """Write the chosen slices of a table (in arrival order) into its folder."""
    key = "seq" if "seq" in pq.read_schema(src).names else "recordOffset"
    table = pq.read_table(src).sort_by(key)
    os.makedirs(f"{dst_dir}/{name}.parquet", exist_ok=True)
    step = -(-table.num_rows // parts)
    for i in which:
        _write_in_order(table.slice(i * step, step), f"{dst_dir}/{name}.parquet/part-{i:03d}.parquet", i)


def test_end_to_end_rerun_repeats_nothing(spark, small, tmp_path):
    work = str(tmp_path / "work")
    first = jobs.end_to_end_resumable(spark, small, work_dir=work)
    n = first.count()
    again = jobs.end_to_end_resumable(spark, small, work_dir=work)
    assert again.count() == n
    key = ["userId", "hashtag", "windowStart"]
    assert again.select(*key).distinct().count() == n
    top = spark.read.parquet(f"{work}/top").select("hashtag", "windowStart").distinct().count()
    assert top > 0 and n > 0


def test_lines_out_of_order_are_refused_not_lost(spark, tmp_path):
    batches = [[(5, 0), (9, 700_000)], [(9, 700_000), (7, 650_000), (12, 1_400_000)]]
    body = '{"userId": "ann", "text": "hello"}'
    os.makedirs(tmp_path / "in" / "post_requests.parquet")
    for i, batch in enumerate(batches):
        table = pa.table({"seq": [s for s, _ in batch], "ts_ms": [t for _, t in batch], "body": [body] * len(batch)})
        _write_in_order(table, str(tmp_path / "in" / "post_requests.parquet" / f"part-{i}.parquet"), i)
    jobs.start_ingest(spark, str(tmp_path / "in"), str(tmp_path / "work"), max_files=1).awaitTermination()
    assert _bag(jobs.accepted_posts(spark, str(tmp_path / "work"), stream=False), ["seq"]) == [(5,), (9,), (12,)]
    assert _bag(jobs.quarantine(spark, str(tmp_path / "work")), ["seq", "error"]) == [(7, "out_of_order")]


class _State:
    """State of one bucket, as Spark hands it to the function."""

    hasTimedOut = exists = False

    def update(self, value):
        self.get, self.exists = value, True


def _add_parts(split_input, live, name, first, last):
    """Move the log on: link some parts of a table into a second input folder."""
    os.makedirs(f"{live}/{name}.parquet", exist_ok=True)
    for part in sorted(os.listdir(f"{split_input}/{name}.parquet"))[first:last]:
        os.link(f"{split_input}/{name}.parquet/{part}", f"{live}/{name}.parquet/{part}")


def test_alert_chain_reads_both_logs_at_once(spark, small, tmp_path, monkeypatch):
    together = []
    original = jobs._run
    monkeypatch.setattr(jobs, "_run", lambda *queries: together.append(len(queries)) or original(*queries))
    assert jobs.trend_alerts_stream(spark, small, str(tmp_path / "work")).count() > 0
    assert together[0] == 2
