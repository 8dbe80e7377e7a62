"""Keeping the records of a whole run for later jobs, and replaying logs into stored inboxes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surgeline.operators import alerts as al
from surgeline.operators import inbox as ib
from surgeline.operators import interests as it
from surgeline.operators import trends as tr
from surgeline.plans import chain, interests
from surgeline.plans.enrichment import post_enrichment
from surgeline.plans.io import write_and_read
from surgeline.session import run_dir
from surgeline.sources.archive import archive_records, read_archive
from surgeline.sources.tables import read_table


def record_archive(spark: SparkSession, base_dir: str) -> DataFrame:
    """Posts, enriched posts, trend scores, interests and alerts of a run, archived as Avro and read back."""
    posts = post_enrichment(spark, base_dir)
    scores = write_and_read(spark, chain.score_feed(spark, base_dir, posts), "scores")
    alerts = al.fan_out(tr.rank_top_n(scores).drop("rank"), chain.current_edges(spark, base_dir))
    stored = {
        "PostCreated": posts,
        "PostEnriched": posts,
        "TrendScore": scores,
        "UserInterest": write_and_read(spark, interests.interest_snapshot_upsert(spark, base_dir), "interests"),
        "TrendAlert": write_and_read(spark, alerts, "alerts"),
    }
    folder = run_dir(spark, "archive")
    for kind, rows in stored.items():
        archive_records(rows, kind, folder)
    return read_archive(spark, folder)


def inbox_backfill(spark: SparkSession, base_dir: str, min_surge: float = 0.00001, min_count: int = 5) -> DataFrame:
    """The inboxes after replaying both logs, written as a new version.

    Trends that pass their keyword's rule, or else ``min_surge`` and
    ``min_count``, alert whoever followed them when their window closed.  An
    alert already delivered stays as it was.
    """
    passing = al.filter_by_rules(chain.top_feed(spark, base_dir).drop("rank"), read_table(spark, base_dir, "trend_rules"),
                                 default_min_surge=min_surge, default_min_count=min_count)
    followers = it.asof_intervals(chain.tagged_commands(spark, base_dir), chain.snapshot(spark, base_dir))
    after_all = F.lit((1 << 63) - 1).alias("recordOffset")
    replayed = al.fan_out_asof(passing, followers).select(*ib.ALERT_FIELDS, after_all)
    delivered = read_table(spark, base_dir, "alert_records").select(*ib.ALERT_FIELDS, "recordOffset")
    inbox = ib.build_inbox(delivered.unionByName(replayed))
    return write_and_read(spark, inbox, "inbox", sort_within=["userId", "position"])
