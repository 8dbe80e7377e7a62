"""Run one job by name and write its result as Parquet.

    python -m surgeline top_trend_feed /data/tables /data/out/top --master local[8]

The job reads the input tables under the second argument; its result is
written to the third (a new folder).  On a cluster, pass the cluster's
master and set ``spark.checkpoint.dir`` to shared storage.
"""

from __future__ import annotations

import argparse

from surgeline.plans import alerts, enrichment, inbox, ingest, interests, monitoring, trends
from surgeline.session import build_session
from surgeline.streaming import jobs as streams

JOBS = {
    name: getattr(module, name)
    for module, names in [
        (ingest, ["validate_posts", "rejected_posts", "post_fingerprints", "dedupe_posts",
                  "dedupe_posts_java_hash", "post_ingest", "rejection_summary", "poster_activity",
                  "window_throughput"]),
        (enrichment, ["extract_hashtags", "extract_mentions", "detect_language", "score_sentiment",
                      "post_keywords", "explode_keywords", "post_enrichment", "language_detection_model"]),
        (trends, ["tumbling_windows", "keyword_counts", "surge_scores", "drop_late_keywords",
                  "final_window_counts", "late_keyword_report", "trend_score_feed", "top_trend_feed",
                  "top_trends", "top_n_by_window", "mention_leaders", "trend_leaderboard_history",
                  "trend_streaks", "keyword_timeline", "distinct_posters_approx", "heavy_keywords_approx"]),
        (interests, ["validate_interest_commands", "rejected_interest_commands", "normalize_tags",
                     "follow_tags", "unfollow_tags", "interest_service", "interest_snapshot_upsert",
                     "latest_interests", "explode_interests", "tag_followers_ever", "tag_followers_current",
                     "follower_churn_by_tag"]),
        (alerts, ["trend_alerts", "trend_alerts_ever_followers", "trend_alerts_asof",
                  "trend_alerts_with_rules", "resolve_rules", "filter_by_rules", "rule_pass_report",
                  "alert_message", "trend_reach"]),
        (inbox, ["alert_inbox", "alerts_for_user", "trim_inbox", "pop_latest_alert", "user_alert_counts",
                 "alert_delivery_lag", "inbox_keyword_reach", "avro_round_trip"]),
        (monitoring, ["stage_metrics"]),
        (streams, ["post_ingest_stream", "post_enrichment_stream", "trend_scores_stream",
                   "top_trends_stream", "trend_alerts_stream", "interest_service_stream",
                   "alert_inbox_stream", "record_stream_copy", "end_to_end_resumable"]),
    ]
    for name in names
}
JOBS["parse_post_requests"] = ingest.parse_post_requests_query
JOBS["parse_interest_commands"] = interests.parse_interest_commands_query


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="surgeline", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("tables", help="folder holding the input tables")
    parser.add_argument("out", help="new folder for the result (Parquet)")
    parser.add_argument("--master", default=None, help="Spark master (default local[*])")
    parser.add_argument("--partitions", type=int, help="shuffle partitions; by default the session's own setting")
    args = parser.parse_args(argv)
    spark = build_session(args.master or "local[*]", app=f"surgeline-{args.job}",
                          shuffle_partitions=args.partitions)
    JOBS[args.job](spark, args.tables).write.parquet(args.out)


if __name__ == "__main__":
    main()
