"""Query names paired with the SQL that states their result."""

from __future__ import annotations

from surgeline.plans import result_sql as sql


def all_oracles() -> dict[str, str]:
    return {
        "alert_inbox_stream": sql.ALERT_INBOX_SQL,
        "record_stream_copy": sql.DISTINCT_ALERT_RECORDS_SQL,
        "record_compaction": sql.DISTINCT_ALERT_RECORDS_SQL,
        "post_ingest_stream": sql.ACCEPTED_POSTS_SQL,
        "tumbling_windows": sql.TUMBLING_WINDOWS_SQL,
        "keyword_counts": sql.KEYWORD_COUNTS_SQL,
        "surge_scores": sql.SURGE_SCORES_SQL,
        "top_trends": sql.TOP_TRENDS_SQL,
        "drop_late_keywords": sql.KEPT_KEYWORD_ROWS_SQL,
        "final_window_counts": sql.CLOSED_WINDOW_COUNTS_SQL,
        "late_keyword_report": sql.LATE_KEYWORD_REPORT_SQL,
        "trend_score_feed": sql.TREND_SCORE_FEED_SQL,
        "top_trend_feed": sql.TOP_TREND_FEED_SQL,
        "mention_leaders": sql.MENTION_LEADERS_SQL,
        "trend_leaderboard_history": sql.TREND_LEADERBOARD_HISTORY_SQL,
        "trend_streaks": sql.TREND_STREAKS_SQL,
        "keyword_timeline": sql.KEYWORD_TIMELINE_SQL,
        "interest_service_stream": sql.INTEREST_CHANGELOG_SQL,
        "post_enrichment_stream": sql.ENRICHED_POSTS_SQL,
        "top_n_by_window": sql.WINDOW_LEADERS_SQL,
        "keyword_baseline_surge": sql.KEYWORD_BASELINES_SQL,
        "trend_related_keywords": sql.RELATED_KEYWORDS_SQL,
        "trend_feed_changes": sql.LEADER_CHANGES_SQL,
        "trend_corrections": sql.CORRECTED_LEADERS_SQL,
        "inbox_backfill": sql.BACKFILLED_INBOX_SQL,
        "top_topics": sql.TOPICS_SQL,
        "trending_phrases": sql.TRENDING_PHRASES_SQL,
    }
