"""SQL (DuckDB dialect) stating what some queries return.

Each constant is a whole query over the input tables registered as views
under their own names.  Tests run it in DuckDB and compare it with the
Spark query of the same meaning; queries whose result needs the sequential
dedup fold are checked against a plain-Python fold instead.
"""

import re

# Distinct request lines with the body bound to userId and text.
_PARSED_POSTS = r"""
WITH lines AS (SELECT DISTINCT ON (seq) seq, ts_ms, body FROM post_requests),
typed AS (
  SELECT seq, ts_ms, body,
         body IS NULL OR NOT coalesce(json_valid(body), false)
           OR json_type(CASE WHEN json_valid(body) THEN body END) <> 'OBJECT' AS malformed
  FROM lines),
parsed AS (
  SELECT seq, ts_ms, malformed,
         CASE WHEN NOT malformed THEN json_extract_string(body, '$.userId') END AS userId,
         CASE WHEN NOT malformed THEN json_extract_string(body, '$.text') END AS text
  FROM typed)
"""

_CHECKED_POSTS = _PARSED_POSTS + r""",
checked AS (
  SELECT *, CASE
    WHEN malformed THEN 'malformed'
    WHEN userId IS NULL OR NOT regexp_matches(userId, '[^\x00-\x20]') THEN 'blank_user'
    WHEN text IS NULL OR NOT regexp_matches(text, '[^\x00-\x20]') THEN 'blank_text'
    WHEN length(text) + length(regexp_replace(text, '[^\x{10000}-\x{10FFFF}]', '', 'g')) > 280 THEN 'too_long'
    WHEN NOT regexp_full_match(text, '[\p{L}\p{N}\p{P}\p{Z}]+') THEN 'bad_characters'
  END AS error
  FROM parsed)
"""

PARSED_POST_REQUESTS_SQL = _PARSED_POSTS + "SELECT seq, ts_ms, userId, text, malformed FROM parsed"

VALID_POST_REQUESTS_SQL = _CHECKED_POSTS + "SELECT seq, ts_ms, userId, text FROM checked WHERE error IS NULL"

POST_HASHTAGS_SQL = _PARSED_POSTS + r"""
SELECT seq, list_sort(list_distinct(regexp_extract_all(text, '#[A-Za-z0-9_]+'))) AS hashtags
FROM parsed WHERE text IS NOT NULL"""

POST_MENTIONS_SQL = _PARSED_POSTS + r"""
SELECT seq, list_sort(list_distinct(regexp_extract_all(text, '@[A-Za-z0-9_]+'))) AS mentions
FROM parsed WHERE text IS NOT NULL"""

# Distinct command lines with the decoded tag list and the refusal reason.
_CHECKED_COMMANDS = r"""
WITH lines AS (SELECT DISTINCT ON (seq) seq, ts_ms, userId, action, body FROM interest_commands),
typed AS (
  SELECT *, body IS NULL OR NOT coalesce(json_valid(body), false)
              OR json_type(CASE WHEN json_valid(body) THEN body END) <> 'OBJECT' AS malformed
  FROM lines),
decoded AS (
  SELECT seq, ts_ms, userId, action, malformed,
         CASE WHEN NOT malformed AND json_type(body, '$.hashtags') = 'ARRAY'
              THEN CAST(json_extract(body, '$.hashtags') AS VARCHAR[]) END AS hashtags
  FROM typed),
checked AS (
  SELECT *, CASE
    WHEN malformed THEN 'malformed'
    WHEN hashtags IS NULL THEN 'no_hashtags'
    WHEN len(hashtags) = 0 THEN 'empty_hashtags'
    WHEN list_count(hashtags) < len(hashtags) THEN 'null_tag'
  END AS error
  FROM decoded)
"""

VALID_INTEREST_COMMANDS_SQL = _CHECKED_COMMANDS + """
SELECT seq, ts_ms, userId, action, hashtags FROM checked WHERE error IS NULL"""

REFUSED_INTEREST_COMMANDS_SQL = _CHECKED_COMMANDS + """
SELECT seq, ts_ms, userId, action, error FROM checked WHERE error IS NOT NULL"""

# Java's Character.isWhitespace, spelled out for RE2.
_JAVA_SPACE = r"[\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]"

NORMALIZED_TAGS_SQL = _CHECKED_COMMANDS + f"""
SELECT seq, list_transform(hashtags, lambda t: regexp_replace(lower(t), '^{_JAVA_SPACE}+|{_JAVA_SPACE}+$', '', 'g')) AS tags
FROM checked WHERE error IS NULL"""

# Inbox: one alert per key valued as its earliest record, newest first per user.
_INBOX = r"""
WITH records AS (SELECT DISTINCT ON (recordOffset) * FROM alert_records),
alerts AS (
  SELECT DISTINCT ON (userId, hashtag, windowStart)
         userId, hashtag, windowStart, windowEnd, surgeScore, count, msg
  FROM records ORDER BY userId, hashtag, windowStart, recordOffset),
inbox AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY userId ORDER BY windowEnd DESC, count DESC, hashtag) AS INT)
              AS position
  FROM alerts)
"""

ALERT_INBOX_SQL = _INBOX + "SELECT * FROM inbox"

TRIMMED_INBOX_SQL = _INBOX + "SELECT * FROM inbox WHERE position <= 20"

POPPED_INBOX_SQL = _INBOX + """
SELECT userId, hashtag, windowStart, windowEnd, surgeScore, count, msg,
       CASE WHEN position > 1 THEN CAST(position - 1 AS INT) END AS position, position = 1 AS popped
FROM inbox"""

USER_ALERT_COUNTS_SQL = _INBOX + """
SELECT userId, count(*) AS alerts, count(DISTINCT hashtag) AS keywords,
       max(windowEnd) AS newest_window_end, count(*) > 20 AS over_limit
FROM inbox GROUP BY userId"""

INBOX_KEYWORD_REACH_SQL = _INBOX + """
SELECT hashtag, windowStart, max(count) AS count, count(DISTINCT userId) AS users
FROM inbox GROUP BY hashtag, windowStart"""

ALERT_DELIVERY_LAG_SQL = r"""
WITH records AS (SELECT DISTINCT ON (recordOffset) *, recordTs - windowEnd AS lag FROM alert_records),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY windowStart ORDER BY lag) AS rn,
         count(*) OVER (PARTITION BY windowStart) AS n
  FROM records)
SELECT windowStart, count(*) AS records, min(lag) AS min_lag, max(lag) AS max_lag,
       max(CASE WHEN rn = (n + 1) // 2 THEN lag END) AS median_lag,
       count(*) - count(DISTINCT (userId, hashtag)) AS repeats
FROM ranked GROUP BY windowStart"""

DISTINCT_ALERT_RECORDS_SQL = "SELECT DISTINCT ON (recordOffset) * FROM alert_records"

ALERT_RECORD_FIELDS_SQL = """
SELECT userId, hashtag, windowStart, windowEnd, surgeScore, count, msg
FROM (SELECT DISTINCT ON (recordOffset) * FROM alert_records)"""


# ---- the post chain: dedup fold, keywords, windows, lateness, leaders -------

# The quiet-period fold as a recursion over each fingerprint's arrivals.
_ACCEPTED = _CHECKED_POSTS + r""",
valid AS (SELECT seq, ts_ms, userId, text FROM checked WHERE error IS NULL),
ordered AS (
  SELECT *, row_number() OVER (PARTITION BY userId, text ORDER BY seq) AS rn FROM valid),
fold AS (
  WITH RECURSIVE f(userId, text, rn, seq, ts_ms, last_acc, duplicate) AS (
    SELECT userId, text, rn, seq, ts_ms, ts_ms, false FROM ordered WHERE rn = 1
    UNION ALL
    SELECT o.userId, o.text, o.rn, o.seq, o.ts_ms,
           CASE WHEN f.last_acc > o.ts_ms - 600000 THEN f.last_acc ELSE o.ts_ms END,
           f.last_acc > o.ts_ms - 600000
    FROM f JOIN ordered o ON o.userId = f.userId AND o.text = f.text AND o.rn = f.rn + 1)
  SELECT * FROM f),
posts AS (
  SELECT seq,
         (SELECT concat_ws('-', h[1:8], h[9:12], h[13:16], h[17:20], h[21:32])
          FROM (SELECT md5('post:' || CAST(seq AS VARCHAR)) AS h)) AS postId,
         userId, text, ts_ms AS timestamp
  FROM fold WHERE NOT duplicate),
kw AS (
  SELECT seq, postId, timestamp, unnest(list_sort(list_distinct(list_concat(
           list_transform(regexp_extract_all(text, '#[A-Za-z0-9_]+'), lambda x: lower(x)),
           list_transform(regexp_extract_all(text, '@[A-Za-z0-9_]+'), lambda x: lower(x)))))) AS keyword
  FROM posts),
rows AS (
  SELECT *, timestamp - timestamp % 300000 AS windowStart, timestamp - timestamp % 300000 + 300000 AS windowEnd
  FROM kw),
per_post AS (SELECT seq, max(timestamp) AS ts FROM rows GROUP BY seq),
prior AS (
  SELECT seq, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max
  FROM per_post),
marked AS (
  SELECT r.*, coalesce(p.prev_max >= r.windowEnd + 10000, false) AS late,
         (SELECT max(timestamp) FROM rows) >= r.windowEnd + 10000 AS closed
  FROM rows r JOIN prior p USING (seq)),
counts AS (
  SELECT windowStart, windowEnd, keyword, count(*) AS count FROM rows GROUP BY ALL),
feed AS (
  SELECT keyword AS hashtag, windowStart, windowEnd, CAST(count(*) AS INT) AS count,
         CAST(count(*) / 300.0 AS FLOAT) AS surgeScore
  FROM marked WHERE closed AND NOT late GROUP BY ALL),
top AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY windowStart ORDER BY count DESC, hashtag) AS rank FROM feed)
  WHERE rank <= 10)
"""

DEDUPED_POSTS_SQL = _ACCEPTED + "SELECT seq, userId, ts_ms, duplicate FROM fold"

ACCEPTED_POSTS_SQL = _ACCEPTED + "SELECT seq, postId, userId, text, timestamp FROM posts"

REFUSED_POSTS_SQL = _ACCEPTED + """
SELECT seq, ts_ms, userId, text, error FROM checked WHERE error IS NOT NULL
UNION ALL
SELECT seq, ts_ms, userId, text, 'duplicate' FROM fold WHERE duplicate"""

POSTER_ACTIVITY_SQL = _ACCEPTED + """
SELECT userId, count(*) AS valid, count(*) FILTER (WHERE NOT duplicate) AS accepted,
       count(*) FILTER (WHERE duplicate) AS duplicates, count(DISTINCT text) AS distinct_texts
FROM fold GROUP BY userId"""

REJECTION_SUMMARY_SQL = _ACCEPTED + """,
refused AS (
  SELECT ts_ms, error FROM checked WHERE error IS NOT NULL
  UNION ALL SELECT ts_ms, 'duplicate' FROM fold WHERE duplicate)
SELECT ts_ms - ts_ms % 300000 AS windowStart, ts_ms - ts_ms % 300000 + 300000 AS windowEnd, error,
       count(*) AS requests
FROM refused GROUP BY ALL"""

WINDOW_THROUGHPUT_SQL = _ACCEPTED + """,
per_seq AS (
  SELECT c.seq, c.ts_ms - c.ts_ms % 300000 AS windowStart, c.error IS NULL AS valid, c.userId,
         f.duplicate = false AS accepted, (SELECT count(*) FROM kw WHERE kw.seq = c.seq) AS n_kw
  FROM checked c LEFT JOIN fold f USING (seq))
SELECT windowStart, count(*) AS requests, count(*) FILTER (WHERE valid) AS valid,
       count(*) FILTER (WHERE accepted) AS accepted,
       CAST(coalesce(sum(n_kw) FILTER (WHERE accepted), 0) AS BIGINT) AS keyword_rows,
       count(DISTINCT userId) FILTER (WHERE valid) AS distinct_users
FROM per_seq GROUP BY windowStart"""

POST_KEYWORDS_SQL = _ACCEPTED + """
SELECT seq, list_sort(list_distinct(list_concat(
         list_transform(regexp_extract_all(text, '#[A-Za-z0-9_]+'), lambda x: lower(x)),
         list_transform(regexp_extract_all(text, '@[A-Za-z0-9_]+'), lambda x: lower(x))))) AS keywords
FROM posts"""

KEYWORD_ROWS_SQL = _ACCEPTED + "SELECT seq, postId, timestamp, keyword FROM kw"

TUMBLING_WINDOWS_SQL = _ACCEPTED + "SELECT seq, keyword, timestamp, windowStart, windowEnd FROM rows"

KEYWORD_COUNTS_SQL = _ACCEPTED + "SELECT windowStart, windowEnd, keyword, count FROM counts"

SURGE_SCORES_SQL = _ACCEPTED + """
SELECT windowStart, windowEnd, keyword, CAST(count AS INT) AS count,
       CAST(count / ((windowEnd - windowStart) // 1000) AS FLOAT) AS surgeScore
FROM counts"""

TOP_TRENDS_SQL = _ACCEPTED + """
SELECT hashtag, windowStart, windowEnd, count, surgeScore, CAST(rank AS INT) AS rank FROM (
  SELECT keyword AS hashtag, windowStart, windowEnd, CAST(count AS INT) AS count,
         CAST(count / 300.0 AS FLOAT) AS surgeScore,
         row_number() OVER (PARTITION BY windowStart ORDER BY count DESC, keyword) AS rank
  FROM counts)
WHERE rank <= 10"""

KEPT_KEYWORD_ROWS_SQL = _ACCEPTED + "SELECT seq, keyword, timestamp, windowStart FROM marked WHERE NOT late"

CLOSED_WINDOW_COUNTS_SQL = _ACCEPTED + """
SELECT windowStart, windowEnd, keyword, count(*) AS count FROM marked WHERE closed GROUP BY ALL"""

LATE_KEYWORD_REPORT_SQL = _ACCEPTED + """
SELECT windowStart, windowEnd, count(*) AS keyword_rows, count(*) FILTER (WHERE late) AS late_rows,
       count(DISTINCT seq) FILTER (WHERE late) AS late_posts
FROM marked GROUP BY ALL"""

TREND_SCORE_FEED_SQL = _ACCEPTED + "SELECT * FROM feed"

TOP_TREND_FEED_SQL = _ACCEPTED + "SELECT hashtag, windowStart, windowEnd, count, surgeScore FROM top"

MENTION_LEADERS_SQL = _ACCEPTED + """
SELECT windowStart, windowEnd, hashtag AS mention, count, CAST(rank AS INT) AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY windowStart ORDER BY count DESC, hashtag) AS rank
  FROM feed WHERE hashtag LIKE '@%')
WHERE rank <= 10"""

TREND_LEADERBOARD_HISTORY_SQL = _ACCEPTED + """
SELECT hashtag, count(*) AS windows, CAST(min(rank) AS INT) AS best_rank, max(count) AS peak_count,
       min(windowStart) AS first_window, max(windowStart) AS last_window
FROM top GROUP BY hashtag"""

TREND_STREAKS_SQL = _ACCEPTED + """
SELECT hashtag, min(windowStart) AS streak_start, max(windowEnd) AS streak_end, count(*) AS windows,
       CAST(sum(count) AS BIGINT) AS total_count, max(count) AS peak_count
FROM (SELECT *, windowStart // 300000 - row_number() OVER (PARTITION BY hashtag ORDER BY windowStart) AS island
      FROM top)
GROUP BY hashtag, island"""

KEYWORD_TIMELINE_SQL = _ACCEPTED + """,
spans AS (SELECT keyword, min(windowStart) AS lo, max(windowStart) AS hi FROM counts GROUP BY keyword),
grid AS (SELECT keyword, unnest(range(lo, hi + 1, 300000)) AS windowStart FROM spans)
SELECT g.keyword, g.windowStart, coalesce(c.count, 0) AS count
FROM grid g LEFT JOIN counts c USING (keyword, windowStart)"""

ALERT_MESSAGES_SQL = _ACCEPTED + """
SELECT hashtag, windowStart, '\U0001F525 ' || hashtag || ' spiked to ' || CAST(count AS VARCHAR) AS msg FROM top"""

_RESOLVED = _ACCEPTED + """,
resolved AS (
  SELECT t.*, r.hashtag AS rule_key,
         CASE WHEN r.hashtag IS NOT NULL THEN r.minSurge ELSE 3.0 END AS minSurge,
         CASE WHEN r.hashtag IS NOT NULL THEN r.minCount ELSE 100 END AS minCount
  FROM top t LEFT JOIN trend_rules r ON r.hashtag = t.hashtag)
"""

RESOLVED_RULES_SQL = _RESOLVED + """
SELECT hashtag, windowStart, count, surgeScore, rule_key, minSurge, CAST(minCount AS BIGINT) AS minCount
FROM resolved"""

PASSING_TRENDS_SQL = _RESOLVED + """
SELECT hashtag, windowStart, windowEnd, count, surgeScore FROM resolved
WHERE surgeScore >= minSurge AND count >= minCount"""

RULE_PASS_REPORT_SQL = _RESOLVED + """
SELECT rule_key, count(*) AS trends, count(*) FILTER (WHERE surgeScore >= minSurge AND count >= minCount) AS passed,
       min(count) FILTER (WHERE surgeScore >= minSurge AND count >= minCount) AS least_passing_count
FROM resolved GROUP BY rule_key"""

# ---- interests: per (user, tag) last touch, and alerts ------------------------

_EDGES = r""",
tagged AS (
  SELECT seq, ts_ms, userId, action,
         list_distinct(list_transform(hashtags, lambda t: regexp_replace(lower(t),
           '^[\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]+$',
           '', 'g'))) AS tags
  FROM checked_commands WHERE error IS NULL),
touches AS (
  SELECT userId, unnest(tags) AS tag, seq, ts_ms, action = 'follow' AS follow FROM tagged
  UNION ALL
  SELECT userId, unnest(list_distinct(hashtags)) AS tag, -9223372036854775808 AS seq,
         -9223372036854775808 AS ts_ms, true FROM interest_snapshot),
current_edges AS (
  SELECT tag AS hashtag, userId FROM touches GROUP BY tag, userId HAVING arg_max(follow, seq)),
ever_edges AS (
  SELECT DISTINCT tag AS hashtag, userId FROM touches WHERE follow)
"""


def _command_ctes(first: bool) -> str:
    """The command checks with their CTE names prefixed, to join another WITH list."""
    text = _CHECKED_COMMANDS
    for name in ("lines", "typed", "decoded"):
        text = re.sub(rf"\b{name}\b", f"command_{name}", text)
    text = re.sub(r"\bchecked\b", "checked_commands", text)
    return text if first else text.replace("WITH command_lines AS", ", command_lines AS", 1)


def _with_commands(sql: str) -> str:
    """Append the command checks and follower edges to a WITH list."""
    return sql + _command_ctes(first=False) + _EDGES


_ALERT_COLUMNS = """userId, hashtag, windowStart, windowEnd, surgeScore, count,
       '\U0001F525 ' || hashtag || ' spiked to ' || CAST(count AS VARCHAR) AS msg"""

CURRENT_FOLLOWERS_SQL = _with_commands(_ACCEPTED) + """
SELECT hashtag, list_sort(list(userId)) AS userIds, count(*) AS followers FROM current_edges GROUP BY hashtag"""

EVER_FOLLOWERS_SQL = _with_commands(_ACCEPTED) + """
SELECT hashtag, list_sort(list(userId)) AS userIds, count(*) AS followers FROM ever_edges GROUP BY hashtag"""

CURRENT_FOLLOWER_ALERTS_SQL = _with_commands(_ACCEPTED) + f"""
SELECT {_ALERT_COLUMNS} FROM top JOIN current_edges USING (hashtag)"""

EVER_FOLLOWER_ALERTS_SQL = _with_commands(_ACCEPTED) + f"""
SELECT {_ALERT_COLUMNS} FROM top JOIN ever_edges USING (hashtag)"""

RULED_ALERTS_SQL = _with_commands(_RESOLVED) + f"""
SELECT {_ALERT_COLUMNS} FROM resolved JOIN current_edges USING (hashtag)
WHERE surgeScore >= minSurge AND count >= minCount"""

TREND_REACH_SQL = _with_commands(_ACCEPTED) + """
SELECT t.hashtag, t.windowStart, t.count,
       (SELECT count(*) FROM current_edges c WHERE c.hashtag = t.hashtag) AS current_followers,
       (SELECT count(*) FROM ever_edges e WHERE e.hashtag = t.hashtag) AS ever_followers
FROM top t"""

FOLLOWER_CHURN_SQL = _command_ctes(first=True) + _EDGES + """
SELECT tag AS hashtag, ts_ms - ts_ms % 3600000 AS hourStart,
       count(*) FILTER (WHERE action = 'follow') AS follows,
       count(*) FILTER (WHERE action = 'unfollow') AS unfollows, count(DISTINCT userId) AS users
FROM (SELECT ts_ms, userId, action, unnest(tags) AS tag FROM tagged) GROUP BY ALL"""

FOLLOW_RESULTS_SQL = _command_ctes(first=True) + _EDGES + """
SELECT t.seq, t.userId, list_sort(list_distinct(list_concat(coalesce(s.hashtags, []), t.tags))) AS hashtags
FROM tagged t LEFT JOIN interest_snapshot s USING (userId) WHERE t.action = 'follow'"""

UNFOLLOW_RESULTS_SQL = _command_ctes(first=True) + _EDGES + """
SELECT seq, userId, CASE WHEN len(rest) > 0 THEN rest END AS hashtags, len(rest) = 0 AS deleted
FROM (SELECT t.seq, t.userId,
             list_sort(list_distinct(list_filter(s.hashtags, lambda x: NOT list_contains(t.tags, x)))) AS rest
      FROM tagged t JOIN interest_snapshot s USING (userId) WHERE t.action = 'unfollow')"""

ASOF_FOLLOWER_ALERTS_SQL = _with_commands(_ACCEPTED) + f"""
SELECT {_ALERT_COLUMNS} FROM (
  SELECT t.*, u.userId
  FROM top t JOIN touches u ON u.tag = t.hashtag AND u.ts_ms < t.windowEnd
  GROUP BY ALL HAVING arg_max(u.follow, u.seq))"""

# The service's changelog: the set after each command is every tag whose
# latest touch so far is a follow; unfollows by unknown users emit nothing.
_CHANGELOG_STEPS = """,
after AS (
  SELECT c.seq, c.ts_ms, c.userId, c.action,
         list_sort(list(u.tag) FILTER (WHERE u.held)) AS held
  FROM tagged c LEFT JOIN (
    SELECT c2.seq AS cseq, t.tag, arg_max(t.follow, t.seq) AS held
    FROM tagged c2 JOIN touches t ON t.userId = c2.userId AND t.seq <= c2.seq
    GROUP BY c2.seq, t.tag) u ON u.cseq = c.seq
  GROUP BY ALL),
sized AS (
  SELECT a.*, coalesce(len(held), 0) AS n,
         lag(coalesce(len(held), 0)) OVER (PARTITION BY a.userId ORDER BY a.seq) AS prev_n,
         row_number() OVER (PARTITION BY a.userId ORDER BY a.seq) AS idx,
         s.userId IS NOT NULL AS stored
  FROM after a LEFT JOIN interest_snapshot s USING (userId)),
changelog AS (
  SELECT seq, ts_ms, userId, CASE WHEN n > 0 THEN held END AS hashtags,
         action = 'unfollow' AND n = 0 AS deleted
  FROM sized
  WHERE action = 'follow' OR (CASE WHEN idx = 1 THEN stored ELSE prev_n > 0 END))
"""
_CHANGELOG = _command_ctes(first=True) + _EDGES + _CHANGELOG_STEPS

INTEREST_CHANGELOG_SQL = _CHANGELOG + "SELECT * FROM changelog"

INTEREST_PAIRS_SQL = _CHANGELOG + """
SELECT seq, unnest(hashtags) AS hashtag, userId FROM changelog WHERE NOT deleted"""

LATEST_INTERESTS_SQL = _CHANGELOG + """
SELECT userId, hashtags, seq FROM (
  SELECT *, row_number() OVER (PARTITION BY userId ORDER BY seq DESC) AS r FROM changelog)
WHERE r = 1 AND NOT deleted"""

UPSERTED_SNAPSHOT_SQL = _CHANGELOG + """,
last AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY userId ORDER BY seq DESC) AS r FROM changelog) WHERE r = 1)
SELECT userId, hashtags, ts_ms AS updatedMs FROM last WHERE NOT deleted
UNION ALL
SELECT userId, list_sort(list_distinct(hashtags)), updatedMs FROM interest_snapshot
WHERE userId NOT IN (SELECT userId FROM last)"""


# ---- fingerprints, enrichment, leaders, lookups, command parsing -------------

# Java String.hashCode over UTF-16 code units, astral characters as two units.
_JAVA_HASH = """
  (SELECT CASE WHEN h >= 2147483648 THEN h - 4294967296 ELSE h END FROM (
     SELECT list_reduce(list_prepend(0, flatten(list_transform(string_split(text, ''), lambda c:
              CASE WHEN unicode(c) < 65536 THEN [unicode(c)]
                   ELSE [55296 + ((unicode(c) - 65536) >> 10), 56320 + ((unicode(c) - 65536) & 1023)] END))),
            lambda a, b: (a * 31 + b) % 4294967296) AS h))"""

POST_FINGERPRINTS_SQL = _CHECKED_POSTS + f"""
SELECT seq, userId, CAST({_JAVA_HASH} AS INT) AS java_hash FROM checked WHERE error IS NULL"""

DEDUPED_BY_HASH_SQL = (_ACCEPTED
    .replace("valid AS (SELECT seq, ts_ms, userId, text FROM checked WHERE error IS NULL)",
             f"valid AS (SELECT seq, ts_ms, userId, {_JAVA_HASH} AS text FROM checked WHERE error IS NULL)")
    + "SELECT seq, userId, ts_ms, duplicate FROM fold")

ENRICHED_POSTS_SQL = _ACCEPTED + """
SELECT seq, postId, userId, text, timestamp,
       list_sort(list_distinct(regexp_extract_all(text, '#[A-Za-z0-9_]+'))) AS hashtags,
       list_sort(list_distinct(regexp_extract_all(text, '@[A-Za-z0-9_]+'))) AS mentions,
       'en' AS language, CAST(0.0 AS FLOAT) AS sentimentScore
FROM posts"""

POST_LANGUAGES_SQL = _ACCEPTED + "SELECT seq, 'en' AS language FROM posts"

POST_SENTIMENTS_SQL = _ACCEPTED + "SELECT seq, CAST(0.0 AS FLOAT) AS sentimentScore FROM posts"

WINDOW_LEADERS_SQL = _ACCEPTED + """
SELECT windowStart, windowEnd, list(struct_pack(keyword := keyword, count := count) ORDER BY rank) AS leaders
FROM (SELECT *, row_number() OVER (PARTITION BY windowStart ORDER BY count DESC, keyword) AS rank FROM counts)
WHERE rank <= 10 GROUP BY windowStart, windowEnd"""

STORED_USERS_INBOX_SQL = _INBOX + """
SELECT * FROM inbox WHERE userId IN (SELECT userId FROM interest_snapshot)"""

PARSED_INTEREST_COMMANDS_SQL = _CHECKED_COMMANDS + """
SELECT seq, ts_ms, userId, action, hashtags, malformed FROM checked"""

STAGE_ROWS_SQL = _with_commands(_ACCEPTED) + _CHANGELOG_STEPS + """
SELECT 'requests' AS stage, count(*) AS rows FROM lines
UNION ALL SELECT 'valid', count(*) FROM valid
UNION ALL SELECT 'accepted', count(*) FROM posts
UNION ALL SELECT 'keyword_rows', count(*) FROM rows
UNION ALL SELECT 'window_counts', count(*) FROM feed
UNION ALL SELECT 'top_trends', count(*) FROM top
UNION ALL SELECT 'commands', count(*) FROM command_lines
UNION ALL SELECT 'changelog', count(*) FROM changelog
UNION ALL SELECT 'follower_edges', count(*) FROM current_edges
UNION ALL SELECT 'alerts', count(*) FROM top JOIN current_edges USING (hashtag)"""

DEDUP_KEYS_IN_FORCE_SQL = _ACCEPTED + """
SELECT userId, text, max(seq) AS seq, max_by(ts_ms, seq) AS acceptedMs, max_by(ts_ms, seq) + 600000 AS expiresMs
FROM fold WHERE NOT duplicate GROUP BY userId, text
HAVING max_by(ts_ms, seq) > (SELECT max(ts_ms) FROM post_requests) - 600000"""

KEYWORD_BASELINES_SQL = _ACCEPTED + """,
baselines AS (
  SELECT c.windowStart, c.keyword, sum(e.count) / ((c.windowStart - min(e.windowStart)) / 300000) AS baseline
  FROM counts c JOIN counts e ON e.keyword = c.keyword AND e.windowStart < c.windowStart
  GROUP BY c.windowStart, c.keyword)
SELECT windowStart, windowEnd, keyword, count, baseline, count / baseline AS surge
FROM counts LEFT JOIN baselines USING (windowStart, keyword)"""

RELATED_KEYWORDS_SQL = _ACCEPTED + """
SELECT a.windowStart, a.keyword AS hashtag, b.keyword AS related, count(*) AS posts, count(*) / any_value(t.count) AS share
FROM marked a JOIN marked b ON a.seq = b.seq AND a.keyword != b.keyword AND NOT a.late AND NOT b.late
JOIN top t ON t.windowStart = a.windowStart AND t.hashtag = a.keyword
GROUP BY ALL"""

LEADER_CHANGES_SQL = _ACCEPTED + """,
pairs AS (
  SELECT coalesce(n.windowStart, p.windowStart + 300000) AS windowStart, coalesce(n.hashtag, p.hashtag) AS hashtag,
         n.rank AS rank, n.count AS count, p.rank AS previous_rank
  FROM top n FULL JOIN top p ON n.windowStart = p.windowStart + 300000 AND n.hashtag = p.hashtag)
SELECT windowStart, hashtag,
       CASE WHEN previous_rank IS NULL THEN 'entered' WHEN rank IS NULL THEN 'left'
            WHEN rank < previous_rank THEN 'up' ELSE 'down' END AS change, rank, count, previous_rank
FROM pairs WHERE rank IS DISTINCT FROM previous_rank AND windowStart + 310000 <= (SELECT max(timestamp) FROM rows)"""

CORRECTED_LEADERS_SQL = _ACCEPTED + """,
recounted AS (
  SELECT * FROM (
    SELECT windowStart, keyword AS hashtag, count,
           row_number() OVER (PARTITION BY windowStart ORDER BY count DESC, keyword) AS rank
    FROM counts WHERE windowEnd + 10000 <= (SELECT max(timestamp) FROM rows))
  WHERE rank <= 10)
SELECT coalesce(p.windowStart, c.windowStart) AS windowStart, coalesce(p.hashtag, c.hashtag) AS hashtag,
       p.rank AS published_rank, p.count AS published_count, c.rank AS corrected_rank, c.count AS corrected_count
FROM top p FULL JOIN recounted c ON p.windowStart = c.windowStart AND p.hashtag = c.hashtag
WHERE p.rank IS DISTINCT FROM c.rank OR p.count IS DISTINCT FROM c.count"""


# ---- repeats, backfills, engagement, topics and phrases ---------------------

REPEAT_CHAINS_SQL = _CHECKED_POSTS + """,
valid AS (
  SELECT *, max(ts_ms) OVER (PARTITION BY userId, text ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS peak
  FROM checked WHERE error IS NULL),
numbered AS (
  SELECT *, sum(CASE WHEN peak IS NULL OR ts_ms >= peak + 600000 THEN 1 ELSE 0 END) OVER (PARTITION BY userId, text ORDER BY seq) AS segment
  FROM valid),
segments AS (
  SELECT userId, text, count(*) AS n, max(ts_ms) >= min_by(ts_ms, seq) + 600000 AS chained FROM numbered GROUP BY userId, text, segment)
SELECT userId, text, CAST(sum(n) AS BIGINT) AS requests, count(*) AS segments,
       CAST(sum(CASE WHEN chained THEN n ELSE 0 END) AS BIGINT) AS chained_requests, max(CASE WHEN chained THEN n ELSE 0 END) AS longest_chain
FROM segments GROUP BY userId, text"""

BACKFILLED_INBOX_SQL = f"""
WITH replayed AS ({ASOF_FOLLOWER_ALERTS_SQL}),
delivered AS ({ALERT_INBOX_SQL}),
passing AS (
  SELECT a.* FROM replayed a LEFT JOIN trend_rules r ON r.hashtag = a.hashtag
  WHERE a.surgeScore >= coalesce(r.minSurge, 0.00001) AND a.count >= coalesce(r.minCount, 5)),
merged AS (
  SELECT * EXCLUDE (position) FROM delivered
  UNION ALL BY NAME SELECT * FROM passing p ANTI JOIN delivered d USING (userId, hashtag, windowStart))
SELECT *, row_number() OVER (PARTITION BY userId ORDER BY windowEnd DESC, count DESC, hashtag) AS position FROM merged"""

ALERT_ENGAGEMENT_SQL = f"""
WITH alerts AS ({ASOF_FOLLOWER_ALERTS_SQL}),
posted AS ({ACCEPTED_POSTS_SQL}),
words AS ({KEYWORD_ROWS_SQL}),
answers AS (
  SELECT a.hashtag, a.windowStart, a.userId,
         coalesce(bool_or(p.timestamp >= a.windowEnd - 1800000 AND p.timestamp < a.windowEnd), false) AS earlier,
         coalesce(bool_or(p.timestamp >= a.windowEnd AND p.timestamp < a.windowEnd + 1800000), false) AS later
  FROM alerts a LEFT JOIN (SELECT userId, keyword, posted.timestamp FROM posted JOIN words USING (seq)) p
    ON p.userId = a.userId AND p.keyword = a.hashtag
  WHERE a.windowEnd + 1800000 <= (SELECT max(timestamp) FROM posted)
  GROUP BY ALL)
SELECT hashtag, windowStart, count(*) AS alerted, count(*) FILTER (earlier) AS posted_before, count(*) FILTER (later) AS posted_after,
       count(*) FILTER (later AND NOT earlier) AS won_over
FROM answers GROUP BY ALL"""

TOPICS_SQL = f"""
WITH RECURSIVE kept AS (
  SELECT seq, windowStart, keyword FROM ({KEPT_KEYWORD_ROWS_SQL}) WHERE windowStart IN (SELECT windowStart FROM ({TREND_SCORE_FEED_SQL}))),
sizes AS (SELECT windowStart, keyword, count(*) AS n FROM kept GROUP BY ALL),
pairs AS (
  SELECT a.windowStart, a.keyword AS a, b.keyword AS b, count(*) AS n
  FROM kept a JOIN kept b ON a.seq = b.seq AND a.keyword != b.keyword GROUP BY ALL),
links AS (
  SELECT p.windowStart, a, b FROM pairs p JOIN sizes s ON s.windowStart = p.windowStart AND s.keyword = a
  JOIN sizes t ON t.windowStart = p.windowStart AND t.keyword = b WHERE p.n >= 3 AND p.n * 10 >= s.n + t.n - p.n),
reached AS (
  SELECT windowStart, keyword, keyword AS other FROM sizes
  UNION SELECT r.windowStart, r.keyword, l.b FROM reached r JOIN links l ON l.windowStart = r.windowStart AND l.a = r.other),
members AS (SELECT windowStart, keyword, min(other) AS id FROM reached GROUP BY ALL),
found AS (
  SELECT windowStart, id, list(DISTINCT keyword ORDER BY keyword) AS keywords, count(DISTINCT seq) AS count
  FROM kept JOIN members USING (windowStart, keyword) GROUP BY ALL),
names AS (
  SELECT DISTINCT ON (windowStart, id) windowStart, id, keyword AS topic
  FROM sizes JOIN members USING (windowStart, keyword) ORDER BY windowStart, id, n DESC, keyword)
SELECT * FROM (
  SELECT windowStart, topic, keywords, count, row_number() OVER (PARTITION BY windowStart ORDER BY count DESC, topic) AS rank
  FROM found JOIN names USING (windowStart, id))
WHERE rank <= 10"""

TRENDING_PHRASES_SQL = _ACCEPTED + r""",
runs AS (
  SELECT timestamp - timestamp % 3600000 AS hourStart, userId,
         unnest(string_split_regex(regexp_replace(text, '[#@][A-Za-z0-9_]+', '.', 'g'), '[^\p{L}\p{N}\p{Z}]+')) AS run
  FROM posts),
words AS (SELECT hourStart, userId, regexp_extract_all(run, '[\p{L}\p{N}]+') AS w FROM runs),
phrases AS (SELECT hourStart, userId, unnest(list_transform(range(1, len(w)), lambda i: lower(w[i] || ' ' || w[i + 1]))) AS phrase FROM words),
used AS (SELECT hourStart, phrase, count(DISTINCT userId) AS users FROM phrases GROUP BY ALL),
risen AS (
  SELECT u.*, coalesce(b.users, 0) AS users_before, (u.users - coalesce(b.users, 0)) / sqrt(coalesce(b.users, 0) + 1) AS rise
  FROM used u LEFT JOIN used b ON b.phrase = u.phrase AND b.hourStart = u.hourStart - 3600000
  WHERE u.hourStart - 3600000 IN (SELECT timestamp - timestamp % 3600000 FROM posts))
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY hourStart ORDER BY rise DESC, users DESC, phrase) AS rank FROM risen WHERE rise > 0)
WHERE rank <= 10"""
