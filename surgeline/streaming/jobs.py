"""Continuous jobs of the trend engine, each checkpointed and resumable.

Stages hand data to each other through folders written by Spark's file sink,
which commits every micro-batch exactly once (its metadata log), so a
downstream stream only ever reads committed files:

* ingest: request log -> ``checked`` (accepted posts and quarantine,
  partitioned by ``outcome``), with dedup state per bucket of fingerprints;
* enrichment: accepted posts -> ``enriched``;
* trends: enriched posts -> ``scores``, counted in event-time windows with a
  watermark, each window emitted once when it closes;
* leaders: closed-window scores -> ``top`` and ``alerts`` (per micro-batch;
  a whole window closes in one batch because the watermark is global);
* interests: command log -> ``changelog`` with state per bucket of users, and new
  versions of the stored ``snapshot`` table;
* inbox: alert records -> the ``inbox`` table in user buckets, each
  micro-batch writing new versions of the buckets it touches;
* record copy: alert records -> a typed, exactly-once ``records`` folder.

The logs must arrive in arrival (``seq``) order: a file stream takes new
files in order of modification time, so each new file must hold later lines
than the files before it.  The per-key state relies on that order to apply
commands and refuse repeats as the service would, and to drop copies.

Every ``start_*`` function returns the running query; pass ``trigger`` to run
continuously (for example ``{"processingTime": "30 seconds"}``).  The
``*_stream`` functions run their stages to the end of the available input
and return the resulting table; ``work_dir`` reuses an earlier run's
checkpoints, which resumes it where it stopped.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from surgeline import config, schemas
from surgeline.functions import text as tx
from surgeline.functions.validation import post_error
from surgeline.operators import alerts as al
from surgeline.operators import inbox as ib
from surgeline.operators import interests as it
from surgeline.operators import posts as po
from surgeline.operators import trends as tr
from surgeline.plans.io import read_existing
from surgeline.session import run_dir
from surgeline.sources.requests import parse_post_requests
from surgeline.sources.tables import read_table
from surgeline.streaming import state as st
from surgeline.streaming.relay import read_store, table_store

AVAILABLE_NOW = {"availableNow": True}


def read_log_stream(spark: SparkSession, base_dir: str, name: str, schema,
                    max_files: int | None = None) -> DataFrame:
    """The table ``name`` under ``base_dir`` as a file stream with a fixed schema.

    A table stored as a folder is streamed as it grows; a single file is
    picked out of its folder by name.
    """
    store = table_store(base_dir, name)
    limit = {"maxFilesPerTrigger": str(max_files)} if max_files else {}
    return read_store(spark, replace(store, options={**store.options, **limit}), schema)


def _start(df_writer, work_dir: str, name: str, trigger: dict | None) -> StreamingQuery:
    return (df_writer.option("checkpointLocation", f"{work_dir}/_checkpoints/{name}")
            .trigger(**(trigger or AVAILABLE_NOW)).start())


# ---- ingest and enrichment -------------------------------------------------

#: Buckets of dedup state.  A micro-batch calls Python once, and writes the state anew, for each bucket it touches.
DEDUP_BUCKETS = 1024


def start_ingest(spark: SparkSession, base_dir: str, work_dir: str, trigger: dict | None = None, max_files: int | None = None,
                 in_force: DataFrame | None = None, most_lag_ms: int | None = None,
                 buckets: int = DEDUP_BUCKETS) -> StreamingQuery:
    """Request log -> ``checked`` folder, one row per distinct request.

    Accepted posts have ``outcome = 'accepted'`` and a ``postId``; refused
    requests have ``outcome = 'refused'`` and an ``error``.  Repeats of a
    user's text are refused by state holding the last accepted time of each
    fingerprint (user and text), kept in ``buckets`` buckets; a job must
    resume with the number it began with.
    Copies of a valid line share its fingerprint, so that state also drops
    them.  Every refused line has a fingerprint of its own, so it goes the same
    way and the log is read and parsed once.

    ``in_force`` are the keys a backfill left behind (a stored table of
    ``dedup_keys_in_force``), from which the job takes over at the first line
    after that log.

    By default keys are kept for ever.  With ``most_lag_ms``, the most that a
    line's clock lags behind the newest one, keys and refused lines are
    forgotten when no later line can meet them; Spark then leaves out lines
    that lag more and counts them in its progress reports.
    """
    raw = read_log_stream(spark, base_dir, "post_requests", schemas.POST_REQUESTS, max_files)
    parsed = parse_post_requests(raw)
    checked = parsed.withColumn("error", post_error(F.col("userId"), F.col("text"), F.col("malformed")))
    expires = most_lag_ms is not None
    if expires:
        checked = (checked.withColumn("event_time", F.timestamp_millis("ts_ms"))
                   .withWatermark("event_time", f"{most_lag_ms} milliseconds"))
    lines = checked.drop("malformed")
    if in_force is not None:
        before = in_force.select("userId", "text", F.lit(True).alias("in_force"), F.col("seq").alias("seq_before"),
                                 F.col("acceptedMs").alias("accepted_before"))
        lines = lines.join(before, ["userId", "text"], "left").fillna(False, "in_force").fillna(0, ["seq_before", "accepted_before"])
    # Valid texts hold no line breaks and aren't empty, so no two pairs of text and user are joined to the same string,
    # and none to that of a refused line.
    identity = F.when(F.col("error").isNull(), F.concat_ws("\n", "text", "userId")).otherwise(F.concat(F.lit("\n"), "seq"))
    fingerprint = F.unhex(F.md5(identity))
    keyed = (lines.withColumn("fingerprint", fingerprint).withColumn("bucket", _bucket("fingerprint", buckets))
             .withColumn("error", F.coalesce("error", F.lit(""))))
    flagged = keyed.groupBy("bucket").applyInPandasWithState(
        st.dedupe_with_state(expires=expires), st.CHECKED_POST, st.DEDUP_STATE, "append",
        GroupStateTimeout.EventTimeTimeout if expires else GroupStateTimeout.NoTimeout)
    rows = flagged.withColumn("error", F.nullif("error", F.lit(""))).select(
        "seq",
        F.when(F.col("error").isNull(), tx.post_id(F.col("seq"))).alias("postId"),
        "userId", "text", F.col("ts_ms").alias("timestamp"), "error",
        F.when(F.col("error").isNull(), "accepted").otherwise("refused").alias("outcome"))
    writer = rows.writeStream.format("parquet").partitionBy("outcome").option("path", f"{work_dir}/checked")
    return _start(writer, work_dir, "ingest", trigger)


CHECKED_SCHEMA = T.StructType(schemas.POST_CREATED.fields + [
    T.StructField("error", T.StringType()), T.StructField("outcome", T.StringType())])


def accepted_posts(spark: SparkSession, work_dir: str, stream: bool = True) -> DataFrame:
    src = (spark.readStream.schema(CHECKED_SCHEMA) if stream else spark.read.schema(CHECKED_SCHEMA))
    checked = src.parquet(f"{work_dir}/checked")
    return checked.filter(F.col("outcome") == "accepted").select(*schemas.POST_CREATED.fieldNames())


def quarantine(spark: SparkSession, work_dir: str) -> DataFrame:
    checked = spark.read.schema(CHECKED_SCHEMA).parquet(f"{work_dir}/checked")
    return checked.filter(F.col("outcome") == "refused").select(
        "seq", F.col("timestamp").alias("ts_ms"), "userId", "text", "error")


def start_enrichment(spark: SparkSession, work_dir: str, trigger: dict | None = None) -> StreamingQuery:
    """Accepted posts -> ``enriched`` folder, each post enriched on its own."""
    enriched = po.enrich_posts(accepted_posts(spark, work_dir))
    writer = enriched.writeStream.format("parquet").option("path", f"{work_dir}/enriched")
    return _start(writer, work_dir, "enrichment", trigger)


# ---- trends, leaders and alerts --------------------------------------------

def start_trends(spark: SparkSession, work_dir: str, grace_ms: int = config.GRACE_MS,
                 window_ms: int = config.WINDOW_MS, trigger: dict | None = None) -> StreamingQuery:
    """Enriched posts -> ``scores``: keyword counts per event-time window,
    appended once per window when the watermark passes its end."""
    enriched = spark.readStream.schema(schemas.POST_ENRICHED).parquet(f"{work_dir}/enriched")
    rows = (tr.explode_keywords(enriched)
            .withColumn("event_time", F.timestamp_millis("timestamp"))
            .withWatermark("event_time", f"{grace_ms} milliseconds"))
    counts = rows.groupBy(F.window("event_time", f"{window_ms} milliseconds"), "keyword").agg(
        F.count(F.lit(1)).alias("count"))
    start, end = F.unix_millis(F.col("window.start")), F.unix_millis(F.col("window.end"))
    scores = counts.select(
        F.col("keyword").alias("hashtag"), start.alias("windowStart"), end.alias("windowEnd"),
        F.col("count").cast("int").alias("count"),
        tx.surge_score(F.col("count"), start, end).alias("surgeScore"))
    writer = scores.writeStream.format("parquet").option("path", f"{work_dir}/scores")
    return _start(writer, work_dir, "trends", trigger)


def latest_version(spark: SparkSession, folder: str) -> DataFrame | None:
    """The newest completed version of a versioned table, or None."""
    versions = read_existing(spark, f"{folder}/_versions", "version long")
    if versions is None:
        return None
    row = versions.agg(F.max("version").alias("v")).first()
    if row is None or row["v"] is None:
        return None
    return spark.read.parquet(f"{folder}/v={row['v']}")


def version_done(spark: SparkSession, folder: str, version: int) -> bool:
    versions = read_existing(spark, f"{folder}/_versions", "version long")
    return versions is not None and versions.filter(F.col("version") == version).limit(1).count() > 0


def commit_version(spark: SparkSession, folder: str, df: DataFrame, version: int) -> None:
    """Write version ``version`` of a table, then record it as complete.

    Readers only pick versions recorded in ``_versions``, so they never see
    a version being written; a retried batch rewrites the same version.
    """
    df.write.mode("overwrite").parquet(f"{folder}/v={version}")
    spark.createDataFrame([(version,)], "version long").write.mode("append").parquet(f"{folder}/_versions")


def followers_now(spark: SparkSession, base_dir: str, work_dir: str) -> DataFrame:
    """(hashtag, userId) of the newest completed snapshot, or, before there is one, of the stored table."""
    sets = latest_version(spark, f"{work_dir}/snapshot")
    if sets is None:
        sets = read_table(spark, base_dir, "interest_snapshot")
    return sets.select(F.explode(F.array_distinct("hashtags")).alias("hashtag"), "userId")


def start_leaders(spark: SparkSession, base_dir: str, work_dir: str, n: int = config.TOP_N,
                  trigger: dict | None = None, thresholds: tuple[float, int] | None = None) -> StreamingQuery:
    """Closed-window scores -> ``top`` leaders and ``alerts`` to followers.

    With ``thresholds`` (least surge score, least count) only leaders that
    pass them alert anyone; a keyword's own row in ``trend_rules`` replaces
    both, as it stands when each micro-batch is processed.

    Followers are the newest completed version of the interest stream's
    snapshot, or, before it has one, the stored table, as they stand when
    each micro-batch is processed.
    """
    scores = spark.readStream.schema(schemas.TREND_SCORE).parquet(f"{work_dir}/scores")

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        top = tr.rank_top_n(batch, n).drop("rank")
        top.write.mode("overwrite").parquet(f"{work_dir}/top/batch={batch_id}")
        edges = followers_now(spark, base_dir, work_dir)
        leaders = spark.read.parquet(f"{work_dir}/top/batch={batch_id}")
        if thresholds:
            leaders = al.filter_by_rules(leaders, read_table(spark, base_dir, "trend_rules"),
                                         default_min_surge=thresholds[0], default_min_count=thresholds[1])
        alerts = al.fan_out_by_user(leaders, edges).sortWithinPartitions("userId")
        alerts.write.mode("overwrite").parquet(f"{work_dir}/alerts/batch={batch_id}")

    return _start(scores.writeStream.foreachBatch(each_batch), work_dir, "leaders", trigger)


# ---- interests -------------------------------------------------------------

#: Buckets of the users' sets, as ``DEDUP_BUCKETS``.
INTEREST_BUCKETS = 1024


def start_interests(spark: SparkSession, base_dir: str, work_dir: str, trigger: dict | None = None,
                    max_files: int | None = None, buckets: int = INTEREST_BUCKETS) -> StreamingQuery:
    """Command log -> ``changelog``, applying each user's valid commands in
    order to a set that starts from the stored one.

    The users' sets are kept in ``buckets`` buckets of state; a job must
    resume with the number it began with.
    """
    raw = read_log_stream(spark, base_dir, "interest_commands", schemas.INTEREST_COMMANDS, max_files)
    # Refused commands change nothing, and copies of a valid line are
    # dropped by the user's state, so no state is kept per line.
    checked = it.checked_commands(raw, distinct=False)
    tagged = it.with_tags(it.valid_commands(checked)).withColumn("tags", F.array_distinct("tags"))
    stored = it.stored_sets(read_table(spark, base_dir, "interest_snapshot"))
    rows = tagged.join(stored, "userId", "left").select("seq", "ts_ms", "userId", "action", "tags", "stored")
    log = rows.withColumn("bucket", _bucket("userId", buckets)).groupBy("bucket").applyInPandasWithState(
        st.apply_interest_commands, st.CHANGELOG_ROW, st.INTEREST_STATE, "append",
        GroupStateTimeout.NoTimeout)
    writer = log.writeStream.format("parquet").option("path", f"{work_dir}/changelog")
    return _start(writer, work_dir, "interests", trigger)


def upsert_snapshot(current: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply changelog rows to a stored table: last row per user wins,
    tombstones remove the user, untouched users are kept."""
    last = changes.groupBy("userId").agg(
        F.max_by(F.struct("hashtags", "deleted", "ts_ms"), "seq").alias("row"))
    kept = current.join(last, "userId", "left_anti").select(
        "userId", F.array_sort(F.array_distinct("hashtags")).alias("hashtags"), "updatedMs")
    changed = last.filter(~F.col("row.deleted")).select(
        "userId", F.array_sort(F.array_distinct("row.hashtags")).alias("hashtags"),
        F.col("row.ts_ms").alias("updatedMs"))
    return kept.unionByName(changed)


def start_snapshots(spark: SparkSession, base_dir: str, work_dir: str,
                    trigger: dict | None = None) -> StreamingQuery:
    """Changelog -> a new version of the stored ``snapshot`` per micro-batch."""
    folder = f"{work_dir}/snapshot"
    log = spark.readStream.schema(schemas.CHANGELOG).parquet(f"{work_dir}/changelog")

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        if version_done(spark, folder, batch_id):
            return
        base = latest_version(spark, folder)
        if base is None:
            base = read_table(spark, base_dir, "interest_snapshot")
        commit_version(spark, folder, upsert_snapshot(base, batch), batch_id)

    return _start(log.writeStream.foreachBatch(each_batch), work_dir, "snapshots", trigger)


# ---- alert topic -----------------------------------------------------------

INBOX_BUCKETS = 64


def _bucket(col: str, buckets: int):
    return F.pmod(F.xxhash64(F.col(col)), F.lit(buckets)).cast("int")


def latest_inbox(spark: SparkSession, folder: str) -> DataFrame | None:
    """The newest committed version of every inbox bucket, as one table."""
    versions = read_existing(spark, f"{folder}/_versions", "bucket int, version long")
    if versions is None:
        return None
    newest = versions.groupBy("bucket").agg(F.max("version").alias("version")).collect()
    if not newest:
        return None
    paths = [f"{folder}/v={r['version']}/bucket={r['bucket']}" for r in newest]
    return spark.read.schema(_INBOX_SCHEMA).parquet(*paths)


_INBOX_SCHEMA = T.StructType(schemas.TREND_ALERT.fields + [T.StructField("position", T.IntegerType())])


def start_inbox(spark: SparkSession, base_dir: str, work_dir: str, trigger: dict | None = None,
                max_files: int | None = None, buckets: int = INBOX_BUCKETS) -> StreamingQuery:
    """Alert records -> the ``inbox``, kept in ``buckets`` buckets of users.

    Each micro-batch rewrites only the buckets of users that received new
    alerts: new alerts whose key is already in the inbox are repeats and add
    nothing, and positions are renumbered for the users that received
    alerts.  A bucket's new version becomes visible once recorded in
    ``_versions``; a retried batch is skipped or rewrites the same version.
    """
    folder = f"{work_dir}/inbox"
    records = read_log_stream(spark, base_dir, "alert_records", schemas.ALERT_RECORDS, max_files)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        if version_done(spark, folder, batch_id):
            return
        fresh = ib.unique_alerts(ib.distinct_records(batch)).withColumn("bucket", _bucket("userId", buckets))
        previous = latest_inbox(spark, folder)
        if previous is None:
            merged = ib.with_positions(fresh.drop("bucket"))
        else:
            touched_buckets = [r["bucket"] for r in fresh.select("bucket").distinct().collect()]
            old = (previous.withColumn("bucket", _bucket("userId", buckets))
                   .filter(F.col("bucket").isin(touched_buckets)).drop("bucket"))
            new = fresh.drop("bucket").join(old.select(*ib.ALERT_KEY), ib.ALERT_KEY, "left_anti")
            touched = new.select("userId").distinct()
            untouched = old.join(touched, "userId", "left_anti")
            renumbered = ib.with_positions(
                old.select(*ib.ALERT_FIELDS).join(touched, "userId", "left_semi").unionByName(new))
            merged = untouched.unionByName(renumbered)
        out = merged.withColumn("bucket", _bucket("userId", buckets))
        (out.repartitionByRange("bucket", "userId", "position").sortWithinPartitions("bucket", "userId", "position")
         .write.mode("overwrite").partitionBy("bucket").parquet(f"{folder}/v={batch_id}"))
        written = out.select("bucket").distinct().withColumn("version", F.lit(batch_id).cast("long"))
        written.write.mode("append").parquet(f"{folder}/_versions")

    return _start(records.writeStream.foreachBatch(each_batch), work_dir, "inbox", trigger)


def start_record_copy(spark: SparkSession, base_dir: str, work_dir: str, trigger: dict | None = None,
                      max_files: int | None = None) -> StreamingQuery:
    """Alert records -> ``records``: one row per offset, keyed by user."""
    records = read_log_stream(spark, base_dir, "alert_records", schemas.ALERT_RECORDS, max_files)
    rows = records.dropDuplicates(["recordOffset"]).repartition("userId")
    writer = rows.writeStream.format("parquet").option("path", f"{work_dir}/records")
    return _start(writer, work_dir, "record_copy", trigger)


# ---- runs to the end of the available input --------------------------------

def _run(*queries: StreamingQuery) -> None:
    for q in queries:
        q.awaitTermination()


def _work(spark: SparkSession, work_dir: str | None, job: str) -> str:
    return work_dir or run_dir(spark, job)


def post_ingest_stream(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """Accepted posts of the continuous ingest (quarantine under ``checked``)."""
    work = _work(spark, work_dir, "post_ingest_stream")
    _run(start_ingest(spark, base_dir, work))
    return accepted_posts(spark, work, stream=False)


def post_enrichment_stream(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """Enriched posts of the continuous enrichment."""
    work = _work(spark, work_dir, "post_enrichment_stream")
    _run(start_ingest(spark, base_dir, work))
    _run(start_enrichment(spark, work))
    return spark.read.schema(schemas.POST_ENRICHED).parquet(f"{work}/enriched")


def _trend_stages(spark: SparkSession, base_dir: str, work: str) -> None:
    _run(start_ingest(spark, base_dir, work))
    _run(start_enrichment(spark, work))
    _run(start_trends(spark, work))


def trend_scores_stream(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """Closed-window keyword scores of the continuous trend stage."""
    work = _work(spark, work_dir, "trend_scores_stream")
    _trend_stages(spark, base_dir, work)
    return spark.read.schema(schemas.TREND_SCORE).parquet(f"{work}/scores")


def top_trends_stream(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """Leaders of every closed window of the continuous trend stage."""
    work = _work(spark, work_dir, "top_trends_stream")
    _trend_stages(spark, base_dir, work)
    _run(start_leaders(spark, base_dir, work))
    return spark.read.parquet(f"{work}/top").select(*schemas.TREND_SCORE.fieldNames())


def interest_service_stream(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """Changelog of the continuous interest service (snapshots under ``snapshot``)."""
    work = _work(spark, work_dir, "interest_service_stream")
    _run(start_interests(spark, base_dir, work))
    _run(start_snapshots(spark, base_dir, work))
    return spark.read.schema(schemas.CHANGELOG).parquet(f"{work}/changelog")


def trend_alerts_stream(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """Alerts of the continuous chain: leaders joined with the follower
    index as it stands when each window's batch is processed."""
    work = _work(spark, work_dir, "trend_alerts_stream")
    return _whole_chain(spark, base_dir, work, None)


def alert_inbox_stream(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """Newest version of the continuously maintained inbox."""
    work = _work(spark, work_dir, "alert_inbox_stream")
    _run(start_inbox(spark, base_dir, work))
    return latest_inbox(spark, f"{work}/inbox").select(*ib.ALERT_FIELDS, "position")


def record_stream_copy(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """Rows of the exactly-once record folder."""
    work = _work(spark, work_dir, "record_stream_copy")
    _run(start_record_copy(spark, base_dir, work))
    return spark.read.schema(schemas.ALERT_RECORDS).parquet(f"{work}/records")


def _whole_chain(spark: SparkSession, base_dir: str, work: str, thresholds: tuple[float, int] | None) -> DataFrame:
    _run(start_interests(spark, base_dir, work), start_ingest(spark, base_dir, work))
    _run(start_snapshots(spark, base_dir, work), start_enrichment(spark, work))
    _run(start_trends(spark, work))
    _run(start_leaders(spark, base_dir, work, thresholds=thresholds))
    return spark.read.parquet(f"{work}/alerts").select(*schemas.TREND_ALERT.fieldNames())


def end_to_end_resumable(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """Every stage from the two logs to alerts; rerun with the same
    ``work_dir`` to resume from the checkpoints."""
    return _whole_chain(spark, base_dir, _work(spark, work_dir, "end_to_end"), None)


def live_rule_alerts(spark: SparkSession, base_dir: str, work_dir: str | None = None,
                     thresholds: tuple[float, int] = (0.00001, 5)) -> DataFrame:
    """As ``end_to_end_resumable``, but only trends that pass their keyword's
    rule, or else ``thresholds``, alert their followers."""
    return _whole_chain(spark, base_dir, _work(spark, work_dir, "live_rule_alerts"), thresholds)
