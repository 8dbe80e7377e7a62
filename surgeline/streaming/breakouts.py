"""Alerts at the moment a keyword passes its thresholds, while its window is still running."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from surgeline import config, schemas
from surgeline.functions import text as tx
from surgeline.operators import alerts as al
from surgeline.operators import trends as tr
from surgeline.session import run_dir
from surgeline.sources.tables import read_table
from surgeline.streaming import jobs

ALERT_FIELDS = [*schemas.TREND_ALERT.names, "breakoutMs"]


def with_needed(trends: DataFrame, rules: DataFrame, thresholds: tuple[float, int], window_ms: int) -> DataFrame:
    """``trends`` with ``needed``, the smallest count that passes the keyword's rule, or else ``thresholds``."""
    resolved = al.resolve_rules(trends, rules, *thresholds)
    # The score is a rounded number, so the count that reaches it is looked for around the exact one.
    about = F.ceil(F.col("minSurge") * (window_ms / 1000))
    least = F.greatest(F.col("minCount"), about - 1, F.lit(1))
    passing = F.filter(F.sequence(least, least + 2), lambda n: tx.surge_score(n, F.lit(0), F.lit(window_ms)) >= F.col("minSurge"))
    return resolved.select(*trends.columns, F.array_min(passing).alias("needed"))


def breakouts(rows: DataFrame, counts: DataFrame, rules: DataFrame, thresholds: tuple[float, int],
              window_ms: int = config.WINDOW_MS) -> DataFrame:
    """Trends whose ``needed``-th keyword row by ``seq`` is among ``rows``, as of that row.

    ``counts`` (windowStart, keyword, before) are the rows of earlier batches.
    No keyword needs more rows than the strictest rule asks for, so Spark
    limits each keyword's rows before it shuffles them.
    """
    default = rows.sparkSession.range(1).select(F.lit(None).cast("string").alias("hashtag"))
    keys = rules.select("hashtag").unionByName(default)
    strictest = with_needed(keys, rules, thresholds, window_ms).agg(F.max("needed")).first()[0]
    order = Window.partitionBy("windowStart", "keyword").orderBy("seq")
    first = (rows.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= strictest)
             .join(counts, ["windowStart", "keyword"], "left")
             .select(F.col("keyword").alias("hashtag"), "windowStart", "windowEnd", F.col("timestamp").alias("breakoutMs"),
                     (F.col("place") + F.coalesce("before", F.lit(0))).cast("int").alias("count")))
    return (with_needed(first, rules, thresholds, window_ms).filter("count = needed").drop("needed")
            .withColumn("surgeScore", tx.surge_score(F.col("count"), F.col("windowStart"), F.col("windowEnd"))))


def start_early_alerts(spark: SparkSession, base_dir: str, work_dir: str, thresholds: tuple[float, int],
                       most_lag_ms: int = 3_600_000, trigger: dict | None = None) -> StreamingQuery:
    """Enriched posts -> ``early`` alerts, one per breakout and follower.

    The counts of running windows are a table with a version per micro-batch,
    written after the batch's alerts: a batch that is retried starts from the
    same counts and replaces its own alerts.  Posts more than ``most_lag_ms``
    behind the newest are left out, and so are the counts of their windows.
    """
    folder = f"{work_dir}/early_counts"
    posts = spark.readStream.schema(schemas.POST_ENRICHED).parquet(f"{work_dir}/enriched")

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        if jobs.version_done(spark, folder, batch_id):
            return
        counts = jobs.latest_version(spark, folder)
        if counts is None:
            counts = spark.createDataFrame([], "windowStart long, keyword string, before long, newest long")
        newest = counts.agg(F.max("newest")).first()[0] or 0
        rows = tr.with_window(tr.explode_keywords(batch)).filter(F.col("timestamp") >= newest - most_lag_ms)
        found = breakouts(rows, counts.drop("newest"), read_table(spark, base_dir, "trend_rules"), thresholds)
        found.write.mode("overwrite").parquet(f"{work_dir}/breakouts/batch={batch_id}")
        found = spark.read.parquet(f"{work_dir}/breakouts/batch={batch_id}")
        alerts = al.fan_out_by_user(found, jobs.followers_now(spark, base_dir, work_dir), carry=("breakoutMs",))
        alerts.write.mode("overwrite").parquet(f"{work_dir}/early/batch={batch_id}")

        added = rows.groupBy("windowStart", "keyword").agg(F.count(F.lit(1)).alias("before"), F.max("timestamp").alias("newest"))
        total = (counts.unionByName(added).groupBy("windowStart", "keyword")
                 .agg(F.sum("before").alias("before"), F.max("newest").alias("newest")))
        latest = max(newest, batch.agg(F.max("timestamp")).first()[0] or 0)
        running = total.filter(F.col("windowStart") + config.WINDOW_MS > latest - most_lag_ms)
        jobs.commit_version(spark, folder, running, batch_id)

    writer = posts.writeStream.foreachBatch(each_batch).option("checkpointLocation", f"{work_dir}/_checkpoints/early")
    return writer.trigger(**(trigger or jobs.AVAILABLE_NOW)).start()


def early_trend_alerts(spark: SparkSession, base_dir: str, work_dir: str | None = None,
                       thresholds: tuple[float, int] = (0.00001, 5)) -> DataFrame:
    """Alerts sent when keywords break out; rerun with the same ``work_dir`` to go on with new lines."""
    work = work_dir or run_dir(spark, "early_trend_alerts")
    for stage in (jobs.start_interests, jobs.start_snapshots, jobs.start_ingest):
        stage(spark, base_dir, work).awaitTermination()
    jobs.start_enrichment(spark, work).awaitTermination()
    start_early_alerts(spark, base_dir, work, thresholds).awaitTermination()
    return spark.read.parquet(f"{work}/early").select(*ALERT_FIELDS)
