"""A record folder that is filled continuously and rewritten as a few large files from time to time.

Every micro-batch adds a part, and a compaction rewrites all parts so far.
Readers take the newest finished compaction and the parts after it, so they
change from the old files to the new ones at once, by the row that records
the compaction.  Files that are no longer read stay until someone removes
them, since older readers may still use them.
"""

from __future__ import annotations

import math
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from surgeline import schemas
from surgeline.plans.io import read_existing
from surgeline.streaming import jobs

_LOG = "upto long, path string"


def start_filling(spark: SparkSession, base_dir: str, folder: str, trigger: dict | None = None,
                  max_files: int | None = None) -> StreamingQuery:
    """Alert records -> parts of ``folder``, one row per offset."""
    records = jobs.read_log_stream(spark, base_dir, "alert_records", schemas.ALERT_RECORDS, max_files)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        if not jobs.version_done(spark, f"{folder}/parts", batch_id):
            jobs.commit_version(spark, f"{folder}/parts", batch, batch_id)

    writer = records.dropDuplicates(["recordOffset"]).writeStream.foreachBatch(each_batch)
    return writer.option("checkpointLocation", f"{folder}/_checkpoint").trigger(**(trigger or jobs.AVAILABLE_NOW)).start()


def _files(spark: SparkSession, folder: str) -> tuple[list[str], int | None]:
    """The folders a reader takes, and the last part, or None if all parts are compacted."""
    done = read_existing(spark, f"{folder}/compactions", _LOG)
    last = done.orderBy(F.desc("upto")).first() if done is not None else None
    parts = read_existing(spark, f"{folder}/parts/_versions", "version long")
    new = [] if parts is None else [r[0] for r in parts.filter(F.col("version") > (last["upto"] if last else -1)).distinct().collect()]
    return ([last["path"]] if last else []) + [f"{folder}/parts/v={v}" for v in sorted(new)], max(new, default=None)


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """All records of ``folder``, each once."""
    paths, _ = _files(spark, folder)
    return spark.read.schema(schemas.ALERT_RECORDS).parquet(*paths) if paths else spark.createDataFrame([], schemas.ALERT_RECORDS)


def compact(spark: SparkSession, folder: str, file_bytes: int = 256 << 20) -> bool:
    """Rewrite the records as files of about ``file_bytes``, users together; False if nothing was added since the last time."""
    _, last = _files(spark, folder)
    if last is None:
        return False
    records = read_records(spark, folder)
    size = records.select("_metadata.file_path", "_metadata.file_size").distinct().agg(F.sum("file_size")).first()[0] or 0
    path = f"{folder}/whole/{uuid.uuid4().hex}"
    (records.repartitionByRange(max(1, math.ceil(size / file_bytes)), "userId", "recordOffset")
     .sortWithinPartitions("userId", "recordOffset").write.parquet(path))
    spark.createDataFrame([(last, path)], _LOG).coalesce(1).write.mode("append").parquet(f"{folder}/compactions")
    return True
