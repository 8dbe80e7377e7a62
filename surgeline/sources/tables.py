"""Batch reads of the input tables, one Parquet file or folder per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from surgeline import schemas

_SCHEMAS = {
    "post_requests": schemas.POST_REQUESTS,
    "interest_commands": schemas.INTEREST_COMMANDS,
    "interest_snapshot": schemas.INTEREST_SNAPSHOT,
    "alert_records": schemas.ALERT_RECORDS,
    "trend_rules": schemas.TREND_RULES,
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` under ``base_dir`` with its fixed schema.

    The explicit schema avoids inference and keeps the column order stable;
    Catalyst still prunes columns and pushes filters into the scan.
    """
    reader = spark.read
    if name in _SCHEMAS:
        reader = reader.schema(_SCHEMAS[name])
    return reader.parquet(table_path(base_dir, name))
