"""Writing result tables to the shared folder."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from surgeline.session import run_dir


def write_table(df: DataFrame, path: str, sort_within: list[str] | None = None,
                mode: str = "errorifexists") -> str:
    """Write ``df`` as Parquet at ``path`` (a new folder by default)."""
    if sort_within:
        df = df.sortWithinPartitions(*sort_within)
    df.write.mode(mode).parquet(path)
    return path


def read_existing(spark: SparkSession, path: str, schema: str) -> DataFrame | None:
    """The table at ``path``, or None if there is no such path; any other failure is raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def write_and_read(spark: SparkSession, df: DataFrame, job: str,
                   sort_within: list[str] | None = None) -> DataFrame:
    """Write ``df`` to a fresh folder of the shared folder and read it back.

    The read-back is the job's result; it also cuts the lineage, so a lost
    executor never forces the whole chain to be recomputed.
    """
    path = write_table(df, run_dir(spark, job), sort_within)
    return spark.read.parquet(path)
