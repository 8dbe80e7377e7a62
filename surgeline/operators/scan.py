"""Running maximum over a global arrival order, without a single-task window.

The order column is cut into contiguous ranges (chunks) of about equally many
rows.  Each chunk's maximum is aggregated, the chunk maxima are turned into
prefix maxima, one row per chunk (broadcast, so its size is bounded by the
number of chunks), and the running maximum inside a chunk is a window partitioned by chunk.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from surgeline.session import shared_dir


def order_splits(table: DataFrame, chunks: int, order_col: str = "seq") -> list[float]:
    """Borders that cut ``table`` into about ``chunks`` ranges of equally many
    rows (a one-column scan), so a few outlying values leave them balanced."""
    quantiles = table.approxQuantile(order_col, [i / chunks for i in range(1, chunks)], 1 / (4 * chunks))
    return [-math.inf, *sorted(set(quantiles) or {0.0}), math.inf]


def default_chunks(spark: SparkSession) -> int:
    """Four ranges per core of the cluster (at least 16), so the running
    window inside a range is spread over every core; the prefix table then
    has that many rows."""
    return max(16, 4 * spark.sparkContext.defaultParallelism)


def running_max_before(rows: DataFrame, splits: list[float], order_col: str = "seq",
                       value_col: str = "timestamp", out_col: str = "prev_max",
                       total_col: str | None = None) -> DataFrame:
    """Add ``out_col``: the largest ``value_col`` over rows with a smaller
    ``order_col`` (rows with an equal value never count), null if none.

    ``splits`` are the borders of the ranges, from minus to plus infinity;
    any borders give right results.  Rows without an ``order_col`` are left
    out.  With ``total_col``, also add the largest ``value_col`` over all rows.
    """
    ranges = Bucketizer(splits=splits, inputCol=order_col, outputCol="_chunk", handleInvalid="skip")
    # The rows, partitioned by chunk, are checkpointed to the shared folder
    # once: the per-chunk maxima and the running window inside each chunk
    # both read them, so the rows upstream are computed only once (two lazy
    # branches would each recompute them, as column pruning gives each its
    # own shuffle).
    shared_dir(rows.sparkSession)
    parted = ranges.transform(rows).repartition(len(splits) - 1, "_chunk").checkpoint(eager=True)

    per_chunk = parted.groupBy("_chunk").agg(F.max(value_col).alias("_cmax"))
    ordered = Window.orderBy("_chunk")
    prefix = per_chunk.select(
        "_chunk",
        F.max("_cmax").over(ordered.rowsBetween(Window.unboundedPreceding, -1)).alias("_before"),
        F.max("_cmax").over(Window.partitionBy()).alias("_total"),
    )
    inside = Window.partitionBy("_chunk").orderBy(order_col).rangeBetween(Window.unboundedPreceding, -1)
    out = (
        parted.withColumn("_within", F.max(value_col).over(inside))
        .join(F.broadcast(prefix), "_chunk")
        .withColumn(out_col, F.greatest("_before", "_within"))
    )
    if total_col:
        out = out.withColumn(total_col, F.col("_total"))
    return out.drop("_chunk", "_within", "_before", "_total")
