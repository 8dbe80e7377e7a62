"""In-order deduplication with a quiet period (accept, then refuse repeats).

Rule: within one key, taken in arrival order, a row is a duplicate when the
last *accepted* row of the key has a time greater than its own time minus
the period; refused rows never extend the period.  This is a sequential fold,
so ``lag`` or ``dropDuplicates`` give wrong answers.

Most rows are decided by expressions over their key's rows:

1. A row at least one period past the largest earlier time of its key is
   accepted whatever came before, and starts a *segment*.  An accepted row is
   always later than every earlier row of its key, so a row that is not later
   is refused.
2. While the running maximum stays within one period of the segment's first
   row, every later row of the segment is refused.

What is left are new maxima of keys repeated densely for longer than a
period.  These few are walked through in order.

*Hot* keys have too many rows for one task.  They are folded in ranges of
arrival: each range is summed up as a table from the time that ends the quiet
period to the time last accepted in the range, the tables of a key are
chained, and then each range knows what was accepted before it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from surgeline import config

#: Hot keys are found in one of so many rows; which keys are found never changes the result.
SAMPLE = 64
#: A key with more than this share of the rows is hot.
HOT_SHARE = 1 / 500
#: Rows of a range of arrival, over all keys.
RANGE_ROWS = 2_000_000
#: Stands for "nothing accepted yet".
_NEVER = -(1 << 62)


def range_table(times: np.ndarray, period_ms: int) -> tuple[np.ndarray, np.ndarray]:
    """(ends, last): if the quiet period before these rows ends by ``ends[i]``, ``last[i]`` is accepted last.

    The smallest such ``i`` counts; past all ``ends`` no row is accepted.
    """
    peaks = np.unique(np.maximum.accumulate(times))  # only a new maximum can be accepted
    following = np.searchsorted(peaks, peaks + period_ms)
    following = np.where(following == len(peaks), np.arange(len(peaks)), following)
    while (further := following[following]).tolist() != following.tolist():
        following = further
    last = peaks[following]
    keep = np.append(last[1:] != last[:-1], True)
    return peaks[keep], last[keep]


def accepted_rows(times: np.ndarray, last: int, period_ms: int) -> np.ndarray:
    """Which of the rows are accepted, if the one before them was accepted at ``last``."""
    running, accepted = np.maximum.accumulate(times), np.zeros(len(times), bool)
    while (i := int(np.searchsorted(running, last + period_ms))) < len(times):
        accepted[i], last = True, int(times[i])
    return accepted


def _with_duplicate(schema: T.StructType, without: str) -> T.StructType:
    return T.StructType([f for f in schema if f.name != without] + [T.StructField("duplicate", T.BooleanType())])


def walk_in_order(rows: DataFrame, keys: Sequence[str], order_col: str, time_col: str, period_ms: int) -> DataFrame:
    """``rows`` with ``duplicate``; those of a segment share the time ``_last`` accepted before them."""
    schema = _with_duplicate(rows.schema, "_last")
    segment = [*keys, "_last"]

    def walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, last = None, 0
        for pdf in batches:
            duplicate = []
            for key, t in zip(zip(*(pdf[c] for c in segment)), pdf[time_col]):
                if key != current:
                    current, last = key, key[-1]
                duplicate.append(t < last + period_ms)
                last = last if duplicate[-1] else t
            yield pdf[schema.names[:-1]].assign(duplicate=duplicate)

    return rows.repartition(*keys).sortWithinPartitions(*segment, order_col).mapInPandas(walk, schema)


def fold_in_ranges(rows: DataFrame, keys: Sequence[str], order_col: str, time_col: str, period_ms: int) -> DataFrame:
    """``rows`` with ``duplicate``, each key folded in parallel over its ranges of arrival (``_range``)."""
    schema = _with_duplicate(rows.schema, "_range")
    key = [*keys, "_range"]
    longs = T.ArrayType(T.LongType())

    def sum_up(pdf: pd.DataFrame) -> pd.DataFrame:
        ends, last = range_table(pdf.sort_values(order_col)[time_col].to_numpy(np.int64), period_ms)
        return pdf[key].head(1).assign(ends=[ends], exits=[last])

    def chain(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf, before, last = pdf.sort_values("_range"), [], _NEVER
        for ends, exits in zip(pdf["ends"], pdf["exits"]):
            before.append(last)
            i = int(np.searchsorted(ends, last + period_ms))
            last = int(exits[i]) if i < len(ends) else last
        return pdf[key].assign(before=before)

    def decide(pdf: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(order_col)
        accepted = accepted_rows(pdf[time_col].to_numpy(np.int64), int(known["before"].iloc[0]), period_ms)
        return pdf[schema.names[:-1]].assign(duplicate=~accepted)

    fields = [rows.schema[c] for c in key]
    ranges = rows.groupBy(*key)
    tables = ranges.applyInPandas(sum_up, T.StructType([*fields, T.StructField("ends", longs), T.StructField("exits", longs)]))
    before = tables.groupBy(*keys).applyInPandas(chain, T.StructType([*fields, T.StructField("before", T.LongType())]))
    return ranges.cogroup(before.groupBy(*key)).applyInPandas(decide, schema)


def dedupe_in_order(rows: DataFrame, keys: Sequence[str], order_col: str = "seq", time_col: str = "ts_ms",
                    period_ms: int = config.DEDUP_MS, sample: int = SAMPLE, range_rows: int = RANGE_ROWS) -> DataFrame:
    """Add ``duplicate`` to ``rows`` by the quiet-period rule per ``keys``.

    Rows repeating an ``order_col`` value must be whole-row copies; they count once.
    """
    keys = list(keys)
    fingerprint = F.xxhash64(*keys)
    found = (rows.filter(F.pmod(F.xxhash64(order_col), F.lit(sample)) == 0)
             .select(fingerprint.alias("key"), F.col(order_col).alias("at")).rollup("key")
             .agg(F.grouping("key").alias("all"), F.count(F.lit(1)).alias("n"), F.min("at").alias("first"),
                  F.max("at").alias("last"))
             .orderBy(F.desc("all"), F.desc("n")).limit(1 + math.ceil(1 / HOT_SHARE)).collect())
    n, first, last = (found[0]["n"], found[0]["first"], found[0]["last"]) if found else (0, 0, 0)
    hot = [r["key"] for r in found[1:] if r["n"] > max(n * HOT_SHARE, 10)]
    ranges = max(8, n * sample // range_rows)
    step = max(((last or 0) - (first or 0)) // ranges, 1)
    in_range = F.least(F.greatest(F.floor((F.col(order_col) - (first or 0)) / step), F.lit(0)), F.lit(ranges - 1))

    by_key = Window.partitionBy(*keys).orderBy(order_col)
    t, so_far = F.col(time_col), by_key.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    plain = rows.filter(~fingerprint.isin(hot)) if hot else rows
    marked = (
        plain.repartition(*keys).distinct()
        .withColumn("_prev", F.max(t).over(by_key.rowsBetween(Window.unboundedPreceding, -1)))
        .withColumn("duplicate", F.col("_prev").isNotNull() & (t < F.col("_prev") + period_ms))
        .withColumn("_last", F.last(F.when(~F.col("duplicate"), t), ignorenulls=True).over(so_far))
    )
    open_row = F.col("duplicate") & (t > F.col("_prev")) & (t >= F.col("_last") + period_ms)
    order = (keys, order_col, time_col, period_ms)
    out = (marked.filter(~open_row).select(*rows.columns, "duplicate")
           .unionByName(walk_in_order(marked.filter(open_row).select(*rows.columns, "_last"), *order)))
    if hot:
        ranged = rows.filter(fingerprint.isin(hot)).distinct().withColumn("_range", in_range)
        out = out.unionByName(fold_in_ranges(ranged, *order))
    return out
