"""Forecasts of window counts from the windows before."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: How much less each earlier window weighs, from "only the last window" to "all alike".
DECAYS = (0.0, 0.2, 0.4, 0.6, 0.8, 1.0)


def forecast_counts(counts: DataFrame, window_ms: int, history: int = 12, decays: tuple[float, ...] = DECAYS) -> DataFrame:
    """(windowStart, hashtag, forecast, last_count, actual) for all windows up to the one after the last.

    ``counts`` has windowStart, hashtag and count, and should be a stored
    table.  A forecast is a weighted mean of the counts in the ``history``
    windows before, missing ones being 0.  Of all ``decays``, each window uses
    the one whose forecasts were best in the windows before it.  A keyword
    without a count in those windows has no row.
    """
    end = counts.agg(F.max("windowStart")).first()[0]
    end = None if end is None else end + window_ms
    ago, count = F.col("ago"), F.col("count")
    forecasts = [
        F.sum(F.when(ago > 0, count * F.pow(F.lit(d), ago - 1)).otherwise(0)) / sum(d ** i for i in range(history))
        for d in decays]
    reached = counts.select("windowStart", "hashtag", "count", F.explode(F.sequence(F.lit(0), F.lit(history))).alias("ago"))
    rows = (reached.groupBy((F.col("windowStart") + ago * window_ms).alias("windowStart"), "hashtag")
            .agg(F.array(*forecasts).alias("forecasts"), F.max(ago).alias("oldest"),
                 F.coalesce(F.sum(F.when(ago == 1, count)), F.lit(0)).alias("last_count"),
                 F.coalesce(F.sum(F.when(ago == 0, count)), F.lit(0)).alias("actual"))
            .filter((F.col("oldest") > 0) & (F.col("windowStart") <= F.lit(end)))
            .withColumn("actual", F.when(F.col("windowStart") < F.lit(end), F.col("actual"))))
    errors = [F.sum(F.pow(F.col("forecasts")[i] - F.col("actual"), 2)) for i in range(len(decays))]
    earlier = Window.orderBy("windowStart").rowsBetween(Window.unboundedPreceding, -1)
    # One row per window, so a single task can add them up in order.
    per_window = rows.groupBy("windowStart").agg(*[e.alias(f"e{i}") for i, e in enumerate(errors)])
    past = F.array(*[F.coalesce(F.sum(f"e{i}").over(earlier), F.lit(0.0)) for i in range(len(decays))])
    best = per_window.select("windowStart", past.alias("past")).select(
        "windowStart", F.array_position("past", F.array_min("past")).cast("int").alias("best"))
    return rows.join(best, "windowStart").select(
        "windowStart", "hashtag", F.element_at("forecasts", F.col("best")).alias("forecast"), "last_count", "actual")
