"""Watermarks and late data, modelled per row over arrival order.

A bounded-out-of-orderness watermark trails the largest event time seen so
far by a fixed delay.  For each row, in arrival order, the model computes the
watermark that was in force before the row arrived (from the rows strictly
before it), whether the row is late, and whether the event-time window that
holds it had already closed, which is when a windowed count drops it.

The prior maximum is a running max in a global order, computed with the
skew-safe prefix scan: no single task sees the whole input.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamloom.functions.time import duration_micros
from streamloom.plans.prefix import Running, running

ARRIVAL_ORDER = ("arrival_ts", "event_id")


def watermark_trace(df: DataFrame, delay: str = "30 seconds", ts: str = "ts",
                    order: Sequence[str] = ARRIVAL_ORDER, **prefix_kw) -> DataFrame:
    """Add ``watermark_before``, ``behind_ms`` and ``late`` to every row."""
    traced = running(df, order, [Running("__prior_max", F.col(ts), how="max", include_current=False)],
                     **prefix_kw)
    delay_us = duration_micros(delay)
    wm = F.timestamp_micros(F.unix_micros("__prior_max") - F.lit(delay_us))
    behind = F.coalesce(F.greatest(F.lit(0), F.unix_millis("__prior_max") - F.unix_millis(ts)), F.lit(0))
    return (traced.withColumn("watermark_before", wm)
            .withColumn("behind_ms", behind.cast("long"))
            .withColumn("late", F.coalesce(F.col(ts) < F.col("watermark_before"), F.lit(False)))
            .drop("__prior_max"))


def with_window_drop(traced: DataFrame, size: str = "3 minutes", ts: str = "ts") -> DataFrame:
    """Add the row's window and ``dropped``: its window had closed when the row arrived."""
    w = F.window(ts, size)
    return (traced.withColumn("window_start", w.start).withColumn("window_end", w.end)
            .withColumn("dropped", F.coalesce(F.col("window_end") <= F.col("watermark_before"), F.lit(False))))


def late_rows(df: DataFrame, delay: str = "30 seconds", size: str = "3 minutes", **kw) -> DataFrame:
    """Rows a windowed count with this watermark drops as late."""
    return with_window_drop(watermark_trace(df, delay, **kw), size).where(F.col("dropped"))


def late_rows_per_window(df: DataFrame, delay: str = "30 seconds", size: str = "3 minutes",
                         **kw) -> DataFrame:
    """Per window: rows in total, kept, dropped, and the largest ``behind_ms``."""
    marked = with_window_drop(watermark_trace(df, delay, **kw), size)
    agg = marked.groupBy("window_start", "window_end").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("dropped")).cast("long").alias("dropped"),
        F.max("behind_ms").alias("max_behind_ms"))
    return agg.select("window_start", "window_end", "total",
                      (F.col("total") - F.col("dropped")).alias("kept"), "dropped", "max_behind_ms")


def delay_quantiles(df: DataFrame, ts: str = "ts", arrival: str = "arrival_ts",
                    accuracy: int = 10_000) -> DataFrame:
    """Per UTC day: rows, approximate p50/p90/p99 and exact maximum of ingest delay in ms."""
    delay = (F.unix_millis(arrival) - F.unix_millis(ts))
    day = F.date_from_unix_date(F.floor(F.unix_micros(ts) / 86_400_000_000).cast("int"))
    q = F.percentile_approx(delay, [0.5, 0.9, 0.99], accuracy)
    agg = df.groupBy(day.alias("day")).agg(F.count(F.lit(1)).alias("rows"), q.alias("q"),
                                           F.max(delay).alias("max_ms"))
    return agg.select("day", "rows", F.col("q")[0].cast("long").alias("p50_ms"),
                      F.col("q")[1].cast("long").alias("p90_ms"), F.col("q")[2].cast("long").alias("p99_ms"),
                      F.col("max_ms").cast("long").alias("max_ms"))
