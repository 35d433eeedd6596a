"""Time windows and count-triggered windows.

Tumbling and sliding windows are half-open ``[start, end)`` and aligned to the
epoch, exactly as Spark's ``window`` function assigns them; a window appears
only when it holds at least one row.  The same functions serve batch and
streaming DataFrames (for streams, add a watermark first).

Count triggers fire every ``n`` rows inside a window.  Their batch form numbers
the rows of each window with the skew-safe prefix scan of
:mod:`streamloom.plans.prefix`, so a busy window is spread over many tasks.
"""

from __future__ import annotations

from typing import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamloom.plans.prefix import Running, running


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def windowed(df: DataFrame, ts: str, size: str, slide: str | None = None,
             keys: Sequence[str] = (), aggs: Mapping[str, Column] | None = None) -> DataFrame:
    """Aggregate rows per ``keys`` and time window of ``size`` (sliding by ``slide``).

    Returns ``keys..., window_start, window_end`` and one column per entry of
    ``aggs`` (default: ``events = count(*)``).
    """
    aggs = dict(aggs or {"events": F.count(F.lit(1))})
    w = F.window(ts, size, slide) if slide else F.window(ts, size)
    out = df.groupBy(*keys, w.alias("window")).agg(*[e.alias(n) for n, e in aggs.items()])
    return out.select(*keys, F.col("window.start").alias("window_start"),
                      F.col("window.end").alias("window_end"), *aggs.keys())


def count_where(pred: Column) -> Column:
    """Number of rows matching ``pred`` (null counts as no match), as a bigint."""
    return F.count_if(F.coalesce(pred, F.lit(False))).cast("long")


def window_start(ts: Column | str, size: str) -> Column:
    """Start of the epoch-aligned tumbling window of ``size`` holding ``ts``."""
    return F.window(_col(ts), size).start


def count_trigger(df: DataFrame, ts: str, size: str, n: int, order: Sequence[str],
                  purge: bool = False, value: Column | None = None,
                  **prefix_kw) -> DataFrame:
    """Fire every ``n`` rows of each tumbling window of ``size`` over ``ts``.

    Rows of a window are taken in ``order``.  Without ``purge`` the k-th firing
    reports all rows of the window so far (``events = k*n``) and the id of the
    ``k*n``-th row.  With ``purge`` each firing reports only its own ``n`` rows
    and empties the window, so it carries the first and last id of the group
    and the sum of ``value``.  An incomplete last group never fires.
    """
    w = df.withColumn("window_start", window_start(ts, size))
    w = w.withColumn("window_end", F.window(ts, size).end)
    numbered = running(w, order, [Running("__rn", F.lit(1).cast("long"))],
                       keys=["window_start"], **prefix_kw)
    if not purge:
        fired = numbered.where(F.col("__rn") % n == 0)
        return fired.select("window_start", "window_end",
                            (F.col("__rn") / n).cast("long").alias("firing"),
                            F.col("__rn").alias("events"),
                            F.col("event_id").alias("last_event_id"))
    grouped = numbered.withColumn("firing", (F.floor((F.col("__rn") - 1) / n) + 1).cast("long"))
    value = F.lit(0) if value is None else value
    agg = grouped.groupBy("window_start", "window_end", "firing").agg(
        F.count(F.lit(1)).alias("events"),
        F.min_by("event_id", "__rn").alias("first_event_id"),
        F.max_by("event_id", "__rn").alias("last_event_id"),
        F.coalesce(F.sum(value), F.lit(0)).cast("long").alias("quantity_sum"))
    return agg.where(F.col("events") == n)


def global_count_window(df: DataFrame, n: int, order: Sequence[str], counts: Mapping[str, Column],
                        before: Mapping[str, int] | None = None, **prefix_kw) -> DataFrame:
    """A never-purged global window firing every ``n`` rows in ``order``.

    Firing k covers rows ``1..k*n``; ``counts`` are running conditional counts
    (name -> predicate) over those rows.  A trailing remainder never fires.
    ``before`` holds the number of ``events`` and the counts of rows that came before ``df``.
    """
    before = before or {}
    aggs = [Running("__rn", F.lit(1).cast("long"))] + [
        Running(name, F.when(F.coalesce(p, F.lit(False)), 1).otherwise(0).cast("long"))
        for name, p in counts.items()]
    numbered = running(df, order, aggs, **prefix_kw)
    for name, total in before.items():
        name = "__rn" if name == "events" else name
        numbered = numbered.withColumn(name, F.col(name) + F.lit(total))
    fired = numbered.where(F.col("__rn") % n == 0)
    return fired.select((F.col("__rn") / n).cast("long").alias("firing"),
                        F.col("__rn").alias("events"), *counts.keys(),
                        F.col("event_id").alias("last_event_id"))


def busiest_window(df: DataFrame, ts: str, size: str, slide: str, k: int = 1,
                   count_name: str = "registrations") -> DataFrame:
    """The ``k`` windows with the most rows; ties go to the earliest window."""
    counted = windowed(df, ts, size, slide, aggs={count_name: F.count(F.lit(1))})
    return counted.orderBy(F.desc(count_name), F.asc("window_start")).limit(k)
