"""Gap-based sessions, split so that no key or time range lands on one task.

A session is a maximal run of rows in which each row's time is at most
``gap`` after the previous row's time (rows exactly ``gap`` apart merge); it
ends ``gap`` after its last row.

The plan has two stages:

1. **pieces** -- rows are grouped by ``(keys, time bucket)`` and merged with
   Spark's ``session_window`` inside each bucket.  This is a distributed,
   map-side-combining aggregation: a hot key is spread over its buckets;
2. **merge** -- pieces that touch across bucket edges are chained.  The
   pieces table is far smaller than the input.  With keys, a window over each
   key's pieces finds the chain starts; without keys, the skew-safe prefix
   scan does the same over the global order of pieces.

Only mergeable aggregates are supported: conditional counts.
"""

from __future__ import annotations

from typing import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamloom.config import materialize, work_dir
from streamloom.plans.prefix import DEFAULT_ROWS_PER_BUCKET, Running, cut_points, running


def _micros(duration: str) -> Column:
    return F.unix_micros(F.timestamp_seconds(F.lit(0)) + F.expr(f"INTERVAL {duration}"))


def sessions(df: DataFrame, ts: str, gap: str, keys: Sequence[str] = (),
             counts: Mapping[str, Column | None] | None = None,
             bucket: str = "1 hour", **prefix_kw) -> DataFrame:
    """One row per ``keys`` and session: keys, session_start, session_end and counts.

    ``counts`` maps an output name to a predicate (``None`` counts every row).
    """
    counts = dict(counts or {"events": None})
    gap_us = _micros(gap)
    bucket_us = _micros(bucket)
    count_cols = [
        (F.count(F.lit(1)) if p is None else F.count_if(F.coalesce(p, F.lit(False)))).cast("long").alias(n)
        for n, p in counts.items()]
    if not keys:
        # Rows of one instant share a session. Merged before the shuffle, they leave a bucket's task
        # one row per instant, however many rows the bucket has.
        df = df.groupBy(ts).agg(*count_cols)
        count_cols = [F.sum(n).alias(n) for n in counts]
    # Bucket ids come from plain integer arithmetic on microseconds, so they
    # are epoch-aligned whatever the session time zone.
    staged = df.withColumn("__sb", F.floor(F.unix_micros(F.col(ts)) / bucket_us).cast("long"))
    pieces = (staged.groupBy(*keys, "__sb", F.session_window(ts, gap).alias("__sw"))
              .agg(F.min(ts).alias("__first"), F.max(ts).alias("__last"), *count_cols)
              .drop("__sw"))

    if keys:
        by_key = Window.partitionBy(*keys).orderBy("__first", "__sb")
        prior = F.lag("__last").over(by_key)
        flagged = pieces.withColumn(
            "__new", F.when(prior.isNull() | ((F.unix_micros(F.col("__first")) - F.unix_micros(prior)) > gap_us), 1)
            .otherwise(0))
        sid = flagged.withColumn(
            "__sid", F.sum("__new").over(by_key.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    else:
        # The pieces table is small and feeds several scans: write it once to
        # the shared checkpoint folder so the input is not read again per scan.
        pieces = materialize(pieces, f"{work_dir(pieces.sparkSession, 'sessions')}/pieces")
        rows_per_bucket = prefix_kw.pop("rows_per_bucket", DEFAULT_ROWS_PER_BUCKET)
        cuts = cut_points(pieces, F.unix_micros("__first"), rows_per_bucket)
        prior = running(pieces, ["__first", "__sb"],
                        [Running("__prior_last", F.col("__last"), how="max", include_current=False)],
                        cuts=cuts, **prefix_kw)
        flagged = prior.withColumn(
            "__new",
            F.when(F.col("__prior_last").isNull()
                   | ((F.unix_micros(F.col("__first")) - F.unix_micros(F.col("__prior_last"))) > gap_us), 1)
            .otherwise(0).cast("long"))
        sid = running(flagged, ["__first", "__sb"], [Running("__sid", F.col("__new"))], cuts=cuts, **prefix_kw)

    merged = sid.groupBy(*keys, "__sid").agg(
        F.min("__first").alias("session_start"),
        F.max("__last").alias("__last"),
        *[F.sum(n).cast("long").alias(n) for n in counts])
    return merged.select(*keys, "session_start",
                         (F.col("__last") + F.expr(f"INTERVAL {gap}")).alias("session_end"),
                         *counts.keys())
