"""Skew-safe running aggregates (prefix scans) over an ordered sequence.

A running value ("count so far", "largest time so far") is naturally written
as ``agg(x).over(Window.partitionBy(key).orderBy(...).rowsBetween(...))``.
That plan sends every row of a key to one task, and with no key at all it
sends the whole input to a single task.  With one user holding a tenth of
all rows, or with a global order, that task becomes the job.

:func:`running` splits the ordered sequence into buckets by the leading
ordering column (for keyed scans, only the keys that hold more rows than a
bucket; the others stay whole), then

1. computes each aggregate inside every ``(key, bucket)`` with a window frame
   (one task per bucket, so a hot key is spread over many tasks);
2. aggregates every ``(key, bucket)`` to one total row (partial aggregation
   before the shuffle, so only a small table moves);
3. turns the totals into per-bucket offsets with a prefix scan over the
   small table of buckets, and
4. joins the offsets back and combines them with the in-bucket values.

Only associative aggregates (sum, max, min) are supported, which is what a
prefix scan needs.  Without keys, buckets are cut at approximate quantiles of
the leading column so that each holds about ``rows_per_bucket`` rows; the
number of buckets is capped, which bounds the offsets table that is broadcast
when there is no key.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

BUCKET = "__prefix_bucket"
_BUCKET = BUCKET
#: Column marking the rows of hot keys after :func:`bucket_hot_keys`.
HOT = "__hot_key"

#: Default target of rows per bucket; a bucket is one task of the in-bucket scan.
DEFAULT_ROWS_PER_BUCKET = 2_000_000
#: Upper bound on buckets, which bounds the broadcast offsets table.
MAX_BUCKETS = 50_000


@dataclass(frozen=True)
class Running:
    """One running aggregate: ``how`` of ``expr`` over the rows up to this one.

    ``include_current`` false gives the value over the rows strictly before.
    """

    name: str
    expr: Column
    how: str = "sum"
    include_current: bool = True


_AGG = {"sum": F.sum, "max": F.max, "min": F.min}


def _combine(how: str, offset: Column, local: Column) -> Column:
    if how == "sum":
        return F.coalesce(offset, F.lit(0)) + F.coalesce(local, F.lit(0))
    if how == "max":
        return F.greatest(offset, local)
    return F.least(offset, local)


def _numeric(df: DataFrame, col: Column) -> Column:
    dtype = df.select(col).schema.fields[0].dataType
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.unix_micros(col.cast("timestamp"))
    if isinstance(dtype, T.DateType):
        return F.unix_date(col).cast("long")
    return col.cast("long")


def cut_points(df: DataFrame, lead: Column, rows_per_bucket: int, max_buckets: int = MAX_BUCKETS,
               rows: int | None = None) -> list[float]:
    """Rising values of the numeric ``lead`` column that cut ``df`` into buckets of about equal row counts.

    They are approximate quantiles, so a few rows far from the others do not
    stretch the buckets.  The list is empty when the input fits one bucket;
    only otherwise is the column read for them.  ``rows`` is the row count of
    ``df`` where the caller knows it.
    """
    rows = df.count() if rows is None else rows
    buckets = min(max_buckets, math.ceil(rows / max(1, rows_per_bucket)))
    if buckets <= 1:
        return []
    found = df.select(lead.cast("double").alias("v")).approxQuantile(
        "v", [i / buckets for i in range(1, buckets)], 0.25 / buckets)
    return sorted(set(found))


def _bucket_by(df: DataFrame, lead: Column, cuts: Sequence[float]) -> DataFrame:
    """Add the bucket column: how many of ``cuts`` are at most ``lead`` (null for null, which sorts first)."""
    placed = Bucketizer(splits=[-math.inf, *cuts, math.inf], inputCol="__lead", outputCol="__place", handleInvalid="keep")
    return (placed.transform(df.withColumn("__lead", lead.cast("double")))
            .withColumn(BUCKET, F.when(F.col("__lead").isNotNull(), F.col("__place").cast("long")))
            .drop("__lead", "__place"))


#: Largest number of rows of a broadcast side table (hot keys, offsets) of a keyed scan.
BROADCAST_ROWS = 1_000_000


def hot_keys(df: DataFrame, keys: Sequence[str], lead: Column, rows_per_bucket: int,
             max_buckets: int = MAX_BUCKETS) -> DataFrame | None:
    """The keys holding more than ``rows_per_bucket`` rows, each with the values that cut it into even slices.

    The cuts are approximate quantiles of the key's own ``lead`` values, so a
    few rows far from the others do not stretch its slices.  Returns ``None``
    when no key is that large (the common case: every key then fits one task).
    Otherwise the table has one row per hot key, at most ``n / rows_per_bucket``
    rows; it is marked for broadcast when its counted size is within
    ``BROADCAST_ROWS``.  One aggregate job measures the keys.
    """
    stats = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n"))
    hot = stats.where(F.col("__n") > rows_per_bucket)
    found = hot.agg(F.count(F.lit(1)).alias("keys"), F.max("__n").alias("rows")).first()
    if not found["keys"]:
        return None
    most = min(max_buckets, math.ceil(found["rows"] / rows_per_bucket))
    few = found["keys"] * most <= BROADCAST_ROWS
    rows = df.join(F.broadcast(hot) if few else hot, on=list(keys))
    # All keys share one list of quantiles; smaller ones keep every second, third ... of them.
    step = F.greatest(F.lit(1), F.floor(F.lit(most) / F.ceil(F.first("__n") / F.lit(rows_per_bucket))))
    quantiles = F.percentile_approx(lead, [i / most for i in range(1, most)] or [0.5], max(100, 4 * most))
    cuts = rows.groupBy(*keys).agg(quantiles.alias("__all"), step.cast("int").alias("__step"))
    cuts = cuts.select(*keys, F.array_sort(F.array_distinct(F.filter("__all", lambda _, i: (i + 1) % F.col("__step") == 0))).alias("__cuts"))
    return F.broadcast(cuts) if few else cuts


#: Cuts of a hot key that are searched together: first their heads, then one such run of cuts.
_CUT_RUN = 64


def bucket_hot_keys(df: DataFrame, keys: Sequence[str], lead: Column, hot: DataFrame) -> DataFrame:
    """Add the bucket column (0 for ordinary keys, a slice of about equal rows for hot keys) and the ``HOT`` flag."""
    heads = F.filter("__cuts", lambda _, i: i % _CUT_RUN == 0)
    staged = df.join(hot.withColumn("__heads", heads), on=list(keys), how="left").withColumn("__at", lead)
    run = F.greatest(F.lit(0), F.size(F.filter("__heads", lambda c: c <= F.col("__at"))) - 1) * _CUT_RUN
    within = F.size(F.filter(F.slice("__cuts", run + 1, F.lit(_CUT_RUN)), lambda c: c <= F.col("__at")))
    bucket = F.when(F.col("__cuts").isNotNull() & F.col("__at").isNotNull(), run + within).otherwise(0).cast("long")
    staged = staged.withColumn(BUCKET, bucket).withColumn(HOT, F.col("__cuts").isNotNull())
    return staged.drop("__cuts", "__heads", "__at")


def _within(df: DataFrame, keys: Sequence[str], order_cols: Sequence[Column], aggs: Sequence[Running]) -> DataFrame:
    """Running values with one window per key (or one for everything), for inputs that fit a task."""
    w = Window.partitionBy(*keys).orderBy(*order_cols) if keys else Window.orderBy(*order_cols)
    out = df
    for a in aggs:
        frame = w.rowsBetween(Window.unboundedPreceding, Window.currentRow if a.include_current else -1)
        value = _AGG[a.how](a.expr).over(frame)
        out = out.withColumn(a.name, F.coalesce(value, F.lit(0)) if a.how == "sum" else value)
    return out


def running(df: DataFrame, order: Sequence[Column | str], aggs: Sequence[Running],
            keys: Sequence[str] = (), rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
            max_buckets: int = MAX_BUCKETS, cuts: Sequence[float] | None = None) -> DataFrame:
    """Add one column per :class:`Running` holding its value at every row.

    ``order`` must be a total order within each key up to exact copies; its
    first column (timestamp, date or integer) decides the buckets.  ``keys``
    must not be null: callers drop null keys first.

    Without keys the whole sequence is cut into buckets of about
    ``rows_per_bucket`` rows; ``cuts`` is the result of :func:`cut_points`
    to reuse instead of measuring the input again.  With keys only hot keys
    are cut, each by its own slices, so the table of per-bucket offsets stays
    as small as the number of hot slices.  An input that needs no cutting
    (no hot key, or a global sequence of at most one bucket) gets plain
    window frames and no offsets at all.
    """
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    lead = _numeric(df, order_cols[0])
    if keys:
        hot = hot_keys(df, keys, lead, rows_per_bucket, max_buckets)
        if hot is None:
            return _within(df, keys, order_cols, aggs)
        # Hash on every key and the slice explicitly: an input already hashed on
        # the key alone would otherwise satisfy the window and keep a hot key on one task.
        staged = bucket_hot_keys(df, keys, lead, hot).drop(HOT).repartition(*keys, BUCKET)
    else:
        if cuts is None:
            cuts = cut_points(df, lead, rows_per_bucket, max_buckets)
        if not cuts:
            return _within(df, keys, order_cols, aggs)
        staged = _bucket_by(df, lead, cuts)

    in_bucket = Window.partitionBy(*keys, BUCKET).orderBy(*order_cols)
    for a in aggs:
        frame = in_bucket.rowsBetween(Window.unboundedPreceding,
                                      Window.currentRow if a.include_current else -1)
        staged = staged.withColumn(f"__loc_{a.name}", _AGG[a.how](a.expr).over(frame))

    totals = staged.groupBy(*keys, BUCKET).agg(
        *[_AGG[a.how](a.expr).alias(f"__tot_{a.name}") for a in aggs])
    before = Window.partitionBy(*keys).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*keys, BUCKET, *[
        _AGG[a.how](f"__tot_{a.name}").over(before).alias(f"__off_{a.name}") for a in aggs])
    if keys:
        # Only later slices of hot keys carry an offset; a missing offset means "nothing before".
        any_offset = None
        for a in aggs:
            c = F.col(f"__off_{a.name}").isNotNull()
            any_offset = c if any_offset is None else (any_offset | c)
        offsets = offsets.where(any_offset)
    else:
        # At most ``max_buckets`` rows.  Those of hot keys are left to adaptive execution, which sees their size.
        offsets = F.broadcast(offsets)
    joined = staged.join(offsets, on=[*keys, BUCKET], how="left")
    out = joined.select(*df.columns, *[
        _combine(a.how, F.col(f"__off_{a.name}"), F.col(f"__loc_{a.name}")).alias(a.name)
        for a in aggs])
    return out


def running_count(df: DataFrame, order: Sequence[Column | str], name: str,
                  keys: Sequence[str] = (), where: Column | None = None,
                  **kw) -> DataFrame:
    """Running number of rows (optionally only rows matching ``where``) up to each row."""
    expr = F.lit(1).cast("long") if where is None else F.when(where, F.lit(1)).otherwise(F.lit(0)).cast("long")
    return running(df, order, [Running(name, expr)], keys=keys, **kw)
