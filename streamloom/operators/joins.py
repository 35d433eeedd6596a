"""Two-input operators: window join, interval join and the changing-rule join.

All three are equi-joins on the entity key plus a time key, so Spark plans a
shuffle hash or sort-merge join (or a broadcast when one side is small); the
time key also splits a hot entity over many join tasks, and AQE's skew-join
handling splits what remains.  No join emits pairs that a residual filter has
to throw away in bulk: the interval join's buckets are exactly as wide as its
interval.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamloom.functions.time import duration_micros


def window_join(left: DataFrame, right: DataFrame, key: str, size: str,
                left_ts: str = "ts", right_ts: str = "ts") -> DataFrame:
    """Pairs of rows with equal non-null ``key`` whose times share a tumbling window.

    Both inputs must have distinct column names apart from ``key``; the result
    carries ``window_start``, ``window_end``, ``key`` and every other column.
    """
    lw = left.where(F.col(key).isNotNull()).withColumn("__w", F.window(left_ts, size))
    rw = right.where(F.col(key).isNotNull()).withColumn("__w", F.window(right_ts, size))
    lw = lw.withColumn("window_start", F.col("__w.start")).withColumn("window_end", F.col("__w.end")).drop("__w")
    rw = rw.withColumn("window_start", F.col("__w.start")).drop("__w")
    return lw.join(rw, on=[key, "window_start"], how="inner")


def interval_join(left: DataFrame, right: DataFrame, key: str, lower: str, upper: str,
                  left_ts: str, right_ts: str, lower_inclusive: bool = False,
                  upper_inclusive: bool = False) -> DataFrame:
    """Pairs with equal non-null ``key`` and ``left_ts + lower < right_ts < left_ts + upper``.

    ``lower`` and ``upper`` are signed durations such as ``"-2 minutes"``; each
    bound is exclusive unless made inclusive.  The join runs on
    ``(key, time bucket)`` with buckets as wide as the interval: every left
    row is matched against the right buckets its interval overlaps.
    """
    lo_us, hi_us = duration_micros(lower), duration_micros(upper)
    width = max(1, hi_us - lo_us)
    lt = F.unix_micros(F.col(left_ts))
    rt = F.unix_micros(F.col(right_ts))
    lb = left.where(F.col(key).isNotNull()).withColumn(
        "__b", F.explode(F.sequence(F.floor((lt + F.lit(lo_us)) / width).cast("long"),
                                    F.floor((lt + F.lit(hi_us)) / width).cast("long"))))
    rb = right.where(F.col(key).isNotNull()).withColumn("__b", F.floor(rt / width).cast("long"))
    cond_lo = (rt >= lt + F.lit(lo_us)) if lower_inclusive else (rt > lt + F.lit(lo_us))
    cond_hi = (rt <= lt + F.lit(hi_us)) if upper_inclusive else (rt < lt + F.lit(hi_us))
    joined = lb.join(rb, on=[key, "__b"], how="inner")
    return joined.where(cond_lo & cond_hi).drop("__b")


def rule_intervals(rules: DataFrame, ts: str = "effective_ts", rule_id: str = "rule_id") -> DataFrame:
    """Turn changing rules into ``[valid_from, valid_to)`` intervals.

    Among rules sharing a start the larger id is in force; the last rule stays
    in force (``valid_to`` null).  The rule table is small and fixed in size,
    so the one-partition window here is over a bounded input.
    """
    winners = (rules.groupBy(ts).agg(F.max_by(F.struct(*rules.columns), F.col(rule_id)).alias("r"))
               .select("r.*"))
    order = Window.orderBy(ts)
    return winners.withColumn("valid_from", F.col(ts)).withColumn("valid_to", F.lead(ts).over(order))


def as_of_rule_join(events: DataFrame, rules: DataFrame, event_ts: str = "ts",
                    rule_ts: str = "effective_ts", rule_id: str = "rule_id",
                    bucket: str = "1 hour", broadcast_limit: int = 2_000_000) -> DataFrame:
    """Attach to each event the rule in force at its time (left join, null before the first).

    The rules become validity intervals.  The last, open-ended rule is applied
    with a plain comparison against its start (its values are constants), so
    the events are never scanned to find their extent.  Every other interval
    is exploded into the time buckets it covers and joined on the bucket, and
    the exact interval is checked.  The exploded table has about one row per
    bucket of the rules' own time span plus one per rule; it is broadcast
    when that count is within ``broadcast_limit``, otherwise both sides shuffle.
    """
    bucket_us = duration_micros(bucket)
    intervals = rule_intervals(rules, rule_ts, rule_id)
    rule_cols = [c for c in rules.columns if c not in events.columns]
    # The open-ended rule's values come back as plain numbers and text; times as
    # epoch microseconds, so no time zone is involved on the way back.
    def plain(c: str):
        return F.unix_micros(c).alias(c) if isinstance(intervals.schema[c].dataType, T.TimestampType) else F.col(c)

    last = intervals.where(F.col("valid_to").isNull()).select(
        F.unix_micros("valid_from").alias("__from_us"), *[plain(c) for c in rule_cols]).first()
    if last is None:
        return events.select("*", *[F.lit(None).cast(rules.schema[c].dataType).alias(c) for c in rule_cols])

    def constant(c: str):
        dtype = rules.schema[c].dataType
        return F.timestamp_micros(F.lit(last[c])) if isinstance(dtype, T.TimestampType) else F.lit(last[c]).cast(dtype)

    start_b = F.floor(F.unix_micros(F.col("valid_from")) / bucket_us).cast("long")
    end_b = F.floor((F.unix_micros(F.col("valid_to")) - 1) / bucket_us).cast("long")
    bounded = (intervals.where(F.col("valid_to").isNotNull())
               .withColumn("__b", F.explode(F.sequence(start_b, F.greatest(start_b, end_b)))))
    if bounded.count() <= broadcast_limit:
        bounded = F.broadcast(bounded)
    staged = events.withColumn("__b", F.floor(F.unix_micros(F.col(event_ts)) / bucket_us).cast("long"))
    cond = ((staged["__b"] == bounded["__b"])
            & (staged[event_ts] >= bounded["valid_from"]) & (staged[event_ts] < bounded["valid_to"]))
    joined = staged.join(bounded, on=cond, how="left")
    in_last = F.unix_micros(staged[event_ts]) >= F.lit(last["__from_us"])
    return joined.select(*[staged[c] for c in events.columns], *[
        F.when(in_last, constant(c)).otherwise(bounded[c]).alias(c) for c in rule_cols])


#: Widths of the time buckets of overlapping spans: an hour times 4 to the power of 0, 1, ... 10, the last over a century.
_SPAN_LEVELS = 11


def overlapping_pairs(spans: DataFrame, key: str, item: str, start: str, end: str) -> DataFrame:
    """Pairs of different items of one ``key`` whose times ``[start, end)`` overlap, each pair once.

    ``first`` started earlier, or at the same time with the smaller ``item``; both are structs of
    the span's columns.  Spans must not be empty.  A span lies in the few buckets that are about as wide as itself,
    and each other span looks up its own start there, so long and short spans
    meet without comparing all spans of a key.
    """
    def bucket(micros: Column) -> Column:
        return F.floor(micros / F.col("width"))

    hour, begin, finish = F.lit(3_600_000_000), F.unix_micros(start), F.unix_micros(end)
    level = F.least(F.lit(_SPAN_LEVELS - 1), F.greatest(F.lit(0), F.ceil(F.log(4.0, (finish - begin) / hour)).cast("int")))
    sized = spans.where(F.col(key).isNotNull()).withColumn("width", (hour * F.pow(F.lit(4), level)).cast("long"))
    widths = sized.agg(F.collect_set("width")).scalar()
    whole = F.struct(*(c for c in spans.columns if c != key))
    first = sized.select(key, "width", F.explode(F.sequence(bucket(begin), bucket(finish - 1))).alias("bucket"), whole.alias("first"))
    second = (spans.where(F.col(key).isNotNull()).withColumn("widths", widths).withColumn("width", F.explode("widths"))
              .select(key, "width", bucket(begin).alias("bucket"), whole.alias("second")))
    order = F.struct(f"first.{start}", f"first.{item}") < F.struct(f"second.{start}", f"second.{item}")
    return first.join(second, [key, "width", "bucket"]).where(order & (F.col(f"second.{start}") < F.col(f"first.{end}"))).select(key, "first", "second")
