"""Stateless per-row operators: projections, filters, fan-outs, routing and merges.

All are column expressions, so they stay inside whole-stage code generation
and need no shuffle.
"""

from __future__ import annotations

from typing import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamloom import schemas as S


def text_or_null(c: Column | str) -> Column:
    """A value as text, with a missing value written as ``null`` (string interpolation)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(col.cast("string"), F.lit("null"))


def units_of(df: DataFrame, quantity: str = "quantity", unit: str = "unit") -> DataFrame:
    """One row per unit: a row of quantity ``q > 0`` becomes ``q`` rows numbered 1..q."""
    pos = df.where(F.col(quantity) > 0)
    return pos.withColumn(unit, F.explode(F.sequence(F.lit(1), F.col(quantity))))


def range_below(df: DataFrame, n: str = "n", out: str = "k") -> DataFrame:
    """One row per ``k`` in ``1..n-1``; ``n <= 1`` gives nothing (empty ranges stay empty)."""
    return df.where(F.col(n) > 1).withColumn(
        out, F.explode(F.sequence(F.lit(1).cast("long"), F.col(n).cast("long") - 1)))


def pair_expand(df: DataFrame, n: str = "n", out: str = "value") -> DataFrame:
    """Each ``n`` becomes two rows, ``n`` and ``n + 1``; the largest 64-bit number is followed by the smallest."""
    following = F.when(F.col(n) == 2**63 - 1, F.lit(-2**63)).otherwise(F.try_add(F.col(n), F.lit(1)))
    return df.select("*", F.explode(F.array(F.col(n), following)).alias(out))


def threshold_alerts(df: DataFrame, threshold: int | Column, quantity: str = "quantity") -> DataFrame:
    """Cart adds whose quantity is strictly above ``threshold`` (null quantity never alerts)."""
    t = threshold if isinstance(threshold, Column) else F.lit(threshold)
    return df.where((F.col("event_type") == F.lit(S.CART_ADD)) & (F.col(quantity) > t))


def alert_message(threshold: int | Column) -> Column:
    """``User <u> attempting to purchase <q> items of <sku> when threshold is <t>``."""
    t = threshold if isinstance(threshold, Column) else F.lit(threshold)
    return F.concat(F.lit("User "), text_or_null("user_id"), F.lit(" attempting to purchase "),
                    text_or_null("quantity"), F.lit(" items of "), text_or_null("sku"),
                    F.lit(" when threshold is "), text_or_null(t))


def route(df: DataFrame, predicate: Column, side: str = "side", main: str = "main",
          name: str = "route") -> DataFrame:
    """Tag each row with a route: ``side`` where ``predicate`` holds (null is false), else ``main``."""
    return df.withColumn(name, F.when(F.coalesce(predicate, F.lit(False)), F.lit(side)).otherwise(F.lit(main)))


def tagged_union(inputs: Mapping[str, DataFrame], tag: str = "source") -> DataFrame:
    """Merge inputs of one shape, keeping every row, with a column naming each row's input."""
    parts = [df.withColumn(tag, F.lit(name)) for name, df in inputs.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def classify_fizzbuzz(n: Column | str) -> Column:
    """``fizzbuzz``, ``fizz``, ``buzz`` or the number's text, by first matching divisor."""
    c = F.col(n) if isinstance(n, str) else n
    return (F.when((c % 3 == 0) & (c % 5 == 0), F.lit("fizzbuzz"))
            .when(c % 3 == 0, F.lit("fizz"))
            .when(c % 5 == 0, F.lit("buzz"))
            .otherwise(c.cast("string")))


def wrapping_multiply(c: Column | str, k: int) -> Column:
    """``c * k`` on 64-bit integers, wrapping around on overflow as the JVM's ``long`` does."""
    col = F.col(c) if isinstance(c, str) else c
    # Exact product as a decimal, reduced modulo 2^64 into the signed range.
    exact = col.cast("decimal(38,0)") * F.lit(k).cast("decimal(38,0)")
    two64 = F.lit(str(1 << 64)).cast("decimal(38,0)")
    r = F.pmod(exact, two64)
    return F.when(r >= F.lit(str(1 << 63)).cast("decimal(38,0)"), r - two64).otherwise(r).cast("long")
