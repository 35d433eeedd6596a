"""User-function extension points: scalar, table, lifecycle, running reduce, mergeable aggregate.

Built-in column expressions are always preferred; these exist for logic a
user brings along.  All of them run vectorised over Arrow batches (pandas
UDFs, ``mapInPandas``, ``applyInPandas``) or as a Python table function, and
none of them receives more than one bounded chunk of rows at a time.
"""

from __future__ import annotations

import itertools
from typing import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf, udtf


@pandas_udf(T.LongType())
def tenfold(n: pd.Series) -> pd.Series:
    """``10 * n`` on 64-bit integers; numpy wraps around on overflow like the JVM's ``long``."""
    with np.errstate(over="ignore"):
        return pd.Series(n.to_numpy(dtype=np.int64) * np.int64(10))


class TaskResource:
    """A resource a function holds for the life of one task (a connection, a model, a file).

    ``setup`` runs before the first row of the task and ``teardown`` after the
    last, also when the task fails part way.  The default does nothing but
    count, so it can stand in for any real resource.
    """

    def __init__(self) -> None:
        self.open_count = 0
        self.close_count = 0

    def setup(self) -> None:
        self.open_count += 1

    def teardown(self) -> None:
        self.close_count += 1


def map_with_lifecycle(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame], schema: T.StructType | str,
                       resource_factory: Callable[[], TaskResource] = TaskResource) -> DataFrame:
    """Apply ``fn`` to every Arrow batch of a task, holding one resource for the whole task."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        resource = resource_factory()
        resource.setup()
        try:
            for batch in batches:
                yield fn(batch)
        finally:
            resource.teardown()

    return df.mapInPandas(run, schema)


def tenfold_frame(batch: pd.DataFrame) -> pd.DataFrame:
    """Per batch: the input columns plus ``tenfold = 10 * n`` with 64-bit wrap-around."""
    out = batch.copy()
    with np.errstate(over="ignore"):
        out["tenfold"] = batch["n"].to_numpy(dtype=np.int64) * np.int64(10)
    return out


@udtf(returnType=T.StructType([T.StructField("k", T.LongType()), T.StructField("remaining", T.LongType())]), useArrow=True)
class RangeBelow:
    """Table function: for ``n`` emit ``k`` in ``1..n-1`` with ``remaining = n - 1 - k``."""

    def eval(self, n: int):
        if n is None or n <= 1:
            return
        for k in range(1, n):
            yield k, n - 1 - k


def range_below_udtf(df: DataFrame, n: str = "n") -> DataFrame:
    """Lateral join of every row with :class:`RangeBelow` over its ``n``."""
    return df.lateralJoin(RangeBelow(F.col(n).outer()))


def running_reduce(df: DataFrame, key: str, order: str, value: str, fn: Callable[[int, int], int],
                   name: str = "running_reduce", chunk_rows: int = 200_000) -> DataFrame:
    """Per key, fold ``fn`` over ``value`` in ``order`` and emit the folded value at every row.

    ``order`` is a dense 1, 2, 3... sequence per key.  ``fn`` must be
    associative (sum, max, product...).  Rows are cut into chunks of
    ``chunk_rows`` consecutive positions; each chunk is folded on its own
    (``applyInPandas`` on a bounded group), the chunk totals are folded per key
    (one small row per chunk), and each chunk's rows are combined with the fold
    of all earlier chunks.  No group ever holds more than one chunk.
    """
    chunk = F.floor((F.col(order) - 1) / chunk_rows).cast("long")
    staged = df.withColumn("__chunk", chunk)
    out_schema = T.StructType(df.schema.fields + [T.StructField("__chunk", T.LongType()),
                                                   T.StructField("__local", T.LongType())])

    def fold_chunk(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(order, kind="stable")
        pdf["__local"] = list(itertools.accumulate(pdf[value].astype("int64").tolist(), fn))
        return pdf

    local = staged.groupBy(key, "__chunk").applyInPandas(fold_chunk, out_schema)
    totals = local.groupBy(key, "__chunk").agg(F.max_by("__local", order).alias("__total"))

    def fold_offsets(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("__chunk")
        totals_ = pdf["__total"].astype("int64").tolist()
        prefix = list(itertools.accumulate(totals_, fn))
        later = pdf.iloc[1:].copy()
        later["__offset"] = np.array(prefix[:-1], dtype=np.int64)
        return later[[key, "__chunk", "__offset"]]

    offset_schema = T.StructType([df.schema[key], T.StructField("__chunk", T.LongType()),
                                  T.StructField("__offset", T.LongType())])
    offsets = totals.groupBy(key).applyInPandas(fold_offsets, offset_schema)

    @pandas_udf(T.LongType())
    def combine(off: pd.Series, loc: pd.Series) -> pd.Series:
        return pd.Series([fn(o, l) for o, l in zip(off.tolist(), loc.tolist())], dtype="int64")

    # The first chunk of a key has no offset; a null in the column would turn all of it into floats.
    joined = local.join(offsets, on=[key, "__chunk"], how="left")
    combined = combine(F.coalesce("__offset", F.lit(0)), "__local")
    return joined.select(*df.columns, F.when(F.col("__offset").isNull(), F.col("__local")).otherwise(combined).alias(name))


def add(a: int, b: int) -> int:
    """Addition on 64-bit integers with wrap-around."""
    return ((a + b + (1 << 63)) % (1 << 64)) - (1 << 63)


def mergeable_stats(df: DataFrame, key: str, value: str) -> DataFrame:
    """Count, sum, min, max and mean per key as one mergeable aggregate.

    Every part is a built-in partial aggregate, so each task folds its own rows
    and only the small partial states are shuffled and merged.
    """
    agg = df.groupBy(key).agg(F.count(F.lit(1)).alias("numbers"), F.sum(value).cast("long").alias("total"),
                              F.min(value).alias("smallest"), F.max(value).alias("largest"))
    return agg.withColumn("mean", F.col("total").cast("double") / F.col("numbers"))

