"""Aggregates that a user defines as an accumulator, folded where the rows lie and merged in a tree."""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from functools import reduce
from itertools import batched, groupby
from typing import Any, Protocol

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Keys a task folds at once; beyond it, what it has is sent on and folding starts afresh.
OPEN_KEYS = 10_000
#: Tasks whose states are merged together before the last merge of a key.
MERGED_TASKS = 256


class Accumulator(Protocol):
    """A state of bounded size that can be picked up, added to and merged in any order."""

    def zero(self) -> Any:
        """The state before any value."""

    def add(self, state: Any, values: pd.Series) -> Any:
        """The state after some more values."""

    def merge(self, a: Any, b: Any) -> Any:
        """One state for the values of both."""

    def result(self, state: Any) -> Any:
        """What the state says, as the result type."""


def accumulate(df: DataFrame, key: str, value: str, accumulator: Accumulator, result_type: str, name: str = "result") -> DataFrame:
    """One row per key with the accumulator's result over all its values, nulls included.

    Every task folds its own rows, so only states are shuffled.  A key's states meet in
    two steps, first those of :data:`MERGED_TASKS` tasks and then the rest, so a key
    that holds most rows gives no task more than some hundred states.  Keys are strings, numbers or
    dates; null is one like any other.  Values come as pandas holds them: integers as floats if some are null.
    """
    narrow = df.select(df[key].cast("string").alias("key"), df[value].alias("value"))
    states = "key string, part long, state binary"

    def fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part = TaskContext.get().partitionId() // MERGED_TASKS
        known: dict[Any, Any] = {}

        def sent() -> pd.DataFrame:
            return pd.DataFrame({"key": pd.Series(list(known), dtype=object), "part": part,
                                 "state": [pickle.dumps(s) for s in known.values()]})

        for batch in batches:
            for k, values in batch.groupby("key", dropna=False, sort=False)["value"]:
                k = None if pd.isna(k) else k
                known[k] = accumulator.add(known[k] if k in known else accumulator.zero(), values)
            if len(known) > OPEN_KEYS:
                yield sent()
                known = {}
        if known:
            yield sent()

    def merged(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[Any, int, Any]]:
        """The states of one key and part stand next to each other, so only one merged state is held at a time."""
        rows = (row for batch in batches for row in zip(batch["key"], batch["part"], batch["state"]))
        for (k, part), run in groupby(rows, key=lambda row: row[:2]):
            yield k, part, reduce(accumulator.merge, (pickle.loads(row[2]) for row in run))

    def merge_some(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for some in batched(merged(batches), OPEN_KEYS):
            yield pd.DataFrame([(k, part, pickle.dumps(state)) for k, part, state in some], columns=["key", "part", "state"])

    def merge_all(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for some in batched(merged(batch.assign(part=0) for batch in batches), OPEN_KEYS):
            yield pd.DataFrame([(k, accumulator.result(state)) for k, _, state in some], columns=["key", "result"])

    return (narrow.mapInPandas(fold, states)
            .repartition("key", "part").sortWithinPartitions("key", "part").mapInPandas(merge_some, states)
            .repartition("key").sortWithinPartitions("key").mapInPandas(merge_all, f"key string, result {result_type}")
            .select(F.col("key").cast(df.schema[key].dataType).alias(key), F.col("result").alias(name)))
