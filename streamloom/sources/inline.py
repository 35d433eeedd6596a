"""Small bounded inputs: literal rows and integer ranges.

For tests and examples; production jobs read stored tables or streams.
"""

from __future__ import annotations

from typing import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def from_rows(spark: SparkSession, rows: Iterable[tuple], schema: T.StructType | str) -> DataFrame:
    """A DataFrame of literal rows with an explicit schema."""
    return spark.createDataFrame(list(rows), schema)


def sequence(spark: SparkSession, first: int, last: int, name: str = "n", partitions: int | None = None) -> DataFrame:
    """The integers ``first..last``, both ends included, generated on the executors."""
    return spark.range(first, last + 1, numPartitions=partitions).select(F.col("id").alias(name))
