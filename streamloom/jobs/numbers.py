"""Jobs over the number feed: projections, fan-outs, running reduces and user functions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamloom.config import work_dir
from streamloom.operators import projections as X
from streamloom.operators import running as R
from streamloom.operators import udfs as U
from streamloom.sinks.text import read_lines, write_lines
from streamloom.sources.tables import read_table


def _feed(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "number_feed")


def number_doubled(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every number doubled, wrapping around on 64-bit overflow."""
    return _feed(spark, base_dir).select("source_id", "seq", "n", X.wrapping_multiply("n", 2).alias("doubled"))


NUMBER_DOUBLED_SQL = """
SELECT source_id, seq, n,
  CASE WHEN n BETWEEN -4611686018427387904 AND 4611686018427387903 THEN n * 2
       ELSE (((n::HUGEINT * 2 + 9223372036854775808) % 18446744073709551616 + 18446744073709551616)
             % 18446744073709551616 - 9223372036854775808)::BIGINT END AS doubled
FROM number_feed
"""


def number_even(spark: SparkSession, base_dir: str) -> DataFrame:
    """The even numbers of the feed (zero and negative even numbers included)."""
    return _feed(spark, base_dir).where(F.col("n") % 2 == 0).select("source_id", "seq", "n")


NUMBER_EVEN_SQL = "SELECT source_id, seq, n FROM number_feed WHERE n % 2 = 0"


def number_expand_text(spark: SparkSession, base_dir: str, files: int = 3) -> DataFrame:
    """Each number as two lines, ``n`` and ``n + 1``, written as a text folder of three files."""
    expanded = X.pair_expand(_feed(spark, base_dir).select("n"), "n", "value")
    out = work_dir(spark, "number_expand_text")
    write_lines(expanded, F.col("value").cast("string"), out, files)
    return read_lines(spark, out)


NUMBER_EXPAND_TEXT_SQL = """
SELECT n::VARCHAR AS value FROM number_feed UNION ALL SELECT (n + 1)::VARCHAR FROM number_feed
"""


def parity_running_sum(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running sum of numbers per parity, one output per input row."""
    feed = _feed(spark, base_dir).withColumn("is_even", F.col("n") % 2 == 0)
    out = R.running_sum(feed, "is_even", "n", "running_sum", order=["emitted_ts", "source_id", "seq"])
    return out.select("source_id", "seq", "n", "is_even", "running_sum")


PARITY_RUNNING_SUM_SQL = """
SELECT source_id, seq, n, n % 2 = 0 AS is_even,
  sum(n) OVER (PARTITION BY n % 2 = 0 ORDER BY emitted_ts, source_id, seq
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS running_sum
FROM number_feed
"""


def flatmap_range(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each number n expanded into 1..n-1; n <= 1 gives nothing."""
    return X.range_below(_feed(spark, base_dir).select("source_id", "seq", "n"), "n", "k")


FLATMAP_RANGE_SQL = """
SELECT source_id, seq, n, unnest(range(1, n)) AS k FROM number_feed WHERE n > 1
"""


def range_udtf(spark: SparkSession, base_dir: str) -> DataFrame:
    """The range expansion through a user table function emitting the position from the end."""
    out = U.range_below_udtf(_feed(spark, base_dir).select("source_id", "seq", "n"), "n")
    return out.select("source_id", "seq", "k", "remaining")


RANGE_UDTF_SQL = """
SELECT source_id, seq, k, n - 1 - k AS remaining
FROM (SELECT source_id, seq, n, unnest(range(1, n)) AS k FROM number_feed WHERE n > 1)
"""


def tenfold_udf(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every number times ten through a vectorised user function."""
    return _feed(spark, base_dir).select("source_id", "seq", "n", U.tenfold("n").alias("tenfold"))


TENFOLD_UDF_SQL = """
SELECT source_id, seq, n,
  CASE WHEN n BETWEEN -922337203685477580 AND 922337203685477580 THEN n * 10
       ELSE (((n::HUGEINT * 10 + 9223372036854775808) % 18446744073709551616 + 18446744073709551616)
             % 18446744073709551616 - 9223372036854775808)::BIGINT END AS tenfold
FROM number_feed
"""


def tenfold_lifecycle(spark: SparkSession, base_dir: str) -> DataFrame:
    """The tenfold function with per-task setup and teardown around the task's batches."""
    src = _feed(spark, base_dir).select("source_id", "seq", "n")
    schema = T.StructType(src.schema.fields + [T.StructField("tenfold", T.LongType())])
    return U.map_with_lifecycle(src, U.tenfold_frame, schema)


TENFOLD_LIFECYCLE_SQL = TENFOLD_UDF_SQL


def source_running_reduce(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per source, the running sum of its numbers in emission order, through a user reduce function."""
    src = _feed(spark, base_dir).select("source_id", "seq", "n")
    return U.running_reduce(src, "source_id", "seq", "n", U.add, name="running_sum")


SOURCE_RUNNING_REDUCE_SQL = """
SELECT source_id, seq, n,
  sum(n) OVER (PARTITION BY source_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT
    AS running_sum
FROM number_feed
"""


def source_stats_mergeable(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per source: count, sum, min, max and mean of its numbers as one mergeable aggregate."""
    return U.mergeable_stats(_feed(spark, base_dir), "source_id", "n")


SOURCE_STATS_MERGEABLE_SQL = """
SELECT source_id, count(*) AS numbers, sum(n)::BIGINT AS total, min(n) AS smallest, max(n) AS largest,
       sum(n)::DOUBLE / count(*) AS mean
FROM number_feed GROUP BY source_id
"""
