"""Row placement: by a computed partition number, all to one partition, or evenly.

``repartitionById`` places each row in exactly the partition whose number the
expression gives, which is the user-defined partitioner of the stream API.
Placement is a shuffle; reading ``spark_partition_id()`` after it shows where
each row physically lies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamloom.functions.hashing import hash_partition


def place_by(df: DataFrame, n: int, partition: Column) -> DataFrame:
    """Put every row in partition ``partition`` (an int in ``0..n-1``) of ``n``."""
    return df.repartitionById(n, partition)


def place_by_key_hash(df: DataFrame, key: str, n: int, broadcast_limit: int = 1_000_000) -> DataFrame:
    """Partition by the Java string hash of ``key`` modulo ``n`` (null key to partition 0).

    The hash is computed once per distinct key rather than once per row, and
    the small key-to-partition table is joined back; it is broadcast when the
    number of distinct keys is within ``broadcast_limit``, otherwise joined
    with a shuffle.
    """
    keys = df.where(F.col(key).isNotNull()).select(key).distinct()
    codes = keys.select(key, hash_partition(key, n).alias("__partition"))
    if keys.count() <= broadcast_limit:
        codes = F.broadcast(codes)
    tagged = df.join(codes, on=key, how="left").select(*df.columns, "__partition")
    return place_by(tagged, n, F.coalesce(F.col("__partition"), F.lit(0))).drop("__partition")


def place_all_in_last(df: DataFrame, n: int) -> DataFrame:
    """The deliberately unbalanced placement: every row in partition ``n - 1``."""
    return place_by(df, n, F.lit(n - 1))


def rebalance(df: DataFrame, n: int) -> DataFrame:
    """Spread rows evenly over ``n`` partitions regardless of their values (round robin)."""
    return df.repartition(n)


def with_physical_partition(df: DataFrame, name: str = "partition") -> DataFrame:
    """Add the number of the partition each row physically lies in."""
    return df.withColumn(name, F.spark_partition_id())


def partition_sizes(spark: SparkSession, placed: DataFrame, n: int) -> DataFrame:
    """Rows per physical partition ``0..n-1``, empty partitions included."""
    counted = with_physical_partition(placed, "partition").groupBy("partition").agg(
        F.count(F.lit(1)).alias("events"))
    every = spark.range(n).select(F.col("id").cast("int").alias("partition"))
    return (every.join(F.broadcast(counted), on="partition", how="left")
            .select("partition", F.coalesce("events", F.lit(0)).cast("long").alias("events")))
