"""Sharding by jump consistent hashing (Lamping and Veach, 2014).

A row's shard follows from its key and the number of shards alone: there is no
ring or table to keep, and adding a shard moves only the fraction of rows that
the new shard takes.  Rows get a slot in their shard's order without sorting a
shard in one task: each shard is cut into hash buckets, buckets are ordered
apart, and their small table of counts gives each bucket's first slot.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window
from pyspark.sql.functions import pandas_udf

from streamloom.config import work_dir
from streamloom.llm.common import read_table

#: Hash buckets that each shard is cut into for numbering; it bounds the broadcast table of counts.
BUCKETS = 256
#: Bytes counted for a row besides its text.
ROW_BYTES = 16


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """Shard of each 64-bit key among ``shards``, for all keys at once."""
    state = keys.astype(np.uint64)
    shard = np.zeros(len(keys), dtype=np.int64)
    jump = np.zeros(len(keys), dtype=np.int64)
    live = np.arange(len(keys))
    while len(live):
        shard[live] = jump[live]
        state[live] = state[live] * np.uint64(2862933555777941757) + np.uint64(1)
        step = (1 << 31) / ((state[live] >> np.uint64(33)).astype(np.float64) + 1)
        jump[live] = ((shard[live] + 1) * step).astype(np.int64)
        live = live[jump[live] < shards]
    return shard


def shard_of(key: Column, shards: int) -> Column:
    """Column with the shard of ``key``; any type of key, null included, is hashed to 64 bits first."""
    @pandas_udf("int")
    def place(hashed: pd.Series) -> pd.Series:
        return pd.Series(jump_hash(hashed.to_numpy(), shards).astype(np.int32))

    return place(F.xxhash64(key))


def number_in_shard(df: DataFrame, order: list[str], buckets: int = BUCKETS) -> DataFrame:
    """Add ``slot``, 0, 1, 2 ... without a gap in each ``shard``, ordered by hash bucket and then ``order``.

    Buckets come from all of ``order``, so rows that share a key only are spread.
    """
    df = df.withColumn("_bucket", F.pmod(F.xxhash64(*order), F.lit(buckets)).cast("int"))
    counts = df.groupBy("shard", "_bucket").agg(F.count("*").alias("_n"))
    before = Window.partitionBy("shard").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("shard", "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    within = Window.partitionBy("shard", "_bucket").orderBy(*order)
    return (df.withColumn("_row", F.row_number().over(within))
            .join(F.broadcast(starts), ["shard", "_bucket"])
            .withColumn("slot", (F.col("_start") + F.col("_row") - 1).cast("long"))
            .drop("_bucket", "_row", "_start"))


def assign_shards(docs: DataFrame, shards: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One narrow row per row of ``docs``: its key, size, text checksum, shard and slot.

    ``grown_shard`` is the shard with one more in place; it differs from ``shard``
    only where it is the new one.  Equal keys always share a shard, null keys too.
    A null text has no bytes and the checksum of the empty text.  Other columns are
    not read; an empty table gives no rows.
    """
    body = F.coalesce(F.col(text), F.lit("")).cast("binary")
    narrow = docs.select(
        F.col(key).alias("doc_id"), (F.octet_length(body) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(body).alias("text_crc32"), F.lit("key").alias("law"),
        shard_of(F.col(key), shards).alias("shard"), shard_of(F.col(key), shards + 1).alias("grown_shard"))
    return number_in_shard(narrow, ["doc_id", "text_crc32", "size"]).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def write_shards(docs: DataFrame, shards: int, key: str = "doc_id", files_per_shard: int = 1,
                 folder: str | None = None) -> str:
    """Write whole rows into one sub-folder per shard (``shard=0`` ...) and return the folder.

    ``files_per_shard`` splits each shard over so many tasks; a new folder in the
    shared work folder is taken unless one is named.
    """
    folder = folder or f"{work_dir(docs.sparkSession, 'shards')}/table"
    salt = F.pmod(F.xxhash64(*docs.columns), F.lit(files_per_shard))
    (docs.withColumn("shard", shard_of(F.col(key), shards)).withColumn("_salt", salt)
     .repartition(shards * files_per_shard, "shard", "_salt").drop("_salt")
     .write.partitionBy("shard").parquet(folder))
    return folder


def document_shards(spark: SparkSession, base_dir: str, shards: int = 40) -> DataFrame:
    """Shard, slot and shard after growth of every document."""
    return assign_shards(read_table(spark, base_dir, "documents"), shards)
