"""Upserts into a store keyed by a primary key (last write per key wins).

With the Cassandra connector on the classpath, rows go to a Cassandra table,
where an insert with an existing primary key replaces the row.  Without it, a
versioned Parquet folder plays the store: each upsert merges the new rows
into the latest version by key and writes the next version, so writing the
same input twice leaves the same contents.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamloom.sinks.fs import exists, list_names


def latest_per_key(df: DataFrame, key: str, order: Column | str) -> DataFrame:
    """One row per ``key``: the row with the largest ``order`` (a partial-aggregating max_by)."""
    o = F.col(order) if isinstance(order, str) else order
    cols = [c for c in df.columns if c != key]
    agg = df.groupBy(key).agg(F.max_by(F.struct(*cols), o).alias("__r"))
    return agg.select(key, *[F.col(f"__r.{c}").alias(c) for c in cols])


def _versions(folder: str) -> list[str]:
    """Completed versions (their write committed a ``_SUCCESS`` marker), oldest first."""
    return [d for d in list_names(folder) if d.startswith("v") and exists(f"{folder}/{d}/_SUCCESS")]


def upsert(spark: SparkSession, rows: DataFrame, key: str, *, folder: str | None = None,
           cassandra: dict | None = None) -> None:
    """Upsert ``rows`` (one per key) into the store."""
    if cassandra:
        (rows.write.format("org.apache.spark.sql.cassandra").options(**cassandra).mode("append").save())
        return
    versions = _versions(folder)
    merged = rows
    if versions:
        current = spark.read.parquet(f"{folder}/{versions[-1]}")
        merged = current.join(rows.select(key), on=key, how="left_anti").unionByName(rows)
    merged.write.mode("overwrite").parquet(f"{folder}/v{len(versions) + 1:06d}")


def read_store(spark: SparkSession, key: str, *, folder: str | None = None,
               cassandra: dict | None = None) -> DataFrame:
    """The store's current rows."""
    if cassandra:
        return spark.read.format("org.apache.spark.sql.cassandra").options(**cassandra).load()
    versions = _versions(folder)
    if not versions:
        raise FileNotFoundError(f"no store versions under {folder}")
    return spark.read.parquet(f"{folder}/{versions[-1]}")


def write_changes(rows: DataFrame, key: str, order: Sequence[str], folder: str, part: int) -> None:
    """Add one part's changes to a store that keeps the row of the largest ``order`` for each key.

    Only the part's own latest rows are written, so the cost follows the changes and not the store.  Writing a part
    again replaces it, and the order of parts doesn't matter.
    """
    newest = latest_per_key(rows, key, F.struct(*order))
    newest.write.mode("overwrite").parquet(f"{folder}/changes/part={part:09d}")


def read_latest(spark: SparkSession, key: str, order: Sequence[str], folder: str) -> DataFrame:
    """The current row of each key of a store written by :func:`write_changes`."""
    return latest_per_key(spark.read.parquet(f"{folder}/changes").drop("part"), key, F.struct(*order))
