"""Readers for stored event tables.

A table ``name`` lives at ``<base_dir>/<name>.parquet`` (a file or a folder of
files).  Known tables are read with their declared schema so Spark never
infers types; column pruning and filter pushdown reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from streamloom import schemas
from streamloom.config import ship_package


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Batch read of one stored table with its declared schema."""
    ship_package(spark)
    reader = spark.read
    schema = schemas.BY_NAME.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base_dir, name))
