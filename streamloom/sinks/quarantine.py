"""Validate rows, quarantine the invalid ones with a reason, write the valid ones once per key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def write_validated(spark: SparkSession, df: DataFrame, problem: Column, out_dir: str,
                    key: str | None = None) -> DataFrame:
    """Write valid rows to ``out_dir/valid`` (one per ``key``) and invalid rows to ``out_dir/quarantine``.

    ``problem`` is a column holding the reason a row is invalid, null when it
    is valid.  The classified rows are written once to a staging folder so the
    input is read a single time for both outputs.  Returns the valid table read
    back.
    """
    staged_path = f"{out_dir}/classified"
    df.withColumn("__problem", problem).write.mode("overwrite").parquet(staged_path)
    staged = spark.read.parquet(staged_path)
    (staged.where(F.col("__problem").isNotNull()).withColumnRenamed("__problem", "reason")
     .write.mode("overwrite").parquet(f"{out_dir}/quarantine"))
    valid = staged.where(F.col("__problem").isNull()).drop("__problem")
    if key is not None:
        valid = valid.dropDuplicates([key])
    valid.write.mode("overwrite").parquet(f"{out_dir}/valid")
    return spark.read.parquet(f"{out_dir}/valid")
