"""Plain text folders: one line per row, a chosen number of files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession


def write_lines(df: DataFrame, line: Column, path: str, files: int) -> None:
    """Write ``line`` of every row as UTF-8 text into ``path`` as ``files`` part files.

    Rows are spread round robin, so every file gets rows when there are at
    least ``files`` rows.
    """
    df.select(line.alias("value")).repartition(files).write.mode("overwrite").text(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of a text folder, split on line feeds only (a carriage return stays in the line)."""
    return spark.read.option("lineSep", "\n").text(path)
