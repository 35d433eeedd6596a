"""Message-topic sinks in the record layout of a Kafka sink."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_topic(df: DataFrame, topic: str, *, bootstrap_servers: str | None = None,
                folder: str | None = None) -> None:
    """Write rows with ``value`` (and optional ``key``) binary columns as messages of ``topic``.

    With ``bootstrap_servers`` this is Spark's Kafka sink; without, the
    messages are appended to ``folder`` as stored records (key, value, topic).
    """
    cols = [F.col("value")] + ([F.col("key")] if "key" in df.columns else [F.lit(None).cast("binary").alias("key")])
    msgs = df.select(*cols)
    if bootstrap_servers:
        (msgs.write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
         .option("topic", topic).save())
        return
    if folder is None:
        raise ValueError("either bootstrap_servers or folder is required")
    msgs.withColumn("topic", F.lit(topic)).write.mode("append").parquet(folder)
