"""Message-topic sinks: each row becomes one message value (no key).

Needs the Spark Kafka connector on the classpath.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def as_messages(df: DataFrame, value: Column, topic: Column | None = None) -> DataFrame:
    """Rows as (``key`` null, ``value``[, ``topic``]) ready for the Kafka writer."""
    cols = [F.lit(None).cast("binary").alias("key"), value.cast("string").alias("value")]
    if topic is not None:
        cols.append(topic.alias("topic"))
    return df.select(*cols)


def csv_messages(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Each row's columns as one CSV line (``to_csv``)."""
    return as_messages(df, F.to_csv(F.struct(*[F.col(c) for c in columns])))


def sink_kafka(messages: DataFrame, servers: str, topic: str | None = None,
               checkpoint: str | None = None):
    """Write message rows; with no ``topic`` each row's ``topic`` column decides."""
    opts = {"kafka.bootstrap.servers": servers}
    if topic is not None:
        opts["topic"] = topic
    if messages.isStreaming:
        if checkpoint is None:
            raise ValueError("a streaming topic sink needs a checkpoint folder")
        return (messages.writeStream.format("kafka").options(**opts)
                        .option("checkpointLocation", checkpoint).start())
    messages.write.format("kafka").options(**opts).save()
    return None


def publish_file_to_topic(spark, path: str, servers: str, topic: str) -> None:
    """One message per line of a text file; order across partitions is not kept."""
    sink_kafka(as_messages(spark.read.text(path), F.col("value")), servers, topic)
