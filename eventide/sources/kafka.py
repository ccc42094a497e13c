"""Message-queue sources: string values of a topic, optionally CSV-typed.

Needs the Spark Kafka connector on the classpath; the options are built here
so that jobs only pass broker addresses and topic names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def kafka_options(servers: str, topic: str, starting_offsets: str = "latest") -> dict[str, str]:
    return {"kafka.bootstrap.servers": servers, "subscribe": topic,
            "startingOffsets": starting_offsets}


def source_kafka(spark: SparkSession, servers: str, topic: str,
                 starting_offsets: str = "latest") -> DataFrame:
    """A stream of (``value`` as text, topic, partition, offset, timestamp)."""
    raw = spark.readStream.format("kafka").options(**kafka_options(servers, topic,
                                                                   starting_offsets)).load()
    return raw.select(F.col("value").cast("string").alias("value"), "topic", "partition",
                      "offset", "timestamp")


def typed_csv_values(messages: DataFrame, schema: str, value: str = "value") -> DataFrame:
    """CSV message values parsed into typed columns (``from_csv``)."""
    parsed = F.from_csv(F.col(value), schema)
    return messages.select(parsed.alias("__r")).select("__r.*")


def source_kafka_csv(spark: SparkSession, servers: str, topic: str, schema: str,
                     starting_offsets: str = "latest") -> DataFrame:
    return typed_csv_values(source_kafka(spark, servers, topic, starting_offsets), schema)
