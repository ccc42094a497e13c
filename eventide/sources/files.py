"""Text and CSV sources, batch or streaming, and a socket stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def source_text(spark: SparkSession, path: str, streaming: bool = False) -> DataFrame:
    """One row per line (column ``value``), from files or a folder of files."""
    return spark.readStream.text(path) if streaming else spark.read.text(path)


def source_csv_table(spark: SparkSession, path: str, schema: str, name: str | None = None,
                     streaming: bool = False) -> DataFrame:
    """A headerless, typed CSV table; registered as a view when ``name`` is given.

    The schema is declared, never inferred, so a stream and a batch read see
    the same columns.
    """
    reader = spark.readStream if streaming else spark.read
    df = reader.schema(schema).option("header", "false").csv(path)
    if name:
        df.createOrReplaceTempView(name)
    return df


def source_socket(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Lines from a TCP socket (``value``); for development streams only, since
    the socket source keeps no offsets and cannot replay after a failure."""
    return spark.readStream.format("socket").option("host", host).option("port", port).load()


def source_collection(spark: SparkSession, rows, schema: str) -> DataFrame:
    """A small table from in-memory rows with a declared schema."""
    return spark.createDataFrame(rows, schema)
