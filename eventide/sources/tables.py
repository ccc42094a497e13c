"""Tables stored as Parquet under a data folder, one ``NAME.parquet`` each."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Batch read; filters and column selections reach the Parquet scan."""
    return spark.read.parquet(table_path(data_dir, name))


def stream_folder(spark: SparkSession, folder: str, schema, max_files_per_trigger: int | None = None,
                  fmt: str = "parquet") -> DataFrame:
    """A file stream over a folder: each new file becomes part of a micro-batch."""
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder)
