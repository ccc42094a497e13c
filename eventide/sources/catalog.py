"""Tables read through the session catalog by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def source_catalog_table(spark: SparkSession, name: str) -> DataFrame:
    return spark.table(name)
