"""Repartitioning as a job author asks for it: by key, at random (stable under
task retries), round robin, replicated to every consumer, into one task, or
into an explicitly computed partition."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def partition_by_key(df: DataFrame, key: str, n: int) -> DataFrame:
    """Equal keys land in the same partition."""
    return df.repartition(n, key)


def partition_random(df: DataFrame, n: int, seed: int, row_id: str) -> DataFrame:
    """A random-looking spread from a hash of a row id, so a retried task sends
    every row to the same partition again."""
    return df.repartition(n, F.xxhash64(F.col(row_id), F.lit(seed)))


def partition_round_robin(df: DataFrame, n: int) -> DataFrame:
    """An even spread; use ``coalesce`` instead to only merge partitions locally."""
    return df.repartition(n)


def replicate_to_shards(df: DataFrame, n: int, shard: str = "shard") -> DataFrame:
    """Every row once per consumer shard 0..n-1."""
    return df.select("*", F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias(shard))


def partition_single(df: DataFrame) -> DataFrame:
    """All rows in one task: only for results known to be small."""
    return df.repartition(1)


def partition_custom(df: DataFrame, n: int, partition: Column) -> DataFrame:
    """Place each row in the partition ``partition`` evaluates to (0..n-1)."""
    return df.repartitionById(n, partition)
