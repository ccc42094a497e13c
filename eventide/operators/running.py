"""Per-row running results in arrival order: running aggregates, retract
changelogs, jump alerts, count windows and row frames.

All of them are built on ``prefix_scan``, so a key holding most of the rows is
still processed by many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.operators.scan import Scan, prefix_scan


def running_max_with_first(df: DataFrame, key: str, order: str, value: str, first: str,
                           max_name: str, first_name: str) -> DataFrame:
    """Running maximum of ``value``; ``first`` keeps the key's first row's value."""
    return prefix_scan(df, [order], [Scan(first_name, "first", first), Scan(max_name, "max", value)],
                       keys=[key])


def running_min(df: DataFrame, key: str, order: str, value: str, name: str) -> DataFrame:
    return prefix_scan(df, [order], [Scan(name, "min", value)], keys=[key])


def running_count(df: DataFrame, key: str, order: str, name: str = "running_count",
                  block_of=None) -> DataFrame:
    return prefix_scan(df, [order] if isinstance(order, str) else list(order),
                       [Scan(name, "count")], keys=[key], block_of=block_of)


def retract_count_avg(df: DataFrame, key: str, order: str, value: str) -> DataFrame:
    """Count and mean per key as a changelog.

    Row k of a key adds (k, mean of k values); from the second row on it is
    preceded by a retraction of (k - 1, mean of k - 1 values).
    """
    scanned = prefix_scan(df, [order], [Scan("__k", "count"), Scan("__before", "sum_before", value)], keys=[key])
    k, prev_s = F.col("__k"), F.col("__before")
    prev_k, s = k - 1, prev_s + F.col(value)
    changes = F.array(
        F.struct(F.lit(False).alias("is_add"), prev_k.alias("reading_count"),
                 F.try_divide(prev_s, prev_k).alias("avg_temperature")),
        F.struct(F.lit(True).alias("is_add"), k.alias("reading_count"),
                 (s / k).alias("avg_temperature")),
    )
    kept = F.filter(changes, lambda c: c["is_add"] | (c["reading_count"] > 0))
    return scanned.select(order, key, F.inline(kept))


def jump_alerts(df: DataFrame, key: str, order: str, value: str, threshold: float) -> DataFrame:
    """Rows whose value differs from the key's previous value by more than
    ``abs(threshold)``; the first row of a key never alerts."""
    scanned = prefix_scan(df, [order], [Scan("previous", "prev", value)], keys=[key])
    return scanned.where(F.abs(F.col(value) - F.col("previous")) > abs(threshold))


def count_blocks(df: DataFrame, key: str, order: str, n: int) -> DataFrame:
    """Number each key's rows from 0 in ``order`` and add ``block`` = number div n."""
    numbered = running_count(df, key, order, "__num")
    return numbered.withColumn("block", F.floor((F.col("__num") - 1) / n).cast("long")).drop("__num")


def rows_frame_count_avg(df: DataFrame, key: str, order: list[str], value: str, preceding: int,
                         block_of=None) -> DataFrame:
    """Count and mean of each row and up to ``preceding`` earlier rows of its key; null values count as rows only."""
    scanned = prefix_scan(df, order, [Scan("__recent", "recent", value, preceding)], keys=[key], block_of=block_of)
    values = F.concat(F.transform("__recent", lambda r: r["v"]), F.array(value))
    known = F.filter(values, lambda v: v.isNotNull())
    mean = F.try_divide(F.aggregate(known, F.lit(0.0), lambda total, v: total + v), F.size(known))
    return scanned.select(*df.columns, F.size(values).cast("long").alias("row_count"), mean.alias("avg_" + value))
