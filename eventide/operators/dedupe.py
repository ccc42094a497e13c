"""Removal of redelivered copies.

A redelivered message repeats its whole row, so keeping one row per delivery
key is exact. Rows are aggregated partially before the shuffle, so even a
message copied into a large share of the input collapses on the map side
instead of landing whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def drop_copies(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row of ``df`` for each value of ``keys``.

    The aggregation is spelled out because ``dropDuplicates`` gets new column ids
    wherever a plan repeats it. Spark then takes equal shuffles behind it for
    different ones and runs each, where a scan reads its input twice.
    """
    others = [F.first(c).alias(c) for c in df.columns if c not in keys]
    return df.groupBy(*keys).agg(*others).select(*df.columns) if others else df.distinct()
