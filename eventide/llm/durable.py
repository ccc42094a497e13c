"""Intermediate results that outlive the executors that made them."""

from __future__ import annotations

from pyspark.sql import DataFrame

from eventide.session import new_folder, shared_root

__all__ = ["new_folder", "settled"]


def settled(df: DataFrame) -> DataFrame:
    """The rows of ``df``, computed once and kept in the shared folder, with no lineage behind them."""
    shared_root(df.sparkSession)
    return df.checkpoint()
