"""Catalog tables that are edited by writing them anew and switching to the new files.

Every edit writes the whole result to a folder of its own and then changes the
table's location, which is one step for the catalog: readers see the old rows or
the new ones. An edit that fails halfway leaves the table as it was.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, Row, SparkSession

from eventide.operators.tables import apply_edit_log, edit_stats


def create_table(rows: DataFrame, table: str, folder: str) -> None:
    """Register ``rows`` as a new catalog table whose versions lie below ``folder``."""
    rows.write.option("path", _version(folder)).saveAsTable(table, format="parquet")


def _version(folder: str) -> str:
    return f"{folder.rstrip('/')}/{uuid.uuid4().hex}"


def edit_table(spark: SparkSession, table: str, folder: str, key: str, edit: Callable[[DataFrame], DataFrame]) -> Row:
    """Replace a table's rows by ``edit(rows)`` and report how many were ``inserted``, ``updated`` and ``deleted``.

    ``edit`` may be any function of the table, such as those of ``operators.tables``.
    If nothing changes, the table stays where it is. Edits of one table must not overlap.
    """
    before = spark.table(table)
    path = _version(folder)
    edit(before).select(*before.columns).write.parquet(path)
    stats = edit_stats(before, spark.read.parquet(path), key).first()
    if any(stats):
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
        spark.catalog.refreshTable(table)
    return stats


def apply_edits(edits: DataFrame, table: str, folder: str, key: str, order: str) -> Row:
    """Apply an edit log to a table. The same log applied again changes nothing, so a job that failed may be repeated."""
    return edit_table(edits.sparkSession, table, folder, key, lambda rows: apply_edit_log(rows, edits, key, order))
