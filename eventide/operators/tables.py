"""Keyed table edits expressed as joins: insert, update, delete, upsert,
existence checks, and ordered application of an edit log.

Tables are immutable snapshots; every edit produces a new DataFrame that a
caller publishes as the table's next version (see ``eventide.sinks.catalog``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.functions.text import java_trim
from eventide.operators.scan import Scan, prefix_scan


def edit_action(action: Column) -> Column:
    """Edit actions compare after trimming and ignoring case."""
    return F.lower(java_trim(action))


def insert_rows(table: DataFrame, rows: DataFrame) -> DataFrame:
    """Positional insert without key checks; duplicates of a key may result."""
    return table.unionByName(rows.select(*table.columns))


def delete_by_key(table: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    return table.join(keys.select(key), on=key, how="left_anti")


def latest_per_key(changes: DataFrame, key: str, order: str, columns: Sequence[str]) -> DataFrame:
    """The change with the largest ``order`` per key (partial aggregation first)."""
    pick = F.max_by(F.struct(*[F.col(c) for c in columns]), F.col(order))
    return changes.groupBy(key).agg(pick.alias("__c")).select(key, "__c.*")


def first_per_key(changes: DataFrame, key: str, order: str, columns: Sequence[str]) -> DataFrame:
    pick = F.min_by(F.struct(*[F.col(c) for c in columns]), F.col(order))
    return changes.groupBy(key).agg(pick.alias("__c")).select(key, "__c.*")


def update_by_key(table: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Replace every non-key column of matching rows with the change's values,
    nulls included; changes for absent keys add nothing."""
    cols = [c for c in table.columns if c != key]
    ch = changes.select(key, *[F.col(c).alias(f"__n_{c}") for c in cols],
                        F.lit(True).alias("__hit"))
    j = table.join(ch, on=key, how="left")
    return j.select(key, *[F.when(F.col("__hit"), F.col(f"__n_{c}")).otherwise(F.col(c)).alias(c)
                           for c in cols]).select(*table.columns)


def insert_if_absent(table: DataFrame, candidates: DataFrame, key: str, order: str) -> DataFrame:
    """New rows for keys not in ``table``; among candidates of one key the one
    with the smallest ``order`` wins."""
    first = first_per_key(candidates, key, order, [c for c in table.columns if c != key])
    return first.join(table.select(key), on=key, how="left_anti").select(*table.columns)


def exists_in(probes: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Each distinct probe key with whether ``table`` holds it."""
    hits = table.select(key).distinct().withColumn("exists", F.lit(True))
    return (probes.select(key).distinct().join(hits, on=key, how="left")
            .select(key, F.coalesce(F.col("exists"), F.lit(False)).alias("exists")))


def apply_edit_log(table: DataFrame, edits: DataFrame, key: str, order: str,
                   action: str = "action") -> DataFrame:
    """Apply inserts, updates and deletes in ``order`` and return the final table.

    Per key the outcome only depends on a few positions in the log: the last
    delete; the first insert after it (or the existing row when no delete
    came); and the last update after that. Those are found with aggregations
    per key, never by replaying the log row by row:

    * ``anchor`` is the existing row if the key exists and was never deleted,
      else the first insert after the last delete (if any);
    * the result is the last update after the anchor, else the anchor row.
    """
    cols = [c for c in table.columns if c != key]
    act = edit_action(F.col(action))
    e = edits.select(key, order, *cols, act.alias("__act")).where(
        F.col("__act").isin("insert", "update", "delete"))
    row = F.struct(*[F.col(c) for c in cols])
    summary = e.groupBy(key).agg(
        F.max(F.when(F.col("__act") == "delete", F.col(order))).alias("__del"),
        F.max(F.when(F.col("__act") == "update", F.col(order))).alias("__upd"),
        F.max_by(row, F.when(F.col("__act") == "update", F.col(order))).alias("__upd_row"))
    inserts = e.where(F.col("__act") == "insert").join(summary.select(key, "__del"), key, "left") \
        .where(F.col("__del").isNull() | (F.col(order) > F.col("__del")))
    first_ins = inserts.groupBy(key).agg(F.min(order).alias("__ins"),
                                         F.min_by(row, F.col(order)).alias("__ins_row"))
    current = table.select(key, row.alias("__row"))
    j = (current.join(summary, key, "full").join(first_ins, key, "left"))
    kept_existing = F.col("__row").isNotNull() & F.col("__del").isNull()
    anchor = F.when(kept_existing, F.lit(None).cast("long")).otherwise(F.col("__ins"))
    anchor_row = F.when(kept_existing, F.col("__row")).otherwise(F.col("__ins_row"))
    present = kept_existing | F.col("__ins").isNotNull()
    updated = F.col("__upd").isNotNull() & (anchor.isNull() | (F.col("__upd") > anchor))
    final = F.when(updated, F.col("__upd_row")).otherwise(anchor_row)
    return j.where(present).select(key, final.alias("__f")).select(key, *[
        F.col("__f")[c].alias(c) for c in cols])


def edit_outcomes(table: DataFrame, edits: DataFrame, key: str, order: str,
                  action: str = "action") -> DataFrame:
    """What each edit did when applied in ``order``: inserted, updated, deleted,
    duplicate, not_found or ignored.

    After an insert its key is in the table, after a delete it is not, whatever
    was there before. So the latest of both before an edit decides, or the
    table itself where there is none.
    """
    act = edit_action(F.col(action))
    rows = edits.select(key, order, act.alias("__act"),
                        F.when(act == "insert", True).when(act == "delete", False).alias("__leaves"))
    scanned = prefix_scan(rows, [order], [Scan("__left", "last_before", "__leaves")], keys=[key])
    known = table.select(key, F.lit(True).alias("__known"))
    there = F.coalesce(F.col("__left"), F.col("__known"), F.lit(False))
    outcome = (F.when(F.col("__act") == "insert", F.when(there, "duplicate").otherwise("inserted"))
               .when(F.col("__act") == "update", F.when(there, "updated").otherwise("not_found"))
               .when(F.col("__act") == "delete", F.when(there, "deleted").otherwise("not_found"))
               .otherwise("ignored"))
    return scanned.join(known, key, "left").select(order, key, outcome.alias("outcome"))


def outcome_counts(outcomes: DataFrame) -> DataFrame:
    """Number of edits per outcome."""
    return outcomes.groupBy("outcome").agg(F.count(F.lit(1)).alias("edit_count"))


def edit_stats(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """One row: how many rows were ``inserted``, ``updated`` and ``deleted`` between two versions of a table.

    Both versions are counted per distinct row and then per key, so keys may repeat.
    A key's rows that are in both versions are unchanged; of the others, as many as
    both versions have are updated.
    """
    columns = before.columns
    both = (before.withColumns({"__old": F.lit(1), "__new": F.lit(0)})
            .unionByName(after.withColumns({"__old": F.lit(0), "__new": F.lit(1)})))
    counted = both.groupBy(*columns).agg(F.sum("__old").alias("__old"), F.sum("__new").alias("__new"))
    per_key = counted.groupBy(key).agg(F.sum("__old").alias("old"), F.sum("__new").alias("new"),
                                       F.sum(F.least("__old", "__new")).alias("same"))

    def total(value: Column) -> Column:
        return F.coalesce(F.sum(value), F.lit(0)).cast("long")

    return per_key.agg(total(F.greatest(F.col("new") - F.col("old"), F.lit(0))).alias("inserted"),
                       total(F.least("old", "new") - F.col("same")).alias("updated"),
                       total(F.greatest(F.col("old") - F.col("new"), F.lit(0))).alias("deleted"))
