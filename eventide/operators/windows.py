"""Event-time and processing-time windows.

Sliding windows copy each row into size/slide windows. The batch forms here
first aggregate per *pane* (one slide-long interval) and expand only the pane
aggregates, so the copy factor applies to far fewer rows than the input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Window ends of one key that one task expands.
STRETCH = 4_096


def sliding_range_counts(df: DataFrame, key: str, first_end: Column, last_end: Column,
                         end_col: str = "end_idx", count_col: str = "n",
                         weight: Column | None = None) -> DataFrame:
    """Count rows per (window end, key) when each row counts in a contiguous
    range of window ends ``[first_end, last_end]`` (in slide units).

    1. Rows are aggregated per (key, first_end, last_end); partial aggregation
       runs before the shuffle, so a hot key collapses on the map side and
       what remains per key is bounded by the number of panes, not rows.
    2. Each range is cut at stretches of ``STRETCH`` window ends, and the pieces
       are partitioned by (key, stretch). Expanding them into windows and summing
       per (window, key) happens inside each partition: the expanded rows,
       size/slide times more numerous, are never shuffled, and a key that is
       busy all year is spread over many tasks.
    """
    w = weight if weight is not None else F.lit(1)
    pre = (df.select(F.col(key), first_end.cast("long").alias("__k0"),
                     last_end.cast("long").alias("__k1"), w.cast("long").alias("__w"))
             .where(F.col("__k0") <= F.col("__k1"))
             .groupBy(key, "__k0", "__k1").agg(F.sum("__w").alias("__c")))
    # An explicit partition count: adaptive execution would otherwise merge
    # the small pre-aggregate into very few partitions and run the whole
    # expansion in one task.
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    stretches = F.sequence(F.floor(F.col("__k0") / STRETCH), F.floor(F.col("__k1") / STRETCH))
    local = pre.withColumn("__stretch", F.explode(stretches)).repartition(parts, key, "__stretch")
    from_end = F.greatest(F.col("__k0"), F.col("__stretch") * STRETCH)
    to_end = F.least(F.col("__k1"), F.col("__stretch") * STRETCH + (STRETCH - 1))
    return (local.select(key, "__stretch", F.explode(F.sequence(from_end, to_end)).alias(end_col), "__c")
                 .groupBy(key, "__stretch", end_col).agg(F.sum("__c").alias(count_col)).select(end_col, key, count_col))


def sessions(df: DataFrame, key: str, at: str, gap: int, block_width: int = 1 << 20) -> DataFrame:
    """``key, first, last, n``: rows of a key whose ``at`` values lie no more than ``gap`` apart form a session.

    Sessions are built inside blocks of ``block_width`` units of ``at``. Only a
    block's first and last session can go on in another block, so only those are
    merged per key: at most two rows for each block.
    """
    block = F.floor(F.col(at) / F.lit(block_width))
    counted = df.groupBy(key, block.alias("block"), at).agg(F.count(F.lit(1)).alias("n"))
    inside = Window.partitionBy(key, "block")

    def chained(rows: DataFrame, window, first: str, last: str) -> DataFrame:
        """Add ``start``, the first value of the session that each row belongs to."""
        apart = F.coalesce(F.col(first) - F.lag(last).over(window.orderBy(first)) > gap, F.lit(True))
        return rows.withColumn("opens", F.when(apart, F.col(first))).withColumn("start", F.max("opens").over(window.orderBy(first)))

    local = (chained(counted, inside, at, at).groupBy(key, "block", F.col("start").alias("first"))
             .agg(F.max(at).alias("last"), F.sum("n").alias("n"))
             .withColumn("outer", (F.col("first") == F.min("first").over(inside)) | (F.col("first") == F.max("first").over(inside))))
    merged = (chained(local.where("outer"), Window.partitionBy(key), "first", "last").groupBy(key, F.col("start").alias("first"))
              .agg(F.max("last").alias("last"), F.sum("n").alias("n")))
    return local.where("not outer").select(key, "first", "last", "n").unionByName(merged)
