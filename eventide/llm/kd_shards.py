"""Shards of near-equal bytes that keep similar items together, by a k-d tree.

The whole table is one node at first. Every node that still holds more than one
shard is cut at the weighted median of its widest metadata dimension, so that both
sides get the bytes their shards need. Medians come from histograms that all tasks
fill together: a coarse one over the dimension, then a fine one over the items in
the bin that the median falls into, ordered by a hash. A value that a third of all
items share is therefore cut as cleanly as any other.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.llm.durable import settled

#: Bins per dimension, and bits of the hash that orders items within one bin.
BINS, FINE_BITS = 4_096, 16
#: Items numbered by one task.
SLOT_BLOCK = 5_000


def _crossing(histogram: DataFrame, place: str) -> DataFrame:
    """Per node, the first ``place`` at which the running bytes reach what the left side is due.

    Expects ``first, due, before, bytes``; a node's histogram has a bounded number of rows.
    """
    running = Window.partitionBy("first").orderBy(place)
    summed = histogram.withColumn("reached", F.col("before") + F.sum("bytes").over(running))
    return summed.groupBy("first").agg(
        F.coalesce(F.min(F.when(F.col("reached") >= F.col("due"), F.struct(place, "reached", "bytes"))),
                   F.max(F.struct(place, "reached", "bytes"))).alias("cut"))


def _splits(rows: DataFrame, n_dimensions: int) -> DataFrame:
    """One row per node to be cut: its dimension, the bin of the cut, and the last hash that stays left in that bin."""
    wide = rows.where("leaves > 1").select("first", "leaves", "weight", F.posexplode("bins").alias("dimension", "bin"))
    histogram = settled(wide.groupBy("first", "leaves", "dimension", "bin").agg(F.sum("weight").alias("bytes")))
    extents = histogram.groupBy("first", "leaves", "dimension").agg(
        (F.max("bin") - F.min("bin")).alias("width"), F.sum("bytes").alias("total"))
    widest = extents.groupBy("first", "leaves").agg(
        F.max(F.struct("width", (n_dimensions - F.col("dimension")).alias("order"), "dimension")).alias("best"),
        F.max("total").alias("total")
    ).select("first", "best.dimension", (F.col("total") * F.floor(F.col("leaves") / 2) / F.col("leaves")).alias("due"))
    coarse = _crossing(histogram.join(widest, ["first", "dimension"]).withColumn("before", F.lit(0)), "bin")
    cuts = settled(widest.join(coarse, "first").select(
        "first", "dimension", "due", F.col("cut.bin").alias("cut_bin"),
        (F.col("cut.reached") - F.col("cut.bytes")).alias("before")))
    inside = rows.join(F.broadcast(cuts), "first").where(F.expr("get(bins, dimension) = cut_bin")) \
        .groupBy("first", "due", "before", "fine").agg(F.sum("weight").alias("bytes"))
    fine = _crossing(inside, "fine").join(cuts.select("first", "due"), "first")
    nearer = F.when(F.col("cut.reached") - F.col("due") <= F.col("due") - F.col("cut.reached") + F.col("cut.bytes"),
                    F.col("cut.fine")).otherwise(F.col("cut.fine") - 1)
    return settled(cuts.join(fine.select("first", nearer.alias("cut_fine")), "first")
                   .select("first", "dimension", "cut_bin", "cut_fine"))


def kd_shards(items: DataFrame, dimensions: list[str], weight: str, id_col: str = "doc_id",
              shards: int | None = None, target_bytes: int | None = None) -> DataFrame:
    """The items with ``shard`` (from 0) and ``slot``, a gapless number from 0 within each shard.

    Give the number of shards, or the bytes that each should reach. ``dimensions``
    are numeric columns, ``weight`` is the column with each item's bytes. Null
    and NaN values lie at the low end of a dimension, and a null weight counts as 0.
    Items with the same id stay together. Other columns are carried along, but
    for ones named ``shard`` or ``slot``, which give way. An
    empty table gives an empty result. The number of shards bounds what is broadcast.
    """
    spans = [F.struct(F.min(_number(d)), F.max(_number(d))) for d in dimensions]
    total, *ranges = items.agg(F.sum(F.coalesce(weight, F.lit(0))), *spans).first()
    shards = shards or max(1, math.ceil((total or 0) / target_bytes))
    bins = [F.coalesce(F.least(F.lit(BINS - 1), F.floor((_number(d) - low) / ((high - low) or 1) * BINS)), F.lit(0)).cast("int")
            if low is not None else F.lit(0) for d, (low, high) in zip(dimensions, ranges)]
    rows = items.select(
        F.struct(*(c for c in items.columns if c not in ("shard", "slot"))).alias("item"), F.coalesce(F.col(weight), F.lit(0)).cast("long").alias("weight"),
        F.array(*bins).alias("bins"), F.xxhash64(id_col).alias("hash"), F.lit(0).alias("first"), F.lit(shards).alias("leaves")
    ).withColumn("fine", F.shiftrightunsigned("hash", 64 - FINE_BITS).cast("int"))
    rows = settled(rows)
    for _ in range(math.ceil(math.log2(shards))):
        cut = rows.join(F.broadcast(_splits(rows, len(dimensions))), "first", "left")
        at = F.expr("get(bins, dimension)")
        right = (at > F.col("cut_bin")) | ((at == F.col("cut_bin")) & (F.col("fine") > F.col("cut_fine")))
        half = F.floor(F.col("leaves") / 2).cast("int")
        rows = cut.select(
            "item", "weight", "bins", "hash", "fine",
            F.when(right, F.col("first") + half).otherwise(F.col("first")).alias("first"),
            F.when(right, F.col("leaves") - half).when(~right, half).otherwise(F.col("leaves")).alias("leaves"))
    return _with_slots(rows.select("item", "hash", F.col("first").alias("shard")), shards)


def _number(column: str) -> Column:
    value = F.col(column).cast("double")
    return F.when(~F.isnan(value), value)


def _with_slots(rows: DataFrame, shards: int) -> DataFrame:
    """Number each shard's items in blocks, every block starting where the ones before it end."""
    blocks = 1 + rows.count() // (shards * SLOT_BLOCK)
    dealt = rows.withColumn("block", F.pmod("hash", F.lit(blocks)))
    earlier = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = dealt.groupBy("shard", "block").count().select(
        "shard", "block", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("start"))
    numbered = dealt.withColumn("place", F.row_number().over(Window.partitionBy("shard", "block").orderBy("hash")) - 1)
    return numbered.join(starts, ["shard", "block"]).select(
        "item.*", "shard", (F.col("start") + F.col("place")).alias("slot"))
