"""Ordered scans per key that stay parallel when one key holds most rows.

Running aggregates (running max, running count, the previous value, the latest
non-null value so far, the event-time watermark) are prefix scans over an
ordering. A window partitioned only by the key puts every row of a hot key into
one task, and an unkeyed window puts the whole table into one task. Instead the
scan runs in two levels:

1. rows are cut into *blocks* of consecutive order values (``order // width``)
   and a window partitioned by (key, block) computes the in-block running value;
2. the rows are aggregated to one summary row per (key, block), mostly before
   they are shuffled;
3. a window over the small block table gives every block the aggregate of all
   earlier blocks of its key (its carry-in), which is joined back on
   (key, block) and combined with the in-block value.

Blocks bound the rows per window partition by ``width`` order values, whatever
the key distribution. A scan computes its input twice, so put all values that a
job needs into one call rather than nesting calls.
"""

from __future__ import annotations

from dataclasses import dataclass
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Default block width, in units of the first order column.
DEFAULT_BLOCK = 1 << 20

_KINDS = {"max", "min", "sum", "count", "first", "max_before", "sum_before", "prev", "recent", "next", "last_before"}


#: The column that names a row's key and block.
PLACE = "__blk"


@dataclass(frozen=True)
class Scan:
    """One running value.

    kind:
      ``max``, ``min``, ``sum``, ``count``: inclusive running aggregates
      (``count`` counts rows and ignores ``col``);
      ``first``: the key's first value in order;
      ``max_before``, ``sum_before``: maximum and sum over strictly earlier rows;
      ``prev``: the value of the previous row (null on the first row);
      ``recent``: the values of up to ``n`` previous rows, oldest first, each in
      a struct with the field ``v`` so that null values keep their place;
      ``next``: the value of the following row (null on the last row);
      ``last_before``: the latest non-null value among strictly earlier rows.
    """

    name: str
    kind: str
    col: str | None = None
    n: int = 1

    def __post_init__(self) -> None:
        if self.kind not in _KINDS:
            raise ValueError(f"unknown scan kind {self.kind!r}")


def with_place(df: DataFrame, keys: Sequence[str], block: Column) -> DataFrame:
    """Add ``PLACE``, the key and block of each row, as one struct.

    Unlike a plain column, a struct equals itself in a join when a key in it is
    null. Windows over ``PLACE`` before a scan share the scan's shuffle.
    """
    return df.withColumn(PLACE, F.struct(*keys, block.alias("__no")))


def prefix_scan(df: DataFrame, order: Sequence[str], scans: Sequence[Scan],
                keys: Sequence[str] = (), block_width: int = DEFAULT_BLOCK,
                block_of: Column | None = None) -> DataFrame:
    """Add one column per ``Scan`` to ``df``, computed in ``order`` per ``keys``.

    ``order`` must be unique within a key for the result to be deterministic.
    ``block_of`` overrides the block id; it may have any type that can be
    ordered, and must be non-decreasing in ``order``. Rows that already have a
    ``PLACE`` keep it.
    """
    keys = list(keys)
    order = list(order)
    blk = PLACE
    ordered = [F.col(c) for c in order]
    order_struct = F.struct(*ordered)
    bexpr = block_of if block_of is not None else F.floor(F.col(order[0]) / F.lit(block_width))
    rows = df if blk in df.columns else with_place(df, keys, bexpr)

    # Level 1: running value inside each (key, block) partition.
    wi = Window.partitionBy(blk).orderBy(*ordered)
    upto = wi.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    excl = wi.rowsBetween(Window.unboundedPreceding, -1)
    inner = []
    for s in scans:
        c = F.col(s.col) if s.col else None
        if s.kind == "max":
            inner.append(F.max(c).over(upto).alias(f"__i_{s.name}"))
        elif s.kind == "max_before":
            inner.append(F.max(c).over(excl).alias(f"__i_{s.name}"))
        elif s.kind == "min":
            inner.append(F.min(c).over(upto).alias(f"__i_{s.name}"))
        elif s.kind == "sum":
            inner.append(F.sum(c).over(upto).alias(f"__i_{s.name}"))
        elif s.kind == "sum_before":
            inner.append(F.sum(c).over(excl).alias(f"__i_{s.name}"))
        elif s.kind == "count":
            inner.append(F.row_number().over(wi).cast("long").alias(f"__i_{s.name}"))
        elif s.kind == "first":
            inner.append(F.first(c).over(upto).alias(f"__i_{s.name}"))
        elif s.kind == "prev":
            inner.append(F.when(F.row_number().over(wi) > 1, F.lag(c, 1).over(wi))
                         .alias(f"__i_{s.name}"))
            inner.append((F.row_number().over(wi) == 1).alias(f"__f_{s.name}"))
        elif s.kind == "recent":
            inner.append(F.collect_list(F.struct(c.alias("v"))).over(wi.rowsBetween(-s.n, -1))
                         .alias(f"__i_{s.name}"))
        elif s.kind == "next":
            inner.append(F.lead(c, 1).over(wi).alias(f"__i_{s.name}"))
            inner.append(F.lead(F.lit(True), 1).over(wi).isNull().alias(f"__f_{s.name}"))
        elif s.kind == "last_before":
            inner.append(F.last(c, ignorenulls=True).over(excl).alias(f"__i_{s.name}"))
    with_inner = rows.select("*", *inner)
    # Level 2: one summary row per (key, block).
    summ = []
    for s in scans:
        c = F.col(s.col) if s.col else None
        if s.kind in ("max", "max_before"):
            summ.append(F.max(c).alias(f"__b_{s.name}"))
        elif s.kind == "min":
            summ.append(F.min(c).alias(f"__b_{s.name}"))
        elif s.kind in ("sum", "sum_before"):
            summ.append(F.sum(c).alias(f"__b_{s.name}"))
        elif s.kind == "count":
            summ.append(F.count(F.lit(1)).alias(f"__b_{s.name}"))
        elif s.kind in ("first", "next"):
            summ.append(F.min_by(c, order_struct).alias(f"__b_{s.name}"))
        elif s.kind == "prev":
            summ.append(F.max_by(c, order_struct).alias(f"__b_{s.name}"))
        elif s.kind == "recent":
            upto_last = F.concat(F.col(f"__i_{s.name}"), F.array(F.struct(c.alias("v"))))
            summ.append(F.max_by(upto_last, order_struct).alias(f"__b_{s.name}"))
        elif s.kind == "last_before":
            summ.append(F.max_by(c, F.when(c.isNotNull(), order_struct)).alias(f"__b_{s.name}"))
    blocks = with_inner.groupBy(blk).agg(*summ)

    # Level 3: carry-in from all earlier blocks of the key, combined below.
    number = F.col(blk)["__no"]
    wb = Window.partitionBy(*(F.col(blk)[k] for k in keys)).orderBy(number) if keys else Window.orderBy(number)
    before = wb.rowsBetween(Window.unboundedPreceding, -1)
    carry = []
    for s in scans:
        b = F.col(f"__b_{s.name}")
        if s.kind in ("max", "max_before"):
            carry.append(F.max(b).over(before).alias(f"__c_{s.name}"))
        elif s.kind == "min":
            carry.append(F.min(b).over(before).alias(f"__c_{s.name}"))
        elif s.kind in ("sum", "sum_before", "count"):
            carry.append(F.sum(b).over(before).alias(f"__c_{s.name}"))
        elif s.kind == "first":
            carry.append(F.first(b).over(before).alias(f"__c_{s.name}"))
        elif s.kind == "prev":
            carry.append(F.lag(b, 1).over(wb).alias(f"__c_{s.name}"))
        elif s.kind == "recent":  # every earlier block has a row, so n of them hold n values
            none = F.array().cast(blocks.schema[f"__b_{s.name}"].dataType)
            tails = [F.coalesce(F.lag(b, back).over(wb), none) for back in range(s.n, 0, -1)]
            carry.append(F.concat(*tails).alias(f"__c_{s.name}"))
        elif s.kind == "next":
            carry.append(F.lead(b, 1).over(wb).alias(f"__c_{s.name}"))
        elif s.kind == "last_before":
            carry.append(F.last(b, ignorenulls=True).over(before).alias(f"__c_{s.name}"))
    carried = blocks.select(blk, *carry)

    joined = with_inner.join(carried, on=blk, how="left")

    out = []
    for s in scans:
        i, c = F.col(f"__i_{s.name}"), F.col(f"__c_{s.name}")
        if s.kind in ("max", "max_before"):
            v = F.greatest(i, c)
        elif s.kind == "min":
            v = F.least(i, c)
        elif s.kind in ("sum", "count"):
            v = i + F.coalesce(c, F.lit(0))
        elif s.kind == "sum_before":
            v = F.coalesce(i, F.lit(0)) + F.coalesce(c, F.lit(0))
        elif s.kind == "first":
            v = F.when(c.isNotNull(), c).otherwise(i)
        elif s.kind == "recent":
            both = F.concat(c, i)
            v = F.slice(both, F.greatest(F.size(both) - s.n, F.lit(0)) + 1, s.n)
        elif s.kind in ("prev", "next"):
            v = F.when(F.col(f"__f_{s.name}"), c).otherwise(i)
        else:
            v = F.coalesce(i, c)
        out.append(v.alias(s.name))
    return joined.select(*[F.col(c) for c in df.columns], *out)


def watermark_before(df: DataFrame, order: str, event_ms: str, delay_ms: int,
                     name: str = "wm_ms", block_width: int = DEFAULT_BLOCK) -> DataFrame:
    """Batch form of a bounded-delay watermark.

    Before each row (in ``order``), the watermark is the largest event time of
    all earlier rows minus ``delay_ms``; it is null before the first row.
    """
    scanned = prefix_scan(df, [order], [Scan("__maxb", "max_before", event_ms)],
                          block_width=block_width)
    return scanned.withColumn(name, F.col("__maxb") - F.lit(delay_ms)).drop("__maxb")
