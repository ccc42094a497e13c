"""Top-N rankings, their revisions as counts change, and the text reports printed for them."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n(df: DataFrame, group: Sequence[str], order: Sequence[Column], n: int,
          rank_col: str = "rank") -> DataFrame:
    """Keep the first ``n`` rows of each group in ``order``, numbered from 1.

    ``row_number() <= n`` is planned as a partial WindowGroupLimit before the
    shuffle, so each map task sends at most ``n`` rows per group.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w))
              .where(F.col(rank_col) <= n))


def ranking_report(ranked: DataFrame, group: str, rank: str, line: Column,
                   header: Column, lines_col: str = "item_lines",
                   report_col: str = "report") -> DataFrame:
    """One text block per group: a header line, then one line per rank in order.

    Groups hold at most N ranked rows, so collecting them is bounded.
    """
    per = ranked.groupBy(group).agg(
        F.sort_array(F.collect_list(F.struct(F.col(rank).alias("r"), line.alias("l")))).alias("__ls"),
        F.first(header).alias("__h"),
    )
    return per.select(
        group,
        F.concat_ws("\n", F.col("__h"), F.array_join(F.transform("__ls", lambda x: x["l"]), "\n"))
        .alias(report_col),
        F.size("__ls").cast("int").alias(lines_col),
    )


def revised_top_n(first: DataFrame, changes: DataFrame, group: str, item: str, count: str, order: str, n: int) -> DataFrame:
    """The ranking of a group after every single change: ``group``, ``revision`` (from 1), ``order``, ``rank``, ``item``, ``count``.

    ``first`` holds the first ``n`` rows of each group, ``changes`` an item's new
    count with its place in ``order``. Counts only grow, so just the changed item can
    enter the ranking: each change is judged against ``n`` rows, however many items
    the group has. Groups without changes are left out. Equal counts are ranked by item.
    """
    start = first.join(changes.select(group).distinct(), group, "left_semi").withColumn(order, F.lit(None).cast(changes.schema[order].dataType))
    columns = [group, order, item, count]
    rows = start.select(*columns).unionByName(changes.select(*columns))
    types = {f.name: f.dataType.simpleString() for f in rows.schema}

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, top, revision = None, [], 0
        for batch in batches:
            found = []
            for key, place, name, value in zip(*(batch[c].to_pylist() for c in columns)):
                if key != at:
                    at, top, revision = key, [], 0
                top = sorted([entry for entry in top if entry[1] != name] + [(-value, name)])[:n]
                if place is not None:
                    revision += 1
                    found += [(key, revision, place, rank, its, -size) for rank, (size, its) in enumerate(top, 1)]
            names = [group, "revision", order, "rank", item, count]
            kinds = [batch.schema.field(group).type, pa.int32(), batch.schema.field(order).type, pa.int32(),
                     batch.schema.field(item).type, batch.schema.field(count).type]
            yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*found) if found else [()] * 6, kinds)], names)

    return rows.repartition(group).sortWithinPartitions(group, F.col(order).asc_nulls_first()).mapInArrow(
        fold, f"`{group}` {types[group]}, revision int, `{order}` {types[order]}, rank int, `{item}` {types[item]}, `{count}` {types[count]}")
