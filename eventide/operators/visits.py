"""Visits of users and how far each one got on a path of actions.

Whether a visit holds the steps of a path in order depends on all its actions, so
each visit is read once, in order. Users are cut into pieces at long gaps, and the
pieces are read independently, so a busy user is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.operators.scan import PLACE, with_place
from eventide.operators.stateful import cut_segments


def visits_with_progress(actions: DataFrame, user: str, at: str, order: str, action: str, steps: Sequence[str],
                         gap: int, block_width: int = 1 << 20) -> DataFrame:
    """``user, first, last, n, reached``: one row per visit; ``reached`` counts the ``steps`` that it holds in order.

    A visit ends where the user's next action is more than ``gap`` later. Actions are
    ordered by ``at``, an integer, then by ``order``; if both are equal, earlier steps
    come first. Other actions may lie between steps.
    """
    rows = actions.select(F.col(user).alias("user"), F.col(at).alias("at"), F.col(order).alias("order"),
                          F.array_position(F.array(*map(F.lit, steps)), F.col(action)).cast("int").alias("step"))
    placed = with_place(rows, ["user"], F.floor(F.col("at") / block_width))
    # Ordered by the step too, both passes of the scan read the same columns, so Spark shuffles the actions once for both.
    since = F.col("at") - F.lag("at").over(Window.partitionBy(PLACE).orderBy("at", "order", "step"))
    pieces = cut_segments(placed, ["user"], ["at", "order"], since > gap)
    ordered = pieces.select("user", "segment", "at", "order", "step").repartition("user", "segment") \
        .sortWithinPartitions("user", "segment", "at", "order", "step")

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        piece, first, last, n, reached = None, 0, 0, 0, 0
        for batch in batches:
            found = []
            for *its, place, step in zip(*(batch[c].to_pylist() for c in ("user", "segment", "at", "step"))):
                if its != piece or place - last > gap:
                    if piece is not None:
                        found.append((piece[0], first, last, n, reached))
                    piece, first, n, reached = its, place, 0, 0
                last, n = place, n + 1
                if step == reached + 1:
                    reached = step
            yield table(found, batch.schema)
        if piece is not None:
            yield table([(piece[0], first, last, n, reached)], batch.schema)

    def table(found: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
        types = [schema.field("user").type, *[pa.int64()] * 3, pa.int32()]
        return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*found) if found else [()] * 5, types)],
                               ["user", "first", "last", "n", "reached"])

    return ordered.mapInArrow(fold, f"user {rows.schema['user'].dataType.simpleString()}, first long, last long, n long, reached int")
