"""Aggregates and window functions that the caller writes in Python.

An aggregate runs in two phases. Each task folds its rows into one partial result per
key and sends only those, so a key with most of the rows costs one small row per
task. The partial results of a key then meet sorted, one at a time. A window
function reads the rows of its window in batches, so a large window is never held whole.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import Any

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

#: Keys that a task holds partial results for before it sends them on.
HELD_KEYS = 100_000


@dataclass(frozen=True)
class Aggregate:
    """Four functions and the columns that the last one returns, as a DDL string.

    ``add(state, *values)`` and ``merge(state, state)`` return the new state, which may
    be any object that can be pickled. The order of rows and merges must not matter.
    """

    create: Callable[[], Any]
    add: Callable[..., Any]
    merge: Callable[[Any, Any], Any]
    finish: Callable[[Any], tuple]
    columns: str


#: The number of values and their mean.
COUNT_AND_MEAN = Aggregate(
    create=lambda: (0, 0.0), add=lambda state, value: (state[0] + 1, state[1] + value),
    merge=lambda a, b: (a[0] + b[0], a[1] + b[1]), finish=lambda state: (state[0], state[1] / state[0]),
    columns="n long, mean double")


def aggregate_by(df: DataFrame, keys: Sequence[str], values: Sequence[str], how: Aggregate) -> DataFrame:
    """One row per distinct ``keys`` (null is a key of its own) with the columns of ``how``."""
    keys = list(keys)
    rows = df.select(*keys, *values)
    key_fields = StructType([rows.schema[k] for k in keys])
    partial_type = StructType(list(key_fields)).add("state", "binary")

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def sent() -> pa.RecordBatch:
            columns = list(zip(*held)) or [()] * len(keys)
            return pa.record_batch([*(pa.array(c, t) for c, t in zip(columns, types)),
                                    pa.array([pickle.dumps(s) for s in held.values()], pa.binary())], [*keys, "state"])

        held: dict[tuple, Any] = {}
        for batch in batches:
            types = [batch.schema.field(k).type for k in keys]
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                key = row[:len(keys)]
                held[key] = how.add(held[key] if key in held else how.create(), *row[len(keys):])
            if len(held) >= HELD_KEYS:
                yield sent()
                held.clear()
        if held:
            yield sent()

    result_type = StructType([*key_fields, *StructType.fromDDL(how.columns)])

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pd.DataFrame]:
        at, state = None, None
        for batch in batches:
            done = []
            for *key, part in zip(*(column.to_pylist() for column in batch.columns)):
                if key == at:
                    state = how.merge(state, pickle.loads(part))
                    continue
                if at is not None:
                    done.append((*at, *how.finish(state)))
                at, state = key, pickle.loads(part)
            yield result(done)
        if at is not None:
            yield result([(*at, *how.finish(state))])

    arrow_type = df.sparkSession.createDataFrame([], result_type).toArrow().schema

    def result(found: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*found)) or [()] * len(arrow_type)
        return pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, arrow_type)], schema=arrow_type)

    parts = rows.mapInArrow(partial, partial_type)
    return parts.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(merged, result_type)


def apply_to_windows(df: DataFrame, windows: Sequence[str], function: Callable[[tuple, Iterator[pd.DataFrame]], Iterator[pd.DataFrame]],
                     columns: str) -> DataFrame:
    """What ``function`` yields for each distinct value of the columns ``windows``, such as a key and a window's end.

    It is called with those values and an iterator over batches of the window's rows, in no set order.
    """

    def one_window(key: tuple, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        yield from function(key, batches)

    return df.groupBy(*windows).applyInPandas(one_window, columns)
