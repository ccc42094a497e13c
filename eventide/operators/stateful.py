"""Sequential per-key state machines: timer alerts and send quotas.

Their decisions depend on earlier decisions (a timer is only set while none is
pending; a period starts at the first request after the last one expired), so
no window frame expresses them. Each key's rows are cut at points where the
state is known to be empty regardless of history, and each piece is folded
independently by a small step function in one Python pass per partition over
rows sorted by (key, piece, order). The cut points come from a prefix scan, so
pieces spread over tasks even for a key with a large share of the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.operators.scan import DEFAULT_BLOCK, PLACE, Scan, prefix_scan, with_place


#: Quota periods whose requests are searched for cuts together.
PERIODS_TOGETHER = 32
#: The piece of rows that come before any cut of their key.
FIRST_PIECE = -(1 << 63)


def cut_segments(df: DataFrame, keys: Sequence[str], order: Sequence[str], starts: Column,
                 name: str = "segment") -> DataFrame:
    """Label rows with the latest row at or before them where ``starts`` is
    true (a state reset), identified by that row's last order column.

    Expects ``PLACE``. ``starts`` may look at earlier rows of the same place only:
    not every reset has to be found, as long as each one found is real. Keys are
    read from ``PLACE`` afterwards, so they are not shuffled beside it.
    """
    marked = df.withColumn("__start", F.when(starts, F.struct(*order)))
    scanned = prefix_scan(marked.drop(*keys), list(order), [Scan(name, "max", "__start")], keys=list(keys))
    found = {name: F.coalesce(F.col(name)[list(order)[-1]], F.lit(FIRST_PIECE))}
    return scanned.withColumns({k: F.col(PLACE)[k] for k in keys} | found).drop("__start", PLACE)


def _fold_partitions(pieces: DataFrame, keys: Sequence[str], order: Sequence[str], step,
                     schema: str) -> DataFrame:
    """Run ``step`` over each piece in order, one Python pass per partition.

    Rows are hash-partitioned by (keys, segment) and sorted inside each
    partition, so a piece arrives contiguous and in order; ``step`` receives a
    sorted pandas batch plus the state carried over from the previous batch.
    """
    cols = [*keys, "segment"]
    ordered = pieces.repartition(*cols).sortWithinPartitions(*cols, *order)

    def run(batches):
        state = None
        for pdf in batches:
            out, state = step(pdf, state)
            yield out
        out, _ = step(None, state)
        if out is not None:
            yield out

    return ordered.mapInPandas(run, schema)


def rising_alert_step(gap_us: int):
    """Step over sorted readings: columns sensor_id, segment, clock_us,
    temperature, previous. State: (piece, last, timer). Emits fired timers."""

    def step(pdf, state):
        ids, fired = [], []
        piece, last, timer = state if state is not None else (None, None, None)
        if pdf is None:
            if piece is not None and timer is not None:
                ids.append(piece[0])
                fired.append(timer)
            return pd.DataFrame({"sensor_id": pd.Series(ids, dtype=object),
                                 "alert_us": pd.Series(fired, dtype="int64")}), None
        sid = pdf["sensor_id"].to_numpy(dtype=object)
        seg = pdf["segment"].to_numpy(np.int64)
        clocks = pdf["clock_us"].to_numpy(np.int64)
        temps = pdf["temperature"].to_numpy(np.float64)
        prevs = pdf["previous"].to_numpy(np.float64)
        for i in range(len(pdf)):
            k = (sid[i], seg[i])
            if k != piece:
                if piece is not None and timer is not None:
                    ids.append(piece[0])
                    fired.append(timer)
                piece, timer = k, None
                last = None if np.isnan(prevs[i]) else prevs[i]
            c, t = clocks[i], temps[i]
            if timer is not None and timer <= c:
                ids.append(sid[i])
                fired.append(timer)
                timer = None
            if last is None:
                timer = c + gap_us
            elif t > last and timer is None:
                timer = c + gap_us
            elif t < last and timer is not None:
                timer = None
            last = t
        return pd.DataFrame({"sensor_id": pd.Series(ids, dtype=object),
                             "alert_us": pd.Series(fired, dtype="int64")}), (piece, last, timer)

    return step


def rising_alerts(readings: DataFrame, key: str, order: str, clock: str, value: str,
                  gap_s: float = 5.0) -> DataFrame:
    """Timer alerts for values that keep rising for ``gap_s`` of clock time.

    A key's first reading, or a rise while no timer is pending, sets a timer at
    clock + gap; a fall cancels it; a timer fires before the first reading at
    or after its time, and pending timers fire at the end. After a fall, or
    before a reading that comes a full gap after the latest clock so far, no
    timer can be pending, so the rows are cut there into independent pieces.
    """
    gap_us = int(gap_s * 1_000_000)
    base = readings.select(F.col(key).alias("sensor_id"), F.col(order).alias("seq"),
                           F.unix_micros(F.col(clock)).alias("clock_us"),
                           F.col(value).alias("temperature"))
    placed = with_place(base, ["sensor_id"], F.floor(F.col("seq") / DEFAULT_BLOCK))
    inside = Window.partitionBy(PLACE).orderBy("seq")
    seen = placed.withColumns({
        "previous": F.lag("temperature").over(inside), "before": F.lag("temperature", 2).over(inside),
        "latest_clock": F.max("clock_us").over(inside.rowsBetween(Window.unboundedPreceding, -1))})
    seen = seen.withColumn("after_fall", F.col("previous") < F.col("before"))
    # Once a fall was seen in the block, its clocks are the only ones that a pending timer can come from.
    starts = F.max("after_fall").over(inside) & (
        F.col("after_fall") | (F.col("clock_us") - F.col("latest_clock") >= gap_us))
    pieces = cut_segments(seen, ["sensor_id"], ["seq"], starts)
    cols = pieces.select("sensor_id", "segment", "seq", "clock_us", "temperature", "previous")
    out = _fold_partitions(cols, ["sensor_id"], ["seq"], rising_alert_step(gap_us),
                           "sensor_id string, alert_us long")
    return out.select("sensor_id", F.timestamp_micros("alert_us").alias("alert_ts"))


def quota_step(period_us: int, limit: int):
    """Step over sorted requests: columns key, segment, ts_us, event_id.
    State: (piece, period start, count). Adds ``allowed``."""

    def step(pdf, state):
        if pdf is None:
            return None, None
        piece, start, count = state if state is not None else (None, None, 0)
        ts = pdf["ts_us"].to_numpy(np.int64)
        allowed = np.zeros(len(pdf), dtype=bool)
        segments, keys = pdf["segment"].to_numpy(np.int64), pdf["key"].to_numpy(dtype=object)
        changes = np.flatnonzero((segments[1:] != segments[:-1]) | (keys[1:] != keys[:-1])) + 1
        edges = [0, *changes.tolist(), len(pdf)]
        for first, end in zip(edges, edges[1:]):
            if first == end:
                continue
            if (keys[first], segments[first]) != piece:
                piece, start, count = (keys[first], segments[first]), None, 0
            allowed[first:end], start, count = allow_requests(ts[first:end], start, count, period_us, limit)
        return pdf[["key", "event_id", "ts_us"]].assign(allowed=allowed), (piece, start, count)

    return step


def allow_requests(ts: np.ndarray, start: int | None, count: int, period: int, limit: int) -> tuple[np.ndarray, int | None, int]:
    """Which requests of one key, sorted by time, a quota allows; then the open period's start and requests so far.

    A period is found by one search, however many requests it holds.
    """
    allowed, place = np.zeros(len(ts), dtype=bool), 0
    while place < len(ts):
        if start is None or ts[place] >= start + period:
            start, count = int(ts[place]), 0
        end = int(np.searchsorted(ts, start + period))
        allowed[place:min(end, place + max(0, limit - count))] = True
        place, count = end, count + end - place
    return allowed, start, count


def quota_per_key(requests: DataFrame, key: str, ts: str, tiebreak: str, limit: int = 3,
                  period_s: int = 86_400) -> DataFrame:
    """``tiebreak, key, ts, allowed``: at most ``limit`` requests per period and key.

    A period starts at the first request after the previous period expired.
    Requests a full period after the previous one always open a period, so rows
    are cut there into pieces.
    """
    period_us = period_s * 1_000_000
    base = requests.select(F.col(key).alias("key"), F.col(tiebreak).alias("event_id"),
                           F.unix_micros(F.col(ts)).alias("ts_us"))
    placed = with_place(base, ["key"], F.floor(F.col("ts_us") / F.lit(PERIODS_TOGETHER * period_us)))
    earlier = F.lag("ts_us").over(Window.partitionBy(PLACE).orderBy("ts_us", "event_id"))
    pieces = cut_segments(placed.withColumn("prev_us", earlier), ["key"], ["ts_us", "event_id"],
                          F.col("ts_us") - F.col("prev_us") >= period_us)
    decided = _fold_partitions(pieces.select("key", "segment", "ts_us", "event_id"), ["key"],
                               ["ts_us", "event_id"], quota_step(period_us, limit),
                               f"key {base.schema['key'].dataType.simpleString()}, event_id long, ts_us long, allowed boolean")
    return decided.select(F.col("event_id").alias(tiebreak), F.col("key").alias(key),
                          F.timestamp_micros("ts_us").alias(ts), "allowed")
