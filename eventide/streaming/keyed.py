"""Streams that keep state for each key: timer alerts, running counts and send quotas.

State, timers and offsets live in the checkpoint, so a stopped job goes on where
it was. Each micro-batch is written to a folder of its own, and a replay after a
failure writes the same rows there again. A key's rows of one micro-batch are
sorted in memory; the source's rate limit (``maxFilesPerTrigger``,
``maxOffsetsPerTrigger``) bounds them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from eventide.operators.stateful import allow_requests
from eventide.streaming.jobs import write_batch_idempotent

#: How far the clocks of different sensors may lie apart.
CLOCK_DELAY = "1 minute"
#: Stands for "no timer" in state.
NO_TIMER = -1


def start_stream(rows: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str,
                 trigger: dict | None = None) -> StreamingQuery:
    """Give each micro-batch of ``rows`` to ``handle``."""
    writer = rows.writeStream.outputMode("append").foreachBatch(handle).option("checkpointLocation", checkpoint)
    return (writer.trigger(**trigger) if trigger else writer).start()


def _rising(gap_us: int):
    def fold(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        last, timer, seen = state.get if state.exists else (None, NO_TIMER, -1)
        fired = []
        if state.hasTimedOut:
            fired.append(timer)
            timer = NO_TIMER
        else:
            rows = pd.concat(list(batches)).sort_values("seq")
            for seq, clock, value in zip(rows["seq"].tolist(), rows["clock_us"].tolist(), rows["temperature"].tolist()):
                if seq <= seen:  # a copy
                    continue
                if timer != NO_TIMER and timer <= clock:
                    fired.append(timer)
                    timer = NO_TIMER
                if last is None or (value > last and timer == NO_TIMER):
                    timer = clock + gap_us
                elif value < last:
                    timer = NO_TIMER
                last, seen = value, seq
        state.update((last, timer, seen))
        if timer != NO_TIMER:
            state.setTimeoutTimestamp(max(-(-timer // 1000), state.getCurrentWatermarkMs() + 1))
        yield pd.DataFrame({"sensor_id": pd.Series([key[0]] * len(fired), dtype=object),
                            "alert_us": pd.Series(fired, dtype="int64")})
    return fold


def rising_alerts_stream(readings: DataFrame, out_path: str, checkpoint: str, gap_s: float = 5.0, delay: str = CLOCK_DELAY,
                         trigger: dict | None = None) -> StreamingQuery:
    """Alerts for sensors whose temperature keeps rising for ``gap_s``: ``sensor_id, alert_ts``.

    The rules are those of ``operators.stateful.rising_alerts``. A timer fires with
    the sensor's next reading, or when readings of any sensor are ``delay`` past it. A
    reading may arrive that much behind the latest one of an earlier micro-batch; Spark
    drops and counts (``numRowsDroppedByWatermark``) those that come later still.
    A sensor's arrival times must not decrease with ``seq``.
    """
    valid = (readings.where(F.col("temperature").isNotNull() & ~F.isnan("temperature"))
             .withWatermark("arrival_ts", delay)
             .select("sensor_id", "seq", "arrival_ts", F.unix_micros("arrival_ts").alias("clock_us"), "temperature"))
    alerts = valid.groupBy("sensor_id").applyInPandasWithState(
        _rising(int(gap_s * 1_000_000)), "sensor_id string, alert_us long", "last double, timer long, seen long",
        "append", GroupStateTimeout.EventTimeTimeout)
    found = alerts.select("sensor_id", F.timestamp_micros("alert_us").alias("alert_ts"))
    return start_stream(found, lambda batch, i: write_batch_idempotent(batch, i, out_path), checkpoint, trigger)


def _count(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    count, seen = state.get if state.exists else (0, -1)
    seqs = np.unique(np.concatenate([batch["seq"].to_numpy(np.int64) for batch in batches]))
    seqs = seqs[seqs > seen]
    if seqs.size:
        state.update((count + len(seqs), int(seqs[-1])))
    yield pd.DataFrame({"seq": seqs, "sensor_id": pd.Series([key[0]] * len(seqs), dtype=object),
                        "running_count": np.arange(count + 1, count + 1 + len(seqs))})


def running_count_stream(readings: DataFrame, out_path: str, checkpoint: str,
                         trigger: dict | None = None) -> StreamingQuery:
    """``seq, sensor_id, running_count``: each reading's number among those of its sensor; copies are counted once."""
    counts = readings.select("seq", "sensor_id").groupBy("sensor_id").applyInPandasWithState(
        _count, "seq long, sensor_id string, running_count long", "count long, seen long",
        "append", GroupStateTimeout.NoTimeout)
    return start_stream(counts, lambda batch, i: write_batch_idempotent(batch, i, out_path), checkpoint, trigger)


def _quota(limit: int, period_s: int):
    def fold(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        start, count = state.get if state.exists else (None, 0)
        rows = pd.concat(list(batches)).sort_values(["ts_us", "event_id"])
        allowed, start, count = allow_requests(rows["ts_us"].to_numpy(np.int64), start, count, period_s * 1_000_000, limit)
        state.update((start, count))
        yield pd.DataFrame({"event_id": rows["event_id"], "phone": rows["phone"], "ts_us": rows["ts_us"], "allowed": allowed})
    return fold


def send_quota_stream(events: DataFrame, out_path: str, checkpoint: str, limit: int = 3, period_s: int = 86_400,
                      trigger: dict | None = None) -> StreamingQuery:
    """``event_id, phone, event_ts, allowed`` for each request to send a code.

    The rules are those of ``operators.stateful.quota_per_key``. A request that comes
    late counts in the period that is open by then, so every request is answered. To
    that end each phone keeps its last period, two numbers, for good.
    """
    sends = (events.where(F.col("action") == "send")
             .select("phone", "event_id", F.unix_micros("event_ts").alias("ts_us")))
    decided = sends.groupBy("phone").applyInPandasWithState(
        _quota(limit, period_s), "event_id long, phone string, ts_us long, allowed boolean", "start long, count long",
        "append", GroupStateTimeout.NoTimeout)
    found = decided.select("event_id", "phone", F.timestamp_micros("ts_us").alias("event_ts"), "allowed")
    return start_stream(found, lambda batch, i: write_batch_idempotent(batch, i, out_path), checkpoint, trigger)
