"""Row frames over a stream: each reading with the ones before it in event-time order."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from eventide.streaming.jobs import write_batch_idempotent
from eventide.streaming.keyed import start_stream


def _frames(preceding: int):
    def fold(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        times, seqs, values, earlier = state.get if state.exists else ([], [], [], [])
        waiting = set(zip(times, seqs, values))
        if not state.hasTimedOut:
            for batch in batches:
                waiting.update(zip(batch["epoch_s"].tolist(), batch["seq"].tolist(), batch["temperature"].tolist()))
        closed_ms, frame, out, open_rows = state.getCurrentWatermarkMs(), list(earlier), [], []
        for row in sorted(waiting):
            if row[0] * 1000 > closed_ms:
                open_rows.append(row)
                continue
            frame = [*frame, row[2]][-preceding - 1:]
            out.append((row[1], key[0], row[0], len(frame), sum(frame) / len(frame)))
        columns = [list(column) for column in zip(*open_rows)] or [[], [], []]
        state.update((*columns, frame[-preceding:] if preceding else []))
        if open_rows:
            state.setTimeoutTimestamp(open_rows[0][0] * 1000)
        yield pd.DataFrame(out, columns=["seq", "sensor_id", "epoch_s", "row_count", "avg_temperature"]).astype(
            {"seq": "int64", "sensor_id": object, "epoch_s": "int64", "row_count": "int64", "avg_temperature": "float64"})
    return fold


def over_rows_avg_stream(readings: DataFrame, out_path: str, checkpoint: str, preceding: int = 2, delay: str = "2 seconds",
                         trigger: dict | None = None) -> StreamingQuery:
    """``seq, sensor_id, epoch_s, row_count, avg_temperature``: each reading averaged with the ``preceding`` ones of its sensor.

    Readings wait in state until the watermark, ``delay`` behind the latest event time
    of earlier micro-batches, has passed them. They then leave in the order of event
    time and ``seq``, whatever the order they came in. Later ones are dropped, and
    counted by Spark. A sensor's state holds the readings of about ``delay``.
    """
    valid = (readings.where(F.col("temperature").isNotNull() & ~F.isnan("temperature") & F.col("epoch_s").isNotNull())
             .withColumn("event_time", F.timestamp_seconds("epoch_s")).withWatermark("event_time", delay)
             .select("sensor_id", "seq", "epoch_s", "temperature", "event_time"))
    framed = valid.groupBy("sensor_id").applyInPandasWithState(
        _frames(preceding), "seq long, sensor_id string, epoch_s long, row_count long, avg_temperature double",
        "times array<long>, seqs array<long>, temperatures array<double>, earlier array<double>",
        "append", GroupStateTimeout.EventTimeTimeout)
    return start_stream(framed, lambda batch, i: write_batch_idempotent(batch, i, out_path), checkpoint, trigger)
