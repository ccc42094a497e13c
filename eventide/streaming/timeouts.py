"""Streams that act once time has passed: echoed timers, and orders that stay unpaid."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from eventide.plans.payments import PAY_LIMIT_S
from eventide.streaming.jobs import write_batch_idempotent
from eventide.streaming.keyed import start_stream


def timer_echo_stream(readings: DataFrame, out_path: str, timers_path: str, checkpoint: str, delay_s: int = 5,
                      trigger: dict | None = None) -> tuple[StreamingQuery, StreamingQuery]:
    """Pass readings through to ``out_path``, and write ``sensor_id, fire_ts`` of each timer to ``timers_path`` when it fires.

    Every reading sets a timer ``delay_s`` after its arrival; equal timers of a sensor
    fire once. A timer is due when the stream's clock is ``delay_s`` past the reading,
    which is when a watermark with that delay closes the reading's own group. So
    Spark's grouping holds the open timers, as many as a sensor needs. Arrival times
    must not decrease by more than ``delay_s`` from one micro-batch to the next.
    """
    due = (readings.select("sensor_id", "arrival_ts").withWatermark("arrival_ts", f"{delay_s} seconds")
           .groupBy("sensor_id", "arrival_ts").agg(F.count(F.lit(1)).alias("readings")))
    timers = due.select("sensor_id", (F.col("arrival_ts") + F.make_dt_interval(secs=F.lit(delay_s))).alias("fire_ts"))
    return (start_stream(readings, lambda batch, i: write_batch_idempotent(batch, i, out_path), f"{checkpoint}/readings", trigger),
            start_stream(timers, lambda batch, i: write_batch_idempotent(batch, i, timers_path), f"{checkpoint}/timers", trigger))


def _earliest(known: int | None, batch: pd.Series) -> int | None:
    new = batch.min()
    if pd.isna(new):
        return known
    return int(new) if known is None else min(known, int(new))


def _follow_order(limit_s: int):
    def fold(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        told = tuple(state.get) if state.exists else (None, None, None)
        created, paid, status = told
        if not state.hasTimedOut:
            for batch in batches:
                created, paid = _earliest(created, batch["created_s"]), _earliest(paid, batch["paid_s"])
        due_ms = None if created is None else (created + limit_s) * 1000
        if paid is not None:
            status = "no_create" if created is None else "paid" if paid <= created + limit_s else "late"
        elif state.hasTimedOut or due_ms < state.getCurrentWatermarkMs():
            status = "unpaid"
        state.update((created, paid, status))
        if status is None:
            state.setTimeoutTimestamp(max(due_ms, state.getCurrentWatermarkMs() + 1))
        news = [(key[0], created, paid, status)] if status and (created, paid, status) != told else []
        yield pd.DataFrame(news, columns=["order_id", "created_s", "paid_s", "status"]).astype(
            {"order_id": "int64", "created_s": "Int64", "paid_s": "Int64", "status": object})
    return fold


def payment_timeouts_stream(order_log: DataFrame, out_path: str, checkpoint: str, limit_s: int = PAY_LIMIT_S,
                            delay: str = "1 hour", trigger: dict | None = None) -> StreamingQuery:
    """Rows of ``plans.payments.order_payments`` as soon as they are known, and again when a later event changes them.

    An order without a payment is reported as unpaid when event time is ``delay`` past
    its limit; a payment that still comes makes it late. ``current_status`` gives the
    last word on each order. Each order keeps its two times in state for good. Events
    more than ``delay`` behind those of earlier micro-batches are dropped and counted by Spark.
    """
    def time_of(action: str):
        return F.when(F.col("action") == action, F.col("epoch_s"))

    events = (order_log.where(F.col("action").isin("create", "pay"))
              .withColumn("event_time", F.timestamp_seconds("epoch_s")).withWatermark("event_time", delay)
              .select("order_id", "event_time", time_of("create").alias("created_s"), time_of("pay").alias("paid_s")))
    found = events.groupBy("order_id").applyInPandasWithState(
        _follow_order(limit_s), "order_id long, created_s long, paid_s long, status string",
        "created_s long, paid_s long, status string", "append", GroupStateTimeout.EventTimeTimeout)
    return start_stream(found, lambda batch, i: write_batch_idempotent(batch, i, out_path), checkpoint, trigger)


def current_status(reported: DataFrame) -> DataFrame:
    """One row per order from what ``payment_timeouts_stream`` wrote: the latest."""
    row = F.struct("created_s", "paid_s", "status")
    return reported.groupBy("order_id").agg(F.max_by(row, "batch").alias("last")).select("order_id", "last.*")
