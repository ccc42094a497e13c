"""Structured Streaming forms of the jobs.

Each job takes a streaming DataFrame (from files, a socket or a topic), a
checkpoint folder on shared storage and an output folder. Offsets and state
live in the checkpoint, so a stopped job resumes where it left off; sinks are
idempotent per micro-batch id, so a batch replayed after a failure does not
write twice.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from eventide.operators import logs as L
from eventide.operators.ingest import parse_access_log, parse_behavior_lines
from eventide.operators.ranking import top_n
from eventide.plans.clickstream import is_page_request
from eventide.sinks.snapshots import current_stream, latest_version, publish_snapshot, upsert_batch, version_of_batch


def write_batch_idempotent(batch: DataFrame, batch_id: int, path: str) -> None:
    """Write one micro-batch to its own folder; a replay overwrites the same folder."""
    batch.write.mode("overwrite").parquet(os.path.join(path, f"batch={batch_id:012d}"))


# --------------------------------------------------------------------------- item ranking

def hot_items_stream(messages: DataFrame, out_path: str, checkpoint: str, n: int = 5,
                     trigger: dict | None = None):
    """Top-n viewed items per 60-minute window sliding by 5 minutes, from CSV
    click messages (``value``: user,item,category,behavior,epoch_s).

    Copies of a message (same arrival sequence) are dropped while their event
    time is within the watermark; the window counts are emitted once, when the
    watermark passes the window end, and each micro-batch of closed windows is
    ranked as a batch and written idempotently.
    """
    rows = parse_behavior_lines(messages)
    views = (rows.where(F.col("behavior") == "pv")
                 .withColumn("event_time", F.timestamp_seconds("ts"))
                 .withWatermark("event_time", "1 millisecond"))
    if "arrival_seq" in rows.columns:
        views = views.dropDuplicates(["arrival_seq", "event_time"])
    counts = (views.groupBy(F.window("event_time", "60 minutes", "5 minutes").alias("w"), "item_id")
                   .agg(F.count(F.lit(1)).alias("view_count")))

    def rank(batch: DataFrame, batch_id: int) -> None:
        c = batch.select((F.unix_millis(F.col("w.end"))).alias("window_end_ms"), "item_id",
                         "view_count")
        ranked = top_n(c, ["window_end_ms"], [F.col("view_count").desc(), F.col("item_id")], n)
        write_batch_idempotent(ranked.select("window_end_ms", F.col("rank").cast("int"),
                                             "item_id", "view_count"), batch_id, out_path)

    writer = (counts.writeStream.outputMode("append").foreachBatch(rank)
                    .option("checkpointLocation", checkpoint))
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


# --------------------------------------------------------------------------- jump alerts

def _jump_state_fn(threshold: float):
    def fn(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        pdf = pd.concat(list(batches)).sort_values("seq")
        last = state.get[0] if state.exists else None
        last_seq = state.get[1] if state.exists else -1
        out = []
        for seq, temp in zip(pdf["seq"].to_numpy(), pdf["temperature"].to_numpy()):
            if seq <= last_seq:  # a copy or an already processed reading
                continue
            if last is not None and abs(temp - last) > abs(threshold):
                out.append((int(seq), key[0], float(last), float(temp)))
            last, last_seq = float(temp), int(seq)
        state.update((last, last_seq))
        yield pd.DataFrame(out, columns=["seq", "sensor_id", "previous_temperature", "temperature"])
    return fn


def jump_alerts_stream(readings: DataFrame, out_path: str, checkpoint: str,
                       threshold: float = 10.0, trigger: dict | None = None):
    """Alerts when a sensor's temperature moves by more than ``threshold``
    from its previous reading, with the previous value kept in keyed state.

    State (last temperature, last seq) is checkpointed with the offsets, so a
    restarted job continues from the same previous values and emits no alert
    twice; within a micro-batch each sensor's readings are taken in seq order.
    """
    valid = readings.where(F.col("temperature").isNotNull() & ~F.isnan("temperature"))
    alerts = valid.select("seq", "sensor_id", "temperature").groupBy("sensor_id").applyInPandasWithState(
        _jump_state_fn(threshold),
        outputStructType="seq long, sensor_id string, previous_temperature double, temperature double",
        stateStructType="last double, last_seq long",
        outputMode="append", timeoutConf=GroupStateTimeout.NoTimeout)
    writer = (alerts.writeStream.outputMode("append")
                    .foreachBatch(lambda b, i: write_batch_idempotent(b, i, out_path))
                    .option("checkpointLocation", checkpoint))
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


# --------------------------------------------------------------------------- change feed

def cdc_table_stream(records: DataFrame, table_root: str, checkpoint: str, schema: str,
                     key: str = "id", trigger: dict | None = None):
    """Keep the current keyed table of a change feed as published snapshots.

    Each micro-batch is reduced to the last change per key (by log position)
    and merged into the previous snapshot; deletes stay as markers with their
    position, so a replayed old change cannot bring a deleted row back.
    """
    before = F.from_json(F.col("before"), schema)
    after = F.from_json(F.col("after"), schema)
    changes = records.select(
        F.when(F.col("op") == "d", before[key]).otherwise(after[key]).alias("__key"),
        F.struct("source_file", "source_pos", "source_row").alias("__pos"),
        (F.col("op") == "d").alias("__deleted"),
        after.alias("__img"))

    def merge(batch: DataFrame, batch_id: int) -> None:
        upsert_batch(batch, batch_id, table_root, ["__key"], "__pos")

    writer = (changes.writeStream.outputMode("append").foreachBatch(merge)
                     .option("checkpointLocation", checkpoint))
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def current_rows(snapshot: DataFrame) -> DataFrame:
    """The live rows of a change-feed snapshot (delete markers removed)."""
    return snapshot.where(~F.col("__deleted")).select("__img.*")


# --------------------------------------------------------------------------- app logs

def app_log_route_stream(logs: DataFrame, out_path: str, rejects_path: str, checkpoint: str,
                         trigger: dict | None = None):
    """Clean and route a stream of app-log bodies: kept bodies land in
    ``out_path`` partitioned by topic, rejects with their reason in
    ``rejects_path``. One pass per micro-batch feeds both outputs."""
    tagged = L.clean_and_route(logs)

    def route(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            kept = batch.where(F.col("reason").isNull()).select("line_no", "body", "topic")
            bad = batch.where(F.col("reason").isNotNull()).select("line_no", "reason")
            kept.write.mode("overwrite").partitionBy("topic").parquet(
                os.path.join(out_path, f"batch={batch_id:012d}"))
            write_batch_idempotent(bad, batch_id, rejects_path)
        finally:
            batch.unpersist()

    writer = (tagged.writeStream.outputMode("append").foreachBatch(route)
                    .option("checkpointLocation", checkpoint))
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


# --------------------------------------------------------------------------- page ranking

def hot_pages_stream(lines: DataFrame, counts_root: str, rankings_path: str, checkpoint: str,
                     n: int = 3, delay_s: int = 1, lateness_s: int = 60,
                     trigger: dict | None = None):
    """Top-n URLs per 10-minute window sliding by 5 s, re-emitted whenever a
    late request revises a window.

    Counts run in update mode with a watermark of delay + lateness, so a
    window keeps accepting requests for ``lateness_s`` after it first closed
    and its state is dropped afterwards. Each micro-batch upserts the changed
    (window, url) counts into a published count table, re-ranks only the
    windows it touched and appends those rankings tagged with the batch id,
    which is the emission order. Rankings see all counts; what is stored for later
    batches leaves out windows that the watermark has closed. All parsed lines move
    the watermark, not just page requests.
    """
    parsed = parse_access_log(lines).where(F.col("reason").isNull())
    # The condition names the event time, so it is not moved below the watermark.
    req = (parsed.withWatermark("ts", f"{delay_s + lateness_s} seconds")
                 .where(F.when(F.col("ts").isNotNull(), is_page_request(F.col("method"), F.col("url")))))
    counts = (req.groupBy(F.window("ts", "10 minutes", "5 seconds").alias("w"), "url")
                 .agg(F.count(F.lit(1)).alias("request_count")))
    horizon_ms = (600 + delay_s + lateness_s) * 1000

    def revise(batch: DataFrame, batch_id: int) -> None:
        spark, stream = batch.sparkSession, current_stream(batch.sparkSession)
        published = version_of_batch(spark, counts_root, stream, batch_id)
        prev = latest_version(spark, counts_root, before=published)
        version = prev[0] + 1 if prev else 0
        changed = batch.select(F.unix_millis(F.col("w.end")).alias("window_end_ms"), "url",
                               "request_count", F.lit(version).cast("long").alias("version"))
        table = changed if prev is None else spark.read.parquet(prev[1]).unionByName(changed)
        merged = table.groupBy("window_end_ms", "url").agg(
            F.max_by("request_count", "version").alias("request_count"), F.max("version").alias("version"))
        if published is None:
            newest = merged.agg(F.max("window_end_ms")).first()[0]
            open_windows = merged.where(F.col("window_end_ms") >= (newest or 0) - horizon_ms)
            publish_snapshot(open_windows, counts_root, version, stream, batch_id)
        touched = changed.select("window_end_ms").distinct()
        ranked = top_n(merged.join(touched, "window_end_ms", "left_semi"), ["window_end_ms"],
                       [F.col("request_count").desc(), F.col("url")], n)
        write_batch_idempotent(ranked.select(F.lit(batch_id).alias("emitted_in_batch"),
                                             "window_end_ms", F.col("rank").cast("int"),
                                             "url", "request_count"), batch_id, rankings_path)

    writer = (counts.writeStream.outputMode("update").foreachBatch(revise)
                    .option("checkpointLocation", checkpoint))
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()

