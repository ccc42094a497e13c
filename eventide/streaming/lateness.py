"""Event-time windows that late readings revise, with the readings that come too late as a second output."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventide.sinks.snapshots import current_stream, latest_version, publish_snapshot, version_of_batch
from eventide.streaming.jobs import write_batch_idempotent
from eventide.streaming.keyed import start_stream


def lowest_per_window_stream(readings: DataFrame, windows_root: str, out_path: str, late_path: str, checkpoint: str,
                             window_ms: int = 10_000, delay_ms: int = 2_000, lateness_ms: int = 60_000,
                             trigger: dict | None = None) -> StreamingQuery:
    """The lowest reading of each sensor and window, and all readings that came too late for theirs.

    The watermark is the largest event time of earlier micro-batches minus
    ``delay_ms``. A window is written to ``out_path`` when the watermark passes its
    end, and again after each micro-batch that brings readings for it within
    ``lateness_ms`` of that; ``emitted_in_batch`` orders the versions. Later
    readings go to ``late_path``. Windows that can still change are kept as a
    published table at ``windows_root``.
    """
    start = F.col("t_ms") - F.pmod("t_ms", F.lit(window_ms))
    valid = (readings.where(F.col("temperature").isNotNull() & ~F.isnan("temperature") & F.col("epoch_s").isNotNull())
             .withColumn("t_ms", F.col("epoch_s") * 1000).withColumn("end_ms", start + window_ms))

    def revise(batch: DataFrame, batch_id: int) -> None:
        spark, stream = batch.sparkSession, current_stream(batch.sparkSession)
        published = version_of_batch(spark, windows_root, stream, batch_id)
        before = latest_version(spark, windows_root, before=published)
        kept = spark.read.parquet(before[1]) if before else None
        seen = kept.agg(F.max("latest_ms")).first()[0] if before else None
        batch = batch.persist()
        try:
            newest = batch.agg(F.max("t_ms")).first()[0]
            if newest is None:
                return
            closed = F.lit(None if seen is None else seen - delay_ms).cast("long")
            closing = max(newest, newest if seen is None else seen) - delay_ms
            too_late = F.coalesce(closed >= F.col("end_ms") - 1 + lateness_ms, F.lit(False))
            changed = batch.where(~too_late).groupBy("sensor_id", "end_ms").agg(
                F.min(F.struct("temperature", "seq", "epoch_s")).alias("lowest"), F.max("t_ms").alias("latest_ms"),
                F.lit(True).alias("touched"))
            known = changed if kept is None else changed.unionByName(kept.withColumn("touched", F.lit(False)))
            windows = known.groupBy("sensor_id", "end_ms").agg(
                F.min("lowest").alias("lowest"), F.max("latest_ms").alias("latest_ms"), F.max("touched").alias("touched"))
            due = (F.col("end_ms") - 1 <= closing) & (F.col("touched") | F.coalesce(F.col("end_ms") - 1 > closed, F.lit(True)))
            write_batch_idempotent(windows.where(due).select(
                F.lit(batch_id).alias("emitted_in_batch"), "sensor_id",
                F.timestamp_millis(F.col("end_ms") - window_ms).alias("window_start"),
                "lowest.seq", "lowest.epoch_s", "lowest.temperature"), batch_id, out_path)
            write_batch_idempotent(batch.where(too_late).select("seq", "sensor_id", "epoch_s", "temperature").distinct(),
                                   batch_id, late_path)
            if published is None:
                publish_snapshot(windows.where(F.col("end_ms") - 1 + lateness_ms > closing).drop("touched"),
                                 windows_root, before[0] + 1 if before else 0, stream, batch_id)
        finally:
            batch.unpersist()

    return start_stream(valid, revise, checkpoint, trigger)
