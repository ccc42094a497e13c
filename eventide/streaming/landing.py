"""Streams with two outputs from one pass: every micro-batch is worked out once and written to both."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventide.operators.logs import page_log_json
from eventide.plans.sensors import HIGH_THRESHOLD, level_of, split_outputs
from eventide.streaming.jobs import write_batch_idempotent
from eventide.streaming.keyed import start_stream


def write_outputs(rows: DataFrame, outputs: Callable[[DataFrame], dict[str, DataFrame]], paths: dict[str, str],
                  checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Write each of the named ``outputs`` of a micro-batch to its path; a batch that is repeated replaces its own folders."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            for name, part in outputs(batch).items():
                write_batch_idempotent(part, batch_id, paths[name])
        finally:
            batch.unpersist()

    return start_stream(rows, write, checkpoint, trigger)


def level_split_stream(readings: DataFrame, high_path: str, low_path: str, checkpoint: str, threshold: float = HIGH_THRESHOLD,
                       trigger: dict | None = None) -> StreamingQuery:
    """Readings above ``threshold`` go to one folder, the others to another, each in its own shape."""
    valid = readings.where(F.col("temperature").isNotNull() & ~F.isnan("temperature"))
    tagged = valid.withColumn("level", level_of(F.col("temperature"), threshold))
    return write_outputs(tagged, split_outputs, {"high": high_path, "low": low_path}, checkpoint, trigger)


def page_log_stream(lines: DataFrame, out_path: str, rejects_path: str, checkpoint: str,
                    trigger: dict | None = None) -> StreamingQuery:
    """Land page logs with their time and date, and the refused bodies beside them, where they can be counted.

    Rows carry ``log_date``. A micro-batch has a folder of its own, so repeating one does not double a day.
    """
    def outputs(batch: DataFrame) -> dict[str, DataFrame]:
        kept = page_log_json(batch).select("line_no", "body", "ts_ms", "log_date")
        return {"kept": kept, "refused": batch.join(kept, "line_no", "left_anti").select("line_no", "body")}

    return write_outputs(lines, outputs, {"kept": out_path, "refused": rejects_path}, checkpoint, trigger)
