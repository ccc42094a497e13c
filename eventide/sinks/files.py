"""Console and CSV sinks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def sink_console(df: DataFrame, label: str, rows: int = 20):
    """Print rows under a label; a stream gets a console query."""
    if df.isStreaming:
        return (df.writeStream.format("console").option("truncate", "false")
                  .queryName(label).start())
    print(f"== {label}")
    df.show(rows, truncate=False)
    return None


def sink_csv_table(df: DataFrame, path: str, names: Sequence[str] | None = None,
                   checkpoint: str | None = None, mode: str = "append"):
    """Write headerless CSV with the target table's own column names.

    Streams append new files per micro-batch (the file sink keeps a log of
    committed files, so a replayed batch is not written twice).
    """
    out = df.toDF(*names) if names else df
    if out.isStreaming:
        if checkpoint is None:
            raise ValueError("a streaming CSV sink needs a checkpoint folder")
        return (out.writeStream.format("csv").option("header", "false")
                   .option("checkpointLocation", checkpoint).option("path", path).start())
    out.write.mode(mode).option("header", "false").csv(path)
    return None
