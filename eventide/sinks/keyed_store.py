"""Latest value per key into an external key-value store.

Each micro-batch is reduced to one row per key (the largest order wins) on the
cluster, and each partition then writes its keys through a client the caller
provides. Writing the same batch twice sets the same values again, so a
replayed batch leaves the store unchanged.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_by_key(df: DataFrame, key: str, value: Column, order: str) -> DataFrame:
    return df.groupBy(key).agg(F.max_by(value, F.col(order)).alias("value"),
                               F.max(order).alias("last_order"))


def write_partitions(latest: DataFrame, key: str,
                     open_client: Callable[[], object],
                     put: Callable[[object, str, str], None]) -> None:
    """Write each (key, value) with ``put(client, key, value)``, one client per task."""

    def per_partition(rows: Iterable) -> None:
        client = open_client()
        try:
            for r in rows:
                put(client, str(r[key]), r["value"])
        finally:
            close = getattr(client, "close", None)
            if close is not None:
                close()

    latest.foreachPartition(per_partition)


def sink_latest_by_key(stream: DataFrame, key: str, value: Column, order: str,
                       open_client: Callable[[], object],
                       put: Callable[[object, str, str], None], checkpoint: str):
    """Streaming form: every micro-batch upserts its latest values."""

    def batch(df: DataFrame, batch_id: int) -> None:
        write_partitions(latest_by_key(df, key, value, order), key, open_client, put)

    return (stream.writeStream.foreachBatch(batch)
                  .option("checkpointLocation", checkpoint).start())
