"""Bulk writes into relational tables in batches."""

from __future__ import annotations

from pyspark.sql import DataFrame

from eventide.sources.jdbc import jdbc_read_options


def sink_jdbc_batch(df: DataFrame, url: str, table: str, batch_size: int = 1000,
                    partitions: int | None = None, **conn) -> None:
    """Append rows with batched inserts of ``batch_size`` rows (1 is row by row).

    Each task opens one connection and sends its rows in batches; the
    partition count bounds the number of concurrent connections.
    """
    out = df.coalesce(partitions) if partitions else df
    opts = jdbc_read_options(url, table, **conn)
    opts.pop("fetchsize", None)
    out.write.format("jdbc").options(**opts).option("batchsize", str(batch_size)) \
        .mode("append").save()
