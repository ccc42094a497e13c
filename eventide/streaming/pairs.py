"""Payments and receipts matched while both logs are still being written."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventide.plans.payments import RECEIPT_LIMIT_S, payments_of, receipts_of
from eventide.streaming.jobs import write_batch_idempotent
from eventide.streaming.keyed import start_stream


def partners_in_time_stream(order_log: DataFrame, receipt_log: DataFrame, out_path: str, checkpoint: str,
                            limit_s: int = RECEIPT_LIMIT_S, delay: str = "1 hour", trigger: dict | None = None) -> StreamingQuery:
    """``log_no, receipt_no, tx_id, delay_s`` as in ``plans.payments.partners_in_time``, from two streams.

    A pair is reported as soon as both records are there. A record waits in state, also
    over a restart, until the event time of both logs is ``delay`` and ``limit_s`` past
    its own, and is then reported alone. Records that come later than ``delay`` are lost.
    """
    def keyed(rows: DataFrame, at: str) -> DataFrame:
        """Without a transaction a record has no key, so it waits alone."""
        time, tx = f"{at}_at", f"{at}_tx"
        return rows.withColumn(time, F.timestamp_seconds(at)).withWatermark(time, delay) \
            .withColumn(tx, F.when(F.col("tx_id") != "", F.col("tx_id"))).withColumnRenamed("tx_id", f"{at}_given")

    payments = keyed(payments_of(order_log), "paid_s").dropDuplicatesWithinWatermark(["log_no"])
    receipts = keyed(receipts_of(receipt_log), "received_s")
    near = F.expr(f"paid_s_tx = received_s_tx and received_s_at between paid_s_at - interval {limit_s} seconds "
                  f"and paid_s_at + interval {limit_s} seconds")
    found = payments.join(receipts, near, "full_outer").select(
        "log_no", "receipt_no", F.coalesce("paid_s_given", "received_s_given").alias("tx_id"),
        (F.col("received_s") - F.col("paid_s")).alias("delay_s"))
    return start_stream(found, lambda batch, i: write_batch_idempotent(batch, i, out_path), checkpoint, trigger)
