"""The daily board, page visits, and payments with their receipts, in batch and as streams."""

import os
import uuid

from pyspark.sql import functions as F

from eventide.plans import applogs, board, payments
from eventide.session import new_folder
from eventide.streaming.pairs import partners_in_time_stream
from tests.oracle import assert_same, spark_rows


def test_results_equal_their_sql(spark, sf001):
    assert_same(board.shop_daily_board(spark, sf001), sf001, board.SHOP_DAILY_BOARD_SQL)
    assert_same(applogs.page_visit_bounces(spark, sf001), sf001, applogs.PAGE_VISIT_BOUNCES_SQL)
    assert_same(payments.payment_receipt_in_time(spark, sf001), sf001, payments.PAYMENT_RECEIPT_IN_TIME_SQL)


def test_streamed_partners_equal_the_batch(spark, sf0001):
    """Both logs in four parts each, a restart in the middle, and one made-up late record that ends all waiting."""
    folder = new_folder(spark, f"pairs-{uuid.uuid4().hex}")
    tables = {name: spark.read.parquet(f"{sf0001}/{name}.parquet") for name in ("order_log", "receipt_log")}
    number = {"order_log": "log_no", "receipt_log": "receipt_no"}
    end = max(t.agg(F.max("epoch_s")).first()[0] for t in tables.values()) + 30 * 86_400
    last = {"order_log": [(-1, -1, "pay", "end-1", end)], "receipt_log": [(-1, "end-2", None, end)]}
    for half in (0, 2):
        for part in (half, half + 1):
            for name, table in tables.items():
                bounds = table.approxQuantile(number[name], [0.25, 0.5, 0.75], 0.0)
                low, high = [float("-inf"), *bounds, float("inf")][part:part + 2]
                rows = table.where((F.col(number[name]) > low) & (F.col(number[name]) <= high))
                if part == 3:
                    order = ["log_no", "order_id", "action", "tx_id", "epoch_s"] if name == "order_log" else ["receipt_no", "tx_id", "channel", "epoch_s"]
                    rows = rows.select(order).unionByName(spark.createDataFrame(last[name], table.select(order).schema)).select(table.columns)
                rows.coalesce(1).write.parquet(os.path.join(folder, name, str(part)))
        streams = [spark.readStream.schema(t.schema).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true")
                   .parquet(os.path.join(folder, name)) for name, t in tables.items()]
        partners_in_time_stream(*streams, f"{folder}/out", f"{folder}/state", delay="10 days", trigger={"availableNow": True}).awaitTermination()
    found = spark.read.parquet(f"{folder}/out").drop("batch")
    assert spark_rows(found) == spark_rows(payments.payment_receipt_in_time(spark, sf0001))
