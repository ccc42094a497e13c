"""Streams that wait for time to pass, fed in several micro-batches with a restart in the middle."""

import os
import uuid

import pytest
from pyspark.sql import functions as F

from eventide.operators.running import rows_frame_count_avg
from eventide.plans import payments, sensors
from eventide.session import shared_dir
from eventide.streaming import frames, timeouts
from tests.test_keyed_streams import replay, same

NOW = {"availableNow": True}


class Both:
    """Two queries that are waited for together."""

    def __init__(self, queries):
        self.queries = queries

    def awaitTermination(self):
        for query in self.queries:
            query.awaitTermination()


@pytest.fixture()
def scratch(spark):
    return shared_dir(spark, f"timed-{uuid.uuid4().hex}")


def test_timers_fire_once_and_readings_pass_through(spark, sf0001, scratch):
    table = spark.read.parquet(os.path.join(sf0001, "sensor_readings.parquet"))
    # A made-up reading a day later lets all timers but its own run out.
    columns = {"seq": F.max("seq") + 1, "sensor_id": F.lit("last"), "epoch_s": F.max("epoch_s"), "temperature": F.lit(1.0),
               "arrival_ts": F.max("arrival_ts") + F.expr("interval 1 day")}
    fed = table.unionByName(table.agg(*[value.alias(name) for name, value in columns.items()]))
    replay(spark, fed, ["seq"], scratch, lambda s: Both(timeouts.timer_echo_stream(
        s, f"{scratch}/out", f"{scratch}/timers", f"{scratch}/state", trigger=NOW)))
    same(spark.read.parquet(f"{scratch}/timers").drop("batch"), sensors.sensor_timer_echo(spark, sf0001))
    same(spark.read.parquet(f"{scratch}/out").drop("batch"), fed)


def test_unpaid_orders_are_reported_when_their_time_is_up(spark, sf0001, scratch):
    table = spark.read.parquet(os.path.join(sf0001, "order_log.parquet")).select("log_no", "order_id", "action", "epoch_s")
    # A made-up order a month later moves event time past every limit.
    last = table.agg((F.max("log_no") + 1).alias("log_no"), F.lit(-1).cast("long").alias("order_id"), F.lit("create").alias("action"),
                     (F.max("epoch_s") + 30 * 86_400).alias("epoch_s"))
    replay(spark, table.unionByName(last), ["log_no"], scratch, lambda s: timeouts.payment_timeouts_stream(
        s, f"{scratch}/out", f"{scratch}/state", delay="8 days", trigger=NOW))
    same(timeouts.current_status(spark.read.parquet(f"{scratch}/out")), payments.order_payment_timeouts(spark, sf0001))


def test_a_late_payment_revises_an_unpaid_order(spark, scratch):
    """Made-up events: order 1 is reported as unpaid when order 2 comes, and then paid late."""
    schema = "order_id long, action string, epoch_s long"
    batches = [[(1, "create", 1000)], [(2, "create", 5000)], [(2, "pay", 5100)], [(1, "pay", 5200)]]
    for number, rows in enumerate(batches):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{scratch}/source/{number}")
        stream = spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(f"{scratch}/source")
        timeouts.payment_timeouts_stream(stream, f"{scratch}/out", f"{scratch}/state", delay="1 minute", trigger=NOW).awaitTermination()
    rows = spark.read.parquet(f"{scratch}/out").orderBy("batch", "order_id").collect()
    assert [(r.order_id, r.created_s, r.paid_s, r.status) for r in rows] == [
        (1, 1000, None, "unpaid"), (2, 5000, 5100, "paid"), (1, 1000, 5200, "late")]


def test_row_frames_follow_event_time_whatever_the_order_of_arrival(spark, scratch):
    """Made-up readings that come up to 40 seconds out of order, some twice."""
    rows = [(i, f"s{i % 3}", 1000 + (i * 7919) % 40 + i // 40 * 40, float(i % 11)) for i in range(400)]
    readings = spark.createDataFrame(rows, "seq long, sensor_id string, epoch_s long, temperature double")
    flush = spark.createDataFrame([(1000, "last", 10_000, 1.0)], readings.schema)
    replay(spark, readings.unionByName(readings.where("seq % 50 = 0")).unionByName(flush), ["seq"], scratch,
           lambda s: frames.over_rows_avg_stream(s, f"{scratch}/out", f"{scratch}/state", delay="1 minute", trigger=NOW))
    want = rows_frame_count_avg(readings, "sensor_id", ["epoch_s", "seq"], "temperature", 2, block_of=F.floor(F.col("epoch_s") / 64))
    columns = ["seq", "sensor_id", "epoch_s", "row_count", F.round("avg_temperature", 9).alias("avg_temperature")]
    same(spark.read.parquet(f"{scratch}/out").select(*columns), want.select(*columns))
