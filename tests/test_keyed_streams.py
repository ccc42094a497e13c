"""Streams with keyed state: several micro-batches with a restart in the middle equal the batch jobs."""

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from eventide.operators.stateful import rising_alerts
from eventide.plans import codes, sensors
from eventide.session import shared_dir
from eventide.streaming import keyed, lateness


@pytest.fixture()
def scratch(spark):
    return shared_dir(spark, f"keyed-{uuid.uuid4().hex}")


def replay(spark, table, order, folder, start, parts=4):
    """Feed ``table`` in ``parts`` files; the stream is stopped after half of them and started again."""
    numbered = table.withColumn("part", F.ntile(parts).over(Window.orderBy(*order)))
    source = os.path.join(folder, "source")
    for half in (range(1, parts // 2 + 1), range(parts // 2 + 1, parts + 1)):
        for part in half:
            numbered.where(F.col("part") == part).drop("part").coalesce(1).write.parquet(f"{source}/{part}")
        stream = spark.readStream.schema(table.schema).option("maxFilesPerTrigger", 1) \
            .option("recursiveFileLookup", "true").parquet(source)
        query = start(stream)
        query.awaitTermination()


def same(got, want):
    assert got.count() == want.count() > 0
    assert got.exceptAll(want).count() == 0


def test_running_counts(spark, sf0001, scratch):
    table = spark.read.parquet(f"{sf0001}/sensor_readings.parquet")
    replay(spark, table, ["seq"], scratch, lambda s: keyed.running_count_stream(
        s, f"{scratch}/out", f"{scratch}/state", {"availableNow": True}))
    same(spark.read.parquet(f"{scratch}/out").drop("batch"), sensors.sensor_running_count(spark, sf0001))


def test_send_quota(spark, sf0001, scratch):
    table = spark.read.parquet(f"{sf0001}/code_events.parquet")
    replay(spark, table, ["event_ts", "event_id"], scratch, lambda s: keyed.send_quota_stream(
        s, f"{scratch}/out", f"{scratch}/state", trigger={"availableNow": True}))
    same(spark.read.parquet(f"{scratch}/out").drop("batch"), codes.code_send_quota(spark, sf0001))


def test_rising_alerts(spark, sf0001, scratch):
    table = spark.read.parquet(f"{sf0001}/sensor_readings.parquet").select("seq", "sensor_id", "arrival_ts", "temperature")
    # A made-up reading of another sensor, a day later, lets all pending timers run out.
    last = table.agg((F.max("seq") + 1).alias("seq"), F.lit("late").alias("sensor_id"),
                     (F.max("arrival_ts") + F.expr("interval 1 day")).alias("arrival_ts"), F.lit(1.0).alias("temperature"))
    replay(spark, table.unionByName(last), ["seq"], scratch, lambda s: keyed.rising_alerts_stream(
        s, f"{scratch}/out", f"{scratch}/state", trigger={"availableNow": True}))
    want = rising_alerts(sensors.valid_readings(spark, sf0001), "sensor_id", "seq", "arrival_ts", "temperature")
    same(spark.read.parquet(f"{scratch}/out").drop("batch"), want)


def test_late_readings_revise_their_window_or_go_to_the_side(spark, scratch):
    # Made-up readings; one file is one micro-batch.
    parts = [[(1, "a", 3, 20.0), (2, "a", 5, 18.0), (3, "b", 9, 7.0)],
             [(4, "a", 15, 30.0)],              # closes the first window
             [(5, "a", 4, 11.0), (6, "a", 16, 40.0)],  # late by less than a minute: the window changes
             [(7, "a", 100, 30.0)],
             [(8, "a", 6, 1.0), (9, "b", 101, 2.0)]]  # too late
    out, late, root, state = (f"{scratch}/{name}" for name in ("out", "late", "windows", "state"))
    schema = "seq long, sensor_id string, epoch_s long, temperature double"
    for number, rows in enumerate(parts):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{scratch}/source/{number}")
        stream = spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(f"{scratch}/source")
        lateness.lowest_per_window_stream(stream, root, out, late, state, trigger={"availableNow": True}).awaitTermination()
    rows = spark.read.parquet(out).orderBy("emitted_in_batch", "sensor_id", "window_start").collect()
    assert [(r["emitted_in_batch"], r["sensor_id"], r["seq"]) for r in rows] == [
        (1, "a", 2), (1, "b", 3), (2, "a", 5), (3, "a", 4)]
    assert [r["seq"] for r in spark.read.parquet(late).collect()] == [8]


def in_batches(spark, rows, schema, folder, start):
    """Feed each list of rows as a micro-batch of its own."""
    for i, batch in enumerate(rows):
        spark.createDataFrame(batch, schema).coalesce(1).write.parquet(f"{folder}/source/{i}")
        stream = spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(f"{folder}/source")
        start(stream).awaitTermination()


def test_a_sensor_with_a_slow_clock_keeps_its_alerts(spark, scratch):
    """Made-up readings: the clock of b is two seconds behind that of a, and each sensor comes in micro-batches of its own."""
    schema = "seq long, sensor_id string, arrival_ts timestamp, temperature double"
    at = dt.datetime(2024, 3, 4, tzinfo=dt.timezone.utc)
    batches = [[(2 * i + (s == "b"), s, at + dt.timedelta(seconds=3 * i - 2 * (s == "b")), float(i))] for i in range(8) for s in "ab"]
    flush = [(99, "c", at + dt.timedelta(days=1), 0.0)]
    in_batches(spark, [*batches, flush], schema, scratch, lambda s: keyed.rising_alerts_stream(
        s, f"{scratch}/out", f"{scratch}/state", trigger={"availableNow": True}))
    want = rising_alerts(spark.createDataFrame([row for batch in batches for row in batch], schema), "sensor_id", "seq", "arrival_ts", "temperature")
    same(spark.read.parquet(f"{scratch}/out").drop("batch"), want)


def test_a_request_that_comes_days_late_is_answered(spark, scratch):
    """Made-up requests of one phone."""
    schema = "event_id long, phone string, event_ts timestamp, action string"
    at = dt.datetime(2024, 3, 4, tzinfo=dt.timezone.utc)
    days = [0, 5, 6, 1]
    in_batches(spark, [[(i, "1", at + dt.timedelta(days=day), "send")] for i, day in enumerate(days)], schema, scratch,
               lambda s: keyed.send_quota_stream(s, f"{scratch}/out", f"{scratch}/state", trigger={"availableNow": True}))
    assert sorted(r.event_id for r in spark.read.parquet(f"{scratch}/out").collect()) == [0, 1, 2, 3]
