"""Streams replayed from files in several micro-batches, with a restart from
the checkpoint in the middle, must give the batch jobs' results."""

import os
import uuid

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from eventide.operators.running import jump_alerts
from eventide.plans import sensors as s
from eventide.session import shared_dir
from eventide.sinks.snapshots import read_published
from eventide.streaming import jobs


def _chunks(df, order, n):
    """Split a table into n files in ``order`` (arrival order)."""
    w = df.withColumn("__chunk", F.ntile(n).over(Window.orderBy(*order)))
    return [w.where(F.col("__chunk") == i + 1).drop("__chunk") for i in range(n)]


def _feed(parts, folder, start, stop):
    for i in range(start, stop):
        parts[i].coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"part={i:03d}"))


@pytest.fixture()
def scratch(spark):
    return shared_dir(spark, f"stream-{uuid.uuid4().hex}")


def test_jump_alerts_stream_survives_restart(spark, sf001, scratch):
    raw = spark.read.parquet(os.path.join(sf001, "sensor_readings.parquet"))
    parts = _chunks(raw, ["seq"], 4)
    src, out, ck = (os.path.join(scratch, x) for x in ("src", "out", "ck"))
    _feed(parts, src, 0, 2)

    def run():
        stream = spark.readStream.schema(raw.schema).option("maxFilesPerTrigger", 1) \
            .option("recursiveFileLookup", "true").parquet(src)
        q = jobs.jump_alerts_stream(stream, out, ck, threshold=1.0, trigger={"availableNow": True})
        q.awaitTermination()

    run()
    _feed(parts, src, 2, 4)
    run()
    got = spark.read.parquet(out).drop("batch")
    want = jump_alerts(s.valid_readings(spark, sf001), "sensor_id", "seq", "temperature", 1.0) \
        .select("seq", "sensor_id", F.col("previous").alias("previous_temperature"), "temperature")
    assert got.count() == want.count() > 0
    assert got.exceptAll(want).count() == 0


def test_hot_items_stream_ranks_closed_windows(spark, scratch):
    # Made-up click messages: item 7 viewed twice, item 8 once, then a view
    # far ahead that closes the first hour's windows.
    lines = ["1,7,1,pv,0", "2,7,1,pv,10", "3,8,1,pv,20", "4,9,1,cart,30", "5,1,1,pv,100000"]
    src, out, ck = (os.path.join(scratch, x) for x in ("src", "out", "ck"))
    spark.createDataFrame([(x,) for x in lines], "value string").coalesce(1).write.text(src)
    q = jobs.hot_items_stream(spark.readStream.text(src), out, ck, trigger={"availableNow": True})
    q.awaitTermination()
    q2 = jobs.hot_items_stream(spark.readStream.text(src), out, ck, trigger={"availableNow": True})
    q2.awaitTermination()
    got = spark.read.parquet(out).where(F.col("window_end_ms") == 300_000).orderBy("rank").collect()
    assert [(r["item_id"], r["view_count"]) for r in got] == [(7, 2), (8, 1)]


def test_hot_pages_stream_revises_rankings(spark, scratch):
    # Made-up access-log lines: two batches; the second has a late request
    # for /b that revises the windows it falls in.
    first = ["1.1.1.1 - - 01/01/2024:00:00:01 +0000 GET /a",
             "1.1.1.1 - - 01/01/2024:00:00:02 +0000 GET /a",
             "1.1.1.1 - - 01/01/2024:00:00:03 +0000 GET /b",
             "1.1.1.1 - - 01/01/2024:00:10:30 +0000 GET /c"]
    second = ["1.1.1.1 - - 01/01/2024:00:00:04 +0000 GET /b",
              "1.1.1.1 - - 01/01/2024:00:00:04 +0000 GET /b"]
    src, counts, out, ck = (os.path.join(scratch, x) for x in ("src", "counts", "out", "ck"))
    for i, batch in enumerate([first, second]):
        spark.createDataFrame([(x,) for x in batch], "line string").coalesce(1) \
            .write.text(os.path.join(src, f"part={i}"))
    lines = spark.readStream.option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true") \
        .text(src).select(F.lit(0).cast("long").alias("line_no"), F.col("value").alias("line"))
    q = jobs.hot_pages_stream(lines, counts, out, ck, trigger={"availableNow": True})
    q.awaitTermination()
    rows = spark.read.parquet(out)
    end = 1704067200000 + 600000  # the window [00:00:00, 00:10:00)
    emitted = rows.where(F.col("window_end_ms") == end).orderBy("emitted_in_batch", "rank").collect()
    by_batch = {}
    for r in emitted:
        by_batch.setdefault(r["emitted_in_batch"], []).append((r["url"], r["request_count"]))
    assert list(by_batch.values())[0] == [("/a", 2), ("/b", 1)]
    assert list(by_batch.values())[-1] == [("/b", 3), ("/a", 2)]
