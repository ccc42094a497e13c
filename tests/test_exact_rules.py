"""Rules at their edges, on small rows made up for the tests."""

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F

from eventide.functions.text import java_split, json_single_value
from eventide.functions.time import epoch_ms_to_utc_date
from eventide.operators.logs import clean_reason
from eventide.operators.running import retract_count_avg
from eventide.operators.stateful import rising_alerts
from eventide.plans.sensors import sensor_suffix_partition
from eventide.session import shared_dir
from eventide.sinks import snapshots
from eventide.streaming import jobs


def _column(spark, values, expression, kind="string"):
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {kind}")
    return [r[1] for r in sorted(rows.select("i", expression(F.col("v"))).collect())]


def test_only_one_whole_json_value_counts(spark):
    good = ['{"a":1}', "[]", "123", '"x"', '{"et":[{"b":2}]}', ' {"a":1} ']
    bad = ['{"a":1}] junk', '{"et":[]}],[{"b":2}', '{"a":1} junk', "", "{a:1}", "1,2", '{"a":1', '1,"end":"end"} x']
    assert _column(spark, good + bad, json_single_value) == [True] * len(good) + [False] * len(bad)


def test_line_ends_belong_to_the_text(spark):
    assert _column(spark, ["a,b,\r", "a,b,,", "a\n"], lambda c: java_split(c, ",")) == [["a", "b", "\r"], ["a", "b"], ["a\n"]]
    bodies = ["1704067200000|{}", "1704067200000\n|{}", "1704067200000|{}|\n"]
    assert _column(spark, bodies, clean_reason) == [None, "bad_event_log", "bad_event_log"]


def test_times_out_of_range_have_no_date(spark):
    values = [1704067200000, 1704067200000000000, -1, None]
    assert _column(spark, values, epoch_ms_to_utc_date, "long") == [dt.date(2024, 1, 1), None, dt.date(1969, 12, 31), None]


def test_suffixes_of_any_length(spark):
    values = ["s_7", "s_" + "9" * 40, "s_x", "s_5\n"]
    assert _column(spark, values, lambda c: sensor_suffix_partition(c, 4)) == [3, int("9" * 40) % 4, None, None]


def test_running_means_of_tiny_and_huge_values(spark):
    rows = spark.createDataFrame([(1, "a", 1e-11), (2, "a", 1e29), (3, "b", 2.0)], "seq long, s string, t double")
    found = {(r.seq, r.is_add): (r.reading_count, r.avg_temperature) for r in retract_count_avg(rows, "s", "seq", "t").collect()}
    assert found == {(1, True): (1, 1e-11), (2, False): (1, 1e-11), (2, True): (2, 5e28), (3, True): (1, 2.0)}


def test_a_fall_cancels_the_timer_although_the_clock_stepped_back(spark):
    start = dt.datetime(2024, 1, 1)
    rows = [(i, "s", start + dt.timedelta(seconds=clock), value)
            for i, (clock, value) in enumerate([(10, 1.0), (5, 2.0), (10, 3.0), (11, 2.0)])]
    readings = spark.createDataFrame(rows, "seq long, sensor string, clock timestamp, value double")
    assert rising_alerts(readings, "sensor", "seq", "clock", "value").count() == 0


@pytest.fixture()
def root(spark):
    return shared_dir(spark, f"snapshots-{uuid.uuid4().hex}")


def _rows(spark, *rows):
    return spark.createDataFrame(rows, "k int, o int")


def test_an_unreadable_log_fails_the_batch_and_leaves_the_table(spark, root, monkeypatch):
    snapshots.upsert_batch(_rows(spark, (1, 1), (2, 1)), 0, root, ["k"], "o")
    monkeypatch.setattr(snapshots, "_LOG_SCHEMA", "not a schema")
    with pytest.raises(Exception):
        snapshots.upsert_batch(_rows(spark, (3, 1)), 1, root, ["k"], "o")
    monkeypatch.undo()
    assert snapshots.read_published(spark, root).count() == 2


def test_a_new_stream_keeps_the_table_and_a_replay_changes_nothing(spark, root, monkeypatch):
    snapshots.upsert_batch(_rows(spark, (1, 1)), 0, root, ["k"], "o")
    monkeypatch.setattr(snapshots, "current_stream", lambda spark: "another")
    for _ in range(2):
        snapshots.upsert_batch(_rows(spark, (2, 1)), 0, root, ["k"], "o")
    assert sorted(r.k for r in snapshots.read_published(spark, root).collect()) == [1, 2]
    assert snapshots.latest_version(spark, root)[0] == 1


def test_a_first_batch_over_hours_ranks_every_window(spark, root):
    lines = ["1.1.1.1 - - 01/01/2024:00:00:01 +0000 GET /a", "1.1.1.1 - - 01/01/2024:05:00:00 +0000 GET /b"]
    source, counts, out, checkpoint = (os.path.join(root, x) for x in ("src", "counts", "out", "ck"))
    spark.createDataFrame([(x,) for x in lines], "value string").coalesce(1).write.text(source)
    stream = spark.readStream.text(source).select(F.lit(0).cast("long").alias("line_no"), F.col("value").alias("line"))
    jobs.hot_pages_stream(stream, counts, out, checkpoint, trigger={"availableNow": True}).awaitTermination()
    assert spark.read.parquet(out).where("url = '/a'").select("window_end_ms").distinct().count() == 120
