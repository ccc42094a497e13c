"""Scans, sessions and folds whose rows lie in many blocks, on small made-up rows."""

import datetime as dt
import random
import re

import pytest
from pyspark.sql import functions as F

from eventide.operators.dedupe import drop_copies
from eventide.operators.scan import Scan, prefix_scan
from eventide.operators.stateful import quota_per_key, rising_alerts
from eventide.operators.visits import visits_with_progress
from eventide.operators.windows import STRETCH, sessions, sliding_range_counts
from eventide.plans import clickstream, codes, sensors


def physical_plan(df) -> str:
    """The plan as Spark would run it without adaptive execution."""
    spark = df.sparkSession
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        return df.select("*")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def shuffles(df) -> int:
    """Shuffles on keys in the plan, those that Spark runs once and reads again counted once."""
    return len(re.findall("- Exchange hashpartitioning", physical_plan(df)))


def test_scan_over_many_blocks_with_null_keys_and_values(spark):
    draw = random.Random(1)
    rows = [(i, draw.choice([None, "a", "b"]), draw.choice([None, 1, 2, 3, 4])) for i in draw.sample(range(400), 120)]
    found = prefix_scan(spark.createDataFrame(rows, "at long, key string, v long"), ["at"],
                        [Scan("n", "count"), Scan("recent", "recent", "v", 3), Scan("before", "max_before", "v")],
                        keys=["key"], block_width=7)
    seen = {}
    want = {}
    for at, key, v in sorted(rows):
        earlier = seen.setdefault(key, [])
        known = [x for x in earlier if x is not None]
        want[at] = (len(earlier) + 1, earlier[-3:], max(known) if known else None)
        earlier.append(v)
    assert {r["at"]: (r["n"], [x["v"] for x in r["recent"]], r["before"]) for r in found.collect()} == want


@pytest.mark.parametrize("width", [1, 10, 10_000])
def test_sessions_go_on_across_blocks(spark, width):
    draw = random.Random(2)
    rows = [(draw.choice([None, "a"]), draw.randint(-500, 500)) for _ in range(150)]
    found = sessions(spark.createDataFrame(rows, "key string, at long"), "key", "at", 9, width)
    want = []
    for key in (None, "a"):
        for at in sorted(t for k, t in rows if k == key):
            if want and want[-1][0] == key and at - want[-1][2] <= 9:
                want[-1] = (key, want[-1][1], at, want[-1][3] + 1)
            else:
                want.append((key, at, at, 1))
    assert sorted(map(repr, map(tuple, found.collect()))) == sorted(map(repr, want))


def test_a_busy_key_is_expanded_by_many_tasks(spark):
    ranges = [("busy", i * 50, i * 50 + 119) for i in range(2_000)] + [("other", -5, 3)]
    frame = spark.createDataFrame(ranges, "key string, first long, last long")
    found = sliding_range_counts(frame, "key", F.col("first"), F.col("last"))
    want = {}
    for key, first, last in ranges:
        for end in range(first, last + 1):
            want[key, end] = want.get((key, end), 0) + 1
    rows = found.withColumn("task", F.spark_partition_id()).collect()
    assert {(r["key"], r["end_idx"]): r["n"] for r in rows} == want and len(rows) == len(want)
    assert 100_000 > STRETCH and len({r["task"] for r in rows if r["key"] == "busy"}) > 2


def test_quota_of_a_phone_that_sends_every_day(spark):
    draw = random.Random(3)
    base = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    times = sorted(draw.randint(0, 90 * 86_400) for _ in range(400)) + [200 * 86_400] * 5
    frame = spark.createDataFrame([(i, "1", base + dt.timedelta(seconds=t)) for i, t in enumerate(times)],
                                  "event_id long, phone string, event_ts timestamp")
    start, count, want = None, 0, []
    for t in times:
        if start is None or t >= start + 86_400:
            start, count = t, 0
        count += 1
        want.append(count <= 3)
    rows = quota_per_key(frame, "phone", "event_ts", "event_id").orderBy("event_id").collect()
    assert [r["allowed"] for r in rows] == want


@pytest.mark.parametrize("job, most", [
    (sensors.sensor_rising_alerts, 8), (sensors.sensor_sessions, 8), (codes.code_send_quota, 6)])
def test_jobs_shuffle_only_a_few_times(spark, sf0001, job, most):
    df = job(spark, sf0001)
    assert 1 <= shuffles(df) <= most


def test_sliding_minimum_copies_readings_after_the_last_shuffle(spark, tmp_path):
    draw = random.Random(4)
    start = 1_704_067_200_000_000
    rows = [(i, draw.choice([None, "a", "b"]), 0, draw.choice([1.5, 2.5, -3.0, None, float("nan")]),
             draw.choice([None, *[start + draw.randint(0, 9_000_000)] * 9])) for i in range(600)]
    frame = spark.createDataFrame([*rows, *rows[:50]], "seq long, sensor_id string, epoch_s long, temperature double, us long")
    frame.select("seq", "sensor_id", "epoch_s", "temperature", F.timestamp_micros("us").alias("arrival_ts")) \
        .write.parquet(str(tmp_path / "sensor_readings.parquet"))
    want = {}
    for seq, sensor, _, value, us in rows:
        if value is None or value != value:
            continue
        for w in [None] if us is None else range(us // 10_000 - 4, us // 10_000 + 1):
            want[sensor, w] = min(want.get((sensor, w), (value, seq)), (value, seq))
    found = sensors.sensor_sliding_min(spark, str(tmp_path))
    got = [((r["sensor_id"], r["w"]), (r["temperature"], r["seq"]))
           for r in found.withColumn("w", (F.unix_micros("window_start") / 10_000).cast("long")).collect()]
    assert dict(got) == want and len(got) == len(want)
    assert shuffles(found) == 2


@pytest.mark.parametrize("job", [sensors.sensor_rising_alerts, clickstream.click_session_funnel])
def test_both_passes_of_a_scan_read_the_same_shuffles(spark, sf0001, job):
    found = job(spark, sf0001)
    assert physical_plan(found).count("FileScan") == 1 and shuffles(found) <= 5


def test_rising_alerts_over_many_blocks_with_null_sensors_and_copies(spark):
    draw = random.Random(5)
    start = 1_704_067_200_000_000
    rows = [(i * 150_000, draw.choice([None, "a", "b"]), start + i * 2_000_000, float(draw.randint(0, 9))) for i in range(300)]
    frame = spark.createDataFrame([*rows, *rows[::7]], "seq long, sensor string, us long, value double") \
        .withColumn("clock", F.timestamp_micros("us"))
    state, want = {}, []
    for _, sensor, clock, value in rows:
        last, timer = state.get(sensor, (None, None))
        if timer is not None and timer <= clock:
            want.append((sensor, timer))
            timer = None
        if last is None or value > last and timer is None:
            timer = clock + 5_000_000
        elif value < last:
            timer = None
        state[sensor] = value, timer
    want += [(sensor, timer) for sensor, (_, timer) in state.items() if timer is not None]
    found = rising_alerts(drop_copies(frame, ["seq"]), "sensor", "seq", "clock", "value")
    got = [tuple(r) for r in found.select("sensor_id", F.unix_micros("alert_ts")).collect()]
    assert len(want) > 20 and sorted(map(repr, got)) == sorted(map(repr, want))


def test_one_row_for_each_key_also_if_it_is_null(spark):
    rows = spark.createDataFrame([(1, None), (1, None), (None, "x"), (None, "x"), (2, "y")], "k int, v string")
    want = [(1, None), (2, "y"), (None, "x")]
    for keys in (["k"], ["k", "v"]):
        found = drop_copies(rows, keys)
        assert found.columns == ["k", "v"] and sorted(map(tuple, found.collect()), key=repr) == want


@pytest.mark.parametrize("width", [1, 40, 10_000])
def test_visits_go_on_across_blocks(spark, width):
    draw = random.Random(6)
    steps = ["pv", "cart", "buy"]
    rows = [(i, draw.choice([None, 1, 2]), draw.randint(0, 2_000), draw.choice([*steps, "fav", None])) for i in range(400)]
    frame = spark.createDataFrame([*rows, *rows[::9]], "no long, user long, at long, action string")
    want = []
    for user in (None, 1, 2):
        last = None
        for at, _, action in sorted(((at, no, action) for no, u, at, action in rows if u == user), key=lambda r: r[:2]):
            if last is None or at - last > 15:
                want.append([user, at, at, 0, 0])
            visit, last = want[-1], at
            visit[2:4] = at, visit[3] + 1
            if visit[4] < 3 and action == steps[visit[4]]:
                visit[4] += 1
    found = visits_with_progress(drop_copies(frame, ["no"]), "user", "at", "no", "action", steps, 15, width)
    assert sorted(map(repr, map(list, found.collect()))) == sorted(map(repr, want))


def test_equal_places_in_a_visit_are_taken_in_the_order_of_the_steps(spark):
    rows = spark.createDataFrame([(1, 5, 0, a) for a in ("buy", "cart", None, "pv")], "user long, at long, no long, action string")
    found = visits_with_progress(rows, "user", "at", "no", "action", ["pv", "cart", "buy"], 15)
    assert list(map(tuple, found.collect())) == [(1, 5, 5, 4, 3)]
