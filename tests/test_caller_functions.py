"""Aggregates and window functions written by the caller, range joins, visits and stored summaries."""

import pandas as pd
from pyspark.sql import functions as F

from eventide.operators import custom
from eventide.operators.nearby import within_range
from eventide.plans import clickstream, kilns, sensors
from tests.oracle import assert_same, duck_rows, spark_rows


def test_results_equal_their_sql(spark, sf001):
    assert_same(kilns.kiln_usual_temperature(spark, sf001), sf001, kilns.KILN_USUAL_TEMPERATURE_SQL)
    assert_same(kilns.kiln_jump_context(spark, sf001), sf001, kilns.KILN_JUMP_CONTEXT_SQL)
    assert_same(clickstream.click_session_funnel(spark, sf001), sf001, clickstream.CLICK_SESSION_FUNNEL_SQL)


def test_count_and_mean_by_the_callers_functions(spark, sf001, monkeypatch):
    monkeypatch.setattr(custom, "HELD_KEYS", 5)
    rows = sensors.valid_readings(spark, sf001)
    found = custom.aggregate_by(rows, ["sensor_id"], ["temperature"], custom.COUNT_AND_MEAN).toPandas().set_index("sensor_id")
    want = rows.groupBy("sensor_id").agg(F.count("*").alias("n"), F.avg("temperature").alias("mean")).toPandas().set_index("sensor_id")
    pd.testing.assert_frame_equal(found.sort_index(), want.sort_index())


def test_a_busy_key_sends_one_partial_result_per_task(spark):
    rows = spark.range(10_000, numPartitions=4).select(F.lit(None).cast("string").alias("k"), F.col("id").cast("double").alias("v"))
    parts = custom.Aggregate(lambda: 1, lambda n, v: n, lambda a, b: a + b, lambda n: (n,), "tasks long")
    assert custom.aggregate_by(rows, ["k"], ["v"], parts).collect() == [(None, 4)]


def test_window_function_reproduces_the_reading_counts(spark, sf0001):
    ended = sensors.readings(spark, sf0001).withColumn(
        "window_end_ms", (F.floor(F.unix_micros("arrival_ts") / 5_000_000) + 1) * 5_000)

    def count(key, batches):
        yield pd.DataFrame([(*key, sum(map(len, batches)))])

    found = custom.apply_to_windows(ended, ["sensor_id", "window_end_ms"], count, "sensor_id string, window_end_ms long, reading_count long")
    assert spark_rows(found) == spark_rows(sensors.sensor_window_reading_counts(spark, sf0001))


def test_range_join_has_no_nested_loop_and_finds_both_ends(spark):
    left = spark.createDataFrame([("a", 100), ("a", -7), ("b", None), (None, 100)], "k string, l long")
    right = spark.createDataFrame([("a", i) for i in (89, 90, 110, 111, -17, 3, None)], "k string, r long")
    found = within_range(left, right, "k", "l", "r", 10)
    assert sorted(found.select("l", "r").collect()) == [(-7, -17), (-7, 3), (100, 90), (100, 110)]
    assert "NestedLoop" not in found._jdf.queryExecution().toString()


def test_rollup_of_visitors(spark, sf001):
    found = {r[:2]: r[2:] for r in spark_rows(clickstream.visitor_rollup_approx(spark, sf001))}
    want = {r[:2]: r[2:] for r in duck_rows(sf001, clickstream.VISITOR_ROLLUP_SQL)}
    assert found.keys() == want.keys()
    assert all(found[p][1] == views and abs(found[p][0] - users) <= 0.05 * users for p, (users, views) in want.items())
