"""Streams with two outputs, against the batch jobs."""

import uuid

from eventide.plans import applogs, sensors
from eventide.session import shared_dir
from eventide.streaming import landing
from tests.test_keyed_streams import replay, same

NOW = {"availableNow": True}


def test_levels_go_to_two_folders(spark, sf0001):
    folder = shared_dir(spark, f"levels-{uuid.uuid4().hex}")
    table = spark.read.parquet(f"{sf0001}/sensor_readings.parquet").dropDuplicates(["seq"])
    replay(spark, table, ["seq"], folder, lambda s: landing.level_split_stream(
        s, f"{folder}/high", f"{folder}/low", f"{folder}/state", trigger=NOW), parts=2)
    for name, want in sensors.split_outputs(sensors.sensor_level_split(spark, sf0001)).items():
        same(spark.read.parquet(f"{folder}/{name}").drop("batch"), want)


def test_page_logs_land_once_and_refused_bodies_are_kept(spark, sf0001):
    folder = shared_dir(spark, f"pages-{uuid.uuid4().hex}")
    table = applogs.page_logs(spark, sf0001)
    replay(spark, table, ["line_no"], folder, lambda s: landing.page_log_stream(
        s, f"{folder}/kept", f"{folder}/refused", f"{folder}/state", trigger=NOW), parts=2)
    kept = spark.read.parquet(f"{folder}/kept").drop("batch")
    same(kept, applogs.page_log_ingest(spark, sf0001))
    same(spark.read.parquet(f"{folder}/refused").drop("batch"), table.join(kept, "line_no", "left_anti").select("line_no", "body"))
