import os
import uuid

from pyspark import TaskContext
from pyspark.sql import functions as F

from eventide.operators import partitioning as P
from eventide.plans import sensors as s
from eventide.session import shared_dir
from eventide.sinks import files, kafka, snapshots
from eventide.sinks.keyed_store import latest_by_key, write_partitions
from eventide.sources import files as src
from eventide.sources.jdbc import jdbc_read_options


def _scratch(spark):
    return shared_dir(spark, f"io-{uuid.uuid4().hex}")


def test_csv_table_round_trip(spark, sf001):
    d = _scratch(spark)
    rows = s.valid_readings(spark, sf001).select("sensor_id", "epoch_s", "temperature")
    files.sink_csv_table(rows, d, names=["id", "ts", "temp"])
    back = src.source_csv_table(spark, d, "id STRING, ts BIGINT, temp DOUBLE", name="readings_csv")
    assert back.count() == rows.count()
    assert back.exceptAll(rows.toDF("id", "ts", "temp")).count() == 0
    assert spark.table("readings_csv").count() == rows.count()


def test_snapshot_publish_is_atomic_and_replayable(spark):
    root = _scratch(spark)
    a = spark.createDataFrame([(1, "a", 1), (2, "b", 1)], "k int, v string, o int")
    snapshots.upsert_batch(a, 0, root, ["k"], "o")
    b = spark.createDataFrame([(1, "c", 2), (2, "old", 0)], "k int, v string, o int")
    snapshots.upsert_batch(b, 1, root, ["k"], "o")
    snapshots.upsert_batch(b, 1, root, ["k"], "o")  # a replayed batch
    got = sorted(tuple(r) for r in snapshots.read_published(spark, root).collect())
    assert got == [(1, "c", 2), (2, "b", 1)]


def test_latest_by_key_store(spark, sf001, tmp_path):
    path = str(tmp_path / "store.tsv")

    class _Store:
        """A stand-in for a key-value client that appends to a local file."""

        def __init__(self, path):
            self.path = path

        def put(self, key, value):
            with open(self.path, "a") as f:
                f.write(f"{key}\t{value}\n")

    latest = latest_by_key(s.valid_readings(spark, sf001), "sensor_id",
                           F.col("temperature").cast("string"), "seq")
    write_partitions(latest, "sensor_id", lambda: _Store(path), lambda c, k, v: c.put(k, v))
    write_partitions(latest, "sensor_id", lambda: _Store(path), lambda c, k, v: c.put(k, v))
    store = {}
    for line in open(path):
        k, v = line.rstrip("\n").split("\t")
        store[k] = v
    want = {r["sensor_id"]: r["temperature_text"] for r in s.sensor_latest_by_key(spark, sf001).collect()}
    assert store == want


def test_message_payloads(spark):
    df = spark.createDataFrame([("sensor_1", 5, 21.0)], "id string, ts long, temp double")
    m = kafka.csv_messages(df, ["id", "ts", "temp"]).collect()[0]
    assert m["key"] is None and m["value"] == "sensor_1,5,21.0"
    opts = jdbc_read_options("jdbc:example://host/db", "students", user="u", password="p")
    assert opts["dbtable"] == "students" and opts["user"] == "u"


def test_custom_partitioning_places_rows(spark, sf001):
    placed = s.partition_by_sensor_suffix(spark, sf001)

    def check(rows):
        pid = TaskContext.get().partitionId()
        return [all((r["partition"] or 0) == pid for r in rows)]

    assert all(placed.rdd.mapPartitions(lambda it: check(list(it))).collect())


def test_repartitioning_helpers(spark, sf001):
    r = s.readings(spark, sf001)
    assert P.partition_by_key(r, "sensor_id", 4).rdd.getNumPartitions() == 4
    assert P.partition_random(r, 3, 7, "seq").count() == r.count()
    assert P.partition_single(r).rdd.getNumPartitions() == 1
    assert P.replicate_to_shards(r, 4).count() == 4 * r.count()
