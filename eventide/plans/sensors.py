"""Sensor-stream jobs over ``sensor_readings`` (typed) and ``sensor_lines`` (raw).

Readings are keyed by ``sensor_id`` and ordered by ``seq`` (arrival order); a
redelivered reading repeats its row, so most jobs keep one row per ``seq``.
Jobs on temperatures skip null and NaN values, which compare as greater than
every number in Spark and would otherwise raise false alerts.

Families: running aggregates and changelogs; routing and merging of streams;
event-time windows with a bounded-delay watermark, allowed lateness and a late
side output; processing-time windows on the arrival clock; count windows; row
frames; timers; and payloads for message queues and keyed stores.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.text import double_text
from eventide.operators.dedupe import drop_copies
from eventide.operators.ingest import parse_sensor_lines, split_quarantine
from eventide.operators.running import (
    count_blocks,
    jump_alerts,
    retract_count_avg,
    rows_frame_count_avg,
    running_count,
    running_max_with_first,
    running_min,
)
from eventide.operators.scan import watermark_before
from eventide.operators.stateful import rising_alerts
from eventide.operators.windows import sessions
from eventide.sources.tables import read_table

# Temperature above which a reading is "high" (30.0 itself is low).
HIGH_THRESHOLD = 30.0
# Event-time windows: size, watermark delay and allowed lateness in ms.
EVENT_WINDOW_MS = 10_000
EVENT_DELAY_MS = 2_000
LATENESS_MS = 60_000
# Change between consecutive readings that raises a jump alert.
JUMP_THRESHOLD = 10.0
# Rows per count window.
COUNT_WINDOW = 5
# Length of the stretches that sliding windows are computed in, in windows.
STRETCH_WINDOWS = 64


# --------------------------------------------------------------------------- inputs

def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct readings, temperature as stored (null and NaN kept)."""
    return drop_copies(read_table(spark, data_dir, "sensor_readings"), ["seq"])


def valid_temperature(df: DataFrame) -> DataFrame:
    return df.where(F.col("temperature").isNotNull() & ~F.isnan("temperature"))


def valid_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct readings with a real temperature."""
    raw = valid_temperature(read_table(spark, data_dir, "sensor_readings"))
    return drop_copies(raw, ["seq"])


def with_event_time(df: DataFrame) -> DataFrame:
    return df.withColumn("t_ms", F.col("epoch_s") * 1000)


# --------------------------------------------------------------------------- ingest, routing

def sensor_line_rows(lines: DataFrame, strict: bool = False) -> tuple[DataFrame, DataFrame]:
    """(typed readings from ``id,epoch_s,temperature`` lines, quarantine)."""
    return split_quarantine(parse_sensor_lines(lines), "line_no",
                            ["line_no", "sensor_id", "epoch_s", "temperature"], strict=strict)


def sensor_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    good, _ = sensor_line_rows(read_table(spark, data_dir, "sensor_lines"))
    return good


def sensor_union_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed readings and parsed raw lines as one stream of the same shape."""
    typed = read_table(spark, data_dir, "sensor_readings").select(
        F.lit("readings").alias("source"), F.col("seq").alias("source_id"),
        "sensor_id", "epoch_s", "temperature")
    parsed, _ = sensor_line_rows(read_table(spark, data_dir, "sensor_lines"))
    lines = parsed.select(F.lit("lines").alias("source"), F.col("line_no").alias("source_id"),
                          "sensor_id", "epoch_s", "temperature")
    return typed.unionByName(lines)


def level_of(temp, threshold: float = HIGH_THRESHOLD):
    return F.when(temp > F.lit(threshold), F.lit("high")).otherwise(F.lit("low"))


def sensor_level_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading tagged with the output it is routed to."""
    r = valid_readings(spark, data_dir)
    return r.select("seq", level_of(F.col("temperature")).alias("level"),
                    "sensor_id", "epoch_s", "temperature")


def split_outputs(tagged: DataFrame) -> dict[str, DataFrame]:
    """The side outputs of ``sensor_level_split``, each with its own shape."""
    return {
        "high": tagged.where(F.col("level") == "high").select("seq", "sensor_id", "epoch_s",
                                                              "temperature"),
        "low": tagged.where(F.col("level") == "low").select("sensor_id", "epoch_s", "temperature"),
    }


def reading_text(sensor_id, epoch_s, temperature):
    """A reading as ``SensorReading{id='..', timestamp=.., temperature=..}``."""
    t = F.coalesce(double_text(temperature), F.lit("null"))
    return F.concat(F.lit("SensorReading{id='"), sensor_id, F.lit("', timestamp="),
                    epoch_s.cast("string"), F.lit(", temperature="), t, F.lit("}"))


def sensor_side_output_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """High and low outputs merged back as text, each in its own format."""
    tagged = sensor_level_split(spark, data_dir)
    outs = split_outputs(tagged)
    high = outs["high"].select("seq", reading_text(F.col("sensor_id"), F.col("epoch_s"),
                                                   F.col("temperature")).alias("line"))
    low_rows = tagged.where(F.col("level") == "low")
    low = low_rows.select("seq", F.concat(F.lit("("), F.col("sensor_id"), F.lit(","),
                                          F.col("epoch_s").cast("string"), F.lit(","),
                                          double_text(F.col("temperature")), F.lit(")"))
                          .alias("line"))
    return high.unionByName(low)


def sensor_connect_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two streams of different shapes connected into warnings and healthy statuses."""
    r = valid_readings(spark, data_dir)
    high = r.where(F.col("temperature") > HIGH_THRESHOLD).select(
        "seq", "sensor_id", "temperature", F.lit("warning").alias("status"))
    low = r.where(~(F.col("temperature") > HIGH_THRESHOLD)).select(
        "seq", "sensor_id", F.lit("healthy").alias("status"))
    return high.unionByName(low, allowMissingColumns=True).select(
        "seq", "sensor_id", "temperature", "status")


def sensor_filter_by_id(spark: SparkSession, data_dir: str, sensor_id: str = "sensor_1") -> DataFrame:
    """Id and temperature of one sensor's readings (table operations)."""
    r = readings(spark, data_dir)
    return r.where(F.col("sensor_id") == sensor_id).select(
        "seq", F.col("sensor_id").alias("id"), "temperature")


def sensor_filter_by_id_sql(spark: SparkSession, data_dir: str, sensor_id: str = "sensor_1") -> DataFrame:
    """The same selection as SQL over a temporary view, with a bound parameter."""
    readings(spark, data_dir).createOrReplaceTempView("sensor_readings_distinct")
    return spark.sql("SELECT seq, sensor_id AS id, temperature FROM sensor_readings_distinct "
                     "WHERE sensor_id = :sid", args={"sid": sensor_id})


def sensor_rowtime_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Renamed columns plus an event-time attribute, as an append stream would carry."""
    r = readings(spark, data_dir)
    return r.select("seq", F.col("sensor_id").alias("id"), F.col("epoch_s").alias("ts"),
                    F.col("temperature").alias("temp"),
                    F.timestamp_seconds("epoch_s").alias("rt"))


# --------------------------------------------------------------------------- scalar function

TEMPERATURE_LEVEL_FUNCTION = """
CREATE OR REPLACE TEMPORARY FUNCTION temperature_level(temperature DOUBLE, threshold DOUBLE)
RETURNS STRING
RETURN CASE WHEN temperature IS NULL OR isnan(temperature) THEN NULL
            WHEN temperature > threshold THEN 'high' ELSE 'low' END
"""


def register_temperature_level(spark: SparkSession) -> None:
    """Register ``temperature_level(t, threshold)`` as a SQL function (JVM-side)."""
    spark.sql(TEMPERATURE_LEVEL_FUNCTION)


def temperature_level_udf(spark: SparkSession, data_dir: str, threshold: float = HIGH_THRESHOLD) -> DataFrame:
    register_temperature_level(spark)
    r = readings(spark, data_dir)
    return r.select("seq", "sensor_id", "temperature",
                    F.call_function("temperature_level", F.col("temperature"),
                                    F.lit(float(threshold))).alias("level"))


# --------------------------------------------------------------------------- running results

def sensor_running_max(spark: SparkSession, data_dir: str) -> DataFrame:
    r = valid_readings(spark, data_dir)
    out = running_max_with_first(r, "sensor_id", "seq", "temperature", "epoch_s",
                                 "max_temperature", "first_epoch_s")
    return out.select("seq", "sensor_id", "first_epoch_s", "max_temperature")


def sensor_running_min(spark: SparkSession, data_dir: str) -> DataFrame:
    r = valid_readings(spark, data_dir)
    return running_min(r, "sensor_id", "seq", "temperature", "min_temperature").select(
        "seq", "sensor_id", "epoch_s", "min_temperature")


def sensor_retract_count_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    r = valid_readings(spark, data_dir)
    return retract_count_avg(r, "sensor_id", "seq", "temperature").select(
        "seq", "is_add", "sensor_id", "reading_count", "avg_temperature")


def sensor_count_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    r = valid_readings(spark, data_dir)
    return r.groupBy("sensor_id").agg(F.count(F.lit(1)).alias("reading_count"),
                                      F.avg("temperature").alias("avg_temperature"))


def sensor_count_avg_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    valid_readings(spark, data_dir).createOrReplaceTempView("sensor_readings_valid")
    return spark.sql("SELECT sensor_id, count(*) AS reading_count, avg(temperature) AS avg_temperature "
                     "FROM sensor_readings_valid GROUP BY sensor_id")


def sensor_running_count(spark: SparkSession, data_dir: str) -> DataFrame:
    r = readings(spark, data_dir)
    return running_count(r, "sensor_id", "seq").select("seq", "sensor_id", "running_count")


def sensor_shard_running_count(spark: SparkSession, data_dir: str, shards: int = 4) -> DataFrame:
    """A running count per parallel shard rather than per key.

    The shard is a stable hash of the arrival sequence, so a restarted job
    assigns every reading to the same shard and the per-shard counts add up to
    the total.
    """
    r = readings(spark, data_dir).withColumn(
        "shard", F.pmod(F.xxhash64("seq"), F.lit(shards)).cast("int"))
    return running_count(r, "shard", "seq").select("seq", "shard", "sensor_id", "running_count")


def sensor_jump_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    r = valid_readings(spark, data_dir)
    out = jump_alerts(r, "sensor_id", "seq", "temperature", JUMP_THRESHOLD)
    return out.select("seq", "sensor_id", F.col("previous").alias("previous_temperature"),
                      "temperature")


def sensor_rising_alerts(spark: SparkSession, data_dir: str, gap_s: float = 5.0) -> DataFrame:
    r = valid_readings(spark, data_dir)
    return rising_alerts(r, "sensor_id", "seq", "arrival_ts", "temperature", gap_s)


def sensor_timer_echo(spark: SparkSession, data_dir: str, delay_s: int = 5) -> DataFrame:
    """Distinct (sensor, timer time) pairs: equal timers of a sensor fire once."""
    r = read_table(spark, data_dir, "sensor_readings")
    fire = F.timestamp_micros(F.unix_micros("arrival_ts") + F.lit(delay_s * 1_000_000))
    return r.select("sensor_id", fire.alias("fire_ts")).distinct()


# --------------------------------------------------------------------------- event-time windows

def watermarked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid readings with ``wm_ms``, the watermark each met, and its 10 s window."""
    r = with_event_time(valid_readings(spark, data_dir))
    r = watermark_before(r, "seq", "t_ms", EVENT_DELAY_MS)
    start = F.col("t_ms") - F.pmod(F.col("t_ms"), F.lit(EVENT_WINDOW_MS))
    return r.withColumn("w_start_ms", start).withColumn("w_end_ms", start + EVENT_WINDOW_MS)


def _lowest_in_window(df: DataFrame) -> DataFrame:
    pick = F.min_by(F.struct("seq", "epoch_s", "temperature"), F.struct("temperature", "seq"))
    out = df.groupBy("sensor_id", "w_start_ms").agg(pick.alias("p"))
    return out.select("sensor_id", F.timestamp_millis("w_start_ms").alias("window_start"),
                      "p.seq", "p.epoch_s", "p.temperature")


def sensor_tumbling_min(spark: SparkSession, data_dir: str) -> DataFrame:
    w = watermarked(spark, data_dir)
    on_time = w.where(F.col("wm_ms").isNull() | (F.col("wm_ms") < F.col("w_end_ms") - 1))
    return _lowest_in_window(on_time)


def sensor_min_with_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    w = watermarked(spark, data_dir)
    joined = w.where(F.col("wm_ms").isNull()
                     | (F.col("wm_ms") < F.col("w_end_ms") - 1 + LATENESS_MS))
    return _lowest_in_window(joined)


def sensor_late_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    w = watermarked(spark, data_dir)
    return w.where(F.col("wm_ms") >= F.col("w_end_ms") - 1 + LATENESS_MS).select(
        "seq", "sensor_id", "epoch_s", "temperature", "wm_ms")


def sensor_tumbling_count_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    w = watermarked(spark, data_dir)
    on_time = w.where(F.col("wm_ms").isNull() | (F.col("wm_ms") < F.col("w_end_ms") - 1))
    return on_time.groupBy("sensor_id", "w_end_ms").agg(
        F.count(F.lit(1)).alias("reading_count"), F.avg("temperature").alias("avg_temperature")
    ).select("sensor_id", F.timestamp_millis("w_end_ms").alias("window_end"),
             "reading_count", "avg_temperature")


def sensor_over_rows_avg(spark: SparkSession, data_dir: str, preceding: int = 2) -> DataFrame:
    """Count and mean of each kept reading and the two before it in event-time order."""
    r = with_event_time(valid_readings(spark, data_dir))
    r = watermark_before(r, "seq", "t_ms", EVENT_DELAY_MS)
    kept = r.where(F.col("wm_ms").isNull() | (F.col("t_ms") > F.col("wm_ms"))).select(
        "seq", "sensor_id", "epoch_s", "temperature")
    out = rows_frame_count_avg(kept, "sensor_id", ["epoch_s", "seq"], "temperature", preceding,
                               block_of=F.floor(F.col("epoch_s") / F.lit(1 << 12)))
    return out.select("seq", "sensor_id", "epoch_s", "row_count",
                      "avg_temperature")


def sensor_sessions(spark: SparkSession, data_dir: str, gap_ms: int = 50) -> DataFrame:
    """Event-time sessions: spans [t, t + gap) that overlap or touch merge."""
    found = sessions(with_event_time(readings(spark, data_dir)), "sensor_id", "t_ms", gap_ms)
    return found.select("sensor_id", F.timestamp_millis("first").alias("session_start"),
                        F.timestamp_millis(F.col("last") + gap_ms).alias("session_end"), F.col("n").alias("reading_count"))


# --------------------------------------------------------------------------- processing-time windows

def _clock_us(df: DataFrame) -> DataFrame:
    return df.withColumn("c_us", F.unix_micros("arrival_ts"))


def sensor_processing_time_min(spark: SparkSession, data_dir: str, width_ms: int = 5) -> DataFrame:
    r = _clock_us(valid_readings(spark, data_dir))
    width = width_ms * 1000
    r = r.withColumn("w_us", F.col("c_us") - F.pmod(F.col("c_us"), F.lit(width)))
    pick = F.min_by(F.struct("seq", "epoch_s", "temperature"), F.struct("temperature", "seq"))
    out = r.groupBy("sensor_id", "w_us").agg(pick.alias("p"))
    return out.select("sensor_id", F.timestamp_micros("w_us").alias("window_start"),
                      "p.seq", "p.epoch_s", "p.temperature")


def sensor_processing_time_sum(spark: SparkSession, data_dir: str, width_s: int = 5) -> DataFrame:
    r = _clock_us(valid_readings(spark, data_dir))
    width = width_s * 1_000_000
    r = r.withColumn("w_us", F.col("c_us") - F.pmod(F.col("c_us"), F.lit(width)))
    out = r.groupBy("sensor_id", "w_us").agg(
        F.min_by(F.struct("seq", "epoch_s"), F.col("seq")).alias("first"),
        F.sum("temperature").alias("temperature_sum"))
    return out.select("sensor_id", F.timestamp_micros("w_us").alias("window_start"),
                      F.col("first.seq").alias("first_seq"), F.col("first.epoch_s").alias("epoch_s"),
                      "temperature_sum")


def sensor_window_reading_counts(spark: SparkSession, data_dir: str, width_s: int = 5) -> DataFrame:
    r = _clock_us(readings(spark, data_dir))
    width = width_s * 1_000_000
    end = F.col("c_us") - F.pmod(F.col("c_us"), F.lit(width)) + width
    return r.groupBy("sensor_id", (end / 1000).cast("long").alias("window_end_ms")).agg(
        F.count(F.lit(1)).alias("reading_count"))


def sensor_sliding_min(spark: SparkSession, data_dir: str, size_ms: int = 50,
                       slide_ms: int = 10) -> DataFrame:
    """Lowest reading per sliding window, from per-pane lowest readings.

    Window starts are cut into stretches. A reading goes to each stretch that has
    a window with it, nearly always one, and is copied into its windows only
    there, so the copies are never shuffled.
    """
    r = _clock_us(valid_readings(spark, data_dir))
    slide = slide_ms * 1000
    per = size_ms // slide_ms
    length = per * STRETCH_WINDOWS
    r = r.withColumn("pane", F.floor(F.col("c_us") / F.lit(slide)))
    earliest = F.col("pane") - (per - 1)
    stretches = F.sequence(F.floor(earliest / length), F.floor(F.col("pane") / length))
    # An explicit partition count: adaptive execution sizes tasks by the readings, not by their copies.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    local = r.select("sensor_id", "temperature", "seq", "pane", F.explode_outer(stretches).alias("stretch")) \
        .repartition(parts, "sensor_id", "stretch")
    panes = local.groupBy("sensor_id", "stretch", "pane").agg(F.min(F.struct("temperature", "seq")).alias("lowest"))
    first = F.greatest(earliest, F.col("stretch") * length)
    last = F.least(F.col("pane"), F.col("stretch") * length + (length - 1))
    spread = panes.select("sensor_id", "stretch", "lowest", F.explode_outer(F.sequence(first, last)).alias("w"))
    out = spread.groupBy("sensor_id", "stretch", "w").agg(F.min("lowest").alias("lowest"))
    return out.select("sensor_id", F.timestamp_micros(F.col("w") * slide).alias("window_start"),
                      "lowest.seq", "lowest.temperature")


# --------------------------------------------------------------------------- count windows

def _full_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    r = valid_readings(spark, data_dir)
    return count_blocks(r, "sensor_id", "seq", COUNT_WINDOW)


def sensor_count_window_min(spark: SparkSession, data_dir: str) -> DataFrame:
    b = _full_blocks(spark, data_dir)
    pick = F.min_by(F.struct("seq", "epoch_s", "temperature"), F.struct("temperature", "seq"))
    out = b.groupBy("sensor_id", "block").agg(pick.alias("p"), F.count(F.lit(1)).alias("n"))
    return out.where(F.col("n") == COUNT_WINDOW).select("sensor_id", "block", "p.seq",
                                                        "p.epoch_s", "p.temperature")


def sensor_count_window_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of each full block, from a mergeable (count, sum) accumulator."""
    b = _full_blocks(spark, data_dir)
    out = b.groupBy("sensor_id", "block").agg(F.count(F.lit(1)).alias("n"),
                                              F.sum("temperature").alias("s"))
    return out.where(F.col("n") == COUNT_WINDOW).select(
        "sensor_id", "block", (F.col("s") / F.col("n")).alias("avg_temperature"))


# --------------------------------------------------------------------------- payloads, stores

def sensor_latest_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest temperature per sensor as text: the largest seq wins."""
    r = valid_temperature(read_table(spark, data_dir, "sensor_readings"))
    out = r.groupBy("sensor_id").agg(F.max_by("temperature", "seq").alias("t"),
                                     F.max("seq").alias("last_seq"))
    return out.select("sensor_id", double_text(F.col("t")).alias("temperature_text"), "last_seq")


def sensor_topic_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reading's text form, the value of a message without a key."""
    r = readings(spark, data_dir)
    return r.select("seq", reading_text(F.col("sensor_id"), F.col("epoch_s"),
                                        F.col("temperature")).alias("value"))


def sensor_csv_export(spark: SparkSession, data_dir: str, sensor_id: str = "sensor_3") -> DataFrame:
    r = valid_readings(spark, data_dir).where(F.col("sensor_id") == sensor_id)
    return r.select("seq", F.concat_ws(",", F.col("sensor_id"), F.col("epoch_s").cast("string"),
                                       double_text(F.col("temperature"))).alias("line"))


# --------------------------------------------------------------------------- partitioning

def replicate_to_shards(spark: SparkSession, data_dir: str, n: int = 4) -> DataFrame:
    """Every reading once per consumer shard 0..n-1."""
    r = readings(spark, data_dir)
    return r.select("seq", F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias("shard"),
                    "sensor_id", "temperature")


def sensor_suffix_partition(sensor_id, n: int):
    """The number after the last underscore modulo ``n``, digit by digit, so that it may have any length."""
    suffix = F.substring_index(sensor_id, "_", -1)
    return F.when(suffix.rlike(r"\A[0-9]+\z"),
                  F.aggregate(F.split(suffix, ""), F.lit(0),
                              lambda rest, digit: (rest * 10 + digit.cast("int")) % n))


def partition_by_sensor_suffix(spark: SparkSession, data_dir: str, n: int = 4) -> DataFrame:
    """Rows placed in the partition named by the sensor id's numeric suffix mod n.

    Rows whose suffix is not a number carry a null partition and are placed
    in partition 0.
    """
    r = readings(spark, data_dir).select(
        "seq", "sensor_id", sensor_suffix_partition(F.col("sensor_id"), n).alias("partition"))
    return r.repartitionById(n, F.coalesce(F.col("partition"), F.lit(0)))


def map_with_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reading with the index of the task that handled it and how many
    readings that task had handled so far (per-task setup and teardown)."""
    r = readings(spark, data_dir).select("seq", "sensor_id")
    return map_partitions_with_context(r, "task_index int, seq long, sensor_id string, handled long")


def map_partitions_with_context(df: DataFrame, schema: str) -> DataFrame:
    """A map with per-task setup and teardown: the task opens its context
    (here its index and a counter) before the first batch and closes it after
    the last, also when the task fails."""

    def per_task(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ctx = TaskContext.get()
        context = {"task": ctx.partitionId() if ctx is not None else -1, "handled": 0}
        try:
            for pdf in batches:
                n = len(pdf)
                start = context["handled"]
                context["handled"] += n
                yield pdf.assign(task_index=context["task"],
                                 handled=range(start + 1, start + n + 1))[
                    ["task_index", "seq", "sensor_id", "handled"]]
        finally:
            context.clear()

    return df.mapInPandas(per_task, schema)


# --------------------------------------------------------------------------- the same results in SQL
# Independent DuckDB statements of the results above, over the tables
# registered under their names; the tests compare the jobs with them.

_R = "(SELECT DISTINCT * FROM sensor_readings)"
_V = "(SELECT DISTINCT * FROM sensor_readings WHERE temperature IS NOT NULL AND NOT isnan(temperature))"
_WM = f"""(SELECT *, epoch_s * 1000 AS t,
   max(epoch_s * 1000) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 2000 AS wm,
   (epoch_s * 1000) - ((epoch_s * 1000) % 10000) AS ws FROM {_V})"""
_LINES = r"""(SELECT line_no, p,
   regexp_replace(p[1], '^[\x{00}-\x{20}]+|[\x{00}-\x{20}]+$', '', 'g') AS f0,
   regexp_replace(p[2], '^[\x{00}-\x{20}]+|[\x{00}-\x{20}]+$', '', 'g') AS f1,
   regexp_replace(p[3], '^[\x{00}-\x{20}]+|[\x{00}-\x{20}]+$', '', 'g') AS f2
 FROM (SELECT line_no, string_split(rtrim(line, ','), ',') AS p FROM sensor_lines))"""
_GOOD_LINES = _LINES + r""" WHERE len(p) >= 3 AND f0 <> ''
  AND regexp_full_match(f1, '[+-]?[0-9]+') AND try_cast(f1 AS BIGINT) IS NOT NULL
  AND regexp_full_match(f2, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
  AND isfinite(try_cast(f2 AS DOUBLE))"""

SENSOR_INGEST_SQL = f"""SELECT line_no, f0 AS sensor_id, f1::BIGINT AS epoch_s, f2::DOUBLE AS temperature
FROM {_GOOD_LINES}"""

SENSOR_UNION_SOURCES_SQL = f"""
SELECT 'readings' AS source, seq AS source_id, sensor_id, epoch_s, temperature FROM sensor_readings
UNION ALL
SELECT 'lines', line_no, f0, f1::BIGINT, f2::DOUBLE FROM {_GOOD_LINES}"""

SENSOR_RUNNING_MAX_SQL = f"""SELECT seq, sensor_id,
  first_value(epoch_s) OVER (PARTITION BY sensor_id ORDER BY seq) AS first_epoch_s,
  max(temperature) OVER (PARTITION BY sensor_id ORDER BY seq ROWS UNBOUNDED PRECEDING) AS max_temperature
FROM {_V}"""

SENSOR_RUNNING_MIN_SQL = f"""SELECT seq, sensor_id, epoch_s,
  min(temperature) OVER (PARTITION BY sensor_id ORDER BY seq ROWS UNBOUNDED PRECEDING) AS min_temperature
FROM {_V}"""

SENSOR_RETRACT_COUNT_AVG_SQL = f"""WITH w AS (SELECT seq, sensor_id,
  row_number() OVER (PARTITION BY sensor_id ORDER BY seq) AS k,
  sum(temperature::DECIMAL(38,10)) OVER (PARTITION BY sensor_id ORDER BY seq ROWS UNBOUNDED PRECEDING) AS s,
  temperature::DECIMAL(38,10) AS v FROM {_V})
SELECT seq, true AS is_add, sensor_id, k AS reading_count, (s / k)::DOUBLE AS avg_temperature FROM w
UNION ALL
SELECT seq, false, sensor_id, k - 1, ((s - v) / (k - 1))::DOUBLE FROM w WHERE k > 1"""

SENSOR_COUNT_AVG_SQL = f"""SELECT sensor_id, count(*) AS reading_count, avg(temperature) AS avg_temperature
FROM {_V} GROUP BY sensor_id"""

SENSOR_RUNNING_COUNT_SQL = f"""SELECT seq, sensor_id,
  row_number() OVER (PARTITION BY sensor_id ORDER BY seq) AS running_count FROM {_R}"""

SENSOR_FILTER_BY_ID_SQL = f"SELECT seq, sensor_id AS id, temperature FROM {_R} WHERE sensor_id = 'sensor_1'"

SENSOR_CONNECT_WARNINGS_SQL = f"""SELECT seq, sensor_id,
  CASE WHEN temperature > 30 THEN temperature END AS temperature,
  CASE WHEN temperature > 30 THEN 'warning' ELSE 'healthy' END AS status FROM {_V}"""

TEMPERATURE_LEVEL_UDF_SQL = f"""SELECT seq, sensor_id, temperature,
  CASE WHEN temperature IS NULL OR isnan(temperature) THEN NULL
       WHEN temperature > 30 THEN 'high' ELSE 'low' END AS level FROM {_R}"""

SENSOR_LEVEL_SPLIT_SQL = f"""SELECT seq, CASE WHEN temperature > 30 THEN 'high' ELSE 'low' END AS level,
  sensor_id, epoch_s, temperature FROM {_V}"""

SENSOR_SIDE_OUTPUT_MERGE_SQL = f"""SELECT seq, CASE WHEN temperature > 30
  THEN 'SensorReading{{id=''' || sensor_id || ''', timestamp=' || epoch_s || ', temperature=' || temperature::VARCHAR || '}}'
  ELSE '(' || sensor_id || ',' || epoch_s || ',' || temperature::VARCHAR || ')' END AS line FROM {_V}"""

SENSOR_ROWTIME_TABLE_SQL = f"""SELECT seq, sensor_id AS id, epoch_s AS ts, temperature AS temp,
  make_timestamp(epoch_s * 1000000) AS rt FROM {_R}"""

SENSOR_JUMP_ALERTS_SQL = f"""SELECT seq, sensor_id, previous_temperature, temperature FROM (
  SELECT *, lag(temperature) OVER (PARTITION BY sensor_id ORDER BY seq) AS previous_temperature FROM {_V})
WHERE abs(temperature - previous_temperature) > 10"""

SENSOR_TIMER_ECHO_SQL = """SELECT DISTINCT sensor_id, arrival_ts + INTERVAL 5 SECOND AS fire_ts FROM sensor_readings"""

_LOWEST = """SELECT sensor_id, make_timestamp(ws * 1000) AS window_start, seq, epoch_s, temperature FROM (
  SELECT *, row_number() OVER (PARTITION BY sensor_id, ws ORDER BY temperature, seq) AS rn FROM ({src}))
WHERE rn = 1"""

SENSOR_TUMBLING_MIN_SQL = _LOWEST.format(src=f"SELECT * FROM {_WM} WHERE wm IS NULL OR wm < ws + 10000 - 1")
SENSOR_MIN_WITH_LATENESS_SQL = _LOWEST.format(
    src=f"SELECT * FROM {_WM} WHERE wm IS NULL OR wm < ws + 10000 - 1 + 60000")
SENSOR_LATE_READINGS_SQL = f"""SELECT seq, sensor_id, epoch_s, temperature, wm AS wm_ms FROM {_WM}
WHERE wm >= ws + 10000 - 1 + 60000"""
SENSOR_TUMBLING_COUNT_AVG_SQL = f"""SELECT sensor_id, make_timestamp((ws + 10000) * 1000) AS window_end,
  count(*) AS reading_count, avg(temperature) AS avg_temperature
FROM {_WM} WHERE wm IS NULL OR wm < ws + 10000 - 1 GROUP BY sensor_id, ws"""

SENSOR_OVER_ROWS_AVG_SQL = f"""SELECT seq, sensor_id, epoch_s,
  count(*) OVER w AS row_count, avg(temperature) OVER w AS avg_temperature
FROM {_WM} WHERE wm IS NULL OR t > wm
WINDOW w AS (PARTITION BY sensor_id ORDER BY epoch_s, seq ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)"""

SENSOR_SESSIONS_SQL = f"""WITH d AS (SELECT sensor_id, epoch_s * 1000 AS t, count(*) AS n FROM {_R} GROUP BY ALL),
s AS (SELECT *, CASE WHEN lag(t) OVER (PARTITION BY sensor_id ORDER BY t) IS NULL
               OR t - lag(t) OVER (PARTITION BY sensor_id ORDER BY t) > 50 THEN 1 ELSE 0 END AS st FROM d),
g AS (SELECT *, sum(st) OVER (PARTITION BY sensor_id ORDER BY t ROWS UNBOUNDED PRECEDING) AS sid FROM s)
SELECT sensor_id, make_timestamp(min(t) * 1000) AS session_start, make_timestamp((max(t) + 50) * 1000) AS session_end,
  sum(n)::BIGINT AS reading_count FROM g GROUP BY sensor_id, sid"""

_CLOCK = f"(SELECT *, epoch_us(arrival_ts) AS us FROM {{src}})"

SENSOR_PROCESSING_TIME_MIN_SQL = f"""SELECT sensor_id, make_timestamp(w) AS window_start, seq, epoch_s, temperature FROM (
  SELECT *, us - us % 5000 AS w, row_number() OVER (PARTITION BY sensor_id, us - us % 5000 ORDER BY temperature, seq) AS rn
  FROM {_CLOCK.format(src=_V)}) WHERE rn = 1"""

SENSOR_PROCESSING_TIME_SUM_SQL = f"""SELECT sensor_id, make_timestamp(us - us % 5000000) AS window_start,
  min(seq) AS first_seq, arg_min(epoch_s, seq) AS epoch_s, sum(temperature) AS temperature_sum
FROM {_CLOCK.format(src=_V)} GROUP BY sensor_id, us - us % 5000000"""

SENSOR_WINDOW_READING_COUNTS_SQL = f"""SELECT sensor_id, (us - us % 5000000 + 5000000) // 1000 AS window_end_ms,
  count(*) AS reading_count FROM {_CLOCK.format(src=_R)} GROUP BY ALL"""

SENSOR_SLIDING_MIN_SQL = f"""SELECT sensor_id, make_timestamp(w * 10000) AS window_start, seq, temperature FROM (
  SELECT *, row_number() OVER (PARTITION BY sensor_id, w ORDER BY temperature, seq) AS rn FROM (
    SELECT *, us // 10000 - j AS w FROM {_CLOCK.format(src=_V)}, range(0, 5) AS r(j))) WHERE rn = 1"""

_BLOCKS = f"""(SELECT *, (row_number() OVER (PARTITION BY sensor_id ORDER BY seq) - 1) // 5 AS block FROM {_V})"""

SENSOR_COUNT_WINDOW_MIN_SQL = f"""SELECT sensor_id, block, arg_min(seq, (temperature, seq)) AS seq,
  arg_min(epoch_s, (temperature, seq)) AS epoch_s, min(temperature) AS temperature
FROM {_BLOCKS} GROUP BY sensor_id, block HAVING count(*) = 5"""

SENSOR_COUNT_WINDOW_AVG_SQL = f"""SELECT sensor_id, block, avg(temperature) AS avg_temperature
FROM {_BLOCKS} GROUP BY sensor_id, block HAVING count(*) = 5"""

SENSOR_LATEST_BY_KEY_SQL = """SELECT sensor_id, arg_max(temperature, seq)::VARCHAR AS temperature_text, max(seq) AS last_seq
FROM sensor_readings WHERE temperature IS NOT NULL AND NOT isnan(temperature) GROUP BY sensor_id"""

SENSOR_TOPIC_PAYLOAD_SQL = f"""SELECT seq, 'SensorReading{{id=''' || sensor_id || ''', timestamp=' || epoch_s
  || ', temperature=' || coalesce(CASE WHEN isnan(temperature) THEN 'NaN' ELSE temperature::VARCHAR END, 'null') || '}}' AS value
FROM {_R}"""

SENSOR_CSV_EXPORT_SQL = f"""SELECT seq, sensor_id || ',' || epoch_s || ',' || temperature::VARCHAR AS line
FROM {_V} WHERE sensor_id = 'sensor_3'"""

REPLICATE_TO_SHARDS_SQL = f"""SELECT seq, i::INTEGER AS shard, sensor_id, temperature FROM {_R}, range(0, 4) AS r(i)"""

PARTITION_BY_SENSOR_SUFFIX_SQL = f"""SELECT seq, sensor_id,
  CASE WHEN regexp_full_match(string_split(sensor_id, '_')[-1], '[0-9]+')
       THEN (string_split(sensor_id, '_')[-1]::HUGEINT % 4)::INTEGER END AS partition FROM {_R}"""
