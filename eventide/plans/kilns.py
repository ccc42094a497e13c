"""Kiln jobs over ``kiln_readings``: a daily report of temperatures and jumps, what happened
around each jump, and the range in which a kiln mostly runs."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.time import epoch_ms_to_utc_date, seconds_to_ms
from eventide.operators.custom import Aggregate, aggregate_by
from eventide.operators.dedupe import drop_copies
from eventide.operators.nearby import within_range
from eventide.operators.scan import Scan, prefix_scan
from eventide.sources.tables import read_table

# Change between consecutive readings that counts as a jump.
JUMP_THRESHOLD = 10.0
# Seconds before and after a jump that belong to its context.
CONTEXT_S = 3_600
# Width of the bands that a kiln's temperatures are sorted into.
BAND_WIDTH = 10


def finite_readings(readings: DataFrame) -> DataFrame:
    """Each reading once, without null, NaN and infinite temperatures."""
    t = F.col("temperature")
    finite = readings.where(~F.isnan(t) & (F.abs(t) < float("inf"))).select("seq", "sensor_id", "epoch_s", "temperature")
    return drop_copies(finite, ["seq"])


def with_previous(readings: DataFrame) -> DataFrame:
    """Readings with ``previous``, the temperature of the same sensor's reading before it by ``seq``."""
    return prefix_scan(finite_readings(readings), ["seq"], [Scan("previous", "prev", "temperature")], keys=["sensor_id"])


def daily_report(readings: DataFrame, threshold: float = JUMP_THRESHOLD) -> DataFrame:
    """Readings, temperature range and mean, and jumps per sensor and UTC day.

    A reading is compared with the sensor's previous one by ``seq``, also when
    that was on another day. Null, NaN and infinite temperatures are skipped
    before the comparison.
    """
    t = F.col("temperature")
    scanned = with_previous(readings)
    change = F.abs(t - F.col("previous"))
    return scanned.groupBy("sensor_id", epoch_ms_to_utc_date(seconds_to_ms(F.col("epoch_s"))).alias("day")).agg(
        F.count(F.lit(1)).alias("reading_count"),
        F.min(t).alias("min_temperature"), F.max(t).alias("max_temperature"), F.avg(t).alias("avg_temperature"),
        F.count_if(F.coalesce(change > threshold, F.lit(False))).alias("jump_count"),
        F.max(change).alias("max_change"))


def kiln_daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_report(read_table(spark, data_dir, "kiln_readings"))


def jump_context(readings: DataFrame, threshold: float = JUMP_THRESHOLD, reach_s: int = CONTEXT_S) -> DataFrame:
    """Each jump with all readings of its sensor at most ``reach_s`` seconds away, itself included."""
    jumps = with_previous(readings).where(F.abs(F.col("temperature") - F.col("previous")) > threshold).select(
        "sensor_id", F.col("seq").alias("jump_seq"), F.col("epoch_s").alias("jump_s"))
    return within_range(jumps, finite_readings(readings), "sensor_id", "jump_s", "epoch_s", reach_s).select(
        "jump_seq", "seq", "sensor_id", (F.col("epoch_s") - F.col("jump_s")).alias("offset_s"), "temperature")


def kiln_jump_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """What happened within an hour of every temperature jump."""
    return jump_context(read_table(spark, data_dir, "kiln_readings"))


def _counted(bands: Counter, temperature: float) -> Counter:
    bands[temperature // BAND_WIDTH * BAND_WIDTH] += 1
    return bands


def _fullest(bands: Counter) -> tuple[float, int, int]:
    start = min(bands, key=lambda band: (-bands[band], band))
    return start, bands[start], bands.total()


#: The temperature band with most readings (the lowest of equals), its readings, and all readings.
USUAL_BAND = Aggregate(Counter, _counted, lambda a, b: a + b, _fullest, "band_start double, band_count long, reading_count long")


def kiln_usual_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten-degree band in which each kiln mostly runs."""
    return aggregate_by(finite_readings(read_table(spark, data_dir, "kiln_readings")), ["sensor_id"], ["temperature"], USUAL_BAND)


# --------------------------------------------------------------------------- the same result in SQL

KILN_DAILY_REPORT_SQL = f"""WITH r AS (SELECT *, abs(temperature - lag(temperature) OVER (PARTITION BY sensor_id ORDER BY seq)) AS change
  FROM (SELECT DISTINCT seq, sensor_id, epoch_s, temperature FROM kiln_readings WHERE isfinite(temperature)))
SELECT sensor_id, make_timestamp(epoch_s * 1000000)::DATE AS day, count(*) AS reading_count,
  min(temperature) AS min_temperature, max(temperature) AS max_temperature, avg(temperature) AS avg_temperature,
  count(*) FILTER (change > {JUMP_THRESHOLD}) AS jump_count, max(change) AS max_change
FROM r GROUP BY ALL"""

KILN_JUMP_CONTEXT_SQL = f"""WITH r AS (SELECT DISTINCT seq, sensor_id, epoch_s, temperature FROM kiln_readings WHERE isfinite(temperature)),
j AS (SELECT * FROM (SELECT *, abs(temperature - lag(temperature) OVER (PARTITION BY sensor_id ORDER BY seq)) AS change FROM r)
  WHERE change > {JUMP_THRESHOLD})
SELECT j.seq AS jump_seq, r.seq, r.sensor_id, r.epoch_s - j.epoch_s AS offset_s, r.temperature
FROM j JOIN r ON r.sensor_id = j.sensor_id AND abs(r.epoch_s - j.epoch_s) <= {CONTEXT_S}"""

KILN_USUAL_TEMPERATURE_SQL = f"""WITH b AS (SELECT sensor_id, floor(temperature / {BAND_WIDTH}) * {BAND_WIDTH} AS band, count(*) AS n
  FROM (SELECT DISTINCT seq, sensor_id, epoch_s, temperature FROM kiln_readings WHERE isfinite(temperature)) GROUP BY ALL)
SELECT sensor_id, first(band ORDER BY n DESC, band) AS band_start, max(n)::BIGINT AS band_count, sum(n)::BIGINT AS reading_count
FROM b GROUP BY sensor_id"""
