"""Verification-code jobs over ``code_events``: a send quota per phone and the
check of attempts against the latest issued code."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.scan import Scan, prefix_scan
from eventide.operators.stateful import quota_per_key
from eventide.sources.tables import read_table

# Sends allowed per period, and the period in seconds.
SEND_LIMIT = 3
SEND_PERIOD_S = 86_400
# Seconds a code stays valid after it was sent.
CODE_TTL_S = 120


def code_send_quota(spark: SparkSession, data_dir: str) -> DataFrame:
    sends = read_table(spark, data_dir, "code_events").where(F.col("action") == "send")
    out = quota_per_key(sends, "phone", "event_ts", "event_id", SEND_LIMIT, SEND_PERIOD_S)
    return out.select("event_id", "phone", "event_ts", "allowed")


def verify_codes(events: DataFrame, ttl_s: int = CODE_TTL_S, block_s: int = 86_400) -> DataFrame:
    """Each attempt against its phone's latest earlier send (an as-of match).

    The latest send is the last non-null send of the phone before the attempt
    in (time, id) order, found with a two-level prefix scan rather than a
    window over all of a phone's events.
    """
    e = events.withColumn("ts_us", F.unix_micros("event_ts")).withColumn(
        "__send", F.when(F.col("action") == "send", F.struct(F.col("ts_us").alias("at"),
                                                             F.col("code").alias("code"))))
    scanned = prefix_scan(e, ["ts_us", "event_id"], [Scan("issued", "last_before", "__send")],
                          keys=["phone"], block_of=F.floor(F.col("ts_us") / F.lit(block_s * 1_000_000)))
    attempts = scanned.where(F.col("action") == "verify")
    live = F.col("issued").isNotNull() & (F.col("ts_us") < F.col("issued.at") + ttl_s * 1_000_000)
    status = (F.when(~live, F.lit("no_live_code"))
              .when(F.coalesce(F.col("code") == F.col("issued.code"), F.lit(False)), F.lit("match"))
              .otherwise(F.lit("mismatch")))
    return attempts.select("event_id", "phone", "event_ts", status.alias("status"))


def code_verify(spark: SparkSession, data_dir: str) -> DataFrame:
    return verify_codes(read_table(spark, data_dir, "code_events"))


CODE_VERIFY_SQL = """SELECT event_id, phone, event_ts, CASE
  WHEN s_at IS NULL OR epoch_us(event_ts) >= epoch_us(s_at) + 120000000 THEN 'no_live_code'
  WHEN code = s_code THEN 'match' ELSE 'mismatch' END AS status
FROM (SELECT *,
  last_value(CASE WHEN action = 'send' THEN event_ts END IGNORE NULLS) OVER w AS s_at,
  last_value(CASE WHEN action = 'send' THEN {'c': code} END IGNORE NULLS) OVER w AS s_struct
  FROM code_events WINDOW w AS (PARTITION BY phone ORDER BY event_ts, event_id
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
  CROSS JOIN LATERAL (SELECT s_struct.c AS s_code)
WHERE action = 'verify'"""
