"""One table of every raw record that the cleaning jobs refuse, so that bad
input can be counted, repaired and replayed. Each source is judged by the same
parser as in its cleaning job."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.text import json_single_value
from eventide.operators.dedupe import drop_copies
from eventide.operators.ingest import parse_access_log, parse_sensor_lines, validate_behavior
from eventide.operators.logs import clean_and_route
from eventide.plans.applogs import APP_LOG_CLEAN_ROUTE_SQL, PAGE_LOG_INGEST_SQL
from eventide.plans.clickstream import ACCESS_LOG_INGEST_SQL, BEHAVIOR_INGEST_SQL
from eventide.plans.sensors import SENSOR_INGEST_SQL
from eventide.sources.tables import read_table


def refused_records(sensor_lines: DataFrame, access_log_lines: DataFrame, app_log_lines: DataFrame,
                    page_log_lines: DataFrame, user_behavior: DataFrame) -> DataFrame:
    """(source, record_no, content, reason) of every refused record."""
    bad_json = F.when(~json_single_value(F.col("body")), F.lit("bad_json"))
    judged = {
        "sensor_lines": (parse_sensor_lines(sensor_lines), "line_no", F.col("line")),
        "access_log_lines": (parse_access_log(access_log_lines), "line_no", F.col("line")),
        "app_log_lines": (clean_and_route(app_log_lines), "line_no", F.col("body")),
        "page_log_lines": (page_log_lines.withColumn("reason", bad_json), "line_no", F.col("body")),
        "user_behavior": (validate_behavior(drop_copies(user_behavior, ["arrival_seq"])), "arrival_seq",
                          F.lit(None).cast("string")),
    }
    return reduce(DataFrame.unionByName, [
        rows.where(F.col("reason").isNotNull()).select(
            F.lit(source).alias("source"), F.col(number).alias("record_no"), content.alias("content"), "reason")
        for source, (rows, number, content) in judged.items()])


def refused_counts(refused: DataFrame) -> DataFrame:
    """Number of refused records per source and reason."""
    return refused.groupBy("source", "reason").agg(F.count(F.lit(1)).alias("record_count"))


def input_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = ("sensor_lines", "access_log_lines", "app_log_lines", "page_log_lines", "user_behavior")
    return refused_records(*(read_table(spark, data_dir, t) for t in tables))


# --------------------------------------------------------------------------- the same records in SQL, without reasons

INPUT_QUARANTINE_SQL = " UNION ALL ".join(
    f"SELECT '{table}' AS source, line_no AS record_no, {text} AS content FROM {table} "
    f"WHERE line_no NOT IN (SELECT line_no FROM ({accepted}))"
    for table, text, accepted in [
        ("sensor_lines", "line", SENSOR_INGEST_SQL), ("access_log_lines", "line", ACCESS_LOG_INGEST_SQL),
        ("app_log_lines", "body", APP_LOG_CLEAN_ROUTE_SQL), ("page_log_lines", "body", PAGE_LOG_INGEST_SQL)]
) + f""" UNION ALL SELECT DISTINCT 'user_behavior', arrival_seq, NULL FROM user_behavior
WHERE arrival_seq NOT IN (SELECT arrival_seq FROM ({BEHAVIOR_INGEST_SQL}))"""
