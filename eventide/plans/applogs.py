"""App-log jobs: clean and route raw bodies, flatten and explode event logs,
load a date-partitioned event table and count events per day; land JSON
page-view logs by date and explode their product displays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.operators import logs as L
from eventide.sources.tables import read_table

FLATTEN_COLUMNS = ["line_no", "st", "mid", "uid", "vc", "vn", "l", "sr", "os", "ar", "md", "ba",
                   "sv", "g", "hw", "t", "nw", "ln", "la", "et", "ap"]


def app_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "app_log_lines")


def clean_route(logs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(kept bodies with their topic, rejected line_no + reason)."""
    tagged = L.clean_and_route(logs)
    kept = tagged.where(F.col("reason").isNull()).select("line_no", "body", "topic")
    rejected = tagged.where(F.col("reason").isNotNull()).select("line_no", "reason")
    return kept, rejected


def app_log_clean_route(spark: SparkSession, data_dir: str) -> DataFrame:
    kept, _ = clean_route(app_logs(spark, data_dir))
    return kept


def app_log_route_only(spark: SparkSession, data_dir: str) -> DataFrame:
    logs = app_logs(spark, data_dir)
    return logs.select("line_no", L.route_topic(F.col("body")).alias("topic"))


def accepted_event_logs(logs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(event logs with a JSON-object payload, rejected line_no + reason)."""
    ev = L.event_logs(logs)
    return (ev.where(F.col("reason").isNull()),
            ev.where(F.col("reason").isNotNull()).select("line_no", "reason"))


def event_log_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    acc, _ = accepted_event_logs(app_logs(spark, data_dir))
    return L.flatten_event_logs(acc).select(*FLATTEN_COLUMNS)


def event_log_explode(spark: SparkSession, data_dir: str) -> DataFrame:
    acc, _ = accepted_event_logs(app_logs(spark, data_dir))
    return L.explode_events(acc).select("line_no", "position", "event_name", "event_json")


def event_log_explode_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same explode through the SQL table function and LATERAL."""
    acc, _ = accepted_event_logs(app_logs(spark, data_dir))
    L.register_explode_events(spark)
    flat = L.flatten_event_logs(acc).select("line_no", "et")
    flat.createOrReplaceTempView("event_log_flat")
    return spark.sql("SELECT f.line_no, e.position, e.event_name, e.event_json "
                     "FROM event_log_flat f, LATERAL explode_events(f.et) e")


def app_event_warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    acc, _ = accepted_event_logs(app_logs(spark, data_dir))
    return L.warehouse_rows(acc)


def write_event_table(rows: DataFrame, path: str) -> None:
    """Write events partitioned by day; rerunning a day replaces only that day."""
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("dt").parquet(path))


def daily_event_counts(events: DataFrame) -> DataFrame:
    return events.groupBy("dt", "event_name").agg(
        F.count(F.lit(1)).alias("event_count"), F.count_distinct("mid").alias("device_count"))


def app_event_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_event_counts(app_event_warehouse_load(spark, data_dir))


def retention(starts: DataFrame) -> DataFrame:
    """Devices per first day and number of days later that they started again."""
    days = starts.distinct().withColumn("first_day", F.min("day").over(Window.partitionBy("mid")))
    return days.groupBy("first_day", F.date_diff("day", "first_day").alias("days_later")).agg(
        F.count(F.lit(1)).alias("devices"))


def device_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return retention(L.device_starts(app_logs(spark, data_dir)))


def page_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "page_log_lines")


def page_log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.page_log_json(page_logs(spark, data_dir)).select("line_no", "body", "ts_ms", "log_date")


def page_display_explode(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.explode_displays(L.page_objects(page_logs(spark, data_dir)))


def page_view_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.page_view_stats(L.page_objects(page_logs(spark, data_dir)))


def page_visit_bounces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per page on which visits start: visits, those that end there, all their views, and the share that ends there."""
    visits = L.page_visits(page_logs(spark, data_dir)).groupBy("page_id").agg(
        F.count(F.lit(1)).alias("visits"), F.count_if(F.col("views") == 1).alias("bounces"), F.sum("views").alias("views"))
    return visits.withColumn("bounce_rate", F.col("bounces") / F.col("visits"))


# --------------------------------------------------------------------------- the same results in SQL
# Independent DuckDB statements of the results above (DuckDB's JSON functions).

_TRIM = r"regexp_replace({x}, '^[\x{{00}}-\x{{20}}]+|[\x{{00}}-\x{{20}}]+$', '', 'g')"
_PARTS = "string_split(regexp_replace(body, '\\|+$', ''), '|')"

_EVENT_OK = f"""(NOT contains(body, 'start') AND body <> '' AND regexp_replace(body, '\\|+$', '') <> ''
  AND len({_PARTS}) = 2 AND regexp_full_match({_PARTS}[1], '[0-9]{{13}}')
  AND starts_with({_TRIM.format(x=_PARTS + '[2]')}, '{{') AND suffix({_TRIM.format(x=_PARTS + '[2]')}, '}}'))"""

APP_LOG_CLEAN_ROUTE_SQL = f"""SELECT line_no, body,
  CASE WHEN contains(body, 'start') THEN 'topic_start' ELSE 'topic_event' END AS topic
FROM app_log_lines WHERE body <> '' AND (
  (contains(body, 'start') AND starts_with({_TRIM.format(x='body')}, '{{') AND suffix({_TRIM.format(x='body')}, '}}'))
  OR {_EVENT_OK})"""

APP_LOG_ROUTE_ONLY_SQL = """SELECT line_no,
  CASE WHEN contains(body, 'start') THEN 'topic_start' ELSE 'topic_event' END AS topic FROM app_log_lines"""

_ACCEPTED = f"""(SELECT line_no, {_TRIM.format(x=_PARTS + '[1]')} AS st, {_TRIM.format(x=_PARTS + '[2]')} AS payload
  FROM app_log_lines WHERE {_EVENT_OK}
  AND json_valid({_TRIM.format(x=_PARTS + '[2]')}) AND json_type({_TRIM.format(x=_PARTS + '[2]')}) = 'OBJECT')"""

EVENT_LOG_FLATTEN_SQL = "SELECT line_no, st, " + ", ".join(
    f"coalesce(json_extract_string(payload, '$.cm.{k}'), '') AS {k}"
    for k in ["mid", "uid", "vc", "vn", "l", "sr", "os", "ar", "md", "ba", "sv", "g", "hw", "t",
              "nw", "ln", "la"]) + f""",
  coalesce(json_extract(payload, '$.et')::VARCHAR, '') AS et, '' AS ap FROM {_ACCEPTED}"""

_EXPLODED = f"""(SELECT line_no, st, payload, (generate_subscripts(arr, 1) - 1)::INTEGER AS position,
  unnest(arr) AS e FROM (SELECT *, json_extract(payload, '$.et')::JSON[] AS arr FROM {_ACCEPTED}
  WHERE json_type(payload, '$.et') = 'ARRAY'))"""

EVENT_LOG_EXPLODE_SQL = f"""SELECT line_no, position, json_extract_string(e, '$.en') AS event_name,
  e::VARCHAR AS event_json FROM {_EXPLODED}"""

APP_EVENT_WAREHOUSE_LOAD_SQL = f"""SELECT line_no, position,
  coalesce(json_extract_string(payload, '$.cm.mid'), '') AS mid,
  coalesce(json_extract_string(payload, '$.cm.uid'), '') AS uid,
  make_timestamp(st::BIGINT * 1000) AS server_time, json_extract_string(e, '$.en') AS event_name,
  e::VARCHAR AS event_json, (make_timestamp(st::BIGINT * 1000))::DATE AS dt FROM {_EXPLODED}"""

APP_EVENT_DAILY_COUNTS_SQL = f"""SELECT dt, event_name, count(*) AS event_count, count(DISTINCT mid) AS device_count
FROM ({APP_EVENT_WAREHOUSE_LOAD_SQL}) GROUP BY ALL"""

# A whole-body JSON check; DuckDB's json_valid rejects trailing junk and empty text.
_PAGE_KEPT = "(SELECT * FROM page_log_lines WHERE json_valid(body) AND trim(body) <> '')"

PAGE_LOG_INGEST_SQL = f"""SELECT line_no, body, ts_ms, make_timestamp(ts_ms * 1000)::DATE AS log_date FROM (
  SELECT line_no, body, CASE
    WHEN json_type(body) <> 'OBJECT' THEN NULL
    WHEN json_type(body, '$.ts') IN ('BIGINT', 'UBIGINT') THEN json_extract(body, '$.ts')::BIGINT
    WHEN json_type(body, '$.ts') = 'VARCHAR' AND regexp_full_match(json_extract_string(body, '$.ts'), '[0-9]+')
      THEN try_cast(json_extract_string(body, '$.ts') AS BIGINT) END AS ts_ms FROM {_PAGE_KEPT})"""

_PAGE_OBJECTS = f"""(SELECT line_no, body, CASE WHEN json_type(body, '$.ts') IN ('BIGINT', 'UBIGINT')
  THEN json_extract(body, '$.ts')::BIGINT END AS ts_ms FROM {_PAGE_KEPT} WHERE json_type(body) = 'OBJECT')"""

PAGE_DISPLAY_EXPLODE_SQL = f"""SELECT line_no, (generate_subscripts(arr, 1) - 1)::INTEGER AS position,
  json_extract_string(body, '$.common.mid') AS mid, json_extract_string(body, '$.page.page_id') AS page_id,
  json_extract_string(unnest(arr), '$.display_type') AS display_type,
  json_extract_string(unnest(arr), '$.item') AS item, json_extract_string(unnest(arr), '$.item_type') AS item_type,
  try_cast(json_extract_string(unnest(arr), '$.order') AS INTEGER) AS display_order,
  try_cast(json_extract_string(unnest(arr), '$.pos_id') AS INTEGER) AS pos_id, ts_ms
FROM (SELECT *, json_extract(body, '$.displays')::JSON[] AS arr FROM {_PAGE_OBJECTS}
      WHERE json_type(body, '$.displays') = 'ARRAY')"""

PAGE_VIEW_STATS_SQL = f"""SELECT make_timestamp(ts_ms * 1000)::DATE AS dt, json_extract_string(body, '$.page.page_id') AS page_id,
  count(*) AS views, count(DISTINCT json_extract_string(body, '$.common.mid')) AS devices,
  coalesce(sum(try_cast(json_extract_string(body, '$.page.during_time') AS BIGINT)), 0)::BIGINT AS during_ms
FROM {_PAGE_OBJECTS} WHERE ts_ms IS NOT NULL GROUP BY ALL"""

_START = _TRIM.format(x="body")
DEVICE_RETENTION_SQL = f"""WITH j AS (SELECT {_START} AS b FROM ({APP_LOG_CLEAN_ROUTE_SQL}) WHERE topic = 'topic_start' AND json_valid({_START})),
s AS (SELECT DISTINCT json_extract_string(b, '$.mid') AS mid, make_timestamp(json_extract_string(b, '$.t')::BIGINT * 1000)::DATE AS day
  FROM j WHERE json_type(b, '$.mid') = 'VARCHAR' AND json_extract_string(b, '$.mid') <> '' AND json_type(b, '$.t') = 'VARCHAR'
  AND regexp_full_match(json_extract_string(b, '$.t'), '[0-9]{{13}}')),
f AS (SELECT mid, day, min(day) OVER (PARTITION BY mid) AS first_day FROM s)
SELECT first_day, (day - first_day)::INTEGER AS days_later, count(*) AS devices FROM f GROUP BY ALL"""

PAGE_VISIT_BOUNCES_SQL = f"""WITH v AS (SELECT min(line_no) AS line_no, any_value(ts_ms) AS ts_ms,
    json_extract_string(body, '$.common.mid') AS mid, json_extract_string(body, '$.page.page_id') AS page_id,
    coalesce(json_type(body, '$.page.last_page_id'), 'NULL') = 'NULL' AS starts
  FROM {_PAGE_OBJECTS} WHERE ts_ms IS NOT NULL AND json_type(body, '$.common.mid') = 'VARCHAR'
  AND json_type(body, '$.page.page_id') = 'VARCHAR' GROUP BY body),
n AS (SELECT *, sum(starts::INT) OVER (PARTITION BY mid ORDER BY ts_ms, line_no) AS visit FROM v),
s AS (SELECT arg_min(page_id, (ts_ms, line_no)) AS page_id, count(*) AS views FROM n WHERE visit > 0 GROUP BY mid, visit)
SELECT page_id, count(*) AS visits, count(*) FILTER (views = 1) AS bounces, sum(views)::BIGINT AS views,
  count(*) FILTER (views = 1) / count(*) AS bounce_rate FROM s GROUP BY page_id"""
