"""Cleaning, routing, flattening and exploding of mobile-app JSON logs.

Two body formats share one stream: *start logs* are one flat JSON object;
*event logs* are a 13-digit server time in milliseconds, a pipe, and a JSON
object ``{"cm": {...common fields}, "ap": ..., "et": [events]}``. All steps are
column expressions, so one log job is a single shuffle-free stage that runs
the same on a table and on a stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.functions.text import java_split, java_trim, json_single_value
from eventide.functions.time import MS_PER_DAY, epoch_ms_to_utc_date
from eventide.operators.scan import Scan, prefix_scan

START_TOPIC = "topic_start"
EVENT_TOPIC = "topic_event"

# Common fields of an event log, read from its "cm" object.
COMMON_KEYS = ["ln", "sv", "os", "g", "mid", "nw", "l", "vc", "hw", "ar", "uid", "t", "la",
               "md", "vn", "ba", "sr"]

_EVENT_PAYLOAD = "cm map<string,string>, et string"

# The elements of a JSON array as JSON text. Read as texts, they are that
# already, but for texts, which lose their quotes, and null.
_ELEMENT_TEXTS = """transform(
  arrays_zip(from_json({et}, 'array<string>'), coalesce(from_json({et}, 'array<variant>'), from_json('[]', 'array<variant>'))),
  e -> CASE WHEN e.`0` IS NULL THEN 'null' WHEN schema_of_variant(e.`1`) = 'STRING' THEN to_json(e.`1`) ELSE e.`0` END)"""


def is_start_log(body: Column) -> Column:
    """Start logs are recognised by the text ``start`` anywhere in the body."""
    return body.contains("start")


def start_log_ok(body: Column) -> Column:
    t = java_trim(body)
    return t.startswith("{") & t.endswith("}")


def event_parts(body: Column) -> Column:
    return java_split(body, "|")


def event_log_ok(body: Column) -> Column:
    """Exactly two pipe parts: 13 digits (untrimmed), then text in braces (trimmed)."""
    parts = event_parts(body)
    payload = java_trim(F.get(parts, 1))
    return ((F.size(parts) == 2) & F.get(parts, 0).rlike(r"\A[0-9]{13}\z")
            & payload.startswith("{") & payload.endswith("}"))


def route_topic(body: Column) -> Column:
    return F.when(is_start_log(body), F.lit(START_TOPIC)).otherwise(F.lit(EVENT_TOPIC))


def clean_reason(body: Column) -> Column:
    """Null for kept bodies, else why the body was rejected."""
    return (F.when(body == "", F.lit("empty"))
            .when(is_start_log(body) & ~start_log_ok(body), F.lit("bad_start_log"))
            .when(~is_start_log(body) & ~event_log_ok(body), F.lit("bad_event_log")))


def clean_and_route(logs: DataFrame, body: str = "body") -> DataFrame:
    """Every body with its topic and rejection reason (null when kept)."""
    b = F.col(body)
    return logs.withColumn("topic", route_topic(b)).withColumn("reason", clean_reason(b))


def event_logs(logs: DataFrame, body: str = "body") -> DataFrame:
    """Event logs whose payload is one JSON object, with ``st`` (server time
    text), ``payload`` and ``reason`` (null when accepted)."""
    b = F.col(body)
    parts = event_parts(b)
    payload = java_trim(F.get(parts, 1))
    reason = (F.when(is_start_log(b), F.lit("start_log"))
              .when(~event_log_ok(b), F.lit("bad_event_log"))
              .when(~json_single_value(payload), F.lit("bad_json")))
    return logs.select("*", java_trim(F.get(parts, 0)).alias("st"), payload.alias("payload"),
                       reason.alias("reason"))


def device_starts(logs: DataFrame, body: str = "body") -> DataFrame:
    """(mid, day) of every start log that is one JSON object with a device
    ``mid`` and a 13-digit time ``t``, both texts."""
    text = java_trim(F.col(body))
    starts = logs.where(is_start_log(F.col(body)) & start_log_ok(F.col(body)) & json_single_value(text))
    fields = starts.select(F.from_json(text, "mid variant, t variant").alias("f"))

    def as_text(name: str) -> Column:
        v = F.col("f")[name]
        return F.when(F.schema_of_variant(v) == "STRING", F.try_variant_get(v, "$", "string"))

    return (fields.select(as_text("mid").alias("mid"), as_text("t").alias("t"))
            .where((F.col("mid") != "") & F.col("t").rlike(r"\A[0-9]{13}\z"))
            .select("mid", epoch_ms_to_utc_date(F.col("t").cast("long")).alias("day")))


def flatten_event_logs(accepted: DataFrame) -> DataFrame:
    """One row per event log: server time, common fields and the event array
    as JSON text, with empty text for anything missing."""
    p = F.from_json(F.col("payload"), _EVENT_PAYLOAD)
    cols = [F.coalesce(F.element_at(p["cm"], F.lit(k)), F.lit("")).alias(k) for k in COMMON_KEYS]
    return accepted.select("*", *cols, F.coalesce(p["et"], F.lit("")).alias("et"),
                           F.lit("").alias("ap"))


def explode_events(accepted: DataFrame) -> DataFrame:
    """One row per element of the event array: its position, ``en`` and JSON."""
    p = F.from_json(F.col("payload"), _EVENT_PAYLOAD)
    events = F.expr(_ELEMENT_TEXTS.format(et=f"from_json(payload, '{_EVENT_PAYLOAD}').et"))
    with_common = accepted.select(
        "*", F.coalesce(F.element_at(p["cm"], F.lit("mid")), F.lit("")).alias("mid"),
        F.coalesce(F.element_at(p["cm"], F.lit("uid")), F.lit("")).alias("uid"),
        F.posexplode(events).alias("position", "event_json"))
    return with_common.withColumn("event_name", F.get_json_object("event_json", "$.en")) \
        .withColumn("position", F.col("position").cast("int"))


def warehouse_rows(accepted: DataFrame) -> DataFrame:
    """Exploded events with server time and the UTC day used as partition."""
    ev = explode_events(accepted)
    ms = F.col("st").cast("long")
    return ev.select("line_no", "position", "mid", "uid", F.timestamp_millis(ms).alias("server_time"),
                     "event_name", "event_json", epoch_ms_to_utc_date(ms).alias("dt"))


# Table function form of the explode step, callable from SQL through LATERAL.
EXPLODE_EVENTS_FUNCTION = f"""
CREATE OR REPLACE TEMPORARY FUNCTION explode_events(et STRING)
RETURNS TABLE (position INT, event_name STRING, event_json STRING)
RETURN SELECT CAST(pos AS INT), get_json_object(col, '$.en'), col
       FROM (SELECT posexplode({_ELEMENT_TEXTS.format(et="et")}))
"""


def register_explode_events(spark) -> None:
    spark.sql(EXPLODE_EVENTS_FUNCTION)


# --------------------------------------------------------------------------- page logs

def page_log_json(logs: DataFrame, body: str = "body") -> DataFrame:
    """Bodies that are exactly one JSON value, with ``ts_ms`` and ``log_date``.

    ``ts_ms`` is the top-level ``ts`` of an object body when it is an integer
    number or a text of digits only.
    """
    b = F.col(body)
    v = F.try_parse_json(b)
    ts_v = F.try_variant_get(v, "$.ts", "variant")
    kind = F.schema_of_variant(ts_v)
    as_text = F.try_variant_get(v, "$.ts", "string")
    int_kinds = ["BIGINT", "INT", "SMALLINT", "TINYINT"]
    from_variant = (F.when(kind.isin(*int_kinds), F.try_variant_get(v, "$.ts", "bigint"))
                    .when((kind == "STRING") & as_text.rlike(r"\A[0-9]+\z"), as_text.try_cast("long")))
    # Bodies the variant parser refuses (repeated keys) fall back to the text value.
    raw = F.get_json_object(b, "$.ts")
    is_object = java_trim(b).startswith("{")
    fallback = F.when(is_object & raw.rlike(r"\A[0-9]+\z"), raw.try_cast("long"))
    ts_ms = F.when(v.isNotNull(), from_variant).otherwise(fallback)
    kept = logs.where(json_single_value(b))
    return kept.select("*", ts_ms.alias("ts_ms")).withColumn(
        "log_date", epoch_ms_to_utc_date(F.col("ts_ms")))


def integer_ts(body: Column) -> Column:
    """Top-level ``ts`` only when it is an integer number (not text)."""
    v = F.try_parse_json(body)
    kind = F.schema_of_variant(F.try_variant_get(v, "$.ts", "variant"))
    return F.when(kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT"),
                  F.try_variant_get(v, "$.ts", "bigint"))


_PAGE_SCHEMA = ("common map<string,string>, page map<string,string>, displays array<string>")
_DISPLAY_SCHEMA = ("display_type string, item string, item_type string, `order` string, "
                   "pos_id string")


def page_objects(logs: DataFrame, body: str = "body") -> DataFrame:
    """Bodies that are one JSON object, with the parsed page-log fields."""
    b = F.col(body)
    obj = logs.where(json_single_value(b) & java_trim(b).startswith("{"))
    return obj.select("*", F.from_json(b, _PAGE_SCHEMA).alias("__p"), integer_ts(b).alias("ts_ms"))


def page_visits(logs: DataFrame) -> DataFrame:
    """``mid, page_id, views``: the visits of each device, with the page they start on and their number of page views.

    Equal bodies are one view. A view without an earlier page starts a visit, and the
    device's following views, by time and then line, belong to it. Device and page
    have to be texts. Views before a device's first visit are left out.
    """
    distinct = logs.groupBy("body").agg(F.min("line_no").alias("line_no"))
    parsed = distinct.where(json_single_value(F.col("body"))).select(
        "line_no", integer_ts(F.col("body")).alias("ts_ms"), F.try_parse_json("body").alias("v"))

    def field(path: str) -> Column:
        """The text at ``path``; null if there is something else."""
        is_text = F.schema_of_variant(F.try_variant_get("v", path, "variant")) == "STRING"
        return F.when(is_text, F.try_variant_get("v", path, "string"))

    came_from = F.try_variant_get("v", "$.page.last_page_id", "variant")
    starts = came_from.isNull() | F.is_variant_null(came_from)
    views = parsed.select("line_no", "ts_ms", field("$.common.mid").alias("mid"), field("$.page.page_id").alias("page_id"),
                          starts.alias("starts")).where("ts_ms is not null and mid is not null and page_id is not null")
    marked = views.withColumn("opened", F.when(F.col("starts"), F.struct("ts_ms", "line_no", "page_id")))
    placed = prefix_scan(marked, ["ts_ms", "line_no"], [Scan("visit", "max", "opened")], keys=["mid"], block_width=MS_PER_DAY)
    return placed.where("visit is not null").groupBy("mid", "visit").agg(F.count(F.lit(1)).alias("views")).select(
        "mid", F.col("visit.page_id").alias("page_id"), "views")


def explode_displays(objects: DataFrame) -> DataFrame:
    d = objects.select("line_no", F.element_at(F.col("__p.common"), F.lit("mid")).alias("mid"),
                       F.element_at(F.col("__p.page"), F.lit("page_id")).alias("page_id"),
                       "ts_ms", F.posexplode("__p.displays").alias("position", "__d"))
    e = F.from_json(F.col("__d"), _DISPLAY_SCHEMA)
    return d.select("line_no", F.col("position").cast("int"), "mid", "page_id",
                    e["display_type"].alias("display_type"), e["item"].alias("item"),
                    e["item_type"].alias("item_type"),
                    e["order"].try_cast("int").alias("display_order"),
                    e["pos_id"].try_cast("int").alias("pos_id"), "ts_ms")


def page_view_stats(objects: DataFrame) -> DataFrame:
    """Views, distinct devices and total viewing time per UTC day and page."""
    v = objects.where(F.col("ts_ms").isNotNull()).select(
        epoch_ms_to_utc_date(F.col("ts_ms")).alias("dt"),
        F.element_at(F.col("__p.page"), F.lit("page_id")).alias("page_id"),
        F.element_at(F.col("__p.common"), F.lit("mid")).alias("mid"),
        F.element_at(F.col("__p.page"), F.lit("during_time")).try_cast("long").alias("during"))
    return v.groupBy("dt", "page_id").agg(
        F.count(F.lit(1)).alias("views"),
        F.count_distinct("mid").alias("devices"),
        F.coalesce(F.sum("during"), F.lit(0)).cast("long").alias("during_ms"))
