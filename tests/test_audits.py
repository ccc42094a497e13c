"""Reports and audits: orders, receipts, histories, retention, conversion,
kilns, refused input and edit outcomes. All rows written here are made up."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from eventide.operators import logs, tables
from eventide.plans import applogs, clickstream, kilns, payments, quarantine, students


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_orders_are_paid_in_time_late_or_never(spark):
    log = spark.createDataFrame(
        [(1, "create", 100), (1, "pay", 1000), (2, "create", 100), (2, "pay", 1001), (3, "create", 100), (3, "PAY", 101),
         (4, "pay", 5), (5, "create", 100), (5, "pay", 50), (6, "cancel", 1)], "order_id long, action string, epoch_s long")
    assert rows(payments.order_payments(log).select("order_id", "status")) == [
        (1, "paid"), (2, "late"), (3, "unpaid"), (4, "no_create"), (5, "paid")]


def test_records_without_transaction_match_nothing(spark):
    schema = "record_no long, tx_id string"
    pays = spark.createDataFrame([(1, "a"), (2, "a"), (3, ""), (4, None), (5, "A")], schema)
    receipts = spark.createDataFrame([(9, "a"), (8, "a"), (7, ""), (6, None)], schema)
    got = payments.match_records(pays, receipts).drop("tx_id")
    assert rows(got.where("match_count > 0")) == [("payment", 1, 2, 8), ("payment", 2, 2, 8),
                                                  ("receipt", 8, 2, 1), ("receipt", 9, 2, 1)]
    assert got.where("match_count = 0 AND match_no IS NULL").count() == 5


def test_retention_counts_each_device_once_a_day(spark):
    day = 86_400_000

    def start(mid, d, quote='"'):
        return ('{"en":"start","mid":%s,"t":%s%d%s}' % (mid, quote, 1_704_067_200_000 + d * day, quote),)

    bodies = [start('"m"', 2), start('"m"', 0), start('"m"', 0), start('"n"', 0), start("5", 0), start('""', 0),
              start('"o"', 0, quote=""), (start('"p"', 0)[0] + "}",)]
    first = dt.date(2024, 1, 1)
    got = applogs.retention(logs.device_starts(spark.createDataFrame(bodies, "body string")))
    assert rows(got) == [(first, 0, 2), (first, 2, 1)]


def test_only_purchases_after_a_view_convert(spark):
    clicks = spark.createDataFrame(
        [(1, 7, "pv", 10), (1, 7, "buy", 10), (2, 7, "buy", 5), (2, 7, "pv", 6), (3, 7, "PV", 1), (4, 8, "buy", 1),
         (4, None, "pv", 1)], "user_id long, category_id int, behavior string, ts long")
    got = clickstream.conversion_by_category(clicks).orderBy("category_id")
    assert [tuple(r) for r in got.collect()] == [(7, 2, 2, 1, 0.5), (8, 0, 1, 0, None)]


def test_jumps_count_over_midnight_and_skip_broken_readings(spark):
    readings = spark.createDataFrame(
        [(1, "k", 86_399, 20.0), (2, "k", 86_399, float("nan")), (3, "k", 86_400, 30.5), (3, "k", 86_400, 30.5),
         (4, "k", 86_401, 20.5), (5, "k", 86_402, None), (6, "k", 86_402, float("inf"))],
        "seq long, sensor_id string, epoch_s long, temperature double")
    assert rows(kilns.daily_report(readings)) == [
        ("k", dt.date(1970, 1, 1), 1, 20.0, 20.0, 20.0, 0, None),
        ("k", dt.date(1970, 1, 2), 2, 20.5, 30.5, 25.5, 1, 10.5)]


def test_outcomes_follow_the_table_before_each_edit(spark):
    edits = spark.createDataFrame(
        [(i, "new", a) for i, a in enumerate(["insert", " INSERT", "delete", "update", "insert", "merge"])]
        + [(9, "old", "update"), (10, "old", "delete"), (11, "old", "delete")], "edit_id long, user_id string, action string")
    table = spark.createDataFrame([("old",)], "user_id string")
    got = tables.edit_outcomes(table, edits, "user_id", "edit_id")
    assert [r["outcome"] for r in got.orderBy("edit_id").collect()] == [
        "inserted", "duplicate", "deleted", "not_found", "inserted", "ignored", "updated", "deleted", "not_found"]
    assert {r[0]: r[1] for r in tables.outcome_counts(got).collect()}["deleted"] == 2


def test_edit_outcomes_explain_the_size_of_the_edited_table(spark, sf001):
    n = {r[0]: r[1] for r in tables.outcome_counts(students.student_edit_outcomes(spark, sf001)).collect()}
    assert students.students(spark, sf001).count() + n["inserted"] - n["deleted"] == \
        students.student_edits_apply(spark, sf001).count()


def test_refused_records_are_counted_by_reason(spark, sf001):
    refused = quarantine.input_quarantine(spark, sf001)
    counts = quarantine.refused_counts(refused)
    assert counts.agg(F.sum("record_count")).first()[0] == refused.count() > 0


def test_event_elements_keep_their_json_form(spark):
    body = '1704067200000|{"cm":{},"et":["x",null,{"en":"a","b":1.5},2,"{}"]}'
    accepted, _ = applogs.accepted_event_logs(spark.createDataFrame([(1, body)], "line_no long, body string"))
    want = ['"x"', "null", '{"en":"a","b":1.5}', "2", '"{}"']
    assert [r["event_json"] for r in logs.explode_events(accepted).orderBy("position").collect()] == want
    logs.register_explode_events(spark)
    logs.flatten_event_logs(accepted).createOrReplaceTempView("made_up_logs")
    by_sql = spark.sql("SELECT e.* FROM made_up_logs l, LATERAL explode_events(l.et) e ORDER BY position")
    assert [r["event_json"] for r in by_sql.collect()] == want
