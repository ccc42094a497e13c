"""Jobs whose result depends on a sequential fold, checked against a plain
Python replay of the same rules over the collected input."""

import datetime as dt
import json
import os

import duckdb
import pytest
from eventide.plans import codes
from eventide.plans import sensors as s
from eventide.plans import students as st


def _folder(name):
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def _read(folder, table, order):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    return con.execute(f"SELECT DISTINCT * FROM '{folder}/{table}.parquet' ORDER BY {order}").fetchall()


def _us(t):
    return int(t.timestamp() * 1_000_000) if t.tzinfo else int(
        t.replace(tzinfo=dt.timezone.utc).timestamp() * 1_000_000)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_edit_log_replay(spark, name):
    d = _folder(name)
    table = {r[0]: r for r in _read(d, "students", "user_id")}
    for e in _read(d, "student_edits", "edit_id"):
        action, uid, row = e[2].strip(" \t").lower(), e[3], (e[3],) + tuple(e[4:])
        if action == "insert" and uid not in table:
            table[uid] = row
        elif action == "update" and uid in table:
            table[uid] = row
        elif action == "delete":
            table.pop(uid, None)
    got = {tuple(r) for r in st.student_edits_apply(spark, d).collect()}
    assert got == set(table.values())


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_send_quota_replay(spark, name):
    d = _folder(name)
    rows = _read(d, "code_events", "event_ts, event_id")
    state, want = {}, {}
    for event_id, phone, ts, action, _ in rows:
        if action != "send":
            continue
        t = _us(ts)
        start, count = state.get(phone, (None, 0))
        if start is None or t >= start + 86_400_000_000:
            start, count = t, 1
        else:
            count += 1
        state[phone] = (start, count)
        want[event_id] = count <= 3
    got = {r["event_id"]: r["allowed"] for r in codes.code_send_quota(spark, d).collect()}
    assert got == want


def test_quota_example(spark):
    # Made-up send requests at hours 23, 25, 26, 27 and 47.
    base = dt.datetime(2024, 3, 4)
    rows = [(i, "19000000000", base + dt.timedelta(hours=h), "send", "1")
            for i, h in enumerate([23, 25, 26, 27, 47])]
    df = spark.createDataFrame(rows, "event_id long, phone string, event_ts timestamp, action string, code string")
    from eventide.operators.stateful import quota_per_key
    got = sorted((r["event_id"], r["allowed"]) for r in quota_per_key(df, "phone", "event_ts", "event_id").collect())
    assert [a for _, a in got] == [True, True, True, False, True]


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_rising_alerts_replay(spark, name):
    d = _folder(name)
    rows = _read(d, "sensor_readings", "seq")
    state, fired = {}, set()
    for seq, sensor, _, temp, arrival in rows:
        if temp is None or temp != temp:
            continue
        c = _us(arrival)
        last, timer = state.get(sensor, (None, None))
        if timer is not None and timer <= c:
            fired.add((sensor, timer))
            timer = None
        if last is None or (temp > last and timer is None):
            timer = c + 5_000_000
        elif temp < last and timer is not None:
            timer = None
        state[sensor] = (temp, timer)
    for sensor, (_, timer) in state.items():
        if timer is not None:
            fired.add((sensor, timer))
    got = {(r["sensor_id"], _us(r["alert_ts"])) for r in s.sensor_rising_alerts(spark, d).collect()}
    assert got == fired


def test_rising_alert_examples(spark):
    from eventide.operators.stateful import rising_alerts
    base = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)

    def run(points):
        rows = [(i, "k", base + dt.timedelta(seconds=sec), float(v)) for i, (v, sec) in enumerate(points)]
        df = spark.createDataFrame(rows, "seq long, sensor_id string, arrival_ts timestamp, temperature double")
        out = rising_alerts(df, "sensor_id", "seq", "arrival_ts", "temperature").collect()
        return sorted((_us(r["alert_ts"]) - _us(base)) // 1_000_000 for r in out)

    assert run([(10, 0)]) == [5]
    assert run([(10, 0), (10, 2)]) == [5]
    assert run([(10, 0), (9, 2), (11, 3)]) == [8]
