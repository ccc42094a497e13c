import json
import os

import pytest
from pyspark.sql import functions as F

from eventide.operators.logs import route_topic

from eventide.plans import applogs as a
from tests.oracle import assert_same, duck_rows, spark_rows


def _canon(rows, json_cols):
    out = []
    for r in rows:
        r = list(r)
        for i in json_cols:
            if r[i] not in (None, ""):
                r[i] = json.dumps(json.loads(r[i]), sort_keys=True)
        out.append(tuple(r))
    return sorted(out, key=repr)


CASES = [
    (a.app_log_clean_route, a.APP_LOG_CLEAN_ROUTE_SQL, []),
    (a.app_log_route_only, a.APP_LOG_ROUTE_ONLY_SQL, []),
    (a.event_log_flatten, a.EVENT_LOG_FLATTEN_SQL, [19]),
    (a.event_log_explode, a.EVENT_LOG_EXPLODE_SQL, [3]),
    (a.event_log_explode_sql, a.EVENT_LOG_EXPLODE_SQL, [3]),
    (a.app_event_warehouse_load, a.APP_EVENT_WAREHOUSE_LOAD_SQL, [6]),
    (a.app_event_daily_counts, a.APP_EVENT_DAILY_COUNTS_SQL, []),
    (a.page_log_ingest, a.PAGE_LOG_INGEST_SQL, []),
    (a.page_display_explode, a.PAGE_DISPLAY_EXPLODE_SQL, []),
    (a.page_view_stats, a.PAGE_VIEW_STATS_SQL, []),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,json_cols", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_statement(spark, job, sql, json_cols, folder):
    d = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    if not json_cols:
        assert_same(job(spark, d), d, sql)
        return
    got = _canon(spark_rows(job(spark, d)), json_cols)
    want = _canon(duck_rows(d, sql), json_cols)
    assert len(got) == len(want)
    assert got == want


def test_edge_bodies(spark):
    # Made-up log bodies for the test.
    rows = spark.createDataFrame([
        (1, "1704067200000|{}"), (2, "1704067200000|{}|"), (3, "1704067200000 |{}"),
        (4, "170406720000|{}"), (5, '1704067200000|{"x":"restart"}'), (6, "{not json}"),
        (7, ""), (8, "1704067200000||{}"),
    ], "line_no long, body string")
    kept, rejected = a.clean_route(rows)
    assert sorted(r["line_no"] for r in kept.collect()) == [1, 2]
    routes = {r["line_no"]: r["topic"]
              for r in rows.select("line_no", route_topic(F.col("body")).alias("topic")).collect()}
    assert routes[5] == "topic_start" and routes[1] == "topic_event"
    assert {r["line_no"] for r in rejected.collect()} == {3, 4, 5, 6, 7, 8}
