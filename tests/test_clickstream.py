import pytest
from pyspark.sql import functions as F

from eventide.plans import clickstream as c
from tests.oracle import assert_same, duck_rows, spark_rows


@pytest.mark.parametrize("job,sql", [
    (c.hot_items_ranking, c.HOT_ITEMS_RANKING_SQL),
    (c.item_window_view_counts, c.ITEM_WINDOW_VIEW_COUNTS_SQL),
    (c.hot_items_report, c.HOT_ITEMS_REPORT_SQL),
    (c.behavior_ingest, c.BEHAVIOR_INGEST_SQL),
    (c.access_log_ingest, c.ACCESS_LOG_INGEST_SQL),
    (c.hot_pages_ranking, c.HOT_PAGES_RANKING_SQL),
    (c.hot_pages_late_requests, c.HOT_PAGES_LATE_REQUESTS_SQL),
])
def test_matches_sql_statement(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


def test_hourly_unique_visitors_within_five_percent(spark, sf001):
    got = {r[0]: r[1:] for r in spark_rows(c.hourly_unique_visitors_approx(spark, sf001))}
    want = {r[0]: r[1:] for r in duck_rows(sf001, c.HOURLY_UNIQUE_VISITORS_VIEWS_SQL)}
    assert got.keys() == want.keys()
    for hour, (approx, views) in got.items():
        exact, exact_views = want[hour]
        assert views == exact_views
        assert abs(approx - exact) <= 0.05 * exact


def test_single_view_fills_twelve_windows(spark):
    rows = spark.createDataFrame([(0, 1, 7, 1, "pv", 1_000_000)],
                                 "arrival_seq long, user_id long, item_id long, category_id int, "
                                 "behavior string, ts long")
    ranked = c.rank_items(c.item_view_counts(c.page_views(rows), drop_late=True))
    out = ranked.collect()
    assert len(out) == 12
    assert {(r["rank"], r["view_count"]) for r in out} == {(1, 1)}


def test_late_view_dropped_only_from_closed_windows(spark):
    # The third message arrives after a view at 1200 s closed every window ending by 1200 s.
    rows = spark.createDataFrame(
        [(0, 1, 7, 1, "pv", 100), (1, 1, 8, 1, "pv", 1200), (2, 1, 7, 1, "pv", 110),
         (2, 1, 7, 1, "pv", 110), (3, 1, 7, 1, "PV", 120), (4, 1, 7, 1, " pv", 130)],
        "arrival_seq long, user_id long, item_id long, category_id int, behavior string, ts long")
    counts = {(r["window_end_ms"], r["item_id"]): r["view_count"]
              for r in c.item_view_counts(c.page_views(rows), drop_late=True).collect()}
    assert counts[(300_000, 7)] == 1
    assert counts[(1_200_000, 7)] == 1
    assert counts[(1_500_000, 7)] == 2
    assert counts[(3_600_000, 7)] == 2
    assert (3_900_000, 7) not in counts


def test_asset_filter_is_case_sensitive(spark):
    # Made-up access-log lines for the test.
    lines = spark.createDataFrame([
        (0, "1.1.1.1 - - 01/01/2024:00:00:01 +0000 GET /a.css"),
        (1, "1.1.1.1 - - 01/01/2024:00:00:02 +0000 GET /a.css?v=1"),
        (2, "1.1.1.1 - - 01/01/2024:00:00:03 +0000 GET /a.CSS"),
        (3, "1.1.1.1 - - 01/01/2024:00:00:04 +0000 GET /a.json"),
        (4, "1.1.1.1 - - 01/01/2024:00:00:05 +0000 POST /a"),
        (5, "1.1.1.1 - - 32/01/2024:00:00:05 +0000 GET /b"),
        (6, "1.1.1.1 -  - 01/01/2024:00:00:05 +0000 GET /b"),
    ], "line_no long, line string")
    req = c.page_requests_with_watermark(lines)
    assert sorted(r["url"] for r in req.collect()) == ["/a.CSS", "/a.css?v=1", "/a.json"]
    good, bad = c.access_log_rows(lines)
    assert {r["line_no"]: r["reason"] for r in bad.collect()} == {5: "bad_time", 6: "bad_time"}


def test_strict_mode_fails_on_bad_line(spark):
    lines = spark.createDataFrame([(0, "garbage")], "line_no long, line string")
    good, _ = c.access_log_rows(lines, strict=True)
    with pytest.raises(Exception):
        good.collect()


def test_ranking_plan_limits_before_shuffle(spark, sf0001):
    plan = c.hot_items_ranking(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan
