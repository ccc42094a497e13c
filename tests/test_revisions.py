"""Rankings that late requests revise."""

import datetime as dt

from pyspark.sql import functions as F

from eventide.plans import clickstream
from tests.oracle import assert_same, spark_rows


def test_every_revision_equals_its_sql(spark, sf001):
    assert_same(clickstream.hot_pages_revisions(spark, sf001), sf001, clickstream.HOT_PAGES_REVISIONS_SQL)


def test_last_revision_is_the_final_ranking(spark, sf001):
    found = clickstream.hot_pages_revisions(spark, sf001)
    last = found.groupBy("window_end_ms").agg(F.max("revision").alias("revision"))
    columns = ["window_end_ms", "rank", "url", "request_count"]
    assert spark_rows(found.join(last, ["window_end_ms", "revision"]).select(columns)) == \
        spark_rows(clickstream.hot_pages_ranking(spark, sf001).select(columns))


def test_one_late_request(spark):
    # Made-up log lines: the fourth comes 40 s after the windows that end at 10:10:00 closed.
    times = [("10:09:58", "/a"), ("10:09:59", "/b"), ("10:10:40", "/a"), ("10:09:57", "/b"), ("10:30:00", "/c")]
    lines = spark.createDataFrame([(i, f"1.1.1.1 - - 01/01/2024:{at} +0000 GET {url}") for i, (at, url) in enumerate(times)],
                                  "line_no long, line string")
    end = int(dt.datetime(2024, 1, 1, 10, 10, tzinfo=dt.timezone.utc).timestamp() * 1000)
    found = clickstream.page_revisions(lines).where(F.col("window_end_ms") == end).drop("window_end_ms")
    assert sorted(tuple(r) for r in found.collect()) == [(0, 2, 1, "/a", 1), (0, 2, 2, "/b", 1), (1, 3, 1, "/b", 2), (1, 3, 2, "/a", 1)]
