"""Clickstream jobs: item and page rankings over sliding event-time windows.

Item ranking: click messages (``user_behavior``) are de-duplicated by arrival
sequence, page views (behavior exactly ``pv``) are counted per item in 60-minute
windows sliding by 5 minutes, and the 5 most viewed items of each window are
kept. Event time advances with the views in arrival order; a view whose window
has already closed (an earlier view reached the window end) is dropped from
that window, as the streaming job does.

Page ranking: raw access-log lines are parsed, ``GET`` requests for non-asset
URLs are counted per URL in 10-minute windows sliding by 5 seconds, with a
1-second watermark delay and 60 seconds of allowed lateness, and the top 3 URLs
of each window are kept. Requests too late for all their windows form a side
output.

The batch plans compute the watermark each row meets with a two-level prefix
scan (see ``eventide.operators.scan``) and count each row only in the window
range it is on time for, aggregating per pane before expanding windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions.time import utc_text
from eventide.operators.dedupe import drop_copies
from eventide.operators.ingest import parse_access_log, split_quarantine, validate_behavior
from eventide.operators.ranking import ranking_report, revised_top_n, top_n
from eventide.operators.scan import Scan, prefix_scan, watermark_before
from eventide.operators.windows import sliding_range_counts
from eventide.operators.visits import visits_with_progress
from eventide.session import stored
from eventide.sources.tables import read_table

# Item ranking: window size and slide in seconds, ranks kept.
ITEM_WINDOW_S = 3600
ITEM_SLIDE_S = 300
ITEM_TOP_N = 5

# Page ranking: window, slide, watermark delay and allowed lateness in ms, ranks kept.
PAGE_WINDOW_MS = 600_000
PAGE_SLIDE_MS = 5_000
PAGE_DELAY_MS = 1_000
PAGE_LATENESS_MS = 60_000
PAGE_TOP_N = 3

# Seconds without a click that end a visit.
VISIT_GAP_S = 3_600
# Binary logarithm of a visitor sketch's size; 14 gives a standard error below 1 %.
SKETCH_LOG_SIZE = 14

# URL endings of static assets, which are not page requests (case-sensitive).
ASSET_SUFFIXES = [".css", ".js", ".png", ".ico"]


# --------------------------------------------------------------------------- items

def page_views(user_behavior: DataFrame) -> DataFrame:
    """Distinct view messages: (arrival_seq, item_id, ts)."""
    pv = user_behavior.where(F.col("behavior") == "pv").select("arrival_seq", "item_id", "ts")
    return drop_copies(pv, ["arrival_seq"])


def item_view_counts(views: DataFrame, drop_late: bool, window_s: int = ITEM_WINDOW_S,
                     slide_s: int = ITEM_SLIDE_S) -> DataFrame:
    """(window_end_ms, item_id, view_count) for every sliding window.

    With ``drop_late`` a view only counts in windows whose end lies after the
    largest ts of all earlier views (in arrival order).
    """
    per = window_s // slide_s
    pane = F.floor(F.col("ts") / slide_s)
    first_end = pane + 1
    if drop_late:
        views = prefix_scan(views, ["arrival_seq"], [Scan("prior_max_ts", "max_before", "ts")])
        first_end = F.greatest(first_end, F.floor(F.col("prior_max_ts") / slide_s) + 1)
    counts = sliding_range_counts(views, "item_id", first_end, pane + per,
                                  end_col="end_idx", count_col="view_count")
    return counts.select((F.col("end_idx") * (slide_s * 1000)).alias("window_end_ms"),
                         "item_id", "view_count")


def rank_items(counts: DataFrame, n: int = ITEM_TOP_N) -> DataFrame:
    ranked = top_n(counts, ["window_end_ms"],
                   [F.col("view_count").desc(), F.col("item_id").asc()], n)
    return ranked.select("window_end_ms", F.col("rank").cast("int"), "item_id", "view_count")


def hot_items_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 5 items per 60-minute window sliding by 5 minutes, late views dropped."""
    views = page_views(read_table(spark, data_dir, "user_behavior"))
    return rank_items(item_view_counts(views, drop_late=True))


def item_window_view_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-item view counts of every window, with no view dropped as late."""
    views = page_views(read_table(spark, data_dir, "user_behavior"))
    return item_view_counts(views, drop_late=False)


def items_report(ranked: DataFrame) -> DataFrame:
    line = F.concat(F.lit("top"), F.col("rank").cast("string"), F.lit(": item_id="),
                    F.col("item_id").cast("string"), F.lit(" count="),
                    F.col("view_count").cast("string"))
    header = F.concat(F.lit("window end: "), utc_text(F.col("window_end_ms")))
    return ranking_report(ranked, "window_end_ms", "rank", line, header)


def hot_items_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One text report per window: header, then one line per ranked item."""
    return items_report(hot_items_ranking(spark, data_dir))


def behavior_rows(user_behavior: DataFrame, strict: bool = False) -> tuple[DataFrame, DataFrame]:
    """(clean typed behavior rows, quarantined arrival_seq + reason)."""
    parsed = validate_behavior(drop_copies(user_behavior, ["arrival_seq"]))
    return split_quarantine(parsed, "arrival_seq",
                            ["arrival_seq", "user_id", "item_id", "category_id", "behavior",
                             "event_time"], strict=strict)


def behavior_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean click messages, one per arrival sequence."""
    good, _ = behavior_rows(read_table(spark, data_dir, "user_behavior"))
    return good


def conversion_by_category(user_behavior: DataFrame) -> DataFrame:
    """Viewers, buyers and viewers who bought later, per category. Only each
    user's first view and last purchase matter, so copies and order do not."""
    rows = user_behavior.where(F.col("category_id").isNotNull() & F.col("behavior").isin("pv", "buy"))
    users = rows.groupBy("category_id", "user_id").agg(
        F.min(F.when(F.col("behavior") == "pv", F.col("ts"))).alias("first_view"),
        F.max(F.when(F.col("behavior") == "buy", F.col("ts"))).alias("last_buy"))
    totals = users.groupBy("category_id").agg(
        F.count("first_view").alias("viewers"), F.count("last_buy").alias("buyers"),
        F.count_if(F.coalesce(F.col("last_buy") >= F.col("first_view"), F.lit(False))).alias("converted"))
    return totals.withColumn("rate", F.try_divide("converted", "viewers"))


def category_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    return conversion_by_category(read_table(spark, data_dir, "user_behavior"))


def hourly_unique_visitors(user_behavior: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct viewers per hour (HyperLogLog++) and exact view counts."""
    views = drop_copies(
        user_behavior.where(F.col("behavior") == "pv").select("arrival_seq", "user_id", "ts"),
        ["arrival_seq"])
    hour = F.timestamp_seconds(F.floor(F.col("ts") / 3600) * 3600)
    return (views.groupBy(hour.alias("hour_start"))
                 .agg(F.approx_count_distinct("user_id", rsd).cast("long").alias("approx_users"),
                      F.count(F.lit(1)).alias("views")))


def hourly_summaries(user_behavior: DataFrame) -> DataFrame:
    """Per hour, the exact number of views and a sketch of the viewing users that other hours' sketches can be merged with."""
    views = drop_copies(user_behavior.where(F.col("behavior") == "pv").select("arrival_seq", "user_id", "ts"), ["arrival_seq"])
    return views.groupBy(F.floor(F.col("ts") / 3600).alias("hour")).agg(
        F.hll_sketch_agg("user_id", F.lit(SKETCH_LOG_SIZE)).alias("users"), F.count(F.lit(1)).alias("views"))


def visitor_rollup(summaries: DataFrame) -> DataFrame:
    """Distinct viewing users, estimated, and views per UTC day and per week from Monday, from hourly summaries alone."""
    day = F.date_from_unix_date(F.floor(F.col("hour") / 24).cast("int"))
    periods = F.array(F.struct(F.lit("day").alias("period"), day.alias("period_start")),
                      F.struct(F.lit("week").alias("period"), F.trunc(day, "week").alias("period_start")))
    return summaries.select(F.inline(periods), "users", "views").groupBy("period", "period_start").agg(
        F.hll_sketch_estimate(F.hll_union_agg("users")).alias("approx_users"), F.sum("views").alias("views"))


def visitor_rollup_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily and weekly visitors, built from stored hourly summaries without reading the clicks again."""
    return visitor_rollup(stored(hourly_summaries(read_table(spark, data_dir, "user_behavior")), "hourly-visitors"))


def session_funnel(user_behavior: DataFrame, gap_s: int = VISIT_GAP_S) -> DataFrame:
    """One row per visit of a user with the furthest stage between view, cart and purchase."""
    clicks = drop_copies(user_behavior.where(F.col("behavior").isin("pv", "cart", "fav", "buy"))
                         .select("arrival_seq", "user_id", "behavior", "ts"), ["arrival_seq"])
    visits = visits_with_progress(clicks, "user_id", "ts", "arrival_seq", "behavior", ["pv", "cart", "buy"], gap_s)
    stage = F.element_at(F.array(*map(F.lit, ["none", "view", "cart", "buy"])), F.col("reached") + 1)
    return visits.select(F.col("user").alias("user_id"), F.timestamp_seconds("first").alias("visit_start"),
                         F.timestamp_seconds("last").alias("visit_end"), F.col("n").alias("clicks"), stage.alias("stage"))


def click_session_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each visit got from view over cart to purchase."""
    return session_funnel(read_table(spark, data_dir, "user_behavior"))


def hourly_unique_visitors_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return hourly_unique_visitors(read_table(spark, data_dir, "user_behavior"))


# --------------------------------------------------------------------------- pages

def access_log_rows(lines: DataFrame, strict: bool = False) -> tuple[DataFrame, DataFrame]:
    """(typed request rows, quarantined line_no + reason)."""
    return split_quarantine(parse_access_log(lines), "line_no",
                            ["line_no", "ip", "user_id", "ts", "method", "url"], strict=strict)


def access_log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    good, _ = access_log_rows(read_table(spark, data_dir, "access_log_lines"))
    return good


def is_page_request(method, url):
    not_asset = None
    for s in ASSET_SUFFIXES:
        cond = ~url.endswith(s)
        not_asset = cond if not_asset is None else (not_asset & cond)
    return (method == "GET") & not_asset


def lines_with_watermark(lines: DataFrame) -> DataFrame:
    """Parsed lines with ``event_ms`` and ``wm_ms``, the watermark that each one met."""
    good, _ = access_log_rows(lines)
    return watermark_before(good.withColumn("event_ms", F.unix_millis("ts")), "line_no", "event_ms", PAGE_DELAY_MS)


def page_requests_with_watermark(lines: DataFrame) -> DataFrame:
    """Parsed lines with the watermark each met (all parsed lines move it),
    restricted to page requests, with window-end indexes in slide units:
    ``first_end`` .. ``last_end`` is the range the request is still counted in."""
    req = lines_with_watermark(lines).where(is_page_request(F.col("method"), F.col("url")))
    pane = F.floor(F.col("event_ms") / PAGE_SLIDE_MS)
    per = PAGE_WINDOW_MS // PAGE_SLIDE_MS
    # Counted in the window ending at e while wm < e - 1 + lateness.
    open_from = F.floor((F.col("wm_ms") - (PAGE_LATENESS_MS - 1)) / PAGE_SLIDE_MS) + 1
    return req.select("line_no", "ip", "user_id", "event_ms", "url", "wm_ms",
                      F.greatest(pane + 1, open_from).alias("first_end"),
                      (pane + per).alias("last_end"))


def hot_pages_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 3 URLs per 10-minute window sliding by 5 s, with lateness revisions applied."""
    req = page_requests_with_watermark(read_table(spark, data_dir, "access_log_lines"))
    counts = sliding_range_counts(req, "url", F.col("first_end"), F.col("last_end"),
                                  end_col="end_idx", count_col="request_count")
    counts = counts.select((F.col("end_idx") * PAGE_SLIDE_MS).alias("window_end_ms"),
                           "url", "request_count")
    ranked = top_n(counts, ["window_end_ms"],
                   [F.col("request_count").desc(), F.col("url").asc()], PAGE_TOP_N)
    return ranked.select("window_end_ms", F.col("rank").cast("int"), "url", "request_count")


def closing_lines(timed: DataFrame, windows: DataFrame) -> DataFrame:
    """``end_idx, line_no``: the line whose event time moved the watermark past each window's end, null if none did."""
    moves = timed.where(F.col("wm_ms").isNull() | (F.col("event_ms") - PAGE_DELAY_MS > F.col("wm_ms"))).select(
        (PAGE_DELAY_MS - F.col("event_ms")).alias("earlier"), F.lit(None).cast("long").alias("end_idx"), F.col("line_no").alias("moved_by"))
    ends = windows.select((1 - F.col("end_idx") * PAGE_SLIDE_MS).alias("earlier"), "end_idx", F.lit(None).cast("long").alias("moved_by"))
    # From late to early, the last move before a window's end is the first one that reached it.
    placed = moves.unionByName(ends).withColumn("is_end", F.col("end_idx").isNotNull())
    found = prefix_scan(placed, ["earlier", "is_end"], [Scan("line_no", "last_before", "moved_by")])
    return found.where("is_end").select("end_idx", "line_no")


def page_revisions(lines: DataFrame) -> DataFrame:
    """Every ranking of each window: the first when the watermark passes its end, then one for each late request."""
    req = page_requests_with_watermark(lines)
    closed = F.coalesce(F.floor((F.col("wm_ms") + 1) / PAGE_SLIDE_MS), F.lit(0))
    pane = F.floor(F.col("event_ms") / PAGE_SLIDE_MS)
    counts = sliding_range_counts(req, "url", F.greatest(pane + 1, closed + 1), F.col("last_end"), end_col="end_idx", count_col="on_time")
    late = req.withColumn("to_end", F.least("last_end", closed)).where("first_end <= to_end") \
        .select("line_no", "url", F.explode(F.sequence("first_end", "to_end")).alias("end_idx"))
    earlier = Window.partitionBy("end_idx", "url").orderBy("line_no")
    changes = late.withColumn("more", F.row_number().over(earlier)).join(counts, ["end_idx", "url"], "left").select(
        "end_idx", "line_no", "url", (F.coalesce("on_time", F.lit(0)) + F.col("more")).alias("request_count"))
    first = top_n(counts.withColumnRenamed("on_time", "request_count"), ["end_idx"], [F.col("request_count").desc(), F.col("url")], PAGE_TOP_N)
    fired = first.join(closing_lines(lines_with_watermark(lines), first.select("end_idx").distinct()), "end_idx").withColumn("revision", F.lit(0))
    revised = revised_top_n(first, changes, "end_idx", "url", "request_count", "line_no", PAGE_TOP_N)
    return fired.unionByName(revised).select(
        (F.col("end_idx") * PAGE_SLIDE_MS).alias("window_end_ms"), "revision", "line_no", F.col("rank").cast("int").alias("rank"),
        "url", "request_count")


def hot_pages_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """All rankings of the 10-minute windows in the order in which they are printed.

    ``revision`` 0 is the ranking printed when the watermark passes the window's end
    (``line_no``: the line that moved it; null if the log ends before), and every late
    request (``line_no``) that still counts gives one revision more. A window that only
    has late requests begins with revision 1.
    """
    return page_revisions(read_table(spark, data_dir, "access_log_lines"))


def hot_pages_late_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests too late for every window they belong to."""
    req = page_requests_with_watermark(read_table(spark, data_dir, "access_log_lines"))
    return (req.where(F.col("first_end") > F.col("last_end"))
               .select("line_no", "ip", "user_id", "event_ms", "url"))


# --------------------------------------------------------------------------- the same results in SQL
# Independent statements of the results above, in DuckDB SQL over tables
# registered under their names; the tests compare the jobs with them.

HOT_ITEMS_RANKING_SQL = """
WITH v AS (SELECT DISTINCT arrival_seq, item_id, ts FROM user_behavior WHERE behavior = 'pv'),
w AS (SELECT item_id, ts, max(ts) OVER (ORDER BY arrival_seq
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pmax FROM v),
x AS (SELECT item_id, (floor(ts / 300)::BIGINT + i) * 300 AS end_s, pmax
      FROM w, range(1, 13) AS r(i)),
c AS (SELECT end_s * 1000 AS window_end_ms, item_id, count(*) AS view_count FROM x
      WHERE pmax IS NULL OR pmax < end_s GROUP BY ALL)
SELECT window_end_ms, rank::INTEGER AS rank, item_id, view_count FROM (
  SELECT *, row_number() OVER (PARTITION BY window_end_ms ORDER BY view_count DESC, item_id) AS rank
  FROM c) WHERE rank <= 5
"""

ITEM_WINDOW_VIEW_COUNTS_SQL = """
WITH v AS (SELECT DISTINCT arrival_seq, item_id, ts FROM user_behavior WHERE behavior = 'pv')
SELECT (floor(ts / 300)::BIGINT + i) * 300000 AS window_end_ms, item_id, count(*) AS view_count
FROM v, range(1, 13) AS r(i) GROUP BY ALL
"""

HOT_ITEMS_REPORT_SQL = """
WITH r AS (""" + HOT_ITEMS_RANKING_SQL + """)
SELECT window_end_ms,
  'window end: ' || strftime(make_timestamp(window_end_ms * 1000), '%Y-%m-%d %H:%M:%S') || chr(10) ||
  string_agg('top' || rank || ': item_id=' || item_id || ' count=' || view_count, chr(10) ORDER BY rank)
    AS report,
  count(*)::INTEGER AS item_lines
FROM r GROUP BY window_end_ms
"""

BEHAVIOR_INGEST_SQL = """
SELECT DISTINCT arrival_seq, user_id, item_id, category_id, behavior, make_timestamp(ts * 1000000) AS event_time
FROM user_behavior WHERE behavior IN ('pv', 'cart', 'fav', 'buy') AND category_id IS NOT NULL
"""

ACCESS_LOG_INGEST_SQL = """
WITH f AS (SELECT line_no, string_split(line, ' ') AS p FROM access_log_lines),
t AS (SELECT line_no, p, try_strptime(p[4], '%d/%m/%Y:%H:%M:%S') AS ts FROM f WHERE len(p) >= 7)
SELECT line_no, p[1] AS ip, p[2] AS user_id, ts, p[6] AS method, p[7] AS url
FROM t WHERE ts IS NOT NULL AND regexp_full_match(p[4], '[0-9]{2}/[0-9]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}')
"""

_PAGE_REQUESTS_SQL = """
WITH f AS (SELECT line_no, string_split(line, ' ') AS p FROM access_log_lines),
t AS (SELECT line_no, p, try_strptime(p[4], '%d/%m/%Y:%H:%M:%S') AS ts FROM f WHERE len(p) >= 7),
k AS (SELECT line_no, p[1] AS ip, p[2] AS user_id, p[6] AS method, p[7] AS url,
             epoch_ms(ts) AS t FROM t
      WHERE ts IS NOT NULL AND regexp_full_match(p[4], '[0-9]{2}/[0-9]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}')),
w AS (SELECT *, max(t) OVER (ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 1000 AS wm
      FROM k),
q AS (SELECT * FROM w WHERE method = 'GET' AND NOT (suffix(url, '.css') OR suffix(url, '.js')
      OR suffix(url, '.png') OR suffix(url, '.ico')))
"""

HOT_PAGES_RANKING_SQL = _PAGE_REQUESTS_SQL + """,
x AS (SELECT url, (floor(t / 5000)::BIGINT + i) * 5000 AS e, wm FROM q, range(1, 121) AS r(i)),
c AS (SELECT e AS window_end_ms, url, count(*) AS request_count FROM x
      WHERE wm IS NULL OR wm < e - 1 + 60000 GROUP BY ALL)
SELECT window_end_ms, rank::INTEGER AS rank, url, request_count FROM (
  SELECT *, row_number() OVER (PARTITION BY window_end_ms ORDER BY request_count DESC, url COLLATE "C") AS rank
  FROM c) WHERE rank <= 3
"""

HOT_PAGES_REVISIONS_SQL = _PAGE_REQUESTS_SQL + """,
x AS (SELECT line_no, url, (floor(t / 5000)::BIGINT + i) * 5000 AS e, wm FROM q, range(1, 121) AS r(i)),
late AS (SELECT e, line_no, row_number() OVER (PARTITION BY e ORDER BY line_no) AS revision FROM x
  WHERE wm >= e - 1 AND wm < e - 1 + 60000),
fired AS (SELECT e, 0 AS revision, -1 AS upto, (SELECT min(line_no) FROM k WHERE k.t - 1000 >= y.e - 1) AS line_no
  FROM (SELECT DISTINCT e FROM x WHERE wm IS NULL OR wm < e - 1) AS y
  UNION ALL SELECT e, revision, line_no, line_no FROM late),
c AS (SELECT f.e, f.revision, f.line_no, x.url, count(*) AS n FROM fired AS f JOIN x ON x.e = f.e
  AND (x.wm IS NULL OR x.wm < x.e - 1 OR (x.wm < x.e - 1 + 60000 AND x.line_no <= f.upto)) GROUP BY ALL)
SELECT e AS window_end_ms, revision::INTEGER AS revision, line_no, rank::INTEGER AS rank, url, n AS request_count FROM (
  SELECT *, row_number() OVER (PARTITION BY e, revision ORDER BY n DESC, url COLLATE "C") AS rank FROM c) WHERE rank <= 3
"""

HOT_PAGES_LATE_REQUESTS_SQL = _PAGE_REQUESTS_SQL + """
SELECT line_no, ip, user_id, t AS event_ms, url FROM q
WHERE wm >= floor(t / 5000)::BIGINT * 5000 + 600000 - 1 + 60000
"""

HOURLY_UNIQUE_VISITORS_VIEWS_SQL = """
SELECT make_timestamp((floor(ts / 3600)::BIGINT * 3600) * 1000000) AS hour_start,
       count(DISTINCT user_id) AS approx_users, count(DISTINCT arrival_seq) AS views
FROM user_behavior WHERE behavior = 'pv' GROUP BY 1
"""

VISITOR_ROLLUP_SQL = """
WITH v AS (SELECT DISTINCT arrival_seq, user_id, make_timestamp(ts * 1000000)::DATE AS day FROM user_behavior WHERE behavior = 'pv')
SELECT 'day' AS period, day AS period_start, count(DISTINCT user_id) AS approx_users, count(*) AS views FROM v GROUP BY day
UNION ALL SELECT 'week', date_trunc('week', day)::DATE, count(DISTINCT user_id), count(*) FROM v GROUP BY 2
"""

CLICK_SESSION_FUNNEL_SQL = """
WITH c AS (SELECT DISTINCT arrival_seq, user_id, behavior, ts FROM user_behavior WHERE behavior IN ('pv', 'cart', 'fav', 'buy')),
g AS (SELECT *, row_number() OVER w AS n, coalesce(ts - lag(ts) OVER w > 3600, true) AS opens FROM c
  WINDOW w AS (PARTITION BY user_id ORDER BY ts, arrival_seq)),
s AS (SELECT *, sum(opens::INT) OVER (PARTITION BY user_id ORDER BY n) AS visit FROM g),
p AS (SELECT *, min(n) FILTER (behavior = 'pv') OVER (PARTITION BY user_id, visit) AS pv FROM s),
q AS (SELECT *, min(n) FILTER (behavior = 'cart' AND n > pv) OVER (PARTITION BY user_id, visit) AS cart FROM p)
SELECT user_id, make_timestamp(min(ts) * 1000000) AS visit_start, make_timestamp(max(ts) * 1000000) AS visit_end, count(*) AS clicks,
  CASE WHEN count(*) FILTER (behavior = 'buy' AND n > cart) > 0 THEN 'buy' WHEN any_value(cart) IS NOT NULL THEN 'cart'
       WHEN any_value(pv) IS NOT NULL THEN 'view' ELSE 'none' END AS stage
FROM q GROUP BY user_id, visit
"""

CATEGORY_CONVERSION_SQL = """
WITH u AS (SELECT category_id, user_id, min(ts) FILTER (behavior = 'pv') AS v, max(ts) FILTER (behavior = 'buy') AS b
  FROM user_behavior WHERE category_id IS NOT NULL AND behavior IN ('pv', 'buy') GROUP BY ALL)
SELECT category_id, count(v) AS viewers, count(b) AS buyers, count(*) FILTER (b >= v) AS converted,
  count(*) FILTER (b >= v) / nullif(count(v), 0) AS rate FROM u GROUP BY category_id
"""
