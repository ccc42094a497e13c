"""The shop's daily board: traffic, devices, buyers and orders side by side, from the raw logs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.time import epoch_ms_to_utc_date, seconds_to_ms
from eventide.operators import logs as L
from eventide.plans import applogs
from eventide.plans.payments import ORDER_PAYMENT_TIMEOUTS_SQL, order_payments
from eventide.sources.tables import read_table

FIGURES = ["page_views", "page_devices", "app_devices", "buyers", "orders", "unpaid_orders"]


def daily_board(views: DataFrame, starts: DataFrame, clicks: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per UTC day with any figure above 0.

    Takes parsed page logs (``page_objects``), app starts (``mid, day``), raw clicks, and
    orders with ``created_s`` and ``status``. Each log is reduced to its days before they are put together.
    """
    def per_day(rows: DataFrame, day: Column, **figures: Column) -> DataFrame:
        return rows.groupBy(day.alias("day")).agg(*(F.coalesce(figures[f], F.lit(0)).alias(f) if f in figures else F.lit(0).alias(f)
                                                     for f in FIGURES)).where("day is not null")

    def of_seconds(column: str) -> Column:
        return epoch_ms_to_utc_date(seconds_to_ms(F.col(column)))

    parts = [
        per_day(views, epoch_ms_to_utc_date(F.col("ts_ms")), page_views=F.count(F.lit(1)),
                page_devices=F.count_distinct(F.element_at(F.col("__p.common"), F.lit("mid")))),
        per_day(starts, F.col("day"), app_devices=F.count_distinct("mid")),
        per_day(clicks.where(F.col("behavior") == "buy"), of_seconds("ts"), buyers=F.count_distinct("user_id")),
        per_day(orders, of_seconds("created_s"), orders=F.count(F.lit(1)), unpaid_orders=F.count_if(F.col("status") == "unpaid")),
    ]
    return reduce(DataFrame.unionByName, parts).groupBy("day").agg(*(F.sum(f).alias(f) for f in FIGURES))


def shop_daily_board(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_board(
        L.page_objects(applogs.page_logs(spark, data_dir)), L.device_starts(applogs.app_logs(spark, data_dir)),
        read_table(spark, data_dir, "user_behavior"), order_payments(read_table(spark, data_dir, "order_log")))


# --------------------------------------------------------------------------- the same result in SQL

SHOP_DAILY_BOARD_SQL = f"""WITH p AS (SELECT dt AS day, sum(views) AS page_views FROM ({applogs.PAGE_VIEW_STATS_SQL}) GROUP BY dt),
d AS (SELECT make_timestamp(ts_ms * 1000)::DATE AS day, count(DISTINCT json_extract_string(body, '$.common.mid')) AS page_devices
  FROM {applogs._PAGE_OBJECTS} WHERE ts_ms IS NOT NULL GROUP BY 1),
a AS (SELECT first_day + days_later AS day, sum(devices) AS app_devices FROM ({applogs.DEVICE_RETENTION_SQL}) GROUP BY 1),
b AS (SELECT make_timestamp(ts * 1000000)::DATE AS day, count(DISTINCT user_id) AS buyers FROM user_behavior WHERE behavior = 'buy' GROUP BY 1),
o AS (SELECT make_timestamp(created_s * 1000000)::DATE AS day, count(*) AS orders, count(*) FILTER (status = 'unpaid') AS unpaid_orders
  FROM ({ORDER_PAYMENT_TIMEOUTS_SQL}) WHERE created_s IS NOT NULL GROUP BY 1)
SELECT day, coalesce(page_views, 0)::BIGINT AS page_views, coalesce(page_devices, 0) AS page_devices,
  coalesce(app_devices, 0)::BIGINT AS app_devices, coalesce(buyers, 0) AS buyers, coalesce(orders, 0) AS orders,
  coalesce(unpaid_orders, 0) AS unpaid_orders
FROM p FULL JOIN d USING (day) FULL JOIN a USING (day) FULL JOIN b USING (day) FULL JOIN o USING (day)"""
