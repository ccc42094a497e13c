"""Order and payment jobs over ``order_log`` and ``receipt_log``: which orders
are paid in time, and which payments and receipts lack their counterpart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.dedupe import drop_copies
from eventide.operators.nearby import within_range
from eventide.sources.tables import read_table

# Seconds an order may stay unpaid.
PAY_LIMIT_S = 900
# Seconds between a payment and a receipt that belongs to it.
RECEIPT_LIMIT_S = 30


def order_status(created_s: Column, paid_s: Column, limit_s: int = PAY_LIMIT_S) -> Column:
    return (F.when(created_s.isNull(), "no_create").when(paid_s.isNull(), "unpaid")
            .when(paid_s <= created_s + limit_s, "paid").otherwise("late"))


def order_payments(order_log: DataFrame, limit_s: int = PAY_LIMIT_S) -> DataFrame:
    """One row per order: first creation, first payment and status. Minima
    ignore arrival order and redelivered rows, so nothing is de-duplicated."""
    def first(action: str) -> Column:
        return F.min(F.when(F.col("action") == action, F.col("epoch_s")))

    orders = (order_log.where(F.col("action").isin("create", "pay")).groupBy("order_id")
              .agg(first("create").alias("created_s"), first("pay").alias("paid_s")))
    return orders.withColumn("status", order_status(F.col("created_s"), F.col("paid_s"), limit_s))


def order_payment_timeouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders paid within 15 minutes, paid late, never paid, or paid without a creation."""
    return order_payments(read_table(spark, data_dir, "order_log"))


def match_records(payments: DataFrame, receipts: DataFrame) -> DataFrame:
    """Every payment and receipt (``record_no``, ``tx_id``) with the number of
    records of the other side that share its transaction, and the smallest.

    Both sides are counted per transaction before the join, so a transaction
    shared by many records never multiplies them.
    """
    records = (payments.select(F.lit("payment").alias("source"), "record_no", "tx_id")
               .unionByName(receipts.select(F.lit("receipt").alias("source"), "record_no", "tx_id")))

    # Records without a transaction match nothing; their number spreads them over the join's tasks.
    named = F.col("tx_id") != ""
    left = records.select("*", F.when(named, F.col("tx_id")).alias("__tx"),
                          F.when(named, F.lit(0)).otherwise(F.col("record_no")).alias("__spread"))

    def side(source: str, value: Column) -> Column:
        return F.when(F.col("source") == source, value)

    totals = records.where(named).groupBy(F.col("tx_id").alias("__tx")).agg(
        F.count(side("payment", F.lit(1))).alias("__payments"),
        F.count(side("receipt", F.lit(1))).alias("__receipts"),
        F.min(side("payment", F.col("record_no"))).alias("__payment_no"),
        F.min(side("receipt", F.col("record_no"))).alias("__receipt_no"),
    ).withColumn("__spread", F.lit(0).cast("long"))
    is_payment = F.col("source") == "payment"
    count = F.when(is_payment, F.col("__receipts")).otherwise(F.col("__payments"))
    first = F.when(is_payment, F.col("__receipt_no")).otherwise(F.col("__payment_no"))
    return left.join(totals, ["__tx", "__spread"], "left").select(
        "source", "record_no", "tx_id", F.coalesce(count, F.lit(0)).alias("match_count"),
        first.alias("match_no"))


def payment_receipt_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments reconciled with the receipts of the payment channels, and the reverse."""
    pays = read_table(spark, data_dir, "order_log").where(F.col("action") == "pay")
    pays = drop_copies(pays.select(F.col("log_no").alias("record_no"), "tx_id"), ["record_no"])
    receipts = read_table(spark, data_dir, "receipt_log").select(F.col("receipt_no").alias("record_no"), "tx_id")
    return match_records(pays, receipts)


def partners_in_time(payments: DataFrame, receipts: DataFrame, limit_s: int = RECEIPT_LIMIT_S) -> DataFrame:
    """Pairs of a payment and a receipt of its transaction at most ``limit_s`` apart, and every record without a partner.

    Takes ``log_no, tx_id, paid_s`` and ``receipt_no, tx_id, received_s``. Null and empty transactions have no partners.
    """
    named = F.col("tx_id") != ""
    pairs = within_range(payments.where(named), receipts.where(named), "tx_id", "paid_s", "received_s", limit_s)
    columns = ["log_no", "receipt_no", "tx_id", (F.col("received_s") - F.col("paid_s")).alias("delay_s")]
    alone = (payments.join(pairs.select("log_no"), "log_no", "left_anti").withColumns({"receipt_no": F.lit(None), "received_s": F.lit(None)})
             .unionByName(receipts.join(pairs.select("receipt_no"), "receipt_no", "left_anti")
                          .withColumns({"log_no": F.lit(None), "paid_s": F.lit(None)})))
    return pairs.select(*columns).unionByName(alone.select(*columns))


def payments_of(order_log: DataFrame) -> DataFrame:
    return order_log.where(F.col("action") == "pay").select("log_no", "tx_id", F.col("epoch_s").alias("paid_s"))


def receipts_of(receipt_log: DataFrame) -> DataFrame:
    return receipt_log.select("receipt_no", "tx_id", F.col("epoch_s").alias("received_s"))


def payment_receipt_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments with the receipts stamped within 30 seconds of them, and the payments and receipts left alone."""
    return partners_in_time(drop_copies(payments_of(read_table(spark, data_dir, "order_log")), ["log_no"]),
                            receipts_of(read_table(spark, data_dir, "receipt_log")))


# --------------------------------------------------------------------------- the same results in SQL

ORDER_PAYMENT_TIMEOUTS_SQL = f"""SELECT order_id, c AS created_s, p AS paid_s,
  CASE WHEN c IS NULL THEN 'no_create' WHEN p IS NULL THEN 'unpaid'
       WHEN p - c <= {PAY_LIMIT_S} THEN 'paid' ELSE 'late' END AS status
FROM (SELECT order_id, min(epoch_s) FILTER (action = 'create') AS c, min(epoch_s) FILTER (action = 'pay') AS p
      FROM order_log WHERE action IN ('create', 'pay') GROUP BY order_id)"""

PAYMENT_RECEIPT_MATCH_SQL = """WITH p AS (SELECT DISTINCT log_no AS n, tx_id FROM order_log WHERE action = 'pay'),
r AS (SELECT receipt_no AS n, tx_id FROM receipt_log)
SELECT 'payment' AS source, p.n AS record_no, p.tx_id, count(r.n) AS match_count, min(r.n) AS match_no
FROM p LEFT JOIN r ON p.tx_id = r.tx_id AND p.tx_id <> '' GROUP BY p.n, p.tx_id
UNION ALL
SELECT 'receipt', r.n, r.tx_id, count(p.n), min(p.n)
FROM r LEFT JOIN p ON p.tx_id = r.tx_id AND r.tx_id <> '' GROUP BY r.n, r.tx_id"""

PAYMENT_RECEIPT_IN_TIME_SQL = f"""WITH p AS (SELECT DISTINCT log_no, tx_id, epoch_s FROM order_log WHERE action = 'pay')
SELECT p.log_no, r.receipt_no, coalesce(p.tx_id, r.tx_id) AS tx_id, r.epoch_s - p.epoch_s AS delay_s
FROM p FULL JOIN receipt_log AS r ON p.tx_id = r.tx_id AND p.tx_id <> '' AND r.epoch_s - p.epoch_s BETWEEN -{RECEIPT_LIMIT_S} AND {RECEIPT_LIMIT_S}"""
