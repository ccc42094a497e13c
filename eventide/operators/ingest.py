"""Parsing of raw lines and typed messages into clean rows, with quarantine.

Every parser returns one DataFrame holding the parsed columns and a
``reason`` column that is null for good rows. ``split_quarantine`` separates
the two; ``strict`` turns any bad row into a job failure without an extra
pass over the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.functions.text import java_split, java_trim

BEHAVIORS = ["pv", "cart", "fav", "buy"]

# Finite decimal numbers: optional sign, digits with an optional fraction or a
# bare fraction, optional exponent. NaN and infinities do not match.
_DECIMAL = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
_INTEGER = r"\A[+-]?[0-9]+\z"


def first_reason(*checks: tuple[Column, str]) -> Column:
    """The reason of the first failing check, or null when all pass."""
    expr = None
    for ok, reason in reversed(checks):
        expr = F.when(~F.coalesce(ok, F.lit(False)), F.lit(reason)).otherwise(
            expr if expr is not None else F.lit(None).cast("string"))
    return expr


def split_quarantine(parsed: DataFrame, key: str, columns: Sequence[str],
                     strict: bool = False) -> tuple[DataFrame, DataFrame]:
    """(good rows with ``columns``, quarantined rows as key + reason)."""
    if strict:
        parsed = parsed.withColumn(
            "reason",
            F.when(F.col("reason").isNotNull(),
                   F.raise_error(F.concat(F.lit("bad input row "), F.col(key).cast("string"),
                                          F.lit(": "), F.col("reason"))))
            .otherwise(F.col("reason")))
    good = parsed.where(F.col("reason").isNull()).select(*columns)
    bad = parsed.where(F.col("reason").isNotNull()).select(key, "reason")
    return good, bad


def parse_sensor_lines(lines: DataFrame, line_no: str = "line_no", line: str = "line") -> DataFrame:
    """``id,epoch_s,temperature`` lines: fields trimmed, later fields ignored."""
    f = java_split(F.col(line), ",")
    f0, f1, f2 = (java_trim(F.get(f, i)) for i in range(3))
    reason = first_reason(
        (F.size(f) >= 3, "too_few_fields"),
        (f0 != "", "empty_id"),
        (f1.rlike(_INTEGER) & f1.try_cast("long").isNotNull(), "bad_epoch"),
        (f2.rlike(_DECIMAL) & ~F.isnan(f2.try_cast("double"))
         & (F.abs(f2.try_cast("double")) != F.lit(float("inf"))), "bad_temperature"),
    )
    return lines.select(
        F.col(line_no).alias("line_no"),
        F.col(line).alias("line"),
        f0.alias("sensor_id"),
        f1.try_cast("long").alias("epoch_s"),
        f2.try_cast("double").alias("temperature"),
        reason.alias("reason"),
    )


def parse_access_log(lines: DataFrame, line_no: str = "line_no", line: str = "line") -> DataFrame:
    """``ip user - dd/MM/yyyy:HH:mm:ss zone METHOD url`` lines split on single spaces.

    Empty fields are kept, so a doubled space shifts the fields; the time is
    read as UTC and impossible days or months make the line invalid.
    """
    f = F.split(F.col(line), " ", -1)
    ts = F.try_to_timestamp(F.concat(F.get(f, 3), F.lit("+0000")), F.lit("dd/MM/yyyy:HH:mm:ssZ"))
    reason = first_reason((F.size(f) >= 7, "too_few_fields"), (ts.isNotNull(), "bad_time"))
    return lines.select(
        F.col(line_no).alias("line_no"),
        F.col(line).alias("line"),
        F.get(f, 0).alias("ip"),
        F.get(f, 1).alias("user_id"),
        ts.alias("ts"),
        F.get(f, 5).alias("method"),
        F.get(f, 6).alias("url"),
        reason.alias("reason"),
    )


def validate_behavior(rows: DataFrame) -> DataFrame:
    """Typed click messages: known behavior (exact match) and a category."""
    reason = first_reason(
        (F.col("behavior").isin(*BEHAVIORS), "unknown_behavior"),
        (F.col("category_id").isNotNull(), "missing_category"),
    )
    return rows.select(
        "arrival_seq", "user_id", "item_id", "category_id", "behavior",
        F.timestamp_seconds(F.col("ts")).alias("event_time"),
        F.col("ts"),
        reason.alias("reason"),
    )


def parse_behavior_lines(lines: DataFrame, value: str = "value") -> DataFrame:
    """``user,item,category,behavior,epoch_s`` messages, fields not trimmed."""
    f = java_split(F.col(value), ",")
    typed = lines.select(
        F.get(f, 0).try_cast("long").alias("user_id"),
        F.get(f, 1).try_cast("long").alias("item_id"),
        F.get(f, 2).try_cast("int").alias("category_id"),
        F.get(f, 3).alias("behavior"),
        F.get(f, 4).try_cast("long").alias("ts"),
        *[c for c in lines.columns if c != value],
    )
    return typed
