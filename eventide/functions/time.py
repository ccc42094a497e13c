"""Time expressions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000
# 0001-01-01 and 9999-12-31 as days since 1970-01-01.
FIRST_DAY, LAST_DAY = -719_162, 2_932_896


def seconds_to_ms(col: Column) -> Column:
    return col.cast("long") * F.lit(1000)


def epoch_ms_to_utc_date(col: Column) -> Column:
    """The UTC calendar date of an epoch-millisecond value; null outside the years 1 to 9999."""
    day = F.floor(col / F.lit(MS_PER_DAY)).try_cast("int")
    return F.date_from_unix_date(F.when(day.between(FIRST_DAY, LAST_DAY), day))


def utc_text(ms: Column) -> Column:
    """Epoch milliseconds as ``yyyy-MM-dd HH:mm:ss`` in UTC, whatever the session zone."""
    s = F.floor(ms / F.lit(1000))
    sod = F.pmod(s, F.lit(86400))
    day = F.date_from_unix_date(F.floor(s / F.lit(86400)).cast("int"))
    return F.format_string("%s %02d:%02d:%02d", day.cast("string"),
                           (sod / 3600).cast("int"), ((sod % 3600) / 60).cast("int"),
                           (sod % 60).cast("int"))
