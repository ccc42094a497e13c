"""Range joins: rows of the same key whose places lie close together.

Places are cut into bins as wide as the range. A left row looks into the bins that
its range touches and a right row lies in one, so the join is on equal keys and bins,
finds each pair once, and spreads a busy key over its bins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def within_range(left: DataFrame, right: DataFrame, key: str, left_at: str, right_at: str, reach: int) -> DataFrame:
    """All pairs with equal ``key`` whose integer places differ by at most ``reach``, with the columns of both sides.

    Besides ``key``, the two sides must not share column names. A null key or place has no partner.
    """
    width = max(reach, 1)
    bins = F.sequence(F.floor((F.col(left_at) - reach) / width), F.floor((F.col(left_at) + reach) / width))
    looking = left.where(F.col(left_at).isNotNull()).withColumn("__bin", F.explode(bins))
    lying = right.withColumn("__bin", F.floor(F.col(right_at) / width))
    return looking.join(lying, [key, "__bin"]).where(F.abs(F.col(left_at) - F.col(right_at)) <= reach).drop("__bin")
