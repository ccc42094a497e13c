"""Relational sources read over JDBC in parallel ranges.

Every parameter that identifies a database (URL, user, password, driver) is an
argument; nothing is built in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def jdbc_read_options(url: str, table: str, user: str | None = None, password: str | None = None,
                      driver: str | None = None, fetch_size: int = 10_000) -> dict[str, str]:
    opts = {"url": url, "dbtable": table, "fetchsize": str(fetch_size)}
    if user is not None:
        opts["user"] = user
    if password is not None:
        opts["password"] = password
    if driver is not None:
        opts["driver"] = driver
    return opts


def source_jdbc(spark: SparkSession, url: str, table: str, column: str | None = None,
                lower: int | None = None, upper: int | None = None, partitions: int = 1,
                **conn) -> DataFrame:
    """Read ``table`` (or ``(query) alias``) split into ``partitions`` ranges of
    a numeric ``column``.

    The bounds only decide the stride of the ranges; the first and last range
    are open-ended, so every row is read exactly once whatever the bounds.
    Filters and column selections on the result are pushed to the database.
    """
    reader = spark.read.format("jdbc").options(**jdbc_read_options(url, table, **conn))
    if column is not None and partitions > 1:
        if lower is None or upper is None:
            raise ValueError("a partitioned read needs lower and upper bounds")
        reader = reader.options(partitionColumn=column, lowerBound=str(lower),
                                upperBound=str(upper), numPartitions=str(partitions))
    return reader.load()
