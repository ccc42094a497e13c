"""Versioned table snapshots with atomic publication, and keyed upserts.

Parquet files cannot be updated in place, so every change to a keyed table
writes a complete new version folder and then appends one row to a small
publication log. Readers take the newest logged version, so they see either
the old or the new table, never a partial write. Folders have unique names and
are never written twice. The log also says which micro-batch of which stream made
a version, so a batch that is replayed after a failure changes nothing.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_LOG = "_published"
_LOG_SCHEMA = "version long, path string, stream string, batch long"


def current_stream(spark: SparkSession) -> str:
    """The id of the streaming query whose micro-batch is being handled; it belongs to the query's checkpoint."""
    return spark.sparkContext.getLocalProperty("sql.streaming.queryId") or ""


def publish_snapshot(df: DataFrame, root: str, version: int, stream: str = "", batch: int | None = None) -> str:
    """Write ``df`` as ``version`` of the table at ``root`` and publish it."""
    path = os.path.join(root, f"v={version:012d}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    entry = df.sparkSession.createDataFrame([(int(version), path, stream, batch)], _LOG_SCHEMA)
    entry.write.mode("append").parquet(os.path.join(root, _LOG))
    return path


def publication_log(spark: SparkSession, root: str) -> DataFrame | None:
    """One row per published version; None if nothing was ever published. Any other failure to read it is raised."""
    try:
        return spark.read.schema(_LOG_SCHEMA).parquet(os.path.join(root, _LOG))
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def latest_version(spark: SparkSession, root: str, before: int | None = None) -> tuple[int, str] | None:
    """(version, path) of the newest published snapshot, optionally below ``before``."""
    log = publication_log(spark, root)
    if log is None:
        return None
    if before is not None:
        log = log.where(F.col("version") < before)
    row = log.agg(F.max_by("path", "version").alias("p"), F.max("version").alias("v")).first()
    return None if row["v"] is None else (row["v"], row["p"])


def version_of_batch(spark: SparkSession, root: str, stream: str, batch: int) -> int | None:
    """The version that a micro-batch of a stream has already published, if any."""
    log = publication_log(spark, root)
    if log is None:
        return None
    return log.where((F.col("stream") == stream) & (F.col("batch") == batch)).agg(F.min("version")).first()[0]


def read_published(spark: SparkSession, root: str) -> DataFrame | None:
    latest = latest_version(spark, root)
    return spark.read.parquet(latest[1]) if latest else None


def upsert_latest(current: DataFrame | None, changes: DataFrame, key: Sequence[str],
                  order: str) -> DataFrame:
    """Merge ``changes`` into ``current``: per key the row with the largest
    ``order`` wins, so an old change replayed late cannot overwrite a newer
    one. Rows may carry a delete flag; they stay in the table as markers."""
    cols = changes.columns
    both = changes if current is None else current.select(*cols).unionByName(changes)
    pick = F.max_by(F.struct(*[F.col(c) for c in cols]), F.col(order))
    return both.groupBy(*key).agg(pick.alias("__r")).select("__r.*")


def upsert_batch(batch: DataFrame, batch_id: int, root: str, key: Sequence[str],
                 order: str) -> None:
    """``foreachBatch`` body: merge a micro-batch into the keyed table at ``root``, once."""
    spark = batch.sparkSession
    stream = current_stream(spark)
    if version_of_batch(spark, root, stream, batch_id) is not None:
        return
    latest = latest_version(spark, root)
    current = spark.read.parquet(latest[1]) if latest else None
    publish_snapshot(upsert_latest(current, batch, key, order), root, latest[0] + 1 if latest else 0, stream, batch_id)
