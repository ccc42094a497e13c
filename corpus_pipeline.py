"""A corpus from raw documents to token ids, one stage after the other.

Each stage is a function ``(spark, docs, data_dir) -> DataFrame`` over everything
that the stage before it kept. Between stages the rows are written as Parquet to
the shared folder and read again, so a lost executor costs part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm import byte_bpe, decontaminate, language_id, simhash, toxicity
from eventide.llm.durable import new_folder
from eventide.llm.queries import RANK_FILE
from eventide.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents above the toxicity model's cut-off."""
    model = toxicity.fit_severity(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    return toxicity.without_toxic(docs, model)


def drop_unclear_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents without letters or without a clearly best language."""
    return language_id.with_clear_language(docs, language_id.learn_dictionaries(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that hold a passage of the benchmark."""
    return decontaminate.without_overlap(docs, read_table(spark, data_dir, "benchmark"))


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each remaining document, packed as little-endian unsigned 32-bit integers."""
    encoded = byte_bpe.encode_texts(docs, RANK_FILE)
    return encoded.select("doc_id", F.expr("octet_length(ids) div 4").alias("n_tokens"), "ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("language_id", drop_unclear_language),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a data folder; returns what the last one wrote."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        folder = new_folder(spark, f"corpus-{name}")
        stage(spark, docs, data_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
