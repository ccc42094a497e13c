"""Jobs over the tables of a data folder, each ``(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm import byte_bpe, decontaminate, fertility, kd_shards, language_id, licenses, minhash, records, simhash, toxicity, url_filter, vector_codes
from eventide.llm.durable import new_folder, settled
from eventide.sources.tables import read_table

#: A byte-level vocabulary for many languages.
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
#: A vocabulary with byte fallback, whose view of a text the quality rules use.
PIECE_MODEL = "piece_bpe_32k.model"
#: The tokenizer whose ids training files hold, and the id that ends a document.
TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 2
#: Addresses that are decided by hand; they also teach the filter.
URL_RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}


def byte_level_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of every document's ids and of the bytes they decode to."""
    encoded = byte_bpe.encode_texts(read_table(spark, data_dir, "documents"), RANK_FILE)
    return byte_bpe.decode_ids(encoded, RANK_FILE).select(
        "doc_id", F.expr("octet_length(ids) div 4").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash and the smallest id among its near-duplicates."""
    found = simhash.near_duplicates(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def token_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents tokenised into record files below the shared folder, and what those files hold when read back."""
    folder = new_folder(spark, "token-records")
    records.write_records(
        records.tokenised(read_table(spark, data_dir, "documents"), TOKENIZER_FILE, END_ID), folder, id_bytes=2)
    found = records.read_records(records.read_index(spark, folder), folder)
    return found.select("doc_id", "start", F.expr("octet_length(ids) div 4").alias("n_tokens"),
                        F.crc32("ids").alias("ids_crc32"))


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices of every document, with the labels as comma-joined text."""
    found = licenses.license_notices(read_table(spark, data_dir, "documents"))
    return found.withColumns({c: F.array_join(c, ",") for c in ("base_labels", "labels")})


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's words that lie in benchmark passages, and a digest of the items they are from."""
    found = decontaminate.benchmark_overlap(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    n_hit = F.expr("aggregate(hits, 0L, (n, hit) -> n + hit.end - hit.start)")
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))


def tokenizer_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, tokenizer measures and the verdict of the quality rules for every document."""
    return fertility.quality_rules(read_table(spark, data_dir, "documents"), PIECE_MODEL)


def held_out() -> Column:
    """Whether a document is kept from learning, by its id alone: a quarter of all are."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learnt from the documents that are not held out."""
    docs = read_table(spark, data_dir, "documents")
    found = language_id.identify_languages(docs, language_id.learn_dictionaries(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "rejected")


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected severity of toxic language in every document, learnt from the labelled ones."""
    docs = read_table(spark, data_dir, "documents")
    return toxicity.toxic_severity(docs, toxicity.fit_severity(docs, read_table(spark, data_dir, "labels")))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 16 shards of near-equal bytes, similar lengths, sources and languages together."""
    text = F.coalesce("text", F.lit(""))
    items = read_table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.log2(F.octet_length(text) + 1).alias("length"), F.crc32("source").alias("source"), F.crc32("lang").alias("language"))
    found = kd_shards.kd_shards(items, ["length", "source", "language"], "size", shards=16)
    return found.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"))


def page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on the address of every page."""
    return url_filter.judge_urls(read_table(spark, data_dir, "pages"), URL_RULES)


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding as 16 byte-sized codes, its error, and the error of all embeddings with its label."""
    rows = vector_codes.usable(read_table(spark, data_dir, "embeddings"), keep=["label"])
    codebooks = vector_codes.train_codebooks(rows)
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    coded = settled(vector_codes.encode_vectors(rows, codebooks))
    by_label = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's group of texts that share four fifths of their word pairs, and whether it is the one to keep."""
    found = minhash.near_duplicates(read_table(spark, data_dir, "documents"))
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))
