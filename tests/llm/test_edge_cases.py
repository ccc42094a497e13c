"""Columns with names that operators use, rare languages, number signs, and cut-offs on labelled texts."""

import os

import numpy as np

from eventide.llm import fertility, kd_shards, language_id, simhash, toxicity
from eventide.llm.queries import PIECE_MODEL
from eventide.sources.tables import read_table


def test_toxic_texts_that_the_model_was_not_fitted_on(spark):
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs, labels = read_table(spark, data, "documents"), read_table(spark, data, "labels")
    model = toxicity.fit_severity(docs, labels.where("crc32(cast(doc_id as string)) % 2 = 0"))
    others = labels.where("crc32(cast(doc_id as string)) % 2 = 1").join(docs, "doc_id").where("text is not null")
    found = toxicity.toxic_severity(others, model).join(labels, "doc_id").toPandas()
    assert found[found.toxic == 1].rejected.mean() > 0.8
    assert found[found.toxic == 0].rejected.mean() < 0.02


def test_columns_named_like_results_give_way(spark):
    rows = spark.createDataFrame([(i, i * 10, "a", "b", f"text {i % 2} of many words") for i in range(8)],
                                 "doc_id long, size long, shard string, slot string, text string")
    found = kd_shards.kd_shards(rows, ["size"], "size", shards=2).select("doc_id", "shard", "slot").collect()
    assert {r.shard for r in found} == {0, 1}
    named = rows.withColumnsRenamed({"shard": "row", "slot": "row_"})
    assert sorted(map(tuple, simhash.one_of_each(named).collect())) == [
        (0, 0, "a", "b", "text 0 of many words"), (1, 10, "a", "b", "text 1 of many words")]


def test_number_signs_are_no_letters(spark):
    texts = spark.createDataFrame([(0, "½ 3"), (1, "②"), (2, "a")], "doc_id long, text string")
    found = language_id.identify_languages(texts, {"en": b"a b c", "de": b"x y z"}).collect()
    assert [r.lang_pred == "und" for r in sorted(found)] == [True, True, False]


def test_a_rare_language_is_judged_by_its_script(spark):
    rng = np.random.default_rng(2)
    common = "the house and garden near river with old trees where people walk every day in summer".split()
    junk = " ".join("qzx" + "".join(rng.choice(list("qxzjkvw"), 9)) for _ in range(60))  # invented, like no language
    rows = [(i, " ".join(rng.choice(common, 60)), "en") for i in range(60)] + [(60, junk, "xx"), (61, junk, "en"), (62, " ".join(
        rng.choice(common, 60)), "xx")]
    found = fertility.quality_rules(spark.createDataFrame(rows, "doc_id long, text string, lang string"), PIECE_MODEL)
    kept = {r.doc_id: r.kept for r in found.collect()}
    assert not kept[60] and not kept[61] and kept[62]
