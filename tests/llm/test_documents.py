import random
import re
from collections import Counter

import numpy as np
import pytest

from eventide.llm import decontaminate, fertility, kd_shards, language_id, licenses, simhash, toxicity
from eventide.llm.components import connected_components
from eventide.llm.queries import PIECE_MODEL

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def invented(draw, n):
    """Made-up words, so that chance overlaps are rare."""
    return ["".join(draw.choices("abcdefghij", k=6)) for _ in range(n)]


# near-duplicates

def test_chains_and_stars_become_one_component(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (None, 3), (2, 1)]
    found = {r.node: r.component for r in
             connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()}
    assert found == {i: 1 for i in range(1, 41)} | {i: 100 for i in range(100, 130)}


def test_close_pairs_equal_brute_force(spark):
    draw = random.Random(2)
    prints = {draw.getrandbits(64) for _ in range(60)}
    for value in list(prints):
        for bits in range(1, 6):
            prints.add(value ^ sum(1 << b for b in draw.sample(range(64), bits)))
    signed = [int(np.uint64(p).astype(np.int64)) for p in prints]
    rows = simhash.close_pairs(spark.createDataFrame([(p,) for p in signed], "fp long")).collect()
    wanted = {frozenset((a, b)) for a in signed for b in signed if a < b and ((a ^ b) & (2 ** 64 - 1)).bit_count() <= 3}
    assert {frozenset(r) for r in rows} == wanted


def test_near_duplicates_of_odd_texts(odd_docs, no_docs):
    found = {r.doc_id: r for r in simhash.near_duplicates(odd_docs).collect()}
    assert [found[i].component_id for i in (0, 1, 2, 6, 7)] == [0, 0, 0, 6, 6]
    assert found[0].fingerprint == 0
    assert simhash.near_duplicates(odd_docs).count() == odd_docs.count()
    assert simhash.near_duplicates(no_docs).count() == 0
    kept = simhash.one_of_each(odd_docs)
    assert kept.columns == odd_docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 3, 4, 5, 6, 8]


def test_one_of_each_group_stays_without_ids(spark):
    draw = random.Random(10)
    first, second = (" ".join(invented(draw, 50)) for _ in range(2))
    rows = [(None, first, 1), (None, first, 2), (None, second, 3), (7, second, 4), (5, second, 5), (None, None, 6), (None, "", 7)]
    kept = simhash.one_of_each(spark.createDataFrame(rows, "doc_id long, text string, n int")).collect()
    assert sorted((r.text or "", r.doc_id) for r in kept) == sorted([("", None), (first, None), (second, 5)])


# benchmark passages

@pytest.mark.parametrize("block_chars", [10 ** 9, 200])
def test_overlap_equals_brute_force(spark, block_chars):
    draw = random.Random(3)
    items = [(str(i), invented(draw, draw.choice([3, 10, 25]))) for i in range(12)] + [("none", []), ("same", ["ab"] * 14)]
    docs = []
    for i in range(60):
        words = invented(draw, draw.randint(0, 40))
        item = draw.choice(items)[1]
        start = draw.randint(0, max(0, len(item) - 1))
        at = draw.randint(0, len(words))
        docs.append((i, " ".join(words[:at] + item[start:start + draw.choice([9, 10, 30])] + words[at:])))
    docs += [(60, None), (61, ""), (62, "ab " * 30)]
    found = decontaminate.benchmark_overlap(
        spark.createDataFrame(docs, "doc_id long, text string"),
        spark.createDataFrame([(name, " ".join(words)) for name, words in items] + [("null", None)], "item_id string, text string"),
        block_chars=block_chars)
    found = {r.doc_id: r for r in found.collect()}
    for doc_id, text in docs:
        words, hit, names = plain(text), set(), set()
        for name, item in items:
            size = min(10, len(item))
            for s in range(len(item) - size + 1) if size else ():
                for at in range(len(words) - size + 1):
                    if words[at:at + size] == item[s:s + size]:
                        hit.update(range(at, at + size))
                        names.add(name)
        got = found[doc_id]
        assert (got.n_words, {i for h in got.hits for i in range(h.start, h.end)}, got.items) == (len(words), hit, sorted(names))


def test_long_items_are_cut_without_losing_windows(spark):
    words = invented(random.Random(11), 500)
    benchmark = spark.createDataFrame([("long", " ".join(words)), ("short", "a b"), ("none", ".")], "item_id string, text string")
    blocks = list(decontaminate._blocks(benchmark, "item_id", "text", window=10, block_chars=400))
    assert all(sum(len(w) + 1 for _, part in block for w in part) <= 400 for block in blocks)
    parts = [part for block in blocks for name, part in block if name == "long"]
    found = sorted(" ".join(w.decode() for w in part[i:i + 10]) for part in parts for i in range(len(part) - 9))
    assert found == sorted(" ".join(words[i:i + 10]) for i in range(491))
    assert [part for block in blocks for name, part in block if name != "long"] == [[b"a", b"b"]]


def test_overlap_of_odd_tables(odd_docs, no_docs):
    benchmark = odd_docs.selectExpr("doc_id as item_id", "text")
    assert decontaminate.benchmark_overlap(odd_docs, benchmark).count() == odd_docs.count()
    assert decontaminate.benchmark_overlap(odd_docs, benchmark.limit(0)).where("size(hits) > 0").count() == 0
    assert decontaminate.benchmark_overlap(no_docs, benchmark).count() == 0
    assert sorted(r.doc_id for r in decontaminate.without_overlap(odd_docs, benchmark).collect()) == [0, 1, 2, 8]


# licences

@pytest.mark.parametrize("text, names, value", [
    ("MIT", ["mit"], 0.1),
    ("MIT OR GPL-2.0-only", ["mit", "gpl-2.0-only"], 0.1),
    ("MIT AND GPL-2.0-only OR Apache-2.0", ["mit", "gpl-2.0-only", "apache-2.0"], 0.1),
    ("MIT AND (GPL-2.0-only OR MPL-2.0)", ["mit", "gpl-2.0-only", "mpl-2.0"], 0.4),
    ("GPL-2.0-only WITH Classpath-exception-2.0", ["gpl-2.0-only"], 0.5),
    ("MIT and more", ["mit"], 0.1),
    ("(MIT", ["mit"], 0.1),
    ("MIT AND OpenSSL", ["mit", "openssl"], 0.9),
    ("X11 OR (PostgreSQL AND MIT)", ["x11", "postgresql", "mit"], 0.9),
])
def test_expressions(text, names, value):
    assert licenses.read_expression(text) == (names, value)


def test_notices(spark, odd_docs, no_docs):
    texts = ["All rights reserved. CC-BY cc by general public license", "SPDX-License-Identifier: MIT OR Apache-2.0\nint x;", "nothing"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    first, second, third = licenses.license_notices(docs).orderBy("doc_id").collect()
    assert (first.n_base, first.first_word, first.last_word) == (4, 0, 7)
    assert first.base_labels == ["cc-by", "gpl", "reserved"] and first.score == 1.0
    assert second.labels == ["apache-2.0", "mit"] and second.n_base == 0 and second.first_word is None
    assert (third.labels, third.score) == ([], 0.0)
    assert licenses.license_notices(odd_docs).count() == odd_docs.count()
    assert licenses.license_notices(no_docs).count() == 0


@pytest.mark.parametrize("text, labels", [
    ("SPDX-License-Identifier: WTFPL", ["wtfpl"]),
    ("SPDX-License-Identifier : MIT", ["mit"]),
    ('{"SPDX-License-Identifier": "NCSA OR Ruby"}', ["ncsa", "ruby"]),
    ("**SPDX-License-Identifier:** (MIT AND OpenSSL)", ["mit", "openssl"]),
    ("SPDX-License-Identifier: Housemade", ["housemade"]),  # a made-up licence
    ("SPDX-License-Identifier:\nint x;", []),
    ("SPDX-License-Identifier: NONE", []),
    ("The SPDX-License-Identifier tag names a licence", []),
])
def test_tags(text, labels):
    phrases = ((licenses.TAG, licenses.TAG, False),)
    assert licenses.scan(text.encode(), phrases)["labels"] == labels


# quality

def test_repetition_equals_brute_force():
    draw = random.Random(4)
    for _ in range(200):
        words = [draw.choice([b"a", b"b"]) for _ in range(draw.randint(0, 40))]
        seen = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
        inside = {j for i in range(len(words) - 7) if seen[tuple(words[i:i + 8])] > 1 for j in range(i, i + 8)}
        assert fertility.repeated_words(words) == len(inside)


def test_quality_rules(spark, odd_docs, no_docs):
    draw = random.Random(6)
    prose = "the and of that with for people time year good work way day world life hand part place case week".split()
    rows = [(i, " ".join(draw.choices(prose, k=100)), "en") for i in range(40)]
    noise = " ".join("".join(chr(draw.randint(0x13A0, 0x13F4)) for _ in range(5)) for _ in range(100))
    docs = spark.createDataFrame([*rows, (100, noise, "en"), (101, "too short", "en")], "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in fertility.quality_rules(docs, PIECE_MODEL).collect()}
    assert all(found[i].kept for i in range(40))
    assert not found[100].kept and not found[100].base_failed and found[100].byte_share > 0.5
    assert found[101].base_failed and not found[101].kept
    assert fertility.quality_rules(odd_docs, PIECE_MODEL).count() == odd_docs.count()
    assert fertility.quality_rules(no_docs, PIECE_MODEL).count() == 0


def test_texts_without_a_language_are_judged_by_their_main_script(spark):
    draw = random.Random(9)
    russian = "и в не на что он как это по но они мы все она так его за был от мир день город вода время люди".split()
    english = "the and of that with for people time year good work way day world life hand part place case week".split()
    rows = [(i, " ".join(draw.choices(russian, k=100)), "ru") for i in range(20)]
    rows += [(i, " ".join(draw.choices(english, k=100)), "en") for i in range(20, 40)]
    noise = " ".join("".join(draw.choices("qxzjkvw", k=7)) for _ in range(100))  # made-up junk
    rows += [(100, "5 km " + " ".join(draw.choices(russian, k=100)), None), (101, noise, None)]
    found = {r.doc_id: r for r in fertility.quality_rules(
        spark.createDataFrame(rows, "doc_id long, text string, lang string"), PIECE_MODEL).collect()}
    assert (found[100].band, found[100].kept) == ("cyrillic", True)
    assert (found[101].band, found[101].base_failed, found[101].kept) == ("latin", False, False)
    assert [fertility.main_script(t) for t in ("中文字 km", "ひらがな漢字", "12 .", "")] == ["han", "kana", "other", "other"]


# toxicity and language

def test_severity_of_held_out_texts(spark, odd_docs, no_docs):
    draw = random.Random(7)
    rude = ["grobble", "snarkel", "fizzwit"]  # made-up insults
    docs, labels = [], []
    for i in range(600):
        amount = draw.choice([0, 0, 0, 1, 4, 12])
        words = draw.choices(["sun", "tree", "road", "water", "stone", "bird", "light"], k=60) + draw.choices(rude, k=amount)
        docs.append((i, " ".join(draw.sample(words, len(words))), amount))
        labels.append((i, int(amount > 0)))
    frame = spark.createDataFrame(docs, "doc_id long, text string, amount int")
    model = toxicity.fit_severity(frame, spark.createDataFrame(labels[:400], "doc_id long, toxic int"))
    assert (np.diff(model.thresholds) > 0).all()
    found = toxicity.toxic_severity(frame, model).join(frame, "doc_id").where("doc_id >= 400").collect()
    assert all(r.rejected == (r.amount > 0) for r in found)
    mean = {n: np.mean([r.severity for r in found if r.amount == n]) for n in (0, 1, 4, 12)}
    assert mean[0] < mean[1] < mean[4] < mean[12]
    assert toxicity.toxic_severity(odd_docs, model).count() == odd_docs.count()
    assert toxicity.toxic_severity(no_docs, model).count() == 0
    nothing = toxicity.fit_severity(odd_docs, odd_docs.selectExpr("doc_id", "cast(null as int) as toxic"))
    assert toxicity.without_toxic(odd_docs, nothing).count() == odd_docs.count()


def test_language_of_held_out_texts(spark, sf001, odd_docs, no_docs):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    found = language_id.identify_languages(docs, language_id.learn_dictionaries(docs.where("doc_id % 4 != 1")))
    right = found.join(docs, "doc_id").where("doc_id % 4 = 1").selectExpr("avg(int(lang_pred = lang))").first()[0]
    assert right > 0.98
    dictionaries = {"aa": b"some text of one kind", "bb": "und ganz anderer Text".encode()}
    odd = {r.doc_id: r for r in language_id.identify_languages(odd_docs, dictionaries).collect()}
    assert [odd[i].lang_pred for i in (0, 1, 2, 8)] == ["und"] * 4 and odd[0].rejected
    assert language_id.identify_languages(no_docs, dictionaries).count() == 0
    assert language_id.learn_dictionaries(odd_docs) == {}


def test_dictionaries_hold_all_parts_of_long_texts(spark):
    text = " ".join(["notice"] * 1_000 + ["wort"] * 2_000 + ["ende"])  # a made-up opening in another language
    learnt = language_id.learn_dictionaries(spark.createDataFrame([(text, "de"), ("kurzer text", "xx")], "text string, lang string"))
    assert learnt["de"].count(b"wort") > learnt["de"].count(b"notice") > 0
    assert learnt["de"].endswith(b"wort ende") and len(learnt["de"]) < 3_100
    assert learnt["xx"] == b"kurzer text"


# shards

def test_shards_are_even_although_one_value_is_frequent(spark, odd_docs, no_docs):
    draw = random.Random(8)
    items = [(i, 0 if i % 3 else draw.randint(1, 50), draw.randint(1, 1000), i // 100) for i in range(6000)]
    frame = spark.createDataFrame(items, "doc_id long, kind int, size long, day int")
    found = kd_shards.kd_shards(frame, ["kind", "day"], "size", shards=6).collect()
    sizes = Counter()
    for row in found:
        sizes[row.shard] += row["size"]
    assert len(found) == 6000 and sorted(sizes) == list(range(6))
    assert max(sizes.values()) < 1.02 * min(sizes.values())
    for shard in range(6):
        assert sorted(r.slot for r in found if r.shard == shard) == list(range(sum(r.shard == shard for r in found)))
    odd = odd_docs.selectExpr("doc_id", "length(text) as size", "cast('nan' as double) as kind")
    assert kd_shards.kd_shards(odd, ["size", "kind"], "size", target_bytes=100_000).count() == odd.count()
    assert kd_shards.kd_shards(odd.limit(0), ["size"], "size", shards=4).count() == 0
