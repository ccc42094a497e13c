"""Near-duplicate texts by MinHash, with odd sketches to judge the candidates.

A text is the set of its distinct word shingles. Bands of its MinHash samples put
similar texts into common buckets. The samples are also folded into a bitmap that
holds the parity of how often each bit was hit: equal samples cancel out, so the
bits in which two bitmaps differ tell how many samples differ, most precisely where
few do. A second bitmap holds the parities of the whole set. Two sets differ in at
least as many shingles as their bitmaps do in bits, so it never refuses a true link.
Candidates that pass both tests are confirmed on their full sets.

A bucket is not paired out. Its texts are first compared with two of them, one of which
is the one with most copies. Only texts that stay apart from the bucket's main group are
then compared with the whole bucket, so no link between groups is lost. Where that would
be too many, a few of them are compared with all others first, round after round.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.components import connected_components
from eventide.llm.durable import new_folder, settled
from eventide.llm.words import space_words

#: Texts at the least similarity miss all common buckets with a probability of (1 - 0.8 ** BAND_SIZE) ** BANDS, about 1e-7.
BANDS, BAND_SIZE = 40, 5
#: 64-bit words of the parity bitmaps of a text's samples and of its whole set.
SKETCH_WORDS, SET_WORDS = 8, 16
#: Differing bits that two sketches of texts at the least similarity exceed with a probability below 1e-6.
#: They differ in 69 bits on average, with a standard deviation of 9.
MOST_BITS = 120
#: Texts of a bucket that all others are compared with in one round.
PIVOTS = 8
#: Texts that each text of a mixed bucket may be compared with at last, on average; with more, pivots come first.
MOST_COMPARED = 1_000
#: Comparisons within a bucket that one task makes; a bucket with more is shared out.
TASK_PAIRS = 4_000_000
#: Shingles that meet all hash functions at once.
CHUNK = 2048

_SAMPLES = BANDS * BAND_SIZE
_RANDOM = np.random.default_rng(7)
_FACTORS, _SHIFTS, _PLACES = (_RANDOM.integers(0, 2 ** 64, _SAMPLES, np.uint64) | np.uint64(1) for _ in range(3))
_MIX = np.uint64(0x9E3779B97F4A7C15)


def shingle_set(words: list[bytes], shingle: int = 2) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the shingles; fewer words than a shingle form one, no words none."""
    if not words:
        return np.zeros(0, np.uint64)
    width = min(shingle, len(words))
    joined = map(b" ".join, zip(*(words[i:] for i in range(width))))
    return np.unique(np.fromiter(map(xxhash.xxh3_64_intdigest, joined), np.uint64, len(words) - width + 1))


def samples(shingles: np.ndarray) -> np.ndarray:
    """For each hash function, the smallest hash of the set."""
    lowest = np.full(_SAMPLES, np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(shingles), CHUNK):
        hashed = shingles[start:start + CHUNK, None] * _FACTORS + _SHIFTS
        np.minimum(lowest, hashed.min(axis=0), out=lowest)
    return lowest


def band_keys(lowest: np.ndarray) -> np.ndarray:
    """One key for each band of samples, different between bands; ``lowest`` has a row for each text."""
    bands = lowest.reshape(-1, BANDS, BAND_SIZE)
    keys = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), bands.shape[:2]) * _MIX
    for place in range(BAND_SIZE):
        keys = (keys ^ bands[:, :, place]) * _MIX
        keys = keys ^ (keys >> np.uint64(29))
    return keys


def _parities(places: np.ndarray, texts: np.ndarray, n_texts: int, words: int) -> np.ndarray:
    """For each text, a bitmap of ``words`` words: a bit is set if an odd number of its hashes fall on it."""
    bits = 64 * words
    hits = np.bincount((places % np.uint64(bits)).astype(np.int64) + texts * bits, minlength=n_texts * bits)
    return np.packbits((hits & 1).astype(np.uint8).reshape(-1, bits), axis=1, bitorder="little").view("<u8")


def odd_sketches(lowest: np.ndarray) -> np.ndarray:
    """The parity bitmap of each text's samples."""
    mixed = (lowest ^ (lowest >> np.uint64(31))) * _PLACES
    return _parities((mixed >> np.uint64(40)).ravel(), np.repeat(np.arange(len(lowest)), _SAMPLES), len(lowest), SKETCH_WORDS)


def _named_texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``doc_id, text, node``: a text's node is a hash of it, so it is the same whenever the text is read."""
    text = F.col(text_col).cast("string")
    return docs.select(F.col(id_col).alias("doc_id"), text.alias("text"), F.xxhash64(text).alias("node"))


def text_sketches(texts: DataFrame, shingle: int = 2) -> DataFrame:
    """``doc_id, node, n_shingles, keys, sketch, parities`` for each row of ``doc_id, text, node``; texts without words have no node."""

    def lists(values: np.ndarray) -> pa.Array:
        flat = pa.array(np.ascontiguousarray(values).view("<i8").ravel())
        return pa.ListArray.from_arrays(pa.array(np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]), flat)

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, 500) for i in range(0, batch.num_rows, 500)):
                sets = [shingle_set(space_words(t.as_py()), shingle) for t in part["text"].cast(pa.binary())]
                lowest, sizes = np.stack([samples(s) for s in sets]), pa.array(list(map(len, sets)), pa.int64())
                node = pc.if_else(pc.greater(sizes, 0), part["node"], pa.scalar(None, pa.int64()))
                owners = np.repeat(np.arange(len(sets)), list(map(len, sets)))
                yield pa.record_batch({"doc_id": part["doc_id"], "node": node, "n_shingles": sizes,
                                       "keys": lists(band_keys(lowest)), "sketch": lists(odd_sketches(lowest)),
                                       "parities": lists(_parities(np.concatenate(sets), owners, len(sets), SET_WORDS))})

    id_type = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(per_batch, f"doc_id {id_type}, node long, n_shingles long, keys array<long>, sketch array<long>, "
                                       "parities array<long>")


def _looks(known: DataFrame, node: str, side: str) -> DataFrame:
    """Sizes and bitmaps of each node, word by word, in columns that begin with ``side``."""
    words = [(name, i) for name, n in (("parities", SET_WORDS), ("sketch", SKETCH_WORDS)) for i in range(n)]
    return known.select(F.col("node").alias(node), F.col("look.n_shingles").alias(f"{side}_size"),
                        *(F.col(f"look.{name}")[i].alias(f"{side}_{name}_{i}") for name, i in words))


def _may_link(percent: int) -> Column:
    """Whether the looks ``a`` and ``b`` of two texts allow a link. A few words of the bitmaps refuse most pairs."""

    def differing(name: str, words: int) -> str:
        return "(" + " + ".join(f"bit_count(a_{name}_{i} ^ b_{name}_{i})" for i in range(words)) + ")"

    most = f"{100 - percent} * (a_size + b_size)"
    return F.expr(f"100 * least(a_size, b_size) >= {percent} * greatest(a_size, b_size)"
                  f" and {100 + percent} * {differing('parities', SET_WORDS // 4)} <= {most}"
                  f" and {100 + percent} * {differing('parities', SET_WORDS)} <= {most}"
                  f" and {differing('sketch', SKETCH_WORDS)} <= {MOST_BITS}")


def confirmed(pairs: DataFrame, texts: DataFrame, percent: int, shingle: int) -> DataFrame:
    """The rows of ``pairs`` (nodes ``left`` and ``right``) whose full sets share at least ``percent`` of their union.

    Only the texts in pairs are read out. The side with few partners comes first, so
    that a set with many partners is not copied for each of them.
    """
    folder = new_folder(pairs.sparkSession, "paired-texts")
    pairs.select(F.explode(F.array("left", "right")).alias("node")).distinct().write.parquet(folder)
    paired = pairs.sparkSession.read.parquet(folder)  # so that Spark knows its size before it plans the join

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, 500) for i in range(0, batch.num_rows, 500)):
                sets = [shingle_set(space_words(t.as_py()), shingle).view("<i8") for t in part["text"].cast(pa.binary())]
                yield pa.record_batch({"node": part["node"], "shingles": pa.array(sets, pa.list_(pa.int64()))})

    sets = texts.select("node", "text").join(paired, "node", "left_semi").groupBy("node").agg(F.first("text").alias("text")) \
        .mapInArrow(per_batch, "node long, shingles array<long>")
    with_right = pairs.join(sets.select(F.col("node").alias("right"), F.col("shingles").alias("b")), "right")
    common = F.size(F.array_intersect("a", "b"))
    return with_right.join(sets.select(F.col("node").alias("left"), F.col("shingles").alias("a")), "left").where(
        100 * common >= percent * (F.size("a") + F.size("b") - common)).select("left", "right")


def similar_links(sketches: DataFrame, texts: DataFrame, percent: int = 80, shingle: int = 2) -> DataFrame:
    """``left, right``: links between the nodes of ``text_sketches``, enough to connect all that similar pairs connect.

    Both tables are read several times.
    """
    known = settled(sketches.where("node is not null").groupBy("node").agg(
        F.count("*").alias("copies"), F.first(F.struct("n_shingles", "sketch", "parities")).alias("look"), F.first("keys").alias("keys")))
    places = known.select("node", "copies", F.explode("keys").alias("key"))
    buckets = places.groupBy("key").agg(F.max(F.struct("copies", "node")).alias("most"), F.min("node").alias("low"),
                                        F.max("node").alias("high")).where("low < high")
    crowded = settled(places.join(buckets.select("key", F.col("most.node").alias("centre"), "low"), "key").drop("copies"))

    def confirm(likely: DataFrame) -> DataFrame:
        return settled(confirmed(settled(likely.where(_may_link(percent)).select("left", "right").distinct()), texts, percent, shingle))

    looking = crowded.select(F.col("node").alias("right"), "centre", "low").join(_looks(known, "right", "b"), "right")
    to_centres = [looking.withColumn("left", F.col(name)).where("left != right").join(_looks(known, "left", "a"), "left") for name in ("centre", "low")]
    links = confirm(to_centres[0].unionByName(to_centres[1]))
    crowded = crowded.drop("low")
    while True:
        groups = connected_components(links, "left", "right")
        centres = groups.select(F.col("node").alias("centre"), F.col("component").alias("main"))
        placed = crowded.join(groups, "node", "left").join(centres, "centre", "left").select(
            "key", "node", "centre", F.coalesce("component", "node").alias("its"), F.coalesce("main", "centre").alias("main"))
        placed = placed.withColumn("apart", F.col("its") != F.col("main"))
        pivots = [F.min(F.when(F.col("apart"), F.struct(F.xxhash64("node", F.lit(i)).alias("h"), "node", "its"))) for i in range(PIVOTS)]
        mixed = settled(placed.groupBy("key").agg(F.count_if("apart").alias("n_apart"), F.count("*").alias("n"), F.array(*pivots).alias("pivots"))
                        .where("n_apart > 0"))
        crowded = settled(placed.join(mixed.select("key"), "key").select("key", "node", "centre", "its", "apart"))
        n_pairs, n_rows = mixed.agg(F.sum(F.col("n_apart") * F.col("n")), F.sum("n")).first()
        if (n_pairs or 0) <= MOST_COMPARED * (n_rows or 0):
            break
        chosen = mixed.where(F.col("n_apart") > PIVOTS).select("key", F.explode(F.array_distinct("pivots")).alias("pivot"))
        chosen = chosen.select("key", F.col("pivot.node").alias("left"), F.col("pivot.its").alias("from")).join(_looks(known, "left", "a"), "left")
        others = crowded.withColumnRenamed("node", "right").join(_looks(known, "right", "b"), "right")
        found = confirm(chosen.join(others, "key").where(F.col("from") != F.col("its")))
        if found.isEmpty():
            break
        links = links.unionByName(found)

    shares = mixed.select("key", F.ceil(F.col("n_apart") * F.col("n") / TASK_PAIRS).alias("shares"))
    rest = crowded.join(shares, "key")
    alone = rest.where("apart").select("key", F.col("node").alias("left"), F.col("its").alias("from"),
                                       F.pmod(F.xxhash64("node"), "shares").alias("share")).join(_looks(known, "left", "a"), "left")
    others = rest.select("key", F.col("node").alias("right"), "its", "apart", "shares").join(_looks(known, "right", "b"), "right") \
        .withColumn("share", F.explode(F.sequence(F.lit(0).cast("long"), F.col("shares") - 1)))
    last = alone.join(others, ["key", "share"]).where(
        (F.col("from") != F.col("its")) & (~F.col("apart") | (F.col("left") < F.col("right"))))
    return links.unionByName(confirm(last))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 2,
                    percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id``: one row per input row with its group of near-duplicates.

    Texts are linked if their sets share at least ``percent`` of their union (80 or
    more, which the bands are made for), and ``component_id`` is the smallest id that
    links lead to. Null, empty and blank texts have no shingles and are linked with
    nothing, so each is its own group. Repeated rows stay repeated. A row with a
    null id takes part and gets its group's id. An empty table gives an empty result.
    """
    if percent < 80:
        raise ValueError("the bands find similarities of 80 percent and more")
    texts = _named_texts(docs, id_col, text_col)
    folder = new_folder(docs.sparkSession, "text-sketches")
    text_sketches(texts, shingle).write.parquet(folder)
    sketches = docs.sparkSession.read.parquet(folder)
    groups = connected_components(similar_links(sketches, texts, percent, shingle), "left", "right")
    first = sketches.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("first_id"))
    placed = settled(first.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node")))
    smallest = placed.groupBy("component").agg(F.min("first_id").alias("component_id"))
    ids = placed.join(smallest, "component").select("node", "component_id")
    return sketches.select("doc_id", "node", "n_shingles").join(ids, "node", "left").select(
        "doc_id", "n_shingles", F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))
