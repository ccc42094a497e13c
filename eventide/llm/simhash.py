"""Near-duplicate texts by SimHash, found through one-bit deletion variants.

Two 64-bit fingerprints that differ in at most three bits agree in one of their
32-bit halves up to a single bit. So every half is indexed under its own value
and under each variant with one bit deleted, equal keys are joined, and the full
distance is checked inside the join: only true links leave it. One side of the
join holds the fingerprints with the deleted bit clear and the other those with
it set, so a pair meets at most once per half.

Texts are reduced to distinct fingerprints first. A group of identical texts of
any size is one row of the join.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.components import connected_components
from eventide.llm.durable import new_folder, settled
from eventide.llm.words import space_words

HASH_SEED = 42
MAX_BITS = 3
#: Shingles hashed at once; bounds the memory that a very long text takes.
CHUNK = 1 << 16

_BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
_BYTE_PLACE = np.arange(8) * 256


def fingerprint(words: list[bytes], shingle: int = 3) -> int:
    """The unsigned SimHash of a word list: a bit is 1 if more than half of the shingle hashes set it.

    Repeated shingles count each time. Fewer words than a shingle form one
    shingle; no words give zero.
    """
    if not words:
        return 0
    width = min(shingle, len(words))
    hashes = map(xxhash.xxh64_intdigest, map(b" ".join, zip(*(words[i:] for i in range(width)))), repeat(HASH_SEED))
    total = len(words) - width + 1
    seen = np.zeros(2048, np.int64)
    for start in range(0, total, CHUNK):
        part = np.fromiter(hashes, "<u8", min(CHUNK, total - start))
        seen += np.bincount((part.view(np.uint8).reshape(-1, 8) + _BYTE_PLACE).ravel(), minlength=2048)
    set_in = seen.reshape(8, 256) @ _BITS_OF_BYTE
    return int.from_bytes(np.packbits(set_in.ravel() * 2 > total, bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3) -> DataFrame:
    """``doc_id, fingerprint`` (the 64 bits as a signed long), one row per input row."""
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.fromiter((fingerprint(space_words(t.as_py()), shingle) for t in batch["text"].cast(pa.binary())),
                                 "<u8", batch.num_rows)
            yield pa.record_batch({"doc_id": batch["doc_id"], "fingerprint": pa.array(prints.view("<i8"))})

    id_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(per_batch, f"doc_id {id_type}, fingerprint long")


def _index(prints: DataFrame, bit: int) -> DataFrame:
    """Keys of each fingerprint: both halves as they are, and every variant that deletes a bit equal to ``bit``.

    A key packs which half it is, the deleted bit's place (32: none) and the
    half with that bit cleared.
    """
    halves = []
    for half in (0, 1):
        value = f"(shiftrightunsigned(fp, {32 * half}) & 4294967295L)"
        base = f"shiftleft({half}L, 38)"
        halves.append(f"array({base} | shiftleft(32L, 32) | {value})")
        halves.append(
            f"transform(filter(sequence(0, 31), i -> (shiftright({value}, i) & 1L) = {bit}L), "
            f"i -> {base} | shiftleft(cast(i as bigint), 32) | ({value} & ~shiftleft(1L, i)))")
    return prints.select("fp", F.explode(F.expr(f"concat({', '.join(halves)})")).alias("key"))


def close_pairs(prints: DataFrame) -> DataFrame:
    """``left_fp, right_fp``: all pairs of distinct fingerprints (column ``fp``) at most three bits apart.

    A pair may appear twice, once for each half that agrees.
    """
    clear = _index(prints, 0).withColumnRenamed("fp", "left_fp")
    set_ = _index(prints, 1).withColumnRenamed("fp", "right_fp")
    whole_half = "(shiftright(key, 32) & 63L) = 32L"
    return clear.join(set_, "key").where(
        f"bit_count(left_fp ^ right_fp) <= {MAX_BITS} and (not {whole_half} or left_fp < right_fp)"
    ).select("left_fp", "right_fp")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3) -> DataFrame:
    """``doc_id, fingerprint, component_id``: one row per input row with its group of near-duplicates.

    Texts are linked if their fingerprints differ in at most three bits, and
    ``component_id`` is the smallest id that links lead to. Null, empty and blank
    texts have fingerprint zero and are linked like any other. Repeated rows stay
    repeated. A row with a null id takes part and gets its group's id. An empty
    table gives an empty result. Columns beside the two named ones are ignored.
    """
    prints = settled(fingerprints(docs, id_col, text_col, shingle))
    distinct = settled(prints.groupBy(F.col("fingerprint").alias("fp")).agg(F.min("doc_id").alias("first_id")))
    groups = connected_components(close_pairs(distinct.select("fp")), "left_fp", "right_fp")
    linked = distinct.join(groups, distinct.fp == groups.node).select("fp", "component", "first_id")
    smallest = linked.groupBy("component").agg(F.min("first_id").alias("component_id"))
    members = linked.join(smallest, "component").select(F.col("fp").alias("member"), "component_id")
    ids = distinct.join(members, distinct.fp == members.member, "left").select(
        "fp", F.coalesce("component_id", "first_id").alias("component_id"))
    return prints.join(ids, prints.fingerprint == ids.fp).select("doc_id", "fingerprint", "component_id")


def one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3) -> DataFrame:
    """The rows, with all their columns, of one document per group of near-duplicates: the one of smallest id.

    Of rows that share that id one stays, and of a group without any id one row.
    The rows are written with a number each before the search, so that a row is
    the same one whenever it is read.
    """
    folder = new_folder(docs.sparkSession, "numbered-documents")
    number = "row"
    while number in docs.columns:
        number += "_"
    docs.withColumn(number, F.monotonically_increasing_id()).write.parquet(folder)
    numbered = docs.sparkSession.read.parquet(folder)
    mark = F.struct(F.col(id_col).isNull().alias("nameless"), F.col(id_col).alias("id"), F.col(number).alias("row"))
    found = near_duplicates(numbered.select(mark.alias("mark"), F.col(text_col).alias("text")), "mark", "text", shingle)
    first = found.where("doc_id.row = component_id.row").select(F.col("doc_id.row").alias(number))
    return numbered.join(first, number, "left_semi").select(docs.columns)
