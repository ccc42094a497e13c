"""Vectors as short codes: each part of a vector becomes the number of the nearest entry in that part's codebook.

Components are scaled to integers, so distances, sums and codebooks are exact and
do not depend on how Spark deals out the rows. Many vectors share the beginnings
of their parts. The distinct parts of a block therefore form a trie: they are
walked in lexicographic order, and the distances to all entries that a common
beginning has gathered are added up once. At a leaf, the smallest distance gives
the code, and the leaf's weight counts its copies in the sums that move the
entries.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Vectors whose parts form one trie, and leaves of it that are open at once.
BLOCK, LEAVES = 1 << 15, 1 << 13
#: Larger scaled components are cut to this, so that distances and sums fit in 64 bits.
LARGEST = 1 << 27


def usable(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", keep: Sequence[str] = ()) -> DataFrame:
    """``vec_id, vector`` and the columns named in ``keep``, for all vectors that can be coded.

    Left out are null vectors, those with null, NaN or infinite components, and
    those of another length than most (of equally common lengths, the larger one
    counts). Repeated rows stay.
    """
    sound = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    rows = vectors.where(sound).select(F.col(id_col).alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"), *keep)
    common = rows.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return rows.where(F.size("vector") == (common.length if common else 0))


def whole_numbers(vectors: pa.Array, parts: int, scale: float) -> np.ndarray:
    """The components as scaled integers, rounded down, shaped (vectors, parts, length of a part)."""
    scaled = np.floor(np.asarray(vectors.flatten()) * scale)
    return np.clip(scaled, -LARGEST, LARGEST).astype(np.int64).reshape(len(vectors), parts, -1)


def nearest_entries(leaves: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest entry (the first of equals) and squared distance for sorted distinct parts.

    ``fresh[i, d]`` tells that leaf i leaves the path of the leaf before it at
    depth d or above, so that a new node of the trie begins there.
    """
    codes, errors = np.empty(len(leaves), np.int64), np.empty(len(leaves), np.int64)
    for start in range(0, len(leaves), LEAVES):
        run = leaves[start:start + LEAVES]
        fresh = np.ones(run.shape, bool)
        fresh[1:] = np.logical_or.accumulate(run[1:] != run[:-1], axis=1)
        gathered, node_of_leaf = np.zeros((1, len(entries)), np.int64), np.zeros(len(run), np.int64)
        for depth in range(run.shape[1]):
            begins = np.flatnonzero(fresh[:, depth])
            apart = run[begins, depth, None] - entries[None, :, depth]
            gathered = gathered[node_of_leaf[begins]] + apart * apart
            node_of_leaf = np.cumsum(fresh[:, depth]) - 1
        best = gathered.argmin(axis=1)
        codes[start:start + LEAVES] = best[node_of_leaf]
        errors[start:start + LEAVES] = gathered[np.arange(len(best)), best][node_of_leaf]
    return codes, errors


def _walk(numbers: np.ndarray, codebooks: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """For each part position: distinct parts, copies of each, their codes and errors, and each vector's leaf."""
    for part, entries in enumerate(codebooks):
        column = numbers[:, part]
        order = np.lexsort(column.T[::-1])
        ranked = column[order]
        first = np.ones(len(ranked), bool)
        first[1:] = (ranked[1:] != ranked[:-1]).any(axis=1)
        leaf = np.empty(len(ranked), np.int64)
        leaf[order] = np.cumsum(first) - 1
        leaves = ranked[first]
        yield leaves, np.bincount(leaf), *nearest_entries(leaves, entries), leaf


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    held = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= BLOCK:
            yield pa.Table.from_batches(held)
            held = []
    if held:
        yield pa.Table.from_batches(held)


def train_codebooks(rows: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2, scale: float = 256) -> np.ndarray:
    """Codebooks shaped (parts, entries, length of a part) for the rows of ``usable``.

    They begin as the parts of the ``entries`` vectors of smallest id (fewer if
    there are fewer). Each round moves every entry to the mean of the parts nearest
    to it, rounded down; an entry that no part is nearest to stays. Only sums per
    entry leave a task. Rows without an id take part but never start a codebook.
    """
    first = rows.where("vec_id is not null").orderBy("vec_id", "vector").limit(entries).select("vector").toArrow()["vector"].combine_chunks()
    if not len(first):
        return np.zeros((parts, 0, 0), np.int64)
    if len(first[0]) % parts:
        raise ValueError(f"vectors of {len(first[0])} components cannot be cut into {parts} equal parts")
    books = np.ascontiguousarray(whole_numbers(first, parts, scale).transpose(1, 0, 2))
    shape = (parts, books.shape[1], books.shape[2] + 1)
    for _ in range(rounds):

        def sums(batches: Iterator[pa.RecordBatch], books: np.ndarray = books) -> Iterator[pa.RecordBatch]:
            total = np.zeros(shape, np.int64)
            for block in _blocks(batches):
                numbers = whole_numbers(block["vector"].combine_chunks(), parts, scale)
                for part, (leaves, copies, codes, _, _) in enumerate(_walk(numbers, books)):
                    for place, values in enumerate([np.ones(len(leaves), np.int64), *leaves.T]):
                        total[part, :, place] += np.bincount(codes, copies * values, shape[1]).astype(np.int64)
            yield pa.record_batch({"place": pa.array(np.arange(total.size)), "total": pa.array(total.ravel())})

        moved = np.zeros(shape, np.int64)
        for row in rows.select("vector").mapInArrow(sums, "place long, total long").groupBy("place").agg(
                F.sum("total").alias("total")).collect():
            moved.flat[row.place] = row.total
        used = moved[..., :1]
        books = np.where(used > 0, moved[..., 1:] // np.maximum(used, 1), books)
    return books


def encode_vectors(rows: DataFrame, codebooks: np.ndarray, scale: float = 256) -> DataFrame:
    """The rows of ``usable`` with ``code``, a byte for each part, and ``error``, the squared distance to those entries, for ``vector``."""
    parts, kept = len(codebooks), rows.drop("vector")

    def codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            numbers = whole_numbers(block["vector"].combine_chunks(), parts, scale)
            code, error = np.empty((len(numbers), parts), np.uint8), np.zeros(len(numbers), np.int64)
            for part, (_, _, nearest, apart, leaf) in enumerate(_walk(numbers, codebooks)):
                code[:, part] = nearest[leaf]
                error += apart[leaf]
            packed = pa.array([bytes(row) for row in code], pa.binary())
            yield pa.record_batch({**{c: block[c].combine_chunks() for c in names}, "code": packed, "error": pa.array(error)})

    names = kept.columns
    return rows.mapInArrow(codes, StructType(kept.schema.fields).add("code", "binary").add("error", "long"))
