"""Benchmark passages in documents, by a prefix-filtered join.

A window of an item occurs in a document only if all of its words do, so one word
is enough to look for it: the rarest, counted over all documents. Documents are
joined with that index word by word. A match says where in the document the
window would have to lie; windows that would not fit are passed over, and the
rest are compared word for word.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.durable import settled
from eventide.llm.keeping import keep_texts
from eventide.llm.words import plain_words

#: Words per window; a shorter item is one window.
WINDOW = 10
#: Characters of benchmark text indexed at once; longer benchmarks take one pass over the documents per block.
BLOCK_CHARS = 2_000_000


class WindowIndex:
    """The distinct windows of a block of items, reachable through the rarest word of each.

    Below a word they are grouped by its place in the window and the window's length,
    so a word that many windows share costs a document one comparison per group.
    """

    def __init__(self, items: list[tuple[str, list[bytes]]], counts: dict[bytes, int], window: int):
        self.groups: dict[bytes, dict[tuple[int, int], dict[tuple[bytes, ...], set[str]]]] = {}
        for name, words in items:
            size = min(window, len(words))
            for start in range(len(words) - size + 1) if size else ():
                content = tuple(words[start:start + size])
                _, rarest, place = min((counts.get(word, 0), word, place) for place, word in enumerate(content))
                group = self.groups.setdefault(rarest, {}).setdefault((place, size), {})
                group.setdefault(content, set()).add(name)

    def find(self, words: list[bytes], known: list[tuple[int, int]] = ()) -> tuple[list[tuple[int, int]], set[str]]:
        """Merged ranges of words in an occurrence of a window, ``known`` ones included, and the ids of its items."""
        groups, found, ranges = self.groups, set(), list(known)
        for at in [i for i, word in enumerate(words) if word in groups]:
            for (place, size), windows in groups[words[at]].items():
                start = at - place
                if start < 0 or start + size > len(words):
                    continue
                if names := windows.get(tuple(words[start:start + size])):
                    ranges.append((start, start + size))
                    found |= names
        return _merged(ranges), found


def _merged(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, end in sorted(ranges):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def count_words(docs: DataFrame, vocabulary: Broadcast) -> DataFrame:
    """``word, n``: how often each word of the vocabulary comes up in all documents (column ``text``)."""

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, counts = vocabulary.value, Counter()
        for batch in batches:
            for text in batch["text"].cast(pa.binary()):
                counts.update(filter(known.__contains__, plain_words(text.as_py())))
        yield pa.record_batch({"word": pa.array(counts.keys(), pa.binary()), "n": pa.array(counts.values(), pa.int64())})

    return docs.select("text").mapInArrow(per_batch, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _parts(words: list[bytes], window: int, most: int) -> Iterator[list[bytes]]:
    """An item in parts of at most ``most`` characters, or one window if that is longer; each window is in one part."""
    begin, held = 0, 0
    for end, word in enumerate(words, 1):
        held += len(word.decode()) + 1
        if held > most and end - begin > window:
            yield words[begin:end - 1]
            begin = end - window
            held = sum(len(w.decode()) + 1 for w in words[begin:end])
    if words:
        yield words[begin:]


def _blocks(benchmark: DataFrame, id_col: str, text_col: str, window: int,
            block_chars: int) -> Iterator[list[tuple[str, list[bytes]]]]:
    """The items with any word, long ones in parts, in blocks of bounded size that arrive one after the other."""
    items = benchmark.select(F.coalesce(F.col(id_col).cast("string"), F.lit("")).alias("name"),
                             F.col(text_col).cast("string").alias("text"))

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cut = [(name, b" ".join(part)) for name, text in zip(batch["name"].to_pylist(), batch["text"].cast(pa.binary()))
                   for part in _parts(plain_words(text.as_py()), window, block_chars)]
            yield pa.record_batch({"name": pa.array([name for name, _ in cut], pa.string()),
                                   "part": pa.array([part for _, part in cut], pa.binary())})

    block, held = [], 0
    for name, part in items.mapInArrow(per_batch, "name string, part binary").distinct().toLocalIterator():
        size = len(part.decode()) + 1
        if block and held + size > block_chars:
            yield block
            block, held = [], 0
        block.append((name, bytes(part).split()))
        held += size
    if block:
        yield block


def _indexes(docs: DataFrame, benchmark: DataFrame, window: int, text_col: str, item_id_col: str, item_text_col: str,
             block_chars: int) -> Iterator[Broadcast]:
    """One broadcast ``WindowIndex`` per block of the benchmark, none for a benchmark without words."""
    context = docs.sparkSession.sparkContext
    texts = docs.select(F.col(text_col).cast("string").alias("text"))
    for block in _blocks(benchmark, item_id_col, item_text_col, window, block_chars):
        vocabulary = context.broadcast({word for _, words in block for word in words})
        counts = {bytes(row.word): row.n for row in count_words(texts, vocabulary).toLocalIterator()}
        yield context.broadcast(WindowIndex(block, counts, window))


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, id_col: str = "doc_id",
                      text_col: str = "text", item_id_col: str = "item_id", item_text_col: str = "text",
                      block_chars: int = BLOCK_CHARS) -> DataFrame:
    """``doc_id, n_words, hits, items``: what each document shares with the benchmark, one row per input row.

    ``hits`` are the word ranges ``[start, end)`` that lie in an occurrence of an
    item's window, merged and in order, and ``items`` the sorted ids of those
    items. Null, empty and wordless texts share nothing, and neither do such
    items; an item with a null id counts under an empty one. Repeated rows stay,
    other columns are ignored, and an empty benchmark leaves every document clean.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    found = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"),
                        F.expr("cast(array() as array<struct<start:int,end:int>>)").alias("hits"),
                        F.expr("cast(array() as array<string>)").alias("items"))
    schema = f"doc_id {id_type}, text string, n_words long, hits array<struct<start:int,end:int>>, items array<string>"
    indexes = _indexes(docs, benchmark, window, text_col, item_id_col, item_text_col, block_chars)
    index, following = next(indexes, None), next(indexes, None)
    while following is not None:
        found = settled(_search(found, index, schema, last=False))
        index, following = following, next(indexes, None)
    return _search(found, index, schema, last=True).drop("text")


def without_overlap(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, text_col: str = "text",
                    item_id_col: str = "item_id", item_text_col: str = "text",
                    block_chars: int = BLOCK_CHARS) -> DataFrame:
    """The rows, with all their columns, in which ``benchmark_overlap`` would find nothing."""
    for number, index in enumerate(_indexes(docs, benchmark, window, text_col, item_id_col, item_text_col, block_chars)):
        docs = _clean(settled(docs) if number else docs, index, text_col)
    return docs


def _clean(docs: DataFrame, index: Broadcast, text_col: str) -> DataFrame:
    return keep_texts(docs, lambda: lambda text: not index.value.find(plain_words((text or "").encode()))[0], text_col)


def _search(docs: DataFrame, index: Broadcast | None, schema: str, last: bool) -> DataFrame:
    """Add one block's findings to ``hits`` and ``items``; the last block needs no texts behind it."""

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = index.value if index else WindowIndex([], {}, WINDOW)
        for batch in batches:
            n_words, hits, items = [], [], []
            earlier = zip(batch["hits"].to_pylist(), batch["items"].to_pylist())
            for text, (old_hits, old_items) in zip(batch["text"].cast(pa.binary()), earlier):
                words = plain_words(text.as_py())
                ranges, names = windows.find(words, [(r["start"], r["end"]) for r in old_hits])
                n_words.append(len(words))
                hits.append([{"start": a, "end": b} for a, b in ranges])
                items.append(sorted(names.union(old_items)))
            texts = pa.nulls(batch.num_rows, pa.string()) if last else batch["text"]
            yield pa.record_batch({
                "doc_id": batch["doc_id"], "text": texts, "n_words": pa.array(n_words, pa.int64()),
                "hits": pa.array(hits, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
                "items": pa.array(items, pa.list_(pa.string()))})

    return docs.select("doc_id", "text", "hits", "items").mapInArrow(per_batch, schema)
