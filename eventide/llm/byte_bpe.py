"""Byte-level BPE encoding and decoding with a public vocabulary's merge ranks.

Merges are taken from a queue made for them: one bucket per merge rank holds the
places in the token list where that merge applies, and a two-level bitmap of the
ranks in use gives the lowest one by find-first-set. Entries that an earlier
merge has overtaken are skipped when they come up. The cost of a merge does not
depend on the length of the list, so a piece without any break, however long, takes
about as long per byte as a short word. The words of many texts are merged in one
list, and the places of a bucket that cannot affect each other are merged at once.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Callable, Iterator
from functools import cached_property, lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.pieces import encode_by_pieces, text_groups

#: How the vocabularies split a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The lower bitmap has words of 256 ranks; Python's integers serve as words of any width.
WORD_BITS, WORD_MASK = 8, 255
#: A byte that UTF-8 text never has, to keep pieces apart that are merged together.
GAP = b"\xff"
#: Stands for no rank; larger than any.
NO_RANK = (1 << 31) - 1
#: Stands for no token, where a token has been merged into the one before it.
TAKEN = -1
#: Bytes of pieces that are merged together; a longer piece is merged alone.
MERGED_BYTES = 1 << 20
#: Bytes of text whose distinct pieces are encoded together.
GROUP_BYTES = 1 << 23
#: Pieces that are split into words and encoded together.
PIECES_AT_ONCE = 100_000
#: Rows that are handed on together.
ROWS_OUT = 500
#: Buckets with fewer places are merged one place at a time.
FEW_PLACES = 12


class RankQueue:
    """Places by the rank of their merge, lowest rank first."""

    def __init__(self, n_ranks: int):
        self.buckets: dict[int, array] = {}
        self.words = [0] * ((n_ranks >> WORD_BITS) + 1)
        self.in_use = 0

    def bucket(self, rank: int) -> array:
        """The places of a rank, to add more to."""
        found = self.buckets.get(rank)
        if found is None:
            found = self.buckets[rank] = array("i")
            self.words[rank >> WORD_BITS] |= 1 << (rank & WORD_MASK)
            self.in_use |= 1 << (rank >> WORD_BITS)
        return found

    def add(self, ranks: np.ndarray, places: np.ndarray) -> None:
        """Add places, each with its rank or ``NO_RANK``."""
        kept = np.flatnonzero(ranks != NO_RANK)
        kept = kept[np.argsort(ranks[kept], kind="stable")]
        ranks, places = ranks[kept], places[kept]
        begins = np.flatnonzero(np.diff(ranks, prepend=-1))
        begin_list = begins.tolist()
        for rank, begin, end in zip(ranks[begins].tolist(), begin_list, [*begin_list[1:], len(ranks)]):
            self.bucket(rank).frombytes(places[begin:end].tobytes())

    def pop(self) -> tuple[int, array]:
        """The lowest rank in use and its places."""
        word = (self.in_use & -self.in_use).bit_length() - 1
        lowest = self.words[word]
        rank = (word << WORD_BITS) + (lowest & -lowest).bit_length() - 1
        self.words[word] = lowest = lowest & (lowest - 1)
        if not lowest:
            self.in_use &= self.in_use - 1
        return rank, self.buckets.pop(rank)


class Neighbours:
    """For each token, the tokens on one side that it merges with, and the ranks of these merges."""

    def __init__(self, tokens: np.ndarray, others: np.ndarray, ranks: np.ndarray, n_ranks: int):
        order = np.argsort(tokens, kind="stable")
        self.others, self.ranks = others[order], ranks[order]
        self.begins = np.searchsorted(tokens[order], np.arange(n_ranks + 1)).tolist()
        self.rank_with = np.full(n_ranks + 1, NO_RANK, np.int32)

    def merged(self, token: int, others: np.ndarray) -> np.ndarray:
        """The rank of the merge of ``token`` with each of ``others``."""
        own = slice(self.begins[token], self.begins[token + 1])
        self.rank_with[self.others[own]] = self.ranks[own]
        found = self.rank_with[others]
        self.rank_with[self.others[own]] = NO_RANK
        return found


class ByteBpe:
    """A vocabulary of byte strings with their ranks, which are also their ids. Every single byte has one."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.gap_id = len(self.tokens)
        self.byte_ids = np.array([ranks[bytes([byte])] for byte in range(255)] + [self.gap_id], np.int32)
        self.pair_ranks = np.full(1 << 16, NO_RANK, np.int32)
        for token, rank in ranks.items():
            if len(token) == 2 and GAP not in token:
                self.pair_ranks[token[0] << 8 | token[1]] = rank

    @cached_property
    def neighbours(self) -> tuple[Neighbours, Neighbours]:
        """What each token merges with on its left and on its right."""
        rank_of, found = self.ranks.get, array("i")
        for token, rank in self.ranks.items():
            if GAP not in token:
                for cut in range(1, len(token)):
                    left, right = rank_of(token[:cut]), rank_of(token[cut:])
                    if left is not None and right is not None:
                        found.extend((left, right, rank))
        left, right, rank = np.array(found, np.int32).reshape(-1, 3).T
        return Neighbours(right, left, rank, self.gap_id), Neighbours(left, right, rank, self.gap_id)

    def merge(self, data: bytes) -> np.ndarray:
        """Ids of pieces of UTF-8 text with a ``GAP`` before, between and behind them, each gap as ``gap_id``.

        Always the lowest rank is merged first, and its leftmost place. No token has a
        gap in it, so each piece is merged as if it were alone.
        """
        codes = np.frombuffer(data, np.uint8)
        places = np.arange(-1, len(data) + 1, dtype=np.int32)
        found, before, after = self.byte_ids[codes], places[:-2].copy(), places[2:].copy()
        rank_at = np.append(self.pair_ranks[codes[:-1].astype(np.int32) << 8 | codes[1:]], np.int32(NO_RANK))
        piece_at = np.cumsum(codes == GAP[0], dtype=np.int32)
        on_left, on_right = self.neighbours
        queue = RankQueue(self.gap_id)
        queue.add(rank_at, places[1:-1])
        one_by_one = self._one_by_one(data, queue, *map(memoryview, (found, before, after, rank_at)))
        while queue.in_use:
            rank, bucket = queue.pop()
            if len(bucket) < FEW_PLACES:
                one_by_one(rank, sorted(bucket))
                continue
            at = np.frombuffer(bucket, np.int32)
            at = at[rank_at[at] == rank]
            taken, left = after[at], before[at]
            end = after[taken]
            left_ranks, right_ranks = on_left.merged(rank, found[left]), on_right.merged(rank, found[end])
            # Places that touch each other, or make a merge that goes first, need their order, with all others of their piece.
            ordered = (rank_at[taken] == rank) | (rank_at[end] == rank) | (np.minimum(left_ranks, right_ranks) < rank)
            if ordered.any():
                pieces = piece_at[at]
                ordered = np.isin(pieces, pieces[ordered])
                one_by_one(rank, np.sort(at[ordered]).tolist())
                at, taken, left, end, left_ranks, right_ranks = (
                    x[~ordered] for x in (at, taken, left, end, left_ranks, right_ranks))
            found[at], found[taken], rank_at[taken] = rank, TAKEN, NO_RANK
            after[at], before[end] = end, at
            rank_at[left], rank_at[at] = left_ranks, right_ranks
            queue.add(np.concatenate((left_ranks, right_ranks)), np.concatenate((left, at)))
        return found[found != TAKEN]

    def _one_by_one(self, data: bytes, queue: RankQueue, found: memoryview, before: memoryview, after: memoryview,
                    rank_at: memoryview) -> Callable[[int, list[int]], None]:
        """A function that merges ascending places of one rank in their order."""
        rank_of = self.ranks.get

        def merge_places(rank: int, places: list[int]) -> None:
            for done, place in enumerate(places, 1):
                if rank_at[place] != rank:
                    continue
                taken = after[place]
                end = after[place] = after[taken]
                before[end] = place
                found[place], found[taken], rank_at[taken] = rank, TAKEN, NO_RANK
                left = before[place]
                on_left = rank_at[left] = rank_of(data[left:end], NO_RANK)
                on_right = rank_at[place] = rank_of(data[place:after[end]], NO_RANK)
                if on_left != NO_RANK:
                    queue.bucket(on_left).append(left)
                if on_right != NO_RANK:
                    queue.bucket(on_right).append(place)
                if (on_left < rank or on_right < rank) and done < len(places):  # the rest has to wait
                    queue.bucket(rank).extend(places[done:])
                    break

        return merge_places

    def encode(self, pieces: list[str]) -> list[bytes]:
        """Ids of each split piece as little-endian unsigned 32-bit integers; a piece that is a token is not merged."""
        data = [piece.encode() for piece in pieces]
        encoded = [b"" if rank is None else rank.to_bytes(4, "little") for rank in map(self.ranks.get, data)]
        waiting, held = [], 0
        for place, ids in enumerate(encoded):
            if not ids:
                waiting.append(place)
                held += len(data[place])
            if waiting and (held >= MERGED_BYTES or place == len(data) - 1):
                ids = self.merge(GAP + GAP.join(data[i] for i in waiting) + GAP)
                gaps, packed = (4 * np.flatnonzero(ids == self.gap_id)).tolist(), ids.astype("<u4").tobytes()
                for i, begin, end in zip(waiting, gaps, gaps[1:]):
                    encoded[i] = packed[begin + 4:end]
                waiting, held = [], 0
        return encoded

    def decode(self, ids: bytes) -> bytes:
        """The bytes that packed ids stand for."""
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def read_ranks(path: str) -> dict[bytes, int]:
    """A rank file: a base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


@lru_cache(maxsize=2)
def _vocabulary(file_name: str, folder: str | None) -> ByteBpe:
    return ByteBpe(read_ranks(os.path.join(folder or os.environ["TOKENIZER_DIR"], file_name)))


class TextEncoder:
    """A vocabulary and its split pattern for groups of whole texts."""

    def __init__(self, vocabulary: ByteBpe, pattern: str):
        self.vocabulary = vocabulary
        self.split = regex.compile(pattern).findall
        self.behind_words = pattern == SPLIT_PATTERN  # other patterns may join a mark to the word before it

    def __call__(self, texts: list[str | None]) -> list[bytes]:
        """The packed ids of each text; a null text counts as empty."""
        return encode_by_pieces(texts, self._encode, self.behind_words)

    def _encode(self, pieces: pa.StringArray) -> pa.BinaryArray:
        """The packed ids of each piece."""
        ends, packed = [0], []
        for start in range(0, len(pieces), PIECES_AT_ONCE):
            some = pieces.slice(start, PIECES_AT_ONCE).to_numpy(zero_copy_only=False)  # much faster than to_pylist
            words = [self.split(piece) for piece in some]
            ids = self.vocabulary.encode(list(chain.from_iterable(words)))
            id_ends = np.cumsum([0, *map(len, ids)])[np.cumsum([*map(len, words)])]
            ends.extend((ends[-1] + id_ends).tolist())
            packed.append(b"".join(ids))
        return pa.Array.from_buffers(
            pa.binary(), len(pieces), [None, pa.py_buffer(np.array(ends, np.int32)), pa.py_buffer(b"".join(packed))])


@lru_cache(maxsize=2)
def _encoder(file_name: str, folder: str | None, pattern: str) -> TextEncoder:
    return TextEncoder(_vocabulary(file_name, folder), pattern)


def encode_texts(docs: DataFrame, vocabulary: str, folder: str | None = None, id_col: str = "doc_id",
                 text_col: str = "text", pattern: str = SPLIT_PATTERN) -> DataFrame:
    """``doc_id, ids``: the token ids of each whole text, packed as little-endian unsigned 32-bit integers.

    ``vocabulary`` names a rank file in ``folder``, by default the folder that
    TOKENIZER_DIR names in the worker processes. Strings that look like special
    tokens are ordinary text. A null or empty text gives no ids. Repeated rows
    stay, other columns are ignored, and an empty table gives an empty result.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoder(vocabulary, folder, pattern)
        for batch in batches:
            for part in text_groups(batch, GROUP_BYTES):
                ids = encode(part["text"].to_pylist())
                for start in range(0, len(ids), ROWS_OUT):
                    some = pa.array(ids[start:start + ROWS_OUT], pa.binary())
                    yield pa.record_batch({"doc_id": part["doc_id"].slice(start, ROWS_OUT), "ids": some})

    id_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(per_batch, f"doc_id {id_type}, ids binary")


def decode_ids(encoded: DataFrame, vocabulary: str, folder: str | None = None) -> DataFrame:
    """The rows of ``encode_texts`` with ``decoded``, the bytes that the ids stand for; null ids give no bytes."""
    columns = encoded.columns

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = _vocabulary(vocabulary, folder).decode
        for batch in batches:
            texts = pa.array([decode(ids.as_py() or b"") for ids in batch["ids"]], pa.binary())
            yield pa.record_batch([*(batch[c] for c in columns), texts], [*columns, "decoded"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return encoded.mapInArrow(per_batch, f"{fields}, decoded binary")
