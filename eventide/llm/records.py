"""Token sequences as framed binary records, with an offset index for shuffled reads.

A data file is a row of records, each framed as training readers expect it:

====== ====================================================
bytes  content
====== ====================================================
8      length of the sequence in bytes, little-endian
4      masked CRC-32C of those eight bytes
length token ids, little-endian, of 2 or 4 bytes each
4      masked CRC-32C of the sequence
====== ====================================================

The index is a Parquet table with one row per record. Data files carry unique
names and count only once the index names them, so a task that is lost or run
twice leaves nothing that a reader would see.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs as pafs
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from eventide.llm.byte_bpe import SPLIT_PATTERN
from eventide.llm.crc32c import crc32c
from eventide.llm.pieces import encode_by_pieces, text_groups

MASK_ADDEND = 0xA282EAD8
#: Texts in which every library finds the same letters and digits, whatever its Unicode version.
LATIN = re.compile("[\x00-\u024f\u2010-\u2027\u2030-\u205e]*")
#: Bytes of text whose distinct pieces are encoded together.
GROUP_BYTES = 1 << 24
#: Pieces whose words go to the tokenizer's model in one string.
PIECES_AT_ONCE = 1000
#: A byte that UTF-8 text never has, to keep words apart that are merged together.
GAP = b"\xff"
_BYTES = np.arange(256)
#: Bytes around each sequence: length, its checksum, and the sequence's checksum.
HEAD, TAIL = 12, 4


def masked(checksums: np.ndarray) -> np.ndarray:
    """Checksums turned by 15 bits and shifted by a constant, so that a checksum of framed data stays meaningful."""
    return ((checksums >> np.uint32(15)) | (checksums << np.uint32(17))) + np.uint32(MASK_ADDEND)


def frame(sequences: list[bytes]) -> list[bytes]:
    """The record of each sequence."""
    lengths = [len(s).to_bytes(8, "little") for s in sequences]
    of_lengths, of_data = masked(crc32c(lengths)), masked(crc32c(sequences))
    return [b"".join((n, a.tobytes(), s, b.tobytes())) for n, a, s, b in zip(lengths, of_lengths, sequences, of_data)]


def unframe(records: list[bytes]) -> list[bytes]:
    """The sequence of each record; a ValueError if a length or checksum is wrong."""
    lengths, sequences = [r[:8] for r in records], [r[HEAD:-TAIL] for r in records]
    sound = [int.from_bytes(n, "little") for n in lengths] == [len(s) for s in sequences]
    heads = np.frombuffer(b"".join(r[8:HEAD] for r in records), "<u4")
    tails = np.frombuffer(b"".join(r[-TAIL:] for r in records), "<u4")
    if not sound or (masked(crc32c(lengths)) != heads).any() or (masked(crc32c(sequences)) != tails).any():
        raise ValueError("a record's length or checksum does not match its bytes")
    return sequences


def _byte_letters() -> np.ndarray:
    """The visible letter that byte-level vocabularies write for each byte: itself, or the next one from 256 on."""
    hidden = ~np.isin(_BYTES, [*range(33, 127), *range(161, 173), *range(174, 256)])
    return np.where(hidden, 255 + np.cumsum(hidden), _BYTES).astype("<u2")


BYTE_LETTERS = _byte_letters()


class TextEncoder:
    """A byte-level tokenizer file for groups of whole texts; each distinct piece of a group is encoded once.

    The split pattern of such files always begins a new word at a space that a visible character follows, and
    behind a letter that no other follows, so texts are cut there. Words are split here and go straight to the
    tokenizer's model, many in one string, which spares the library's costly text offsets. Every token stands for
    as many bytes as its name has letters, which tells where the ids of a piece end.
    """

    def __init__(self, path: str):
        tokenizer = Tokenizer.from_file(path)
        self.cut_words, self.merge = tokenizer.pre_tokenizer.pre_tokenize_str, Tokenizer(tokenizer.model).encode_batch_fast
        self.find_words = regex.compile(SPLIT_PATTERN).findall
        names = tokenizer.get_vocab()
        self.gap_id = names[chr(BYTE_LETTERS[GAP[0]])]
        self.token_bytes = np.zeros(max(names.values()) + 1, np.int64)
        self.token_bytes[list(names.values())] = [len(name) for name in names]

    def __call__(self, texts: list[str | None]) -> list[bytes]:
        """The packed ids of each text; a null text counts as empty."""
        return encode_by_pieces(texts, self._encode, behind_words=True)

    def _split(self, piece: str) -> list[str]:
        if piece[0] == " " and piece.isascii() and piece[1:].isalpha():
            return [piece]
        if LATIN.fullmatch(piece):
            return self.find_words(piece)
        return [piece[begin:end] for _, (begin, end) in self.cut_words(piece)]

    def _encode(self, pieces: pa.StringArray) -> pa.BinaryArray:
        """The packed ids of each piece."""
        found = [np.zeros(0, np.uint32)]
        for start in range(0, len(pieces), PIECES_AT_ONCE):
            some = pieces.slice(start, PIECES_AT_ONCE).to_numpy(zero_copy_only=False)  # much faster than to_pylist
            words = GAP.join(map(str.encode, chain.from_iterable(map(self._split, some))))
            letters = BYTE_LETTERS[np.frombuffer(words, np.uint8)].tobytes().decode("utf-16-le")
            ids = np.array(self.merge([letters], add_special_tokens=False)[0].ids, np.uint32)
            found.append(ids[ids != self.gap_id])
        ids = np.concatenate(found)
        token_ends = np.cumsum(np.append(0, self.token_bytes[ids]))
        piece_ends = np.cumsum(np.append(0, pc.binary_length(pieces)))
        id_ends = np.searchsorted(token_ends, piece_ends)
        if token_ends[-1] != piece_ends[-1] or (token_ends[id_ends] != piece_ends).any():
            raise ValueError("the tokenizer's ids do not stand for the bytes of the text")
        return pa.Array.from_buffers(
            pa.binary(), len(pieces), [None, pa.py_buffer((4 * id_ends).astype(np.int32)), pa.py_buffer(ids)])


@lru_cache(maxsize=2)
def _encoder(file_name: str, folder: str | None) -> TextEncoder:
    return TextEncoder(os.path.join(folder or os.environ["TOKENIZER_DIR"], file_name))


def tokenised(docs: DataFrame, vocabulary: str, end_id: int, folder: str | None = None,
              id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, ids``: each whole text by a byte-level tokenizer file, with ``end_id`` after it, in ascending id order.

    Rows are dealt out by ranges of the id and sorted within them. A null or empty
    text gives the end id alone. Special tokens written out in a text are ordinary
    text. ``ids`` are packed little-endian unsigned 32-bit integers.
    """
    rows = (docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
            .repartitionByRange("doc_id").sortWithinPartitions("doc_id"))
    end = end_id.to_bytes(4, "little")

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoder(vocabulary, folder)
        for batch in batches:
            for part in text_groups(batch, GROUP_BYTES):
                ids = [x + end for x in encode(part["text"].to_pylist())]
                yield pa.record_batch({"doc_id": part["doc_id"], "ids": pa.array(ids, pa.binary())})

    id_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(per_batch, f"doc_id {id_type}, ids binary")


def write_records(sequences: DataFrame, folder: str, id_bytes: int = 4) -> None:
    """Write ``doc_id, ids`` as record files and their index below ``folder``, in the order of the rows given.

    One file per partition. ``id_bytes`` 2 halves the files of a vocabulary of up
    to 65,536 ids. ``folder`` is a path or URI that worker processes can write to.
    """

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        name, offset, before, out = f"data/part-{part:06d}-{uuid.uuid4().hex}.rec", 0, 0, None
        for batch in batches:
            for rows in (batch.slice(i, 500) for i in range(0, batch.num_rows, 500)):
                if out is None:
                    store, path = pafs.FileSystem.from_uri(f"{folder}/{name}")
                    store.create_dir(os.path.dirname(path), recursive=True)
                    out = store.open_output_stream(path)
                ids = [np.frombuffer(x.as_py(), "<u4") for x in rows["ids"]]
                if id_bytes == 2 and any(x.size and x.max() > 65535 for x in ids):
                    raise ValueError("an id does not fit in two bytes")
                records = frame([x.astype(f"<u{id_bytes}").tobytes() for x in ids])
                out.write(b"".join(records))
                lengths, counts = np.array([len(r) for r in records]), np.array([x.size for x in ids])
                yield pa.record_batch({
                    "doc_id": rows["doc_id"], "part": pa.array([part] * len(ids), pa.int32()),
                    "file": pa.array([name] * len(ids)), "offset": pa.array(offset + np.cumsum(lengths) - lengths),
                    "length": pa.array(lengths), "ids_before": pa.array(before + np.cumsum(counts) - counts),
                    "n_ids": pa.array(counts), "id_bytes": pa.array([id_bytes] * len(ids), pa.int32())})
                offset, before = offset + int(lengths.sum()), before + int(counts.sum())
        if out is not None:
            out.close()

    id_type = sequences.schema["doc_id"].dataType.simpleString()
    sequences.mapInArrow(per_batch, f"doc_id {id_type}, part int, file string, offset long, length long, "
                                    "ids_before long, n_ids long, id_bytes int").write.parquet(f"{folder}/index")


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record: where it is, and how many ids all records before it hold (``start``)."""
    index = spark.read.parquet(f"{folder}/index")
    files = index.groupBy("part").agg(F.sum("n_ids").alias("ids"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    bases = files.select("part", F.coalesce(F.sum("ids").over(earlier), F.lit(0)).alias("base"))
    return index.join(F.broadcast(bases), "part").withColumn("start", F.col("base") + F.col("ids_before"))


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """``doc_id, start, ids`` of the records that rows of the index name, in any order, with all checksums verified."""

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, source = None, None
        for batch in batches:
            for rows in (batch.slice(i, 500) for i in range(0, batch.num_rows, 500)):
                records = []
                for file, offset, length in zip(*(rows[c].to_pylist() for c in ("file", "offset", "length"))):
                    if file != name:
                        store, path = pafs.FileSystem.from_uri(f"{folder}/{file}")
                        name, source = file, store.open_input_file(path)
                    records.append(source.read_at(length, offset))
                widths = rows["id_bytes"].to_pylist()
                ids = [np.frombuffer(s, f"<u{w}").astype("<u4").tobytes() for s, w in zip(unframe(records), widths)]
                yield pa.record_batch({"doc_id": rows["doc_id"], "start": rows["start"], "ids": pa.array(ids, pa.binary())})

    id_type = index.schema["doc_id"].dataType.simpleString()
    return index.select("doc_id", "start", "file", "offset", "length", "id_bytes").mapInArrow(
        per_batch, f"doc_id {id_type}, start long, ids binary")
