"""Encoding groups of whole texts, each distinct piece of a group once.

The split patterns of byte-level vocabularies never join a space that a visible
character follows to the text before it. A text can therefore be cut there, and
its encoding is the encodings of its pieces in a row. Cutting, finding the distinct
pieces and putting their encodings together is done on Arrow arrays.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BYTES = np.arange(256)
#: Bytes that surely begin a visible character. The first bytes of white space outside ASCII are left out.
VISIBLE = (_BYTES > 32) & ~np.isin(_BYTES, [0xC2, 0xE1, 0xE2, 0xE3])
LETTER = np.isin(_BYTES, list(string.ascii_letters.encode()))
#: Bytes that a word of letters never has.
ENDS_WORD = ~LETTER & (_BYTES < 128)


def cut_places(ends: np.ndarray, data: np.ndarray, behind_words: bool) -> np.ndarray:
    """Where the pieces of texts begin, and the end of the last one, given where the texts end in their bytes."""
    cut = np.zeros(len(data) + 1, bool)
    cut[:-2] = (data[:-1] == ord(" ")) & VISIBLE[data[1:]]
    if behind_words:
        cut[1:-1] |= LETTER[data[:-1]] & ENDS_WORD[data[1:]]
    cut[ends[1:] - 1] = False  # what follows a text's last character is another text
    cut[ends] = True
    return np.flatnonzero(cut).astype(np.int32)


def encode_by_pieces(texts: list[str | None], encode: Callable[[pa.StringArray], pa.BinaryArray],
                     behind_words: bool) -> list[bytes]:
    """The packed ids of each text, from those that ``encode`` gives for distinct pieces; a null text counts as empty.

    With ``behind_words``, texts are also cut behind an ASCII letter that another ASCII
    character than a letter follows, for patterns whose words of letters always end there.
    """
    whole = pa.array([text or "" for text in texts], pa.string())
    ends, data = np.frombuffer(whole.buffers()[1], np.int32), whole.buffers()[2]
    cuts = cut_places(ends, np.frombuffer(data, np.uint8), behind_words)
    pieces = pa.StringArray.from_buffers(len(cuts) - 1, pa.py_buffer(cuts), data).dictionary_encode()
    ids = encode(pieces.dictionary).take(pieces.indices)
    id_ends = np.frombuffer(ids.buffers()[1], np.int32)[np.searchsorted(cuts, ends)]
    return pa.Array.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer(id_ends), ids.buffers()[2]]).to_pylist()


def text_groups(batch: pa.RecordBatch, group_bytes: int) -> Iterator[pa.RecordBatch]:
    """The rows in groups of about ``group_bytes`` of text; a longer text is not cut."""
    before = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0), dtype=np.int64) // group_bytes
    starts = np.flatnonzero(np.diff(before, prepend=-1)).tolist()
    for start, end in zip(starts, [*starts[1:], batch.num_rows]):
        yield batch.slice(start, end - start)
