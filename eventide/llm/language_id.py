"""Language identification by compression.

Each language has a dictionary of raw text. A document is compressed with every
dictionary, and the language whose dictionary makes it smallest is the answer: its
words and word parts are already there. Texts go in pieces, so every part of a
long text meets the dictionary and not just its own beginning. Where the best
language barely beats the next one, the document counts as rejected.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.keeping import keep_texts
from eventide.llm.words import plain_words

#: Texts that go into one language's dictionary, and the characters taken of each.
SAMPLE_TEXTS, SAMPLE_CHARS = 64, 3_000
#: Pieces of a longer text that those characters come from, from its beginning to its end.
SAMPLE_PIECES = 10
#: Bytes of text compressed at once.
PIECE = 4_096
LEVEL = 6
#: Share of the second-best size by which the best one has to be smaller.
MARGIN = 0.005
UNDETERMINED = "und"


def _spread(text: Column, chars: int) -> Column:
    """The whole text, or of a longer one about ``chars`` characters in pieces at even distances."""
    size = max(1, chars // SAMPLE_PIECES)
    room = F.length(text) - size
    pieces = [F.substring(text, (room * (place / (SAMPLE_PIECES - 1))).cast("int") + 1, F.lit(size))
              for place in range(SAMPLE_PIECES)]
    return F.when(F.length(text) <= chars, text).otherwise(F.concat_ws(" ", *pieces))


def learn_dictionaries(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
                       sample_texts: int = SAMPLE_TEXTS, sample_chars: int = SAMPLE_CHARS) -> dict[str, bytes]:
    """Raw dictionary content for each language of a labelled table, the most frequent language first.

    A bounded sample: rows are dealt by their text's hash into ``sample_texts``
    groups per language, and the text of lowest hash in each gives
    ``sample_chars`` characters, spread over its whole length. Rows without text or language are left out.
    """
    rows = labelled.select(F.col(lang_col).cast("string").alias("lang"), F.col(text_col).cast("string").alias("text")) \
        .where("lang is not null and length(text) > 0").withColumn("mark", F.xxhash64("text"))
    chosen = rows.groupBy("lang", F.pmod("mark", F.lit(sample_texts)).alias("deal")).agg(
        F.min("mark").alias("mark"), F.count("*").alias("n")).collect()
    texts = rows.where(F.col("mark").isin([row.mark for row in chosen])).groupBy("lang", "mark").agg(
        F.first(_spread(F.col("text"), sample_chars)).alias("text")).collect()
    sizes: Counter[str] = Counter()
    for row in chosen:
        sizes[row.lang] += row.n
    return {lang: b" ".join(_plain(row.text) for row in sorted(texts, key=lambda r: r.mark) if row.lang == lang)
            for lang in sorted(sizes, key=lambda x: (-sizes[x], x))}


def _plain(text: str) -> bytes:
    return b" ".join(plain_words(text.lower().encode()))


class Compressors:
    """One compressor per language, ready to use."""

    def __init__(self, dictionaries: dict[str, bytes]):
        self.by_language = {}
        for lang, content in dictionaries.items():
            settings = zstandard.ZstdCompressionParameters.from_level(
                LEVEL, source_size=PIECE, dict_size=len(content), min_match=4,
                write_content_size=False, write_checksum=False, write_dict_id=False)
            prepared = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            prepared.precompute_compress(compression_params=settings)
            self.by_language[lang] = zstandard.ZstdCompressor(compression_params=settings, dict_data=prepared)

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language of smallest size, and the share by which it beats the next one."""
        if not text or not self.by_language or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        plain = _plain(text)
        pieces = [plain[i:i + PIECE] for i in range(0, len(plain), PIECE)]
        sizes = sorted((sum(len(c.compress(piece)) for piece in pieces), place, lang)
                       for place, (lang, c) in enumerate(self.by_language.items()))
        return sizes[0][2], 1 - sizes[0][0] / sizes[1][0] if len(sizes) > 1 and sizes[1][0] else 1.0


def _doubtful(lang: str, score: float, margin: float) -> bool:
    return lang == UNDETERMINED or score < margin


def identify_languages(docs: DataFrame, dictionaries: dict[str, bytes], id_col: str = "doc_id",
                       text_col: str = "text", margin: float = MARGIN) -> DataFrame:
    """``doc_id, lang_pred, score, rejected``: one row per input row.

    ``score`` is the relative margin over the second-best language, from 0 to 1;
    equal sizes go to the language that comes first in
    ``dictionaries``. Texts that are null or have no
    letter are ``und``. Those and texts with a margin below ``margin`` are
    rejected. Repeated rows stay, other columns are ignored, and an empty table
    gives an empty result.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressors = Compressors(dictionaries)
        for batch in batches:
            found = [compressors.predict(t.as_py()) for t in batch["text"]]
            yield pa.record_batch({
                "doc_id": batch["doc_id"], "lang_pred": pa.array([lang for lang, _ in found], pa.string()),
                "score": pa.array([score for _, score in found], pa.float64()),
                "rejected": pa.array([_doubtful(*one, margin) for one in found], pa.bool_())})

    id_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(per_batch, f"doc_id {id_type}, lang_pred string, score double, rejected boolean")


def with_clear_language(docs: DataFrame, dictionaries: dict[str, bytes], text_col: str = "text",
                        margin: float = MARGIN) -> DataFrame:
    """The rows, with all their columns, that ``identify_languages`` would not reject."""

    def prepare() -> Callable[[str | None], bool]:
        compressors = Compressors(dictionaries)
        return lambda text: not _doubtful(*compressors.predict(text), margin)

    return keep_texts(docs, prepare, text_col)
