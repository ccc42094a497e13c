"""Quality rules from how a public tokenizer takes a text.

Clean prose in a language that a vocabulary knows comes out as few, varied tokens
with hardly any raw bytes among them. Noise, broken encodings and endless
repetition do not. Three measures say so: characters per token, the share of
byte-fallback tokens, and the entropy of the text's tokens. Each has a band per
language (per script where the language is unknown), set around what is usual
for that group in the whole corpus. A script's band rests on all texts in that
script, whether their language is known or not.
"""

from __future__ import annotations

import os
import re
import unicodedata
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from eventide.llm.durable import settled
from eventide.llm.words import WHITE_SPACE, space_words

SYMBOLS = b"#*$%&|<>"
#: Words per window in which repetition is looked for.
REPEAT_WINDOW = 8
#: A text fails outright below so many words, or above this share of repeated ones in percent.
LEAST_WORDS, MOST_REPEATED = 20, 30
#: Texts that a language needs for a band of its own.
LEAST_TEXTS = 30
#: Half-width of a band in robust standard deviations, and the least half-width of each measure.
WIDTH = 3.0
LEAST_WIDTH = {"chars_per_token": 0.1, "byte_share": 0.05, "token_entropy": 0.15}
#: Short texts vary more: a band is twice as wide at a third of so many words.
SHORT_TEXT = 200
#: Words whose tokens a worker remembers.
MOST_KEPT = 500_000


class WordTokens(dict):
    """Token ids of words, packed as 16- or 32-bit integers and made when first asked for."""

    def __init__(self, path: str):
        super().__init__()
        self.model = SentencePieceProcessor(model_file=path)
        self.size = self.model.get_piece_size()
        self.kind = "<u2" if self.size <= 65536 else "<u4"
        self.is_byte = np.array([self.model.is_byte(i) for i in range(self.size)])

    def __missing__(self, word: bytes) -> bytes:
        ids = np.array(self.model.encode(word.decode("utf-8", "replace")), self.kind).tobytes()
        if len(word) <= 48:
            if len(self) >= MOST_KEPT:
                self.clear()
            self[word] = ids
        return ids

    def measure(self, words: list[bytes]) -> tuple[int, float, float]:
        """Tokens, share of byte tokens, and entropy of the tokens relative to the most it could be (0 to 1)."""
        ids = np.frombuffer(b"".join(map(self.__getitem__, words)), self.kind)
        if not ids.size:
            return 0, 0.0, 0.0
        counts = np.bincount(ids, minlength=self.size)
        bytes_in = counts[self.is_byte].sum() / ids.size
        counts = counts[counts > 0]
        entropy = np.log2(ids.size) - (counts * np.log2(counts)).sum() / ids.size
        most = np.log2(min(ids.size, self.size))
        return ids.size, float(bytes_in), float(entropy / most) if most else 0.0


@lru_cache(maxsize=2)
def _tokens(file_name: str, folder: str | None) -> WordTokens:
    return WordTokens(os.path.join(folder or os.environ["TOKENIZER_DIR"], file_name))


def repeated_words(words: list[bytes], window: int = REPEAT_WINDOW) -> int:
    """How many words lie in a window of words that the text has twice or more, first occurrences included."""
    if len(words) <= window:
        return 0
    marks = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    total = len(words) - window + 1
    sums = np.zeros(total, np.uint64)
    for place in range(window):
        sums = sums * np.uint64(0x9E3779B97F4A7C15) + marks[place:place + total]
    ordered = np.sort(sums)
    again = ordered[1:][ordered[1:] == ordered[:-1]]
    if not again.size:
        return 0
    starts = np.flatnonzero(np.isin(sums, again)).tolist()
    seen = Counter(tuple(words[s:s + window]) for s in starts)
    edges = np.zeros(len(words) + 1, np.int64)
    for start in starts:
        if seen[tuple(words[start:start + window])] > 1:
            edges[start] += 1
            edges[start + window] -= 1
    return int((np.cumsum(edges) > 0).sum())


def repeated_lines(text: bytes) -> int:
    """How many lines with a word equal an earlier line."""
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return len(lines) - len(set(lines))


@lru_cache(maxsize=1 << 16)
def _script_of(char: str) -> str | None:
    """The script of a letter, by the first word of its name; None for other characters."""
    if not char.isalpha():
        return None
    name = re.match(r"(?:FULLWIDTH |HALFWIDTH )?([A-Z]*)", unicodedata.name(char, ""))[1].lower()
    return {"cjk": "han", "hiragana": "kana", "katakana": "kana"}.get(name, name) or "other"


def main_script(text: str) -> str:
    """The script that most letters of the whole text are in; ``other`` for a text without letters."""
    letters: Counter[str] = Counter()
    for char, n in Counter(text).items():
        if script := _script_of(char):
            letters[script] += n
    return max(letters, key=lambda script: (letters[script], script), default="other")


def measure_texts(docs: DataFrame, vocabulary: str, folder: str | None = None, id_col: str = "doc_id",
                  text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Language, script, counts and tokenizer measures of each whole text, one row per input row.

    Null texts have no words.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"),
                       F.col(lang_col).cast("string").alias("lang"))

    def one(text: bytes | None, tokens: WordTokens) -> tuple:
        text = text or b""
        words = space_words(text, lower=False)
        decoded = text.decode("utf-8", "replace")
        visible = len(decoded) - (len(text) - len(text.translate(None, WHITE_SPACE)))
        n_tokens, byte_share, entropy = tokens.measure(words)
        return (main_script(decoded), len(words), visible, len(text) - len(text.translate(None, SYMBOLS)),
                repeated_lines(text), repeated_words(words), visible / n_tokens if n_tokens else 0.0, byte_share, entropy)

    names = ["script", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", *LEAST_WIDTH]
    kinds = [pa.string()] + [pa.int64()] * 5 + [pa.float64()] * 3

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = _tokens(vocabulary, folder)
        for batch in batches:
            found = list(zip(*(one(t.as_py(), tokens) for t in batch["text"].cast(pa.binary())))) or [()] * len(names)
            yield pa.record_batch([batch["doc_id"], batch["lang"], *map(pa.array, found, kinds)],
                                  ["doc_id", "lang", *names])

    id_type = rows.schema["doc_id"].dataType.simpleString()
    types = {pa.string(): "string", pa.int64(): "long", pa.float64(): "double"}
    fields = [f"{name} {types[kind]}" for name, kind in zip(names, kinds)]
    return rows.mapInArrow(per_batch, f"doc_id {id_type}, lang string, {', '.join(fields)}")


def bands(measures: DataFrame) -> DataFrame:
    """Middle and half-width of each measure's band per group, a language or (``by_script``) a script.

    A text with a language counts in both of its groups. The middle is the median
    of all the group's texts with at least ``LEAST_WORDS`` words, the half-width
    ``WIDTH`` robust standard deviations of them. A language with fewer than
    ``LEAST_TEXTS`` such texts has no band.
    """
    groups = F.array(F.struct(F.lit(False).alias("by_script"), F.col("lang").alias("band")),
                     F.struct(F.lit(True).alias("by_script"), F.col("script").alias("band")))
    long_enough = measures.where(F.col("n_words") >= LEAST_WORDS).select(F.inline(groups), *LEAST_WIDTH) \
        .where("band is not null")
    middle = long_enough.groupBy("by_script", "band").agg(
        F.count("*").alias("n_texts"), *(F.percentile_approx(m, 0.5, 10_000).alias(f"{m}_mid") for m in LEAST_WIDTH)) \
        .where(F.col("by_script") | (F.col("n_texts") >= LEAST_TEXTS)).drop("n_texts")
    spread = long_enough.join(F.broadcast(middle), ["by_script", "band"]).groupBy("by_script", "band").agg(
        *(F.first(f"{m}_mid").alias(f"{m}_mid") for m in LEAST_WIDTH),
        *(F.percentile_approx(F.abs(F.col(m) - F.col(f"{m}_mid")), 0.5, 10_000).alias(f"{m}_dev") for m in LEAST_WIDTH))
    half = {m: F.greatest(F.lit(least), WIDTH * 1.4826 * F.col(f"{m}_dev")) for m, least in LEAST_WIDTH.items()}
    return spread.select("by_script", "band", *(F.col(f"{m}_mid") for m in half),
                         *(h.alias(f"{m}_half") for m, h in half.items()))


def quality_rules(docs: DataFrame, vocabulary: str, folder: str | None = None, id_col: str = "doc_id",
                  text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """One row per input row with counts, measures, ``base_failed`` and ``kept``.

    ``base_failed`` marks texts with fewer than ``LEAST_WORDS`` words or more than
    ``MOST_REPEATED`` percent of words in repeated windows. A text is kept if it
    passes that and each measure lies within the band of its language. Null and
    empty texts fail. A text without a language, or in one that has few texts, is
    judged by the band of all texts in its main script; the only text of a script sets that band itself. Repeated
    rows stay, other columns are ignored, and an empty table gives an empty result.
    """
    measures = settled(measure_texts(docs, vocabulary, folder, id_col, text_col, lang_col))
    found = settled(bands(measures))
    own = found.where("not by_script").select(F.col("band").alias("lang"), F.lit(True).alias("known"))
    grouped = measures.join(F.broadcast(own), "lang", "left").withColumn("by_script", F.col("known").isNull()) \
        .withColumn("band", F.when(F.col("by_script"), F.col("script")).otherwise(F.col("lang")))
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    wider = F.sqrt(1 + SHORT_TEXT / F.greatest("n_words", F.lit(1)))
    within = [F.abs(F.col(m) - F.col(f"{m}_mid")) <= wider * F.col(f"{m}_half") for m in LEAST_WIDTH]
    return grouped.join(F.broadcast(found), ["by_script", "band"], "left").select(  # one row per group
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
        (~failed & F.coalesce(within[0] & within[1] & within[2], F.lit(False))).alias("kept"), "band", *LEAST_WIDTH)
