"""Severity of toxic language by ordinal regression on sparse word features.

One weight per word serves all grades; only the thresholds between grades
differ, and they are ordered by construction. That is the cumulative-link model
``P(grade > k) = sigmoid(score - threshold k)``. Its expected grade is the
severity of a text. The model is fitted on a bounded sample of labelled texts and
then reads every text in full.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.keeping import keep_texts
from eventide.llm.words import plain_words

#: Labelled texts that the model is fitted on, and the most words it may use.
SAMPLE_TEXTS, MOST_FEATURES = 20_000, 1_000
#: Labelled texts that a word must be in, and how far its use must differ between toxic and other texts (z-score).
LEAST_TEXTS, LEAST_DIFFERENCE = 5, 4.0
#: Every so many labelled texts are kept from the fit. The cut-off is set on them so that this share of the harmless ones exceeds it.
HELD_OUT, FALSE_ALARMS = 4, 0.005
#: Grades above 0 that toxic texts are divided into.
GRADES = 3
STEPS, LEARNING_RATE, PENALTY = 400, 0.05, 1e-3


@dataclass
class SeverityModel:
    """Word weights shared by all grades, one threshold below each grade above 0, and the probability above which a text is toxic."""

    weights: dict[bytes, float]
    thresholds: np.ndarray
    cut_off: float = 0.5

    def above(self, words: list[bytes]) -> np.ndarray:
        """For each grade above 0, the probability of at least that grade."""
        if not self.weights or not words:
            return np.zeros(len(self.thresholds))
        known = Counter(filter(self.weights.__contains__, words))
        score = sum(self.weights[word] * float(feature(n, len(words))) for word, n in known.items())
        return _sigmoid(score - self.thresholds)


def feature(count: np.ndarray | int, n_words: np.ndarray | int) -> np.ndarray:
    """How much of a text a word makes up, on a scale on which the first mentions count most."""
    return np.log1p(200 * np.asarray(count) / n_words)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def fit_ordinal(rows: np.ndarray, columns: np.ndarray, values: np.ndarray, grades: np.ndarray,
                n_columns: int, top: int) -> tuple[np.ndarray, np.ndarray]:
    """Weights and thresholds of the cumulative-link model of greatest penalised likelihood.

    Features come as triplets; ``grades`` run from 0 to ``top``. Gaps between
    thresholds are exponentials, which keeps the thresholds in order.
    """
    n = len(grades)
    state = np.zeros(n_columns + top)
    state[n_columns:] = [1.0] + [0.0] * (top - 1)
    first, second = np.zeros_like(state), np.zeros_like(state)
    for step in range(1, STEPS + 1):
        weights, gaps = state[:n_columns], np.exp(state[n_columns + 1:])
        thresholds = state[n_columns] + np.concatenate(([0.0], np.cumsum(gaps)))
        scores = np.bincount(rows, values * weights[columns], n)
        above = np.column_stack([np.ones(n), _sigmoid(scores[:, None] - thresholds), np.zeros(n)])
        upper, lower = above[np.arange(n), grades], above[np.arange(n), grades + 1]
        slope_up, slope_low = upper * (1 - upper), lower * (1 - lower)
        likelihood = np.maximum(upper - lower, 1e-12)
        by_score = (slope_up - slope_low) / likelihood
        by_threshold = np.array([
            (slope_low[grades == k] / likelihood[grades == k]).sum()
            - (slope_up[grades == k + 1] / likelihood[grades == k + 1]).sum() for k in range(top)])
        gradient = np.concatenate([
            np.bincount(columns, values * by_score[rows], n_columns) / n - PENALTY * weights,
            [by_threshold.sum() / n], gaps * np.cumsum(by_threshold[::-1])[::-1][1:] / n])
        first = 0.9 * first + 0.1 * gradient
        second = 0.999 * second + 0.001 * gradient ** 2
        state = state + LEARNING_RATE * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
    return state[:n_columns], state[n_columns] + np.concatenate(([0.0], np.cumsum(np.exp(state[n_columns + 1:]))))


def _telling_words(sample: DataFrame) -> dict[bytes, float]:
    """Words that toxic and other texts of the sample use unequally, with the z-score of the difference."""

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = {True: Counter(), False: Counter()}
        for batch in batches:
            for text, toxic in zip(batch["text"].cast(pa.binary()), batch["toxic"].to_pylist()):
                seen[toxic].update(set(plain_words(text.as_py())))
        for toxic, counts in seen.items():
            yield pa.record_batch({"word": pa.array(counts.keys(), pa.binary()), "toxic": pa.array([toxic] * len(counts)),
                                   "n": pa.array(counts.values(), pa.int64())})

    sizes = {row.toxic: row["count"] for row in sample.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return {}
    share = {kind: F.sum(F.when(F.col("toxic") == kind, F.col("n")).otherwise(0)) / sizes[kind] for kind in (True, False)}
    spread = F.col("n") / sum(sizes.values()) * (1 - F.col("n") / (sum(sizes.values()) + 1)) * sum(1 / n for n in sizes.values())
    telling = (sample.mapInArrow(per_batch, "word binary, toxic boolean, n long").groupBy("word")
               .agg(F.sum("n").alias("n"), (share[True] - share[False]).alias("more"))
               .where(F.col("n") >= LEAST_TEXTS).withColumn("z", F.col("more") / F.sqrt(spread))
               .where(F.abs("z") >= LEAST_DIFFERENCE))
    return {bytes(row.word): row.z for row in telling.orderBy(F.abs("z").desc(), "word").limit(MOST_FEATURES).collect()}


def fit_severity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 toxic_col: str = "toxic", sample_texts: int = SAMPLE_TEXTS) -> SeverityModel:
    """Learn from texts that are marked as toxic or not.

    At most ``sample_texts`` labels are used, those of lowest hash. A quarter of them
    only serves to set the cut-off: one in two hundred of its harmless texts lies above
    it, or none if it has fewer. Toxic texts get
    a grade from 1 to ``GRADES`` by how much of them is words that toxic texts
    prefer. Labels that are null or have no text are left out. Without both
    kinds of labels the model finds nothing toxic.
    """
    chosen = labels.where(F.col(toxic_col).isNotNull() & F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("id"), (F.col(toxic_col).cast("int") > 0).alias("toxic")
    ).orderBy(F.xxhash64("id"), "toxic").limit(sample_texts)
    sample = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")) \
        .where("text is not null").join(F.broadcast(chosen), "id") \
        .select("text", "toxic", (F.pmod(F.xxhash64("id", F.lit(1)), F.lit(HELD_OUT)) == 0).alias("held_out")).persist()
    differences = _telling_words(sample.where("not held_out"))
    vocabulary = {word: place for place, word in enumerate(differences)}

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            split = [plain_words(t.as_py()) for t in batch["text"].cast(pa.binary())]
            known = [Counter(vocabulary[word] for word in words if word in vocabulary) for words in split]
            yield pa.record_batch({
                "toxic": batch["toxic"], "held_out": batch["held_out"], "n_words": pa.array([len(words) for words in split], pa.int64()),
                "places": pa.array([list(k) for k in known], pa.list_(pa.int32())),
                "counts": pa.array([list(k.values()) for k in known], pa.list_(pa.int32()))})

    texts = sample.mapInArrow(per_batch, "toxic boolean, held_out boolean, n_words long, places array<int>, counts array<int>") \
        .where("n_words > 0").collect() if vocabulary else []
    sample.unpersist()
    if not texts:
        return SeverityModel({}, np.zeros(GRADES))
    rows = np.repeat(np.arange(len(texts)), [len(t.places) for t in texts])
    columns = np.array([place for t in texts for place in t.places], np.int64)
    n_words = np.array([t.n_words for t in texts])
    values = feature(np.array([n for t in texts for n in t.counts], np.int64), n_words[rows])
    toxic = np.array([t.toxic for t in texts])
    amount = np.bincount(rows, values * (np.array(list(differences.values())) > 0)[columns], len(texts))
    held_out = np.array([t.held_out for t in texts])
    learnt = toxic & ~held_out
    cuts = np.quantile(amount[learnt], np.arange(1, GRADES) / GRADES) if learnt.any() else np.zeros(GRADES - 1)
    grades = np.where(toxic, 1 + np.searchsorted(cuts, amount, side="left"), 0)
    place, used = np.cumsum(~held_out) - 1, ~held_out[rows]
    weights, thresholds = fit_ordinal(place[rows[used]], columns[used], values[used], grades[~held_out], len(vocabulary), GRADES)
    share = _sigmoid(np.bincount(rows, values * weights[columns], len(texts)) - thresholds[0])
    harmless = np.sort(share[held_out & ~toxic])[::-1]
    cut_off = min(harmless[int(FALSE_ALARMS * len(harmless))], 0.5) if len(harmless) else 0.5
    return SeverityModel(dict(zip(vocabulary, weights.tolist())), thresholds, float(cut_off))


def toxic_severity(docs: DataFrame, model: SeverityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, severity, toxic_share, rejected``: one row per input row.

    ``severity`` is the expected grade, from 0 to the highest one, ``toxic_share``
    the probability of any grade above 0, and a text is rejected if that is above
    the model's cut-off. Null, empty and wordless texts have severity 0. Repeated rows stay,
    other columns are ignored, and an empty table gives an empty result.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            above = np.array([model.above(plain_words(t.as_py())) for t in batch["text"].cast(pa.binary())])
            above = above.reshape(batch.num_rows, len(model.thresholds))
            yield pa.record_batch({"doc_id": batch["doc_id"], "severity": pa.array(above.sum(axis=1)),
                                   "toxic_share": pa.array(above[:, 0]), "rejected": pa.array(above[:, 0] > model.cut_off)})

    id_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(per_batch, f"doc_id {id_type}, severity double, toxic_share double, rejected boolean")


def without_toxic(docs: DataFrame, model: SeverityModel, text_col: str = "text") -> DataFrame:
    """The rows, with all their columns, that ``toxic_severity`` would not reject."""
    return keep_texts(docs, lambda: lambda text: model.above(plain_words((text or "").encode()))[0] <= model.cut_off, text_col)
