"""Filtering a table by its texts, with every column kept and no shuffle."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame


def keep_texts(docs: DataFrame, prepare: Callable[[], Callable[[str | None], bool]], text_col: str = "text") -> DataFrame:
    """The rows whose text the decision made by ``prepare`` accepts; ``prepare`` runs once in each task."""

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        accepts = prepare()
        for batch in batches:
            yield batch.filter(pa.array([accepts(text.as_py()) for text in batch[text_col]], pa.bool_()))

    return docs.mapInArrow(per_batch, docs.schema)
