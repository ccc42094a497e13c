import hashlib

import numpy as np
import pytest

from eventide.llm import vector_codes
from eventide.llm.queries import embedding_codes


def plain_codes(vectors, parts, entries, rounds=2):
    """Codes, errors and codebooks by comparing every part with every entry; ``vectors`` in id order."""
    numbers = np.floor(np.array(vectors, float) * 256).astype(int).reshape(len(vectors), parts, -1)
    books = numbers[:entries].transpose(1, 0, 2).copy()

    def assign():
        apart = ((numbers[:, :, None] - books[None]) ** 2).sum(axis=3)
        return apart.argmin(axis=2), apart.min(axis=2).sum(axis=1)

    for _ in range(rounds):
        nearest, _ = assign()
        for part in range(parts):
            for entry in range(books.shape[1]):
                mine = numbers[nearest[:, part] == entry, part]
                if len(mine):
                    books[part, entry] = mine.sum(axis=0) // len(mine)
    return *assign(), books


def embeddings(n, width, seed):
    """Made-up vectors on a coarse grid, so that parts repeat and distances tie."""
    return (np.random.default_rng(seed).integers(-6, 7, (n, width)) / 64).tolist()


def test_codes_equal_full_comparison(spark, tmp_path):
    vectors = embeddings(700, 64, 1)
    rows = [(i, v, i % 3 or None) for i, v in enumerate(vectors)]
    odd = [(900, None, 1), (901, [float("nan")] * 64, 1), (902, [float("inf")] * 64, 1), (903, [None] * 64, 1), (904, [0.5], 1)]
    spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<float>, label int").repartition(5) \
        .write.parquet(str(tmp_path / "embeddings.parquet"))
    codes, errors, books = plain_codes(vectors, 16, 64)
    digest = hashlib.sha256(",".join(str(x) for x in books.ravel()).encode()).hexdigest()
    by_label = {label: sum(int(errors[i]) for i, _, its in rows if its == label) for label in (1, 2, None)}
    found = sorted(embedding_codes(spark, str(tmp_path)).collect())
    assert [tuple(r) for r in found] == [
        (i, bytes(codes[i].tolist()).hex(), int(errors[i]), by_label[label], digest) for i, _, label in rows]


def test_small_runs_of_leaves_change_nothing(monkeypatch):
    leaves = np.unique(np.array(embeddings(500, 4, 2)) * 64, axis=0).astype(int)
    entries = leaves[::40]
    whole = vector_codes.nearest_entries(leaves, entries)
    monkeypatch.setattr(vector_codes, "LEAVES", 7)
    for a, b in zip(whole, vector_codes.nearest_entries(leaves, entries)):
        assert (a == b).all()


def test_repeated_unnamed_huge_and_missing_vectors(spark):
    rows = [(None, [0.0, 4.0]), (1, [0.0, 1e30]), (1, [0.0, 1e30]), (2, [-0.001, 0.0])]
    usable = vector_codes.usable(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    books = vector_codes.train_codebooks(usable, parts=2, rounds=0)
    assert books.tolist() == [[[0], [0], [-1]], [[vector_codes.LARGEST]] * 2 + [[0]]]
    found = vector_codes.encode_vectors(usable, books).collect()
    assert sorted((r.vec_id or 0, r.code, r.error) for r in found) == [
        (0, b"\0\2", 1024 ** 2), (1, b"\0\0", 0), (1, b"\0\0", 0), (2, b"\2\2", 0)]
    none = vector_codes.usable(spark.createDataFrame([], "vec_id long, embedding array<double>"))
    assert vector_codes.encode_vectors(none, vector_codes.train_codebooks(none)).collect() == []
    with pytest.raises(ValueError):
        vector_codes.train_codebooks(usable, parts=3)
