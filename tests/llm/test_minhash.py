import numpy as np
import pytest

from eventide.llm import minhash
from eventide.llm.queries import similar_documents


def plain_groups(texts):
    """Set sizes and smallest linked positions, from comparing all pairs of texts."""
    split = [(text or "").encode().lower().split() for text in texts]
    sets = [{tuple(w[i:i + 2]) for i in range(max(len(w) - 1, 1))} if w else set() for w in split]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return [(len(s), g) for s, g in zip(sets, group)]


def changed_copies(seed):
    """Made-up texts: chains of copies in which each differs a little more, exact copies and unrelated texts."""
    rng = np.random.default_rng(seed)
    texts = []
    for _ in range(25):
        words = rng.integers(0, 900, rng.integers(1, 150)).astype(str)
        for _ in range(rng.integers(1, 12)):
            texts.append(" ".join(words))
            if rng.random() < 0.8:
                places = rng.integers(0, len(words), max(1, len(words) // 25))
                words = words.copy()
                words[places] = rng.integers(0, 900, len(places)).astype(str)
    return [texts[i] for i in rng.permutation(len(texts))] + [None, "", " \n", "Ab c", "aB C", "É x", "é x"]


@pytest.mark.parametrize("most_compared", [1_000, 0])
def test_groups_equal_full_comparison(spark, tmp_path, monkeypatch, most_compared):
    monkeypatch.setattr(minhash, "MOST_COMPARED", most_compared)
    texts = changed_copies(5)
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(6) \
        .write.parquet(str(tmp_path / "documents.parquet"))
    found = sorted(similar_documents(spark, str(tmp_path)).collect())
    assert [tuple(r) for r in found] == [(i, n, g, i == g) for i, (n, g) in enumerate(plain_groups(texts))]
    assert len({r.component_id for r in found}) < len(texts) - 50


def test_copies_far_from_the_centre_of_a_bucket_are_linked(spark):
    """Every text lies close to one or two others only, although most share a bucket."""
    words = [f"w{i}" for i in range(100)]
    texts = [" ".join(words[:i * 4] + [f"x{j}" for j in range(i * 4, 100)]) for i in range(26)]
    found = minhash.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r.component_id for r in found.collect()} == {0}


def test_sketches_tell_how_many_samples_differ():
    rng = np.random.default_rng(3)
    for share, low, high in ((0.8, 40, minhash.MOST_BITS), (0.2, minhash.MOST_BITS, 512)):
        for _ in range(50):
            both = rng.integers(0, 2 ** 63, 1000).astype(np.uint64)
            apart = int(1000 * (1 - share) / (1 + share))
            sets = [np.concatenate([both[apart:], rng.integers(0, 2 ** 63, apart).astype(np.uint64)]) for _ in range(2)]
            a, b = minhash.odd_sketches(np.stack([minhash.samples(s) for s in sets]))
            assert low < int(np.bitwise_count(a ^ b).sum()) <= high


def test_odd_texts(spark, odd_docs, no_docs):
    found = sorted(tuple(r) for r in minhash.near_duplicates(odd_docs).collect())
    assert found == sorted([(0, 0, 0), (1, 0, 1), (2, 0, 2), (3, 1, 3), (3, 1, 3), (4, 3, 4), (5, 1, 5), (6, 1, 6), (7, 1, 6), (8, 1, 8)])
    assert minhash.near_duplicates(no_docs).collect() == []
