import random

import numpy as np
import pytest

from eventide.llm import conversation_trie as trie

TURNS = "conv_id long, turn int, role string, text string"


def plain_nodes(conversations):
    """Every beginning with its smallest conversation, parent's conversation, counts and savings, by looking at all prefixes."""
    members, lists = {}, {conv: tuple(turns) for conv, turns in conversations.items()}
    for conv, turns in lists.items():
        for depth in range(len(turns) + 1):
            members.setdefault(turns[:depth], []).append(conv)
    found = []
    for top, convs in members.items():
        below = [node for node in members if node[:len(top)] == top]
        found.append((min(convs), len(top), min(members[top[:-1]]) if top else None, len(convs),
                      sum(len(node) == len(top) + 1 for node in below),
                      sum(not any(n != node and n[:len(node)] == node for n in below) for node in below),
                      sum((len(members[node]) - 1) * len(node[-1][1].split()) for node in below if node)))
    return sorted(found)


def made_up_turns(seed, n=120):
    """Conversations of invented words that often begin alike; some are equal."""
    rng = random.Random(seed)
    return {conv: [("user" if i % 2 else "bot", " ".join(["w"] * rng.randint(0, 2))) for i in range(rng.choice([1, 2, 3, 6]))]
            for conv in rng.sample(range(1000), n)}


def nodes_of(spark, conversations):
    rows = [(conv, i, *turn) for conv, turns in conversations.items() for i, turn in enumerate(turns)]
    found = trie.prefix_trie(trie.conversation_paths(trie.gather_turns(spark.createDataFrame(rows, TURNS).repartition(5))))
    return sorted(tuple(r)[2:] for r in found.collect())


@pytest.mark.parametrize("shard_turns", [1 << 18, 40])
def test_nodes_equal_a_look_at_all_prefixes(spark, monkeypatch, shard_turns):
    monkeypatch.setattr(trie, "SHARD_TURNS", shard_turns)
    conversations = made_up_turns(4)
    found = sorted((c, d, p, *rest) for d, c, p, *rest in nodes_of(spark, conversations))
    assert found == plain_nodes(conversations)


def test_shards_merge_over_several_levels():
    """Shards of four paths each, merged until one is left, give the nodes of a single shard."""
    import pyarrow as pa

    conversations = made_up_turns(9, 300)
    rows = sorted((conv, turns) for conv, turns in conversations.items())
    table = pa.table({"conv_id": [conv for conv, _ in rows],
                      "turns": [[{"role": r, "text": t} for r, t in turns] for _, turns in rows]})
    paths = {}
    for batch in table.to_batches():
        for conv, turns in zip(batch["conv_id"].to_pylist(), batch["turns"].to_pylist()):
            path = b"\0" * 16
            for turn in turns:
                path += trie.xxhash.xxh3_128_digest(path[-16:] + turn["role"].encode() + b":" + turn["text"].encode())
            words = np.array([0, *(len(t["text"].split()) for t in turns)], "<i8").tobytes()
            n, least = paths.get((path, words), (0, conv))
            paths[path, words] = n + 1, min(conv, least)
    level = pa.Table.from_pylist([{"path": p, "words": w, "n_convs": n, "conv_id": c} for (p, w), (n, c) in sorted(paths.items())])
    single = trie._close_shard(level, True)["node"].to_pylist()
    found = []
    while level.num_rows > 4:
        closed = [trie._close_shard(level.slice(i, 6), False) for i in range(0, level.num_rows, 6)]
        found += [n for batch in closed for n in batch["node"].to_pylist() if n]
        spines = [s for batch in closed for s in batch["spine"].to_pylist() if s]
        level = pa.Table.from_pylist(spines, pa.schema(list(trie._SPINE_TYPE)))
    found += [n for n in trie._close_shard(level, True)["node"].to_pylist()]

    def known(nodes):
        return sorted(tuple(v for k, v in n.items() if k != "parent_conv_id" and v is not None) for n in nodes)

    assert known(found) == known(single)


def test_closing_parentheses():
    rng = np.random.default_rng(1)
    for _ in range(50):
        depth = [0]
        for _ in range(rng.integers(0, 60)):
            depth.append(int(rng.integers(1, depth[-1] + 2)))
        tree = trie.Parentheses(np.array(depth))
        ends = [next((j for j in range(i + 1, len(depth)) if depth[j] <= d), len(depth)) for i, d in enumerate(depth)]
        assert tree.end.tolist() == ends


def test_odd_turns(spark):
    rows = [(1, None, None, "a b"), (1, 0, "u", None), (1, 0, "u", None), (2, 5, "", "a b"), (None, 1, "u", "lost"), (3, 1, "", "a  b")]
    found = trie.prefix_trie(trie.conversation_paths(trie.gather_turns(spark.createDataFrame(rows, TURNS))))
    assert sorted(tuple(r)[2:] for r in found.collect()) == [
        (0, 1, None, 3, 2, 2, 2), (1, 1, 1, 2, 1, 1, 2), (1, 3, 1, 1, 0, 1, 0), (2, 1, 1, 1, 1, 1, 0), (3, 1, 1, 1, 0, 1, 0)]
    none = trie.gather_turns(spark.createDataFrame([], TURNS))
    assert trie.prefix_trie(trie.conversation_paths(none)).collect() == []
