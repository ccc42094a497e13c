"""Conversations as a trie of common beginnings, with the sums of every subtree.

Conversations are sorted by their paths, so that common beginnings lie together, and
cut into shards. Each shard writes its part of the trie as balanced parentheses: one
opens at a node and closes behind its last descendant. The close of a node is found
through the least nesting depth of ever larger blocks, the pairs ``()`` up to a place
count the leaves, and running totals give the sum of any value over a subtree.

Only nodes on a shard's first and last path can go on in another shard. These spines,
two paths for each shard, are merged the same way, in fewer shards each time, until
one shard holds all of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.durable import new_folder

#: Turns of the paths in one shard; a longer path is a shard of its own.
SHARD_TURNS = 1 << 18
#: Bytes that name a node: a hash of all turns from the root to it.
NODE_BYTES = 16

_ROOT = bytes(NODE_BYTES)
_NO_CONVERSATION = np.iinfo(np.int64).max
#: What the nodes of a path bring along from finished subtrees; ``words`` is each node's own.
_CARRIED = ["words", "n_convs", "conv_id", "n_children", "n_leaves", "saved"]
_SPINE_TYPE = pa.struct([("path", pa.binary()), *((name, pa.binary()) for name in _CARRIED)])
_NODE_TYPE = pa.struct([("node", pa.binary()), ("parent", pa.binary()), *((name, pa.int64()) for name in (
    "depth", "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"))])


def gather_turns(turns: DataFrame) -> DataFrame:
    """``conv_id, turns`` from a table with the columns ``conv_id, turn, role, text``.

    Turns are ordered by ``turn``, null first, and equal ones by role and text. A null
    role or text becomes empty, and rows without a conversation are left out.
    """
    filled = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return (turns.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list(filled)).alias("turns"))
            .select("conv_id", F.transform("turns", lambda t: F.struct(t.role.alias("role"), t.text.alias("text"))).alias("turns")))


def conversation_paths(conversations: DataFrame) -> DataFrame:
    """``conv_id, path, words``: the nodes from the root to the last turn, and the words of each one's text."""

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths, words = [], []
            for turns in batch["turns"]:
                path, counts = [_ROOT], [0]
                for turn in turns.as_py() or ():
                    role, text = ((turn[name] or "").encode() for name in ("role", "text"))
                    path.append(xxhash.xxh3_128_digest(b"%b%d:%b%b" % (path[-1], len(role), role, text)))
                    counts.append(len(text.split()))
                paths.append(b"".join(path))
                words.append(np.array(counts, "<i8").tobytes())
            yield pa.record_batch({"conv_id": batch["conv_id"].cast(pa.int64()), "path": pa.array(paths, pa.binary()),
                                   "words": pa.array(words, pa.binary())})

    return conversations.select("conv_id", "turns").mapInArrow(per_batch, "conv_id long, path binary, words binary")


class Parentheses:
    """A tree as balanced parentheses, made from the depth of each node in preorder."""

    def __init__(self, depth: np.ndarray):
        n = len(depth)
        closing = np.append(depth[:-1] - depth[1:], depth[-1]) + 1
        self.open_at = np.arange(n) + np.cumsum(closing) - closing
        steps = np.full(2 * n, -1, np.int64)
        steps[self.open_at] = 1
        self.least = [np.cumsum(steps)]
        while len(self.least[-1]) > 1:
            below = self.least[-1]
            self.least.append(np.minimum(below[::2], np.append(below[1::2], below[-1:] if len(below) % 2 else below[:0])))
        self.close_at = self._first_below(self.open_at + 1, self.least[0][self.open_at])
        self.end = np.arange(n) + (self.close_at - self.open_at + 1) // 2

    def _first_below(self, place: np.ndarray, depth: np.ndarray) -> np.ndarray:
        """The first place, from ``place`` on, that is less deep than ``depth``: up to a block that dips, then down into it."""
        level = np.full(len(place), -1)
        for height, least in enumerate(self.least):
            here = np.flatnonzero(level < 0)
            here = here[(place[here] & 1 == 1) | (len(least) == 1)]
            dips = least[place[here]] < depth[here]
            level[here[dips]] = height
            place[here[~dips]] += 1
            place[level < 0] >>= 1
        for height in range(len(self.least) - 1, 0, -1):
            here = np.flatnonzero(level >= height)
            left = place[here] << 1
            place[here] = left + (self.least[height - 1][left] >= depth[here])
        return place

    def sums(self, values: np.ndarray) -> np.ndarray:
        """The sum of ``values`` over each node's subtree."""
        total = np.concatenate(([0], np.cumsum(values)))
        return total[self.end] - total[:-1]

    def leaves(self, counted: np.ndarray) -> np.ndarray:
        """The pairs ``()`` in each subtree whose nodes are ``counted``."""
        pairs = np.zeros(len(self.least[0]) + 1, np.int64)
        pairs[self.open_at + 1] = counted & (self.close_at == self.open_at + 1)
        rank = np.cumsum(pairs)
        return rank[self.close_at + 1] - rank[self.open_at]


def _shards(batches: Iterator[pa.RecordBatch], whole: bool) -> Iterator[pa.Table]:
    held, turns = [], 0
    for batch in batches:
        for part in (batch.slice(i, 500) for i in range(0, batch.num_rows, 500)):
            held.append(part)
            turns += sum(map(len, part["path"].to_pylist())) // NODE_BYTES
            if turns >= SHARD_TURNS and not whole:
                yield pa.Table.from_batches(held)
                held, turns = [], 0
    if held:
        yield pa.Table.from_batches(held)


def _close_shard(shard: pa.Table, whole: bool) -> pa.RecordBatch:
    """The finished nodes of sorted distinct paths, and the two spines with what their finished subtrees add up to."""
    paths = shard["path"].to_pylist()
    length = np.array([len(path) // NODE_BYTES for path in paths])
    start = np.cumsum(length) - length
    row = np.repeat(np.arange(len(paths)), length)
    depth = np.arange(len(row)) - start[row]
    names = np.frombuffer(b"".join(paths), "<u8").reshape(-1, 2)
    if shard.schema.field("n_convs").type == pa.int64():  # conversations, which end at the last node of their path
        carried = {name: np.zeros(len(row), np.int64) for name in _CARRIED}
        carried["conv_id"][:] = _NO_CONVERSATION
        for name in ("n_convs", "conv_id"):
            carried[name][start + length - 1] = shard[name].to_numpy()
        carried["words"] = np.frombuffer(b"".join(shard["words"].to_pylist()), "<i8")
    else:
        carried = {name: np.frombuffer(b"".join(shard[name].to_pylist()), "<i8") for name in _CARRIED}

    known = (row > 0) & (depth < length[row - 1])
    known[known] = (names[known] == names[(start[row - 1] + depth)[known]]).all(axis=1)
    first = np.flatnonzero(~known)
    by_depth = np.argsort(depth, kind="stable")
    latest = np.maximum.accumulate(np.where(known[by_depth], 0, np.arange(len(row))))
    node = np.empty(len(row), np.int64)
    node[by_depth] = (np.cumsum(~known) - 1)[by_depth][latest]

    depth, names, words = depth[first], names[first], carried["words"][first]
    parent = np.where(depth > 0, node[first - 1], 0)
    child = np.flatnonzero(depth > 0)
    own = {name: np.zeros(len(first), np.int64) for name in _CARRIED}
    for name in ("n_convs", "n_children", "n_leaves", "saved"):
        np.add.at(own[name], node, carried[name])
    np.add.at(own["n_children"], parent[child], 1)
    conv = np.full(len(first), _NO_CONVERSATION)
    np.minimum.at(conv, node, carried["conv_id"])
    deepest_first = np.argsort(-depth, kind="stable")
    for level in np.split(deepest_first, np.flatnonzero(np.diff(depth[deepest_first])) + 1)[:-1]:
        np.minimum.at(conv, parent[level], conv[level])

    spines = [] if whole else sorted({0, len(paths) - 1})
    is_open = np.zeros(len(first), bool)
    for place in spines:
        is_open[node[start[place]:start[place] + length[place]]] = True
    tree = Parentheses(depth)
    n_convs = tree.sums(own["n_convs"])
    n_leaves = tree.sums(own["n_leaves"]) + tree.leaves(~is_open & (own["n_children"] == 0))
    saved = tree.sums(own["saved"] + np.where(is_open, 0, (n_convs - 1) * words))

    done = np.flatnonzero(~is_open)
    named = [names[i].tobytes() for i in done]
    parents = [names[parent[i]].tobytes() if depth[i] else None for i in done]
    resolved = pa.array(conv[parent[done]], mask=is_open[parent[done]] | (depth[done] == 0))
    nodes = pa.StructArray.from_arrays(
        [pa.array(named, pa.binary()), pa.array(parents, pa.binary()), pa.array(depth[done]), pa.array(conv[done]), resolved,
         pa.array(n_convs[done]), pa.array(own["n_children"][done]), pa.array(n_leaves[done]), pa.array(saved[done])],
        fields=list(_NODE_TYPE))

    on_spine = np.flatnonzero(is_open & (depth > 0))
    rest = {"n_convs": n_convs, "n_children": own["n_children"].copy(), "n_leaves": n_leaves, "saved": saved}
    within = {name: values[on_spine].copy() for name, values in rest.items()} | {"n_children": np.ones(len(on_spine), np.int64)}
    for name, values in within.items():
        np.subtract.at(rest[name], parent[on_spine], values)
    rows, told = [], np.zeros(len(first), bool)
    for place in spines:
        path = node[start[place]:start[place] + length[place]]
        fresh = ~told[path]
        told[path] = True
        rows.append({"path": paths[place], "words": words[path].tobytes(),
                     "conv_id": np.where(fresh, conv[path], _NO_CONVERSATION).tobytes(),
                     **{name: np.where(fresh, values[path], 0).tobytes() for name, values in rest.items()}})
    gap = pa.nulls(len(rows), _NODE_TYPE), pa.nulls(len(done), _SPINE_TYPE)
    return pa.record_batch({"node": pa.concat_arrays([nodes, gap[0]]),
                            "spine": pa.concat_arrays([gap[1], pa.array(rows, _SPINE_TYPE)])})


def prefix_trie(paths: DataFrame) -> DataFrame:
    """All distinct beginnings of conversations, from the rows of ``conversation_paths``.

    Returns for each node ``node`` and ``parent`` (hashes that name them), ``depth`` in
    turns, ``conv_id``, the smallest of the conversations that begin so, and
    ``parent_conv_id``, that of the parent; then ``n_convs``, how many begin so,
    ``n_children``, ``n_leaves`` in its subtree, and ``saved_tokens``: the words of the
    subtree's last turns that need not be repeated, each node's times its
    conversations but one. The root has depth 0 and no parent. Equal conversations are
    one path, however many there are. Without conversations there is no node.
    A conversation's path has to fit into one row.
    """
    spark = paths.sparkSession
    rows = paths.groupBy("path", "words").agg(F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id")) \
        .repartitionByRange("path")
    types = "node struct<" + ", ".join(f"{f.name}: {'binary' if f.type == pa.binary() else 'long'}" for f in _NODE_TYPE) \
        + ">, spine struct<" + ", ".join(f"{f.name}: binary" for f in _SPINE_TYPE) + ">"
    levels, whole, n_before = [], False, None
    while True:

        def close(batches: Iterator[pa.RecordBatch], whole: bool = whole) -> Iterator[pa.RecordBatch]:
            yield from (_close_shard(shard, whole) for shard in _shards(batches, whole))

        folder = new_folder(spark, "trie-level")
        rows.sortWithinPartitions("path").mapInArrow(close, types).write.parquet(folder)
        levels.append(spark.read.parquet(folder))
        if whole:
            break
        rows = levels[-1].where("spine is not null").select("spine.*")
        n_spines, size = rows.agg(F.count("*"), F.sum(F.length("path"))).first()
        whole = (size or 0) <= SHARD_TURNS * NODE_BYTES or (n_before is not None and n_spines >= n_before)
        n_before = n_spines
        rows = rows.coalesce(1) if whole else rows.repartitionByRange(-(-size // (SHARD_TURNS * NODE_BYTES)), "path")

    nodes = [level.where("node is not null").select("node.*") for level in levels]
    merged = reduce(DataFrame.unionByName, nodes[1:])
    known = merged.select(F.col("node").alias("parent"), F.col("conv_id").alias("known"))
    return merged.unionByName(nodes[0]).join(known, "parent", "left").select(
        "node", "parent", "depth", "conv_id", F.coalesce("parent_conv_id", "known").alias("parent_conv_id"),
        "n_convs", "n_children", "n_leaves", "saved_tokens")
