"""Connected components of a link table, by alternating star contraction.

Every round points the neighbours of a node at the smallest node among them,
first for larger neighbours, then for smaller ones, until each component is one
star around its smallest node. That takes a logarithmic number of rounds even
for long chains. No node's neighbours are gathered in one place: minima are
pre-aggregated and joined back, and Spark splits the join of a busy node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.durable import settled


def _larger_to_lowest(edges: DataFrame) -> DataFrame:
    """Point each node's larger neighbours at the smallest node it sees, itself included."""
    both = edges.select("node", "other").unionByName(
        edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
    lowest = both.groupBy("node").agg(F.min("other").alias("low"))
    return (both.where("other > node").join(lowest, "node")
            .select(F.col("other").alias("node"), F.least("node", "low").alias("other")))


def _smaller_to_lowest(edges: DataFrame) -> DataFrame:
    """Point each node and its smaller neighbours at the smallest of them."""
    lowest = edges.groupBy("node").agg(F.min("other").alias("low"))
    moved = edges.join(lowest, "node").where("other > low").select(
        F.col("other").alias("node"), F.col("low").alias("other"))
    return moved.unionByName(lowest.select("node", F.col("low").alias("other"))).distinct()


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """``node, component``: for every linked node, the smallest node it can reach.

    Links work both ways; repeated links, links of a node to itself and links
    with a null end change nothing. Nodes without any link to another node do
    not appear. An empty link table gives an empty result.
    """
    edges = settled(
        links.select(F.greatest(left, right).alias("node"), F.least(left, right).alias("other"))
        .where(F.col(left).isNotNull() & F.col(right).isNotNull() & (F.col(left) != F.col(right))).distinct())
    before = None
    while True:
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "other"))).first()
        if state == before or state[0] == 0:
            centres = edges.select(F.col("other").alias("node"), F.col("other").alias("component")).distinct()
            return edges.select("node", F.col("other").alias("component")).unionByName(centres)
        before = state
        edges = settled(_smaller_to_lowest(_larger_to_lowest(edges)))
