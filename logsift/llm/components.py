"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsift.llm.shared import join_hot, staged

#: Links that a task connects at a time.
MOST_LINKS = 1 << 21


def smallest_reachable(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of the nodes 0 to n - 1 the smallest one that the links a, b lead to."""
    least = np.arange(n)
    while True:
        now, low = least.copy(), np.minimum(least[a], least[b])
        np.minimum.at(now, a, low)
        np.minimum.at(now, b, low)
        now = now[now]
        if np.array_equal(now, least):
            return least
        least = now


def connected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One link for each node of a task's links, to the smallest one that they lead to."""
    def stars(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
        links = np.concatenate([np.stack([x.column(i).to_numpy() for i in (0, 1)]) for x in parts], axis=1)
        nodes, place = np.unique(links, return_inverse=True)
        a, b = place.reshape(2, -1)
        return pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(nodes[smallest_reachable(len(nodes), a, b)])], names=["node", "to"])

    parts: list[pa.RecordBatch] = []
    held = 0
    for batch in batches:
        parts.append(batch)
        held += len(batch)
        if held >= MOST_LINKS:
            yield stars(parts)
            parts, held = [], 0
    if parts:
        yield stars(parts)


def _hooked(edges: DataFrame) -> DataFrame:
    """Every node's neighbours linked to its smallest neighbour, larger ones first, then smaller ones."""
    both = edges.union(edges.select("to", "node"))
    least = both.groupBy("node").agg(F.least(F.min("to"), F.col("node")).alias("least"))
    large = (join_hot(both.where("to > node"), least, ["node"], "to").select(F.col("to").alias("node"), F.col("least").alias("to"))
             .union(edges.where("node = to")).distinct())
    least = large.groupBy("node").agg(F.min("to").alias("least"))
    return (join_hot(large, least, ["node"], "to").select(F.col("to").alias("node"), F.col("least").alias("to"))
            .union(least.select("node", "least")))


def connected_components(links: DataFrame) -> DataFrame:
    """node, component: the smallest node reachable from each node that has a link.

    links: two columns of longs, a link per row, in any direction; links of a node
    with itself, repeated rows and an empty table are fine, rows with a null are
    skipped.

    Each round hooks nodes to smaller ones over all links, and then each task connects
    the links it holds, until every component is a star around its smallest node.  The
    number of rounds grows with the logarithm of the graph, a node with very many
    neighbours is summed before it is shuffled, and each round starts from files.
    """
    a, b = links.columns
    edges = links.where(F.col(a).isNotNull() & F.col(b).isNotNull()).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("to"))
    while True:
        edges = staged(edges.distinct().mapInArrow(connected, "node long, to long").distinct(), "links")
        # In stars, each node has one link, and all links lead to nodes that are their own.
        n, nodes, ends, own = edges.agg(F.count("*"), F.count_distinct("node"), F.count_distinct("to"), F.count_if(F.col("node") == F.col("to"))).first()
        if n == nodes and ends == own:
            return edges.select("node", F.col("to").alias("component"))
        edges = _hooked(edges)
