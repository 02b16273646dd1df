"""Connected components of a graph too large for one machine, by union-find in rounds."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.stored import stored


def _forest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Union-find over one task's edges: every node with the smallest node it is connected to."""
    parent: dict[int, int] = {}

    def find(node: int) -> int:
        root = node
        while parent.setdefault(root, root) != root:
            root = parent[root]
        while parent[node] != root:
            parent[node], node = root, parent[node]
        return root

    for batch in batches:
        for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            a, b = find(a), find(b)
            parent[max(a, b)] = min(a, b)
    nodes = list(parent)
    yield pa.RecordBatch.from_arrays(
        [pa.array(nodes, pa.int64()), pa.array([find(n) for n in nodes], pa.int64())], ["node", "root"])


def components(edges: DataFrame) -> DataFrame:
    """node and component, the smallest node reachable, for every node of ``edges`` (two long
    columns).

    Each task joins up its own edges. Nodes that tasks gave different roots turn into edges
    between those roots, a smaller graph that goes through the same step, until no node has two.
    """
    levels = []
    while True:
        forest = stored(edges.mapInArrow(_forest, "node long, root long"), "forest")
        labels = stored(forest.groupBy("node").agg(F.min("root").alias("label")), "labels")
        levels.append(labels)
        edges = stored(forest.join(labels, "node").where("root != label").select("root", "label").distinct(),
                       "open-edges")
        if edges.isEmpty():
            break
    final = levels.pop()
    while levels:
        upper = final.select(F.col("node").alias("label"), F.col("label").alias("top"))
        final = levels.pop().join(upper, "label", "left").select("node", F.coalesce("top", "label").alias("label"))
    return final.withColumnRenamed("label", "component")
