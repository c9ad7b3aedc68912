"""Connected components of a similarity graph, computed without materialising all of its edges."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, when

from tallywatch.llm.runtime import stage
from tallywatch.operators.lookup import LookupTable

EDGE_SUMMARY_SCHEMA = "id long, root long, n_links long"


class EdgeAggregator:
    """Aggregates the edges found by a task into a weighted degree and a union-find root per row.

    The state does not grow with the number of edges. ``weights`` holds the number of identical
    rows that each row represents.
    """

    def __init__(self, ids: np.ndarray, weights: np.ndarray):
        self.ids, self.weights = ids, weights
        self.counts = np.zeros(len(ids), np.int64)
        self.by_id = np.argsort(ids)
        self.rank = np.argsort(self.by_id)
        self.roots = np.arange(len(ids))

    def add(self, left: np.ndarray, right: np.ndarray) -> None:
        """Add an edge between each ``left[i]`` and ``right[i]``. No pair may be added twice."""
        np.add.at(self.counts, left, self.weights[right])
        np.add.at(self.counts, right, self.weights[left])
        self._connect(left, right)

    def add_matrix(
        self, left: np.ndarray, right: np.ndarray, adjacency: np.ndarray
    ) -> None:
        """Add the edges in a boolean adjacency matrix between the ``left`` and ``right`` rows.

        One neighbour per row is enough to connect a cluster of near-duplicates, so only the edges
        that still span two components after that step are enumerated.
        """
        self.counts[left] += adjacency @ self.weights[right]
        self.counts[right] += self.weights[left] @ adjacency
        for sources, targets, mask in (
            (left, right, adjacency),
            (right, left, adjacency.T),
        ):
            has_neighbour = mask.any(axis=1)
            self._connect(
                sources[has_neighbour], targets[mask.argmax(axis=1)[has_neighbour]]
            )
        roots_differ = self.roots[self.rank[left], None] != self.roots[self.rank[right]]
        i, j = np.nonzero(adjacency & roots_differ)
        self._connect(left[i], right[j])

    def summary(self) -> pa.Table:
        """Return ``id``, ``root`` and ``n_links`` for each row that has an edge.

        ``root`` is the smallest id reachable through the edges added to this aggregator.
        """
        linked = np.flatnonzero(self.counts)
        roots = self.ids[self.by_id[self.roots[self.rank[linked]]]]
        return pa.table(
            {"id": self.ids[linked], "root": roots, "n_links": self.counts[linked]}
        )

    def _connect(self, left: np.ndarray, right: np.ndarray) -> None:
        left, right = self.rank[left], self.rank[right]
        while (roots_differ := self.roots[left] != self.roots[right]).any():
            left = self.roots[left[roots_differ]]
            right = self.roots[right[roots_differ]]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self.roots[self.roots], self.roots
            ):
                self.roots = grandparents


def classes(summaries: DataFrame) -> DataFrame:
    """Merge per-task edge summaries into ``id``, ``n_links`` and ``component_id``."""
    summaries = stage(summaries)
    edges = summaries.select(col("id").alias("child"), col("root").alias("parent"))
    roots = connected_components(edges).toDF("id", "root")
    return (
        summaries.groupBy("id")
        .agg(F.sum("n_links").alias("n_links"))
        .join(roots.hint("merge"), "id", "left")
        .select("id", "n_links", coalesce("root", "id").alias("component_id"))
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``child`` to its component's smallest id, given edges to a smaller ``parent``.

    Alternates the small-star and large-star steps of Kiveris et al. (2014), which never increase
    the edge count and converge in few iterations even on long chains. To handle skew, minima are
    aggregated map-side and high-degree nodes are split in the join.
    """
    child, parent = col("child"), col("parent")
    edges = edges.filter(child != parent)
    while True:
        min_max_aggs = F.min(parent).alias("lowest"), F.max(parent).alias("highest")
        nodes = stage(edges.groupBy("child").agg(*min_max_aggs))
        if not nodes.filter("lowest < highest").isEmpty():
            new_child = when(parent == col("lowest"), child).otherwise(parent)
            edges = LookupTable(nodes.drop("highest"), ["child"]).join(edges, "inner")
            edges = stage(
                edges.select(new_child, "lowest").toDF("child", "parent").distinct()
            )
            nodes = stage(edges.groupBy("child").agg(*min_max_aggs))
            is_forest = False
        else:
            edges = nodes.select("child", col("lowest").alias("parent"))
            is_forest = True
        grandparents = LookupTable(
            nodes.select(child.alias("parent"), "lowest"), ["parent"]
        ).join(edges)
        if is_forest and grandparents.filter("lowest IS NOT NULL").isEmpty():
            return edges
        edges = stage(
            grandparents.select("child", coalesce("lowest", parent).alias("parent"))
        )
