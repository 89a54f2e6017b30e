"""Incremental connected components, stored as a node-to-root mapping table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlight.llm.steps import CheckpointStore


class ConnectedComponents:
    """Labels each component with its smallest node ID. An isolated node is its own component."""

    def __init__(self, steps: CheckpointStore):
        self._steps = steps
        self._roots = (
            steps.spark.range(0).selectExpr("id AS child", "id AS root").filter("false")
        )

    def label(self, df: DataFrame, node_col: str, output_col: str) -> DataFrame:
        """Add the component ID of each node in ``node_col`` as ``output_col``."""
        return _map_to_roots(df, self._roots, node_col, output_col)

    def merge(self, edges: DataFrame) -> None:
        """Merge the components connected by ``edges``, which has two columns of component IDs.

        Each iteration attaches every component to its smallest neighbour and contracts the
        resulting trees. This at least halves the number of components every two iterations, and
        never collects a node's adjacency list.
        """
        checkpoint = self._steps.store
        edges = edges.toDF("one", "other")
        while not (edges := checkpoint(_canonicalize_edges(edges))).isEmpty():
            roots = self._flatten(
                edges.groupBy("one").agg(F.min("other")).toDF("child", "root")
            )
            remapped_roots = _map_to_roots(
                self._roots.toDF("node", "old"), roots, "old", "old"
            )
            self._roots = checkpoint(roots.union(remapped_roots))
            edges = _map_to_roots(
                _map_to_roots(edges, roots, "one", "one"), roots, "other", "other"
            )

    def _flatten(self, parents: DataFrame) -> DataFrame:
        """Map each node of a forest to its root using pointer jumping."""
        while True:
            parents = self._steps.store(parents)
            ancestors = _map_to_roots(
                parents.toDF("node", "parent"), parents, "parent", "ancestor"
            )
            if not ancestors.filter("ancestor != parent").count():
                return parents
            parents = ancestors.select("node", "ancestor").toDF("child", "root")


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = F.greatest("one", "other").alias("one"), F.least("one", "other").alias(
        "other"
    )
    return edges.filter("one != other").select(*endpoints).distinct()


def _map_to_roots(
    df: DataFrame, roots: DataFrame, node_col: str, output_col: str
) -> DataFrame:
    joined = df.join(roots, F.col(node_col) == F.col("child"), "left")
    return joined.withColumn(output_col, F.coalesce("root", node_col)).drop(
        "child", "root"
    )
