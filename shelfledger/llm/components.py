"""Incremental connected components. The number of iterations is logarithmic in the length of the longest path."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from shelfledger.llm.frames import Stored


class ConnectedComponents:
    """Maps each node to the smallest node in its component, using a table in the shared directory.

    Root nodes (the smallest in each component) are omitted from the table. Components of any size are processed
    only through partial min aggregations and joins that Spark can split, and are never collected in one place.
    """

    def __init__(self) -> None:
        self._labels: Stored | None = None

    def label(self, df: DataFrame, node_col: str, output_col: str) -> DataFrame:
        """Add ``output_col`` with the component label of each node in ``node_col``."""
        if self._labels is None:
            return df.withColumn(output_col, col(node_col))
        labels = self._labels.for_lookup.selectExpr(
            f"node AS {node_col}", "label AS _label"
        )
        return (
            df.join(labels, node_col, "left")
            .withColumn(output_col, coalesce("_label", node_col))
            .drop("_label")
        )

    def link(self, edges: DataFrame) -> None:
        """Merge the components connected by each edge in ``edges``."""
        while (cross_edges := self._between_components(edges)).count:
            edges = cross_edges.rows
            # Attach each component to its smallest neighbour. Every two iterations at least halve the component count.
            parents = edges.groupBy(col("high").alias("node")).agg(
                F.min("low").alias("label")
            )
            previous_labels = (
                parents.limit(0)
                if self._labels is None
                else self._labels.rows.select("node", "label")
            )
            self._labels = Stored.of(previous_labels.union(parents), "components")
            self._flatten()

    def _between_components(self, edges: DataFrame) -> Stored:
        endpoints = self.label(
            self.label(edges.toDF("one", "other"), "one", "one"), "other", "other"
        )
        ordered = endpoints.filter("one <> other").selectExpr(
            "least(one, other) AS low", "greatest(one, other) AS high"
        )
        return Stored.of(ordered.distinct(), "links")

    def _flatten(self) -> None:
        """Apply pointer jumping until every node is labelled with its root."""
        while True:
            updated_labels = self.label(
                self._labels.rows.select("node", "label"), "label", "onward"
            )
            updated_labels = updated_labels.selectExpr(
                "node", "onward <> label AS moved", "onward AS label"
            )
            self._labels = Stored.of(updated_labels, "components")
            if self._labels.rows.filter("moved").isEmpty():
                return
