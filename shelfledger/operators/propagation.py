"""Propagate labels along graph edges until each node has the minimum label that can reach it."""

from pyspark.sql import DataFrame

from shelfledger.functions.columns import with_columns, aliased_columns
from shelfledger.operators.skew import SALT_COLUMN, HotGroups
from shelfledger.session import cached, checkpoint_dataframe

NODE_KEY = ["sku", "location_id"]

_ORIGIN_KEY = ["sku", "origin"]


def propagate_min_labels(seeds: DataFrame, edges: DataFrame, offer: str) -> DataFrame:
    """Propagate labels until convergence and return the minimum ``label`` of every reachable node.

    A node is identified by ``sku`` and ``location_id``. ``seeds`` holds the initial labels, one row per node.
    ``edges`` are directed from ``origin`` to ``destination`` within a ``sku``, and should be cheap to read
    repeatedly. ``offer`` is a SQL expression over an edge's columns and its origin's ``label`` that gives
    the message to send to the destination, or null to send nothing.

    Edges are shuffled once, and each iteration sends messages only from nodes updated in the previous one.
    Iterations are checkpointed, so the plan does not grow and losing an executor costs at most one iteration.
    """
    hot_origins = HotGroups.of(edges, _ORIGIN_KEY)
    salted_edges = hot_origins.deal_out(edges, row_id=", ".join(edges.columns))
    labels = checkpoint_dataframe(
        with_columns(seeds.select(*NODE_KEY, "label"), improved="true")
    )
    with cached(
        salted_edges.repartition(*_ORIGIN_KEY, SALT_COLUMN)
    ) as partitioned_edges:
        while not (frontier := labels.filter("improved")).isEmpty():
            replicated_frontier = hot_origins.repeat(
                frontier.withColumnRenamed("location_id", "origin")
            )
            messages = partitioned_edges.join(
                replicated_frontier, [*_ORIGIN_KEY, SALT_COLUMN]
            )
            messages = messages.selectExpr(
                "sku", "destination AS location_id", f"{offer} AS offered"
            )
            labels = checkpoint_dataframe(
                _merge_min_labels(labels, messages.filter("offered IS NOT NULL"))
            )
    return labels.drop("improved")


def _merge_min_labels(labels: DataFrame, messages: DataFrame) -> DataFrame:
    candidates = labels.selectExpr(*NODE_KEY, "label AS held").unionByName(
        messages, allowMissingColumns=True
    )
    min_label_expr = "least(min(held), min(offered))"
    return candidates.groupBy(*NODE_KEY).agg(
        *aliased_columns(
            label=min_label_expr,
            improved=f"{min_label_expr} IS DISTINCT FROM min(held)",
        )
    )
