"""Connected components of the near-duplicate graph."""

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlake.functions.columns import alias_columns, explode_rows
from rosterlake.operators.execution import materialize
from rosterlake.operators.relational import skewed_join

EDGE_SCHEMA = "node long, parent long"


def union_components(
    labels: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Union each ``left[i]`` with ``right[i]``, labelling every node with the minimum node in its component."""
    while True:
        left, right = labels[left], labels[right]
        is_unmerged = left != right
        if not is_unmerged.any():
            return labels
        left = left[is_unmerged]
        right = right[is_unmerged]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(labels, compressed := labels[labels]):
            labels = compressed


def _contract_edges(links: pa.Table) -> pa.Table:
    """Contract ``links`` into stars, with one edge from each non-root node to its component's minimum node."""
    endpoints = np.concatenate([links["node"].to_numpy(), links["parent"].to_numpy()])
    nodes, node_indices = np.unique(endpoints, return_inverse=True)
    parents = nodes[union_components(np.arange(len(nodes)), *np.split(node_indices, 2))]
    return pa.table({"node": nodes, "parent": parents}).filter(nodes != parents)


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every child node appears in exactly one edge."""
    endpoints = links.select(
        explode_rows(
            {"end": "node", "is_child": "true"}, {"end": "parent", "is_child": "false"}
        )
    )
    is_unconverged = F.expr("bool_or(is_child) AND count(*) > 1 AS is_unsettled")
    return (
        endpoints.groupBy("end").agg(is_unconverged).filter("is_unsettled").count() == 0
    )


def connected_components(
    links: DataFrame, links_per_task: int = 1_000_000
) -> DataFrame:
    """Map each ``node`` to the minimum node in its component, as ``parent``. Root nodes have no row.

    ``links`` holds undirected (``node``, ``parent``) edges and should be materialized or cheap to read.
    Each iteration contracts bounded blocks of edges into stars, then repoints each edge to its grandparent
    (pointer jumping), so the iteration count is logarithmic in component size. Edges are hash-partitioned
    by child node, which has at most one edge from each block of the previous iteration, so a huge
    component never ends up in a single task.
    """
    while True:
        num_blocks = max(1, ceil(links.count() / links_per_task))
        partitioned = links.withColumn(
            "block", F.pmod(F.xxhash64("node"), F.lit(num_blocks))
        )
        stars = materialize(
            partitioned.groupBy("block").applyInArrow(_contract_edges, EDGE_SCHEMA)
        )
        if _is_star_forest(stars):
            return stars
        grandparents = (
            stars.groupBy("node")
            .agg(F.min("parent").alias("above"))
            .toDF("parent", "above")
        )
        links = skewed_join(stars, grandparents, "parent").select(
            "node", *alias_columns(parent="coalesce(above, parent)")
        )


def with_component(df: DataFrame, node_col: str, components: DataFrame) -> DataFrame:
    """Add the ``component`` of each row's ``node_col``. An isolated node is its own component."""
    joined = skewed_join(df, components.toDF(node_col, "component"), node_col)
    return joined.withColumn("component", F.coalesce("component", node_col))


def with_component_id(
    docs: DataFrame, node_col: str, components: DataFrame
) -> DataFrame:
    """Add each document's ``component`` and ``component_id``, the minimum ``doc_id`` in that component."""
    labelled_docs = with_component(docs, node_col, components)
    component_ids = labelled_docs.groupBy("component").agg(
        F.min("doc_id").alias("component_id")
    )
    return skewed_join(labelled_docs, component_ids, "component")
