"""Hierarchy traversal over a table of ``node`` and ``parent`` edges, supporting any depth and cycles.

``parent`` is null or references a node. Ancestors are never enumerated, since that is quadratic in
the depth. Instead, each iteration doubles the distance covered from every node (pointer jumping), so
an iteration has one row per node and a depth of d takes about log2(d) iterations.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from rosterlake.functions.columns import alias_columns, sum_columns
from rosterlake.operators.execution import materialize
from rosterlake.operators.ranks import with_preceding_aggregate
from rosterlake.operators.relational import skewed_join, union_all

# Number of hash blocks for the prefix sum over a node's children. It also determines sibling order.
_SIBLING_BLOCKS = 4096


def _pointer_jump(state: DataFrame, span: int, measures: Sequence[str]) -> DataFrame:
    """Extend each node's ancestor and descendant state from ``span`` steps to ``2 * span``."""
    active = state.filter(f"steps = {span}")
    # Only nodes with a full span below them can be jump targets. The few near the root are hot join keys.
    targets = state.filter(f"height = {span - 1}").selectExpr(
        "node AS ahead", "struct(ahead, steps, lowest) AS onward"
    )
    advanced = skewed_join(active, targets, "ahead").selectExpr(
        "node",
        "parent",
        "height",
        *measures,
        "onward.ahead",
        f"{span} + onward.steps AS steps",
        f"least(lowest, struct(onward.lowest.node, {span} + onward.lowest.steps AS steps)) AS lowest",
        "lowest.node != onward.lowest.node AS lowest_changes",
    )
    descendant_totals = active.groupBy(F.col("ahead").alias("node")).agg(
        F.struct(
            F.expr(f"max(height) + {span} AS height"), *sum_columns(measures)
        ).alias("below")
    )
    return (
        union_all([advanced, state.filter(f"steps < {span}")])
        .join(descendant_totals, "node", "left")
        .withColumns(
            {
                "height": F.coalesce("below.height", "height"),
                **{
                    name: F.expr(f"{name} + coalesce(below.{name}, 0)")
                    for name in measures
                },
            }
        )
        .drop("below")
    )


def _traverse_hierarchy(
    edges: DataFrame, measures: Sequence[str] = ()
) -> tuple[DataFrame, bool]:
    """Run pointer jumping to convergence and return the per-node state and whether any cycles exist.

    ``ahead`` is the ancestor reached after ``steps`` steps, which is the root unless the path enters
    a cycle (``is_endless``). ``lowest`` holds the minimum node ID on that path. ``height`` is the length
    of the longest downward path, and each of ``measures`` is summed over the node's subtree. The height
    and sums are not meaningful for nodes on a cycle (``on_loop``).
    """
    state = edges.selectExpr(
        "node",
        "parent",
        "0L AS height",
        *measures,
        "coalesce(parent, node) AS ahead",
        "bigint(parent IS NOT NULL) AS steps",
        "struct(node, 0L AS steps) AS lowest",
    )
    converged_dfs, span = [], 1
    while True:
        observation = Observation()
        next_state = _pointer_jump(state, span, measures)
        span = 2 * span
        has_full_span = f"height = {span - 1}"
        metric_exprs = alias_columns(
            full=f"count_if({has_full_span})",
            nearly_full=f"count_if(height = {span - 2})",
            unlabelled=f"count_if({has_full_span} AND lowest_changes)",
        )
        state = materialize(next_state.observe(observation, *metric_exprs))
        metrics = observation.get
        # A tree that fills the span also has a node of height span - 2. If there is none, all
        # full-span nodes are on cycles, and each cycle only needs to converge on its minimum node ID.
        if not metrics["full"] or not (metrics["nearly_full"] or metrics["unlabelled"]):
            break
        is_converged = F.expr(f"steps < {span} AND NOT {has_full_span}")
        converged_dfs.append(state.filter(is_converged))
        state = state.filter(~is_converged)
    traversal = union_all([*converged_dfs, state]).selectExpr(
        "*", f"steps = {span} AS is_endless", f"{has_full_span} AS on_loop"
    )
    return traversal, metrics["full"] > 0


def trace_ancestor_chains(edges: DataFrame) -> DataFrame:
    """Follow each node's ancestor chain until it reaches a root or would revisit a node.

    Returns the ``depth`` in steps, the ``last_node``, whether the chain enters a cycle (``is_endless``)
    and whether the node is on one (``on_loop``). ``edges`` is read several times, so it should be materialized.
    """
    traversal, has_cycles = _traverse_hierarchy(edges)
    acyclic_chains = traversal.filter("NOT is_endless").selectExpr(
        "node", "steps AS depth", "ahead AS last_node", "is_endless", "on_loop"
    )
    if not has_cycles:
        return acyclic_chains
    # A cyclic chain traverses its cycle once and stops at the node just before its entry point.
    cycle_nodes = traversal.filter("on_loop").selectExpr(
        "parent AS ahead", "node AS last_node", "lowest.node AS loop"
    )
    cycle_lengths = skewed_join(
        cycle_nodes, cycle_nodes.groupBy("loop").count(), "loop"
    )
    paths_to_entry, _ = _traverse_hierarchy(
        traversal.filter("is_endless").selectExpr(
            "node", "if(on_loop, NULL, parent) AS parent"
        )
    )
    cyclic_chains = skewed_join(paths_to_entry, cycle_lengths, "ahead").selectExpr(
        "node",
        "steps + count - 1 AS depth",
        "last_node",
        "true AS is_endless",
        "steps = 0 AS on_loop",
    )
    return union_all([acyclic_chains, cyclic_chains])


def _aggregate_cycles(
    edges: DataFrame, traversal: DataFrame, measures: Sequence[str]
) -> DataFrame:
    """Compute totals and height for cycle nodes, whose descendants span their entire connected component."""
    cycle_nodes = traversal.filter("on_loop").selectExpr(
        "node", "lowest.node AS loop", "lowest.steps AS position"
    )
    node_values = edges.selectExpr("node", "0L AS height", *measures)
    subtrees = traversal.filter("is_endless AND NOT on_loop").selectExpr(
        "parent AS node", "height + 1 AS height", *measures
    )
    subtree_totals = (
        union_all([node_values, subtrees])
        .groupBy("node")
        .agg(F.max("height").alias("height"), *sum_columns(measures))
    )
    # ``reach`` is the length of the longest path that enters the cycle at this node and ends at its minimum node.
    entry_points = materialize(
        cycle_nodes.join(subtree_totals, "node").withColumn(
            "reach", F.expr("position + height")
        )
    )
    cycle_totals = entry_points.groupBy("loop").agg(
        *alias_columns(length="count(*)", longest="max(reach)"), *sum_columns(measures)
    )
    # Paths that enter closer to the minimum node than a given node must wrap around the cycle to reach it.
    with_prefix_max = with_preceding_aggregate(
        entry_points.drop(*measures),
        ["loop"],
        position="position",
        value="reach",
        aggregate=F.max,
        name="nearer",
    )
    return skewed_join(with_prefix_max, cycle_totals, "loop").selectExpr(
        "node", "greatest(longest, nearer + length) - position AS height", *measures
    )


def aggregate_descendants(edges: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Sum the integer ``measures`` over each node's descendants.

    Each descendant is counted once and the node itself is excluded. ``height`` is the distance to the
    farthest descendant. ``edges`` is read several times, so it should be materialized.
    """
    traversal, has_cycles = _traverse_hierarchy(edges, measures)
    totals = traversal.filter("NOT on_loop").select("node", "height", *measures)
    if has_cycles:
        totals = union_all([totals, _aggregate_cycles(edges, traversal, measures)])
    node_values = edges.select("node", F.struct(*measures).alias("own"))
    return totals.join(node_values, "node").selectExpr(
        "node", "height", *(f"{name} - own.{name} AS {name}" for name in measures)
    )


def _break_cycles(edges: DataFrame) -> DataFrame:
    """Build a forest by reparenting each cycle's other nodes and attached subtrees to its minimum node.

    ``size`` is the subtree size in that forest, including the node. For cycle nodes, ``loop`` is the minimum node ID.
    """
    traversal, _ = _traverse_hierarchy(
        edges.selectExpr("node", "parent", "1L AS size"), ["size"]
    )
    cycle_roots = traversal.filter("on_loop").selectExpr(
        "node AS parent", "lowest.node AS root"
    )
    reparented = materialize(
        skewed_join(traversal, cycle_roots, "parent").selectExpr(
            "node",
            "root",
            "if(on_loop, root, NULL) AS loop",
            "nullif(coalesce(root, parent), node) AS parent",
            "if(on_loop, 1L, size) AS size",
        )
    )
    component_sizes = (
        reparented.filter("root IS NOT NULL")
        .groupBy(F.col("root").alias("node"))
        .agg(*alias_columns(whole="sum(size)"))
    )
    return reparented.join(component_sizes, "node", "left").selectExpr(
        "node", "parent", "loop", "coalesce(whole, size) AS size"
    )


def _sum_over_ancestors(forest: DataFrame, value_col: str) -> DataFrame:
    """Replace ``value_col`` with its sum over each node and its ancestors."""
    state = forest.withColumnRenamed("parent", "ahead")
    converged_dfs = []
    while True:
        observation = Observation()
        state = materialize(
            state.observe(observation, *alias_columns(climbing="count(ahead)"))
        )
        converged_dfs.append(state.filter("ahead IS NULL"))
        if not observation.get["climbing"]:
            return union_all(converged_dfs).drop("ahead")
        active = state.filter("ahead IS NOT NULL")
        # Leaf nodes can't be jump targets.
        targets = union_all([active, *converged_dfs]).filter("size > 1")
        joined = skewed_join(
            active,
            targets.selectExpr(
                "node AS ahead", f"struct(ahead, {value_col}) AS onward"
            ),
            "ahead",
        )
        updates = {
            value_col: F.col(value_col) + F.col(f"onward.{value_col}"),
            "ahead": F.col("onward.ahead"),
        }
        state = joined.withColumns(updates).drop("onward")


def assign_interval_labels(edges: DataFrame) -> DataFrame:
    """Add each node's 1-based ``position`` and the ``range_start`` and ``range_end`` of its subtree.

    Positions follow Euler tour order, without a sequential traversal: a node comes after its parent and its
    earlier siblings' subtrees, so its position is a sum of offsets along its ancestor chain. Nodes on the same
    cycle share a range. ``edges`` is read several times, so it should be materialized.
    """
    block = F.pmod(F.xxhash64("node"), F.lit(_SIBLING_BLOCKS))
    sibling_offsets = with_preceding_aggregate(
        _break_cycles(edges),
        ["parent"],
        position="node",
        value="size",
        aggregate=F.sum,
        name="position",
        block=block,
    )
    positions = _sum_over_ancestors(
        sibling_offsets.withColumn("position", F.expr("coalesce(position, 0) + 1")),
        "position",
    )
    intervals = positions.selectExpr(
        "node",
        "loop",
        "position",
        "struct(position AS range_start, position + size - 1 AS range_end) AS own",
    )
    cycle_intervals = intervals.filter("node = loop").selectExpr(
        "loop", "own AS shared"
    )
    cycle_nodes = skewed_join(
        intervals.filter("loop IS NOT NULL"), cycle_intervals, "loop"
    ).withColumn("own", F.col("shared"))
    labels = union_all([intervals.filter("loop IS NULL"), cycle_nodes]).select(
        "node", "position", "own.*"
    )
    return edges.join(labels, "node")
