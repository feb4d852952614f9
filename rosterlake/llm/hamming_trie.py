"""Hamming-distance similarity join for 64-bit fingerprints, using a binary trie self-join.

The trie is traversed in node pairs. A pair is pruned as soon as the Hamming distance between its
prefixes exceeds the distance budget.

For a maximum distance d, split a fingerprint into d + 1 blocks. By the cycle lemma, every matching pair
has a rotation in which its first j blocks differ in fewer than j bits. One trie is therefore built per
rotation, with a budget that starts at zero and grows by one bit per block. No match is missed, most
pairs are pruned near the root, and the subtrees below the first block are independent of each other.

Spark sorts the trie leaves and partitions them into equal-sized tiles, one per task. When a subtree
spans several tiles, as it does for a very large cluster, each tile pair within the budget is also a task.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlake.functions.columns import alias_columns, explode_rows
from rosterlake.llm.batches import lengths_to_offsets
from rosterlake.llm.components import EDGE_SCHEMA, union_components
from rosterlake.llm.ordering import with_global_row_number

_PAIR_BATCH_SIZE = 2**16


class Trie(NamedTuple):
    """A path-compressed trie over sorted paths, stored as arrays indexed by node. The root is node 0."""

    first: np.ndarray
    last: np.ndarray
    # Mask of the bits below the common prefix of a node's paths. Zero for a leaf.
    open_bits: np.ndarray
    # The right child is at index left_child + 1.
    left_child: np.ndarray


def _build_trie(paths: np.ndarray) -> Trie:
    levels = []
    first = np.array([0])
    last = np.array([len(paths) - 1])
    while len(first):
        open_bits = paths[first] ^ paths[last]
        for shift in (1, 2, 4, 8, 16, 32):
            open_bits |= open_bits >> shift
        levels.append((first, last, open_bits))
        first, last, open_bits = (values[open_bits != 0] for values in levels[-1])
        split = np.searchsorted(paths, paths[last] & ~(open_bits >> 1))
        first = np.column_stack([first, split]).ravel()
        last = np.column_stack([split - 1, last]).ravel()
    first, last, open_bits = map(np.concatenate, zip(*levels))
    return Trie(first, last, open_bits, 2 * np.cumsum(open_bits != 0) - 1)


def _block_end_depths(max_distance: int) -> list[int]:
    """Return the maximum depth at which each distance budget, starting at 0, applies in every rotation."""
    return [64 * (block + 1) // (max_distance + 1) for block in range(max_distance + 1)]


def _compute_node_labels(trie: Trie, labels: np.ndarray) -> np.ndarray:
    """Return the component label shared by all paths under each node, or -1 if their labels differ."""
    change_counts = lengths_to_offsets(labels[1:] != labels[:-1])
    return np.where(
        change_counts[trie.first] == change_counts[trie.last], labels[trie.first], -1
    )


def self_join_trie(paths: np.ndarray, max_distance: int) -> np.ndarray:
    """Label each of the sorted ``paths`` with the index of the first path in its connected component.

    Pairs within the distance budget form the edges. The traversal is depth-first to bound memory use.
    Node pairs already known to be connected are pruned, which avoids enumerating all pairs in a dense cluster.
    """
    trie = _build_trie(paths)
    prefixes = paths[trie.first]
    labels = np.arange(len(paths))
    node_labels = _compute_node_labels(trie, labels)
    stack, edge_batches = [np.zeros((2, 1), np.int64)], []
    while stack:
        nodes_a, nodes_b = stack.pop()
        diff_bits = (prefixes[nodes_a] ^ prefixes[nodes_b]) & ~(
            trie.open_bits[nodes_a] | trie.open_bits[nodes_b]
        )
        is_candidate = (node_labels[nodes_a] != node_labels[nodes_b]) | (
            node_labels[nodes_a] < 0
        )
        for budget, depth in enumerate(_block_end_depths(max_distance)):
            is_candidate &= np.bitwise_count(diff_bits >> (64 - depth)) <= budget
        nodes_a = nodes_a[is_candidate]
        nodes_b = nodes_b[is_candidate]

        shallower = np.where(
            trie.open_bits[nodes_a] >= trie.open_bits[nodes_b], nodes_a, nodes_b
        )
        deeper = nodes_a + nodes_b - shallower
        is_leaf_pair = trie.open_bits[shallower] == 0
        edge_batches.append(
            trie.first[np.stack([shallower[is_leaf_pair], deeper[is_leaf_pair]])]
        )
        shallower = shallower[~is_leaf_pair]
        deeper = deeper[~is_leaf_pair]
        left = trie.left_child[shallower[shallower != deeper]]
        partners = deeper[shallower != deeper]
        self_left = trie.left_child[shallower[shallower == deeper]]
        child_pairs = np.hstack(
            [
                [left, partners],
                [left + 1, partners],
                [self_left, self_left + 1],
                [self_left, self_left],
                [self_left + 1, self_left + 1],
            ]
        )
        stack += (
            child_pairs[:, start : start + _PAIR_BATCH_SIZE]
            for start in range(0, child_pairs.shape[1], _PAIR_BATCH_SIZE)
        )

        if not stack or sum(edges.size for edges in edge_batches) >= len(paths):
            labels, edge_batches = (
                union_components(labels, *np.hstack(edge_batches)),
                [],
            )
            node_labels = _compute_node_labels(trie, labels)
    return labels


def _find_candidate_tile_pairs(leaves: DataFrame, max_distance: int) -> DataFrame:
    """For each ``subtree`` and ``tile``, find the other tiles whose prefix in that subtree is within the budget."""
    tile_prefixes = leaves.groupBy("rotation", "subtree", "tile").agg(
        *alias_columns(
            prefix="min(path)", open_bits="length(bin(min(path) ^ max(path)))"
        )
    )
    partner_prefixes = tile_prefixes.toDF(
        "rotation", "subtree", "partner", "other_prefix", "other_open_bits"
    )
    within_budget = " AND ".join(
        f"bit_count(shiftrightunsigned(differing, {64 - depth})) <= {budget}"
        for budget, depth in enumerate(_block_end_depths(max_distance))
    )
    prefix_mask = "shiftleft(-1L, greatest(open_bits, other_open_bits))"
    return (
        tile_prefixes.join(partner_prefixes, ["rotation", "subtree"])
        .withColumn("differing", F.expr(f"(prefix ^ other_prefix) & {prefix_mask}"))
        .filter(f"tile != partner AND {within_budget}")
        .select("rotation", "subtree", "tile", "partner")
    )


def build_hamming_edges(
    fingerprints: DataFrame, max_distance: int, tile_size: int = 2**17
) -> DataFrame:
    """Build edges between distinct ``fingerprint`` values, preserving connectivity within ``max_distance``.

    The connected components match those of the full set of pairs within that Hamming distance, but each
    task emits at most one edge per fingerprint instead of every pair.
    """
    if not 0 <= max_distance < 64:
        raise ValueError(f"max_distance must be from 0 to 63, not {max_distance}")

    def build_tile_edges(leaves: pa.Table) -> pa.Table:
        rotation = leaves["rotation"][0].as_py()
        paths = np.sort(leaves["path"].to_numpy().view(np.uint64))
        nodes = (paths >> rotation | paths << (-rotation % 64)).view(np.int64)
        parents = nodes[self_join_trie(paths, max_distance)]
        return pa.table({"node": nodes, "parent": parents}).filter(nodes != parents)

    block_ends = _block_end_depths(max_distance)
    rotate_sql = (
        "shiftleft(fingerprint, {0}) | shiftrightunsigned(fingerprint, 64 - {0})"
    )
    rotations = (
        {"rotation": str(bits), "path": rotate_sql.format(bits)}
        for bits in [0, *block_ends[:-1]]
    )
    leaves = with_global_row_number(
        fingerprints.select(explode_rows(*rotations)), ["rotation", "path"], "position"
    ).select(
        "rotation",
        "path",
        *alias_columns(
            subtree=f"shiftrightunsigned(path, {64 - block_ends[0]})",
            tile=f"position div {tile_size}",
        ),
    )
    cross_tile_leaves = leaves.join(
        _find_candidate_tile_pairs(leaves, max_distance),
        ["rotation", "subtree", "tile"],
    )
    return (
        leaves.withColumn("partner", F.col("tile"))
        .unionByName(cross_tile_leaves)
        .select(
            "rotation",
            "path",
            *alias_columns(low="least(tile, partner)", high="greatest(tile, partner)"),
        )
        .groupBy("rotation", "low", "high")
        .applyInArrow(build_tile_edges, EDGE_SCHEMA)
    )
