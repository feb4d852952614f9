"""Partition a corpus into shards, minimizing the largest shard size without splitting any group.

Groups are sorted by key and each shard holds a contiguous range of them. The minimum feasible
capacity is found by binary search, testing each candidate by filling shards greedily.

The search never collects all groups. It works on aggregated key ranges and uses Spark to subdivide
only the ranges that contain a shard boundary, until every boundary falls between two known groups.
The result is identical to a search over all groups. Executors evaluate only native Spark
expressions.
"""

from bisect import bisect_left, bisect_right
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterlake.functions.columns import alias_columns
from rosterlake.llm.ordering import (
    constant_array,
    search_sorted,
    with_global_row_number,
)

_TOTALS_PER_PASS = 4096
_MIN_SUBRANGES = 16


class KeyRange(NamedTuple):
    """Totals for the group keys from ``first`` to ``last`` inclusive. Equal bounds denote a single group."""

    first: int
    last: int
    size: int
    rows: int


class ShardPlan(NamedTuple):
    """The result of greedy shard packing, which is exact unless a boundary falls inside a ``coarse`` key range."""

    fits: bool
    cuts: list[int]
    coarse: set[KeyRange]


def _pack_shards(
    key_ranges: list[KeyRange], size_offsets: list[int], num_shards: int, capacity: int
) -> ShardPlan:
    """Greedily fill shards up to ``capacity``. An oversized group gets its own shard."""
    boundaries = []
    coarse_ranges = set()
    assigned_size = 0
    while len(boundaries) < num_shards and assigned_size + capacity < size_offsets[-1]:
        range_index = bisect_right(size_offsets, assigned_size + capacity) - 1
        if key_ranges[range_index].first < key_ranges[range_index].last:
            coarse_ranges.add(key_ranges[range_index])
            assigned_size += capacity
        else:
            assigned_size = (
                size_offsets[range_index]
                if size_offsets[range_index] > assigned_size
                else size_offsets[range_index + 1]
            )
        boundaries.append(assigned_size)
    return ShardPlan(
        len(boundaries) < num_shards or assigned_size == size_offsets[-1],
        boundaries,
        coarse_ranges,
    )


def _split_key_ranges(rows: DataFrame, coarse_ranges: list[KeyRange]) -> list[KeyRange]:
    """Subdivide ``coarse_ranges``, which must be sorted, and return the totals for each subrange."""
    num_subranges = max(_MIN_SUBRANGES, _TOTALS_PER_PASS // len(coarse_ranges))
    widths = [
        (key_range.last - key_range.first) // num_subranges + 1
        for key_range in coarse_ranges
    ]
    upper_bounds = constant_array(
        [key_range.last for key_range in coarse_ranges], "bigint"
    )
    range_index = (
        search_sorted(
            F.col("_key"), [key_range.first for key_range in coarse_ranges], "bigint"
        )
        - 1
    )
    totals = (
        rows.select("_key", "size", range_index.alias("number"))
        .filter(F.col("_key") <= F.get(upper_bounds, "number"))
        .withColumn("width", F.get(constant_array(widths, "bigint"), "number"))
        .groupBy("number", F.expr("_key div width").alias("part"))
        .agg(F.min("_key"), F.max("_key"), F.sum("size"), F.count("*"))
        .drop("number", "part")
    )
    return [KeyRange(*row) for row in totals.collect()]


def _compute_shard_offsets(rows: DataFrame, num_shards: int) -> list[int]:
    """Return the starting row offset of each shard in use."""
    key_ranges = _split_key_ranges(rows, [KeyRange(-(2**63), 2**63 - 1, 0, 0)])
    while True:
        key_ranges.sort()
        size_offsets = list(
            accumulate((key_range.size for key_range in key_ranges), initial=0)
        )
        capacities = range(size_offsets[-1] + 1)
        min_capacity = bisect_left(
            capacities,
            True,
            1,
            key=lambda size: _pack_shards(
                key_ranges, size_offsets, num_shards, size
            ).fits,
        )
        # The capacity is provably minimal once it fits and the next smaller one fails, both with exact boundaries.
        feasible_plan, infeasible_plan = (
            _pack_shards(key_ranges, size_offsets, num_shards, size)
            for size in (min_capacity, min_capacity - 1)
        )
        coarse_ranges = feasible_plan.coarse | infeasible_plan.coarse
        if not coarse_ranges:
            row_offsets = list(
                accumulate((key_range.rows for key_range in key_ranges), initial=0)
            )
            return [
                0,
                *(
                    row_offsets[bisect_left(size_offsets, boundary)]
                    for boundary in feasible_plan.cuts
                    if boundary < size_offsets[-1]
                ),
            ]
        key_ranges = [
            *(set(key_ranges) - coarse_ranges),
            *_split_key_ranges(rows, sorted(coarse_ranges)),
        ]


def shard_documents(
    docs: DataFrame,
    num_shards: int,
    *,
    group: Column | None = None,
    size: Column | None = None,
) -> DataFrame:
    """Add each document's ``size``, zero-based ``shard`` and consecutive ``slot`` within that shard.

    ``group`` is an integer key that defines and orders the groups. It defaults to a hash of the text,
    which co-locates identical texts and orders the rest pseudo-randomly. ``size`` defaults to the
    text's UTF-8 byte length plus one, and is clamped to at least 1. A group larger than the capacity
    needed for the others gets its own shard, but its rows are still distributed across many tasks.
    With few groups, trailing shards may be empty.

    Null text is treated as empty, a null group is treated as 0, and texts are never split. Within a
    group, slots are ordered by ``doc_id``, nulls first, and duplicate rows get distinct slots. Existing
    columns with the output names are replaced and all others are preserved. Empty input produces
    empty output.
    """
    if num_shards < 1:
        raise ValueError(f"shards must be at least 1, not {num_shards}")
    text = F.coalesce("text", F.lit(""))
    group = (
        F.xxhash64(text) if group is None else F.coalesce(group.cast("long"), F.lit(0))
    )
    size = F.octet_length(text) + 1 if size is None else F.greatest(size, F.lit(1))
    # The input partition ID breaks ties, so range partitioning can split rows with the same group and doc_id.
    keyed_docs = docs.select(
        "doc_id",
        *alias_columns(
            _key=group,
            _split=F.spark_partition_id(),
            size=size.cast("long"),
            row=F.struct("*"),
        ),
    )
    sorted_docs = with_global_row_number(
        keyed_docs, ["_key", "doc_id", "_split"], "_position"
    )
    shard_offsets = _compute_shard_offsets(sorted_docs, num_shards)
    shard = search_sorted(F.col("_position"), shard_offsets, "bigint") - 1
    slot = F.col("_position") - F.get(constant_array(shard_offsets, "bigint"), "shard")
    passthrough_columns = [
        F.col("row")[name].alias(name)
        for name in docs.drop("size", "shard", "slot").columns
    ]
    return sorted_docs.withColumn("shard", shard).select(
        *passthrough_columns, "size", "shard", slot.alias("slot")
    )


def write_shards(sharded: DataFrame, folder: str) -> None:
    """Write each shard to ``<folder>/shard=<n>``, with each file sorted by slot. ``folder`` must not exist."""
    sharded.sortWithinPartitions("shard", "slot").write.parquet(
        folder, partitionBy="shard"
    )
