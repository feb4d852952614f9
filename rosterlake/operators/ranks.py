"""Running aggregates and exact quantiles over groups too large for one task."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterlake.functions.columns import alias_columns
from rosterlake.operators.relational import null_safe_join, union_all

_BLOCK_WIDTH = 4096


def with_preceding_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    *,
    position: str,
    value: str,
    aggregate: Callable[[str], Column],
    name: str,
    block: Column | None = None,
) -> DataFrame:
    """Add the sum, minimum or maximum of ``value`` over the preceding rows in each group.

    ``position`` is an integer column, unique within a group. Each group is split into blocks of
    positions that are scanned in parallel; each block starts from a carry row holding the
    aggregate of all earlier blocks. The first row of a group gets null. If ``block`` is
    given, rows are ordered by block first, and positions may be of any type.
    """
    preceding_frame = Window.rowsBetween(Window.unboundedPreceding, -1)
    with_blocks = df.withColumn(
        "_block", F.expr(f"{position} div {_BLOCK_WIDTH}") if block is None else block
    )
    carry_rows = (
        with_blocks.groupBy(*keys, "_block")
        .agg(aggregate(value).alias(value))
        .withColumn(
            value,
            aggregate(value).over(preceding_frame.partitionBy(*keys).orderBy("_block")),
        )
    )
    block_window = preceding_frame.partitionBy(*keys, "_block").orderBy(
        F.asc_nulls_first(position)
    )
    return (
        union_all([with_blocks, carry_rows])
        .withColumn(name, aggregate(value).over(block_window))
        .filter(F.col(position).isNotNull())
        .drop("_block")
    )


def compute_order_statistics(
    histogram: DataFrame, keys: Sequence[str], value: str, rank_exprs: Mapping[str, str]
) -> DataFrame:
    """Return each group's ``group_size`` and its exact values at the given ascending ranks.

    ``histogram`` holds the ``frequency`` of each integer ``value`` in each group.
    ``rank_exprs`` maps each output column to a SQL expression for its 1-based rank, in terms of
    ``group_size``.
    """
    group_sizes = histogram.groupBy(*keys).agg(F.sum("frequency").alias("group_size"))
    ranked = with_preceding_aggregate(
        histogram,
        keys,
        position=value,
        value="frequency",
        aggregate=F.sum,
        name="smaller",
    )
    statistics = {
        name: f"min({value}) FILTER (WHERE coalesce(smaller, 0) + frequency >= {rank})"
        for name, rank in rank_exprs.items()
    }
    return (
        null_safe_join(ranked, group_sizes, keys, "left")
        .groupBy(*keys, "group_size")
        .agg(*alias_columns(**statistics))
    )
