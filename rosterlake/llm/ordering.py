"""Binary search, global row numbering and top-N ranking using only native Spark expressions."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterlake.operators.execution import materialize

# ``monotonically_increasing_id`` stores the row index in these low bits and the partition id in the upper bits.
_ROW_BITS = 33
_SALT_BUCKETS_PER_GROUP = 16


def constant_array(values: Sequence[int] | Sequence[str], element_type: str) -> Column:
    """Build an array of integers or comma-free strings from a single literal, regardless of its length."""
    string_array = (
        F.split(F.lit(",".join(map(str, values))), ",") if values else F.array()
    )
    return string_array.cast(f"array<{element_type}>")


def search_sorted(
    value: Column, sorted_values: Sequence[int] | Sequence[str], element_type: str
) -> Column:
    """Count the ascending ``sorted_values`` that are less than or equal to ``value``, using binary search."""
    sorted_array = constant_array(sorted_values, element_type)
    strides = [1 << power for power in reversed(range(len(sorted_values).bit_length()))]

    def search_step(state: Column, stride: Column) -> Column:
        next_index = state["found"] + stride
        can_advance = F.try_element_at(sorted_array, next_index) <= state["value"]
        return F.when(can_advance, state.withField("found", next_index)).otherwise(
            state
        )

    initial_state = F.struct(value.alias("value"), F.lit(0).alias("found"))
    return F.aggregate(
        constant_array(strides, "int"),
        initial_state,
        search_step,
        lambda state: state["found"],
    )


def with_global_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a zero-based global row number in ``order_by`` order, sorting each range partition in its own task.

    The sorted rows are materialized before they are counted, so task recomputation can't change the numbering.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    materialized_df = materialize(
        sorted_df.withColumn(output_col, F.monotonically_increasing_id())
    )
    partition_id = F.shiftright(output_col, _ROW_BITS).cast("int")
    partition_sizes = dict(materialized_df.groupBy(partition_id).count().collect())
    offsets = list(
        accumulate(
            (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
            initial=0,
        )
    )
    local_index = F.col(output_col).bitwiseAND(2**_ROW_BITS - 1)
    return materialized_df.withColumn(
        output_col, F.get(constant_array(offsets, "bigint"), partition_id) + local_index
    )


def top_n_per_group(
    df: DataFrame,
    group_col: str,
    order_by: Sequence[Column | str],
    n: int,
    spread_by: str,
) -> DataFrame:
    """Return the top ``n`` rows per ``group_col`` in ``order_by`` order, with a one-based ``rank``.

    To handle skew, each group is salted into buckets by hashing ``spread_by``. Each round merges the top
    rows into fewer buckets, so a group's final task processes only a small multiple of ``n`` rows.
    """
    num_buckets = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    while True:
        bucket_window = Window.partitionBy(
            group_col, F.pmod(F.xxhash64(spread_by), F.lit(num_buckets))
        ).orderBy(*order_by)
        df = df.withColumn("rank", F.row_number().over(bucket_window)).filter(
            F.col("rank") <= n
        )
        if num_buckets == 1:
            return df
        num_buckets = -(-num_buckets // _SALT_BUCKETS_PER_GROUP)
