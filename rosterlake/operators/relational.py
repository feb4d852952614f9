"""Join, union and deduplication helpers that treat null as a regular value."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rosterlake.functions.columns import (
    Expression,
    as_column,
    build_select_exprs,
    sum_columns,
)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Expression]
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row by ``order`` descending, nulls last.

    Spark also applies the limit on the map side, so a hot key shuffles one row per input split.
    """
    window = Window.partitionBy(*keys).orderBy(
        *(as_column(expr).desc() for expr in order)
    )
    return (
        df.withColumn("_rank", F.row_number().over(window))
        .filter("_rank = 1")
        .drop("_rank")
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on ``keys`` using null-safe equality. Supports inner, left, semi and anti joins."""
    right_keys = {key: f"_right_{key}" for key in keys}
    join_condition = " AND ".join(
        f"{key} <=> {right_key}" for key, right_key in right_keys.items()
    )
    joined = left.join(
        right.withColumnsRenamed(right_keys), F.expr(join_condition), how
    )
    return joined.drop(*right_keys.values())


def skewed_join(
    df: DataFrame, lookup: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Join ``df``, which may be heavily skewed on ``key``, to ``lookup``.

    AQE splits a hot key across tasks only when both sides of the join read directly from a shuffle.
    A lookup just aggregated or ranked by ``key`` would reuse its partitioning and prevent this
    optimization, so its key is passed through a generator to hide the partitioning from the planner.
    """
    rekeyed = lookup.withColumn("_lookup_key", F.explode(F.array(key))).drop(key)
    return df.join(rekeyed, F.expr(f"{key} = _lookup_key"), how).drop("_lookup_key")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def pad_missing_values(
    df: DataFrame, column: str, expected_values: Iterable[str]
) -> DataFrame:
    """Append a null-filled placeholder row per expected value, so that grouping by ``column`` includes them all."""
    placeholders = F.explode(F.lit(list(expected_values))).alias(column)
    return union_all(
        [df, df.sparkSession.range(1, numPartitions=1).select(placeholders)]
    )


def add_totals(
    additions: Iterable[DataFrame],
    retractions: Iterable[DataFrame],
    keys: Sequence[str],
) -> DataFrame:
    """Sum ``additions`` minus ``retractions`` by ``keys``, dropping all-zero rows. Totals must be exact."""
    combined = union_all(additions)
    measures = [name for name in combined.columns if name not in keys]
    negated_exprs = build_select_exprs(
        combined.columns, **{name: f"-{name}" for name in measures}
    )
    return (
        union_all([combined, *(df.select(*negated_exprs) for df in retractions)])
        .groupBy(*keys)
        .agg(*sum_columns(measures))
        .filter(" OR ".join(f"{name} != 0" for name in measures))
    )
