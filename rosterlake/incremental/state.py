"""State tables for incremental and streaming jobs, and the operations that merge a batch into them.

State is stored by key, and partitioned by period if the key has a time component. A batch reads only
the partitions for its own periods, and rewrites at most the files that contain a changed key.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple, TypeVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlake.operators.execution import materialize
from rosterlake.operators.relational import (
    add_totals,
    latest_per_key,
    null_safe_join,
    union_all,
)
from rosterlake.sources.keyed import (
    append_versions,
    lookup_rows,
    find_files_to_rewrite,
    upsert,
)
from rosterlake.sources.layouts import Partitioning
from rosterlake.sources.store import Transaction

Source = TypeVar("Source")


class MergeChanges(NamedTuple):
    """The rows written by a merge (``added``) and the rows they replaced (``withdrawn``)."""

    added: DataFrame
    withdrawn: DataFrame


def materialize_distinct_values(column: str, *dfs: DataFrame) -> DataFrame:
    """Return the distinct values of ``column`` across ``dfs``, materialized so that their size is known."""
    return materialize(union_all(df.select(column) for df in dfs).distinct())


def only(rows: DataFrame, keys_df: DataFrame | None, *keys: str) -> DataFrame:
    """Filter ``rows`` to the keys in ``keys_df`` with a null-safe semi join; return all rows if it is None."""
    return (
        rows
        if keys_df is None
        else null_safe_join(rows, keys_df.select(*keys), keys, "left_semi")
    )


def differing(current_df: DataFrame, previous_df: DataFrame) -> DataFrame:
    """Return the symmetric difference of two DataFrames. Neither may contain duplicate rows."""
    return (
        union_all([current_df, previous_df])
        .groupBy(*current_df.columns)
        .count()
        .filter("count = 1")
        .drop("count")
    )


def _initialize_table(
    tables: Transaction,
    name: str,
    keys: Sequence[str],
    rows: DataFrame,
    partitioning: Partitioning | None,
) -> MergeChanges:
    added = tables.replace_keyed(name, rows, keys, partitioning)
    return MergeChanges(added, added.limit(0))


def _filter_newer_rows(
    incoming_df: DataFrame,
    existing_df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
) -> DataFrame:
    """Return the incoming rows that are strictly newer, by ``order``, than all existing rows with the same key."""
    combined_df = union_all(
        [incoming_df, existing_df.withColumn("_is_held", F.lit(True))]
    )
    return (
        latest_per_key(combined_df, keys, [*order, "_is_held"])
        .filter("_is_held IS NULL")
        .drop("_is_held")
    )


def merge_latest(
    tables: Transaction,
    name: str,
    keys: Sequence[str],
    order: Sequence[str],
    rows: DataFrame,
    partitioning: Partitioning | None = None,
) -> MergeChanges:
    """Upsert the latest row per key by ``order``, ignoring stale and duplicate rows.

    If ``order`` is empty, ``rows`` must be unique by key, and only new keys are inserted. Lookups are
    fastest on the first key column.
    """
    incoming_df = latest_per_key(rows, keys, order) if order else rows
    if name not in tables:
        return _initialize_table(tables, name, keys, incoming_df, partitioning)
    incoming_df = materialize(incoming_df)
    existing_df = lookup_rows(tables, name, incoming_df.select(*keys))
    added = upsert(
        tables, name, keys, _filter_newer_rows(incoming_df, existing_df, keys, order)
    )
    return MergeChanges(added, only(existing_df, added, *keys))


def merge_versions(
    tables: Transaction,
    name: str,
    keys: Sequence[str],
    order: Sequence[str],
    rows: DataFrame,
    partitioning: Partitioning | None = None,
) -> MergeChanges:
    """Merge-on-read variant of ``merge_latest`` with the same result, for state read only by key lookup.

    Write volume scales with the number of changed rows, regardless of key distribution. The trade-off is
    that the table may retain older versions of a key, so readers must select the latest row per key.
    """
    incoming_df = latest_per_key(rows, keys, order)
    if name not in tables:
        return _initialize_table(tables, name, keys, incoming_df, partitioning)
    incoming_df = materialize(incoming_df)
    existing_df = lookup_rows(tables, name, incoming_df.select(*keys))
    added = append_versions(
        tables,
        name,
        keys,
        order,
        _filter_newer_rows(incoming_df, existing_df, keys, order),
    )
    return MergeChanges(
        added, latest_per_key(only(existing_df, added, *keys), keys, order)
    )


def replace_totals(
    tables: Transaction,
    name: str,
    keys: Sequence[str],
    totals: DataFrame,
    partitioning: Partitioning | None = None,
) -> DataFrame:
    """Create or overwrite a totals table."""
    return tables.replace_keyed(
        name, add_totals([totals], [], keys), keys, partitioning
    )


def add_to_totals(
    tables: Transaction, name: str, keys: Sequence[str], delta_df: DataFrame
) -> DataFrame:
    """Add ``delta_df``, which must have one row per key, to a totals table and return the materialized delta."""
    delta_df = materialize(delta_df)
    stale_files = find_files_to_rewrite(tables, name, delta_df.select(*keys))
    totals = add_totals([tables.read_files(name, stale_files), delta_df], [], keys)
    tables.swap_files(name, stale_files, tables.write_files(name, totals, keys))
    return delta_df


def merge_totals(
    tables: Transaction,
    name: str,
    keys: Sequence[str],
    compute_totals: Callable[[Source], DataFrame],
    added: Source,
    withdrawn: Source,
    partitioning: Partitioning | None = None,
) -> DataFrame:
    """Add the totals of ``added`` to a table, subtract those of ``withdrawn``, and return the net delta."""
    if name not in tables:
        return replace_totals(tables, name, keys, compute_totals(added), partitioning)
    return add_to_totals(
        tables,
        name,
        keys,
        add_totals([compute_totals(added)], [compute_totals(withdrawn)], keys),
    )
