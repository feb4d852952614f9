"""Key-based lookups and upserts whose cost scales with batch size rather than table size.

A keyed table is stored in sorted, size-limited files, partitioned by period if its key has a time component.
Lookups prune partitions, then use Parquet statistics and Bloom filters to skip files without matching keys.
Upserts are copy-on-write: they add files for the incoming rows and rewrite only the files containing those
keys, so new keys need no rewrite. Frequently updated rows therefore cluster in their own files, while rows
for terminated employees are never rewritten. Reading a table remains a plain scan.

A table used only for lookups does not need one row per key. A *versioned* table leaves superseded rows in
place, so sparse updates spread across all of its files do not rewrite any of them.
"""

from collections import defaultdict
from collections.abc import Sequence
from posixpath import basename, dirname

from pyspark.sql import DataFrame

from rosterlake.operators.execution import materialize
from rosterlake.operators.relational import latest_per_key, null_safe_join, union_all
from rosterlake.sources.layouts import Partitioning, get_max_rows_per_file
from rosterlake.sources.store import StoreSnapshot, Transaction

# Maximum IN-list size pushed down to Parquet. Above it, push down only a lower bound, since IDs increase over time.
_MAX_PUSHDOWN_VALUES = 256
# Compact a partition once it has N files that each hold less than 1/N of the maximum rows per file.
_FOLDED_FILES = 16
# Rewrite a versioned table's file when a batch supersedes at least this fraction of its rows.
_MIN_SUPERSEDED_FRACTION = 0.25


def _scan_with_pruning(
    tables: StoreSnapshot, name: str, wanted: DataFrame
) -> DataFrame:
    """Return a superset of the rows matching ``wanted``, using partition pruning and predicate pushdown."""
    stored_df, (key, key_type) = (
        tables.read(name, tables.partitions_of(name, wanted)),
        wanted.dtypes[0],
    )
    lowest_keys_df = (
        wanted.select(key).distinct().orderBy(key).limit(_MAX_PUSHDOWN_VALUES + 1)
    )
    # Hex-encode the keys so any string or date round-trips through Python unchanged.
    hex_keys = lowest_keys_df.selectExpr(f"hex(string({key}))").collect()
    literals = [
        f"CAST(string(X'{value}') AS {key_type})"
        for (value,) in hex_keys
        if value is not None
    ]
    predicate = (
        f">= {literals[0]}"
        if len(hex_keys) > _MAX_PUSHDOWN_VALUES
        else f"IN ({', '.join(literals) or 'NULL'})"
    )
    return stored_df.filter(
        f"{key} {predicate} OR {key} IS NULL AND {(None,) in hex_keys}"
    )


def lookup_rows(tables: StoreSnapshot, name: str, wanted: DataFrame) -> DataFrame:
    """Return the stored rows matching ``wanted``, whose first column should be the table's leading key column."""
    return null_safe_join(
        _scan_with_pruning(tables, name, wanted), wanted, wanted.columns, "left_semi"
    )


def lookup_rows_partitioned_by_key(
    tables: StoreSnapshot, name: str, wanted: DataFrame
) -> DataFrame:
    """Like ``lookup_rows`` for a single non-null key; the join and downstream windows on that key share one shuffle."""
    (key,) = wanted.columns
    return (
        _scan_with_pruning(tables, name, wanted)
        .join(wanted, key, "left_semi")
        .repartition(key)
    )


def _count_matches_by_file(
    tables: StoreSnapshot, name: str, wanted: DataFrame
) -> dict[str, int]:
    file_keys_df = _scan_with_pruning(tables, name, wanted).select(
        *wanted.columns, tables.file_of_row(name).alias("_file")
    )
    matched_df = null_safe_join(file_keys_df, wanted, wanted.columns, "left_semi")
    return dict(matched_df.groupBy("_file").count().collect())


def _find_files_to_compact(tables: StoreSnapshot, name: str) -> set[str]:
    """Return the small files in partitions that have reached the compaction threshold."""
    small_files = defaultdict(list)
    max_rows = get_max_rows_per_file(tables.store.spark)
    for file, row_count in tables.files(name).items():
        if row_count * _FOLDED_FILES < max_rows:
            small_files[tables.partitioning(name) and basename(dirname(file))].append(
                file
            )
    return {
        file
        for files in small_files.values()
        if len(files) >= _FOLDED_FILES
        for file in files
    }


def find_files_to_rewrite(
    tables: StoreSnapshot, name: str, keys_df: DataFrame, min_fraction: float = 0
) -> set[str]:
    """Return the files containing any key in ``keys_df``, plus small files due for compaction.

    A matching file is skipped if less than ``min_fraction`` of its rows match, unless it is due for compaction.
    """
    row_counts = tables.files(name)
    match_counts = _count_matches_by_file(tables, name, keys_df)
    return {
        file
        for file, count in match_counts.items()
        if count >= min_fraction * row_counts[file]
    } | _find_files_to_compact(tables, name)


def upsert(
    tables: Transaction,
    name: str,
    keys: Sequence[str],
    rows: DataFrame,
    *,
    removed: DataFrame | None = None,
    partitioning: Partitioning | None = None,
) -> DataFrame:
    """Upsert ``rows``, replacing all stored rows with the same ``keys``, and return the new rows as stored.

    Existing rows for keys in ``removed`` are deleted even if they have no replacement. ``partitioning`` is
    fixed when the table is created and must be derived from the key columns.
    """
    if name not in tables:
        return tables.replace_keyed(name, rows, keys, partitioning)
    new_files = tables.write_files(name, rows, keys)
    rows = tables.read_files(name, new_files)
    if new_files or removed is not None:
        changed_keys_df = union_all(
            df.select(*keys) for df in (rows, removed) if df is not None
        )
        if stale_files := find_files_to_rewrite(tables, name, changed_keys_df):
            retained_df = null_safe_join(
                tables.read_files(name, stale_files), changed_keys_df, keys, "left_anti"
            )
            # Without the rebalance, one task per small input file would write just as many small files again.
            new_files |= tables.write_files(
                name, retained_df.hint("rebalance", keys[0]), keys
            )
        tables.swap_files(name, stale_files, new_files)
    return rows


def append_versions(
    tables: Transaction,
    name: str,
    keys: Sequence[str],
    order: Sequence[str],
    rows: DataFrame,
) -> DataFrame:
    """Append ``rows`` as new versions and return them as stored.

    Each row must be greater by ``order`` than all stored rows with the same ``keys``. Superseded rows are removed
    only during compaction or when they make up at least ``_MIN_SUPERSEDED_FRACTION`` of a file. A full export
    therefore replaces the previous one, while a few corrections are simply appended.
    """
    new_files = tables.write_files(name, rows, keys)
    rows = tables.read_files(name, new_files)
    if new_files:
        if stale_files := find_files_to_rewrite(
            tables, name, rows.select(*keys), _MIN_SUPERSEDED_FRACTION
        ):
            retained_df = null_safe_join(
                tables.read_files(name, stale_files),
                rows.select(*keys),
                keys,
                "left_anti",
            )
            new_files |= tables.write_files(
                name, latest_per_key(retained_df, keys, order), keys
            )
        tables.swap_files(name, stale_files, new_files)
    return rows


def upsert_partitions(
    tables: Transaction,
    name: str,
    keys: Sequence[str],
    rows: DataFrame,
    partitioning: Partitioning,
) -> DataFrame:
    """Like ``upsert``, but rewrite whole partitions so each remains a single directory that external tools can read."""
    if name not in tables:
        return tables.replace(name, rows, partitioning)
    tables.check_columns(name, rows)
    rows = materialize(rows)
    affected_partitions = tables.partitions_of(name, rows)
    retained_df = null_safe_join(
        tables.read(name, affected_partitions), rows.select(*keys), keys, "left_anti"
    )
    tables.replace_partitions(name, affected_partitions, retained_df.unionByName(rows))
    return rows
