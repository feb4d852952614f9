"""Test that reads and writes on a large state table scale with the batch size."""

import random
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest

from rosterlake.incremental import history_merge
from rosterlake.incremental.state import (
    MergeChanges,
    add_to_totals,
    merge_latest,
    merge_versions,
    replace_totals,
)
from rosterlake.sources import keyed
from rosterlake.sources.layouts import FILE_ROWS_SETTING, partition_by_month
from rosterlake.sources.store import TableStore
from tests.builders import make_employee, make_df, make_raw_tables, values

KEYS, FILE_ROWS = 200_000, 2000


@pytest.fixture(scope="module")
def session(spark):
    isolated_session = spark.newSession()
    isolated_session.conf.set(FILE_ROWS_SETTING, FILE_ROWS)
    # Use one task per file when reading a few small files, as a cluster would.
    isolated_session.conf.set("spark.sql.files.minPartitionNum", 12)
    return isolated_session


@pytest.fixture(scope="module")
def large(session, tmp_path_factory) -> TableStore:
    store = TableStore(session, str(tmp_path_factory.mktemp("state")))
    merge_batch(store, 0, KEYS, version=1)
    return store


def make_versioned_rows(store: TableStore, start: int, stop: int, version: int):
    return store.spark.range(start, stop).selectExpr(
        "md5(string(id)) AS key", f"{version} AS n"
    )


def merge_batch(
    store: TableStore, start: int, stop: int, version: int, how=merge_latest
) -> tuple[MergeChanges, dict, dict]:
    """Merge a batch and return its changes, plus the row counts of the added and removed files."""
    with store.transaction() as txn:
        files_before = dict(txn.files("state")) if "state" in txn else {}
        changes = how(
            txn,
            "state",
            ["key"],
            ["n"],
            make_versioned_rows(store, start, stop, version),
        )
    files_after = txn.files("state")
    return (
        changes,
        dict(files_after.items() - files_before.items()),
        dict(files_before.items() - files_after.items()),
    )


def count_scanned_rows(scan_df) -> int:
    """Return the Parquet scan's output row count. The DataFrame must already have been collected."""
    return (
        scan_df._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .metrics()
        .apply("numOutputRows")
        .value()
    )


def test_insert_writes_only_new_rows_and_is_idempotent(large):
    _, added, removed = merge_batch(large, -50, 0, version=1)
    assert (sum(added.values()), removed) == (50, {})
    version = large.current().version("state")
    assert merge_batch(large, -50, 50, version=1)[1:] == ({}, {})
    assert large.current().version("state") == version


def test_update_rewrites_only_affected_files_and_next_update_only_changed_rows(large):
    row_count = large.read("state").count()
    changes, added, removed = merge_batch(large, 100, 110, version=2)
    assert (
        len(removed) <= 10
        and sum(added.values()) == sum(removed.values()) <= 10 * FILE_ROWS
    )
    assert values(changes.withdrawn) == values(make_versioned_rows(large, 100, 110, 1))
    unused_paths = tuple(large.unused_folders())
    assert {f"{large.root}/state/{file}" for file in removed} <= set(unused_paths)
    assert not any(
        file.startswith(unused_paths) for file in large.current().folders("state")
    )

    _, added, removed = merge_batch(large, 100, 110, version=3)
    assert sum(added.values()) == sum(removed.values()) == 10
    assert large.read("state").count() == row_count
    assert values(large.read("state").filter("n > 1")) == values(
        make_versioned_rows(large, 100, 110, 3)
    )


def test_lookup_skips_files_without_matching_keys(large):
    largest_file = max(
        large.current().folders("state"), key=lambda path: Path(path).stat().st_size
    )
    keys = pq.ParquetFile(largest_file).read()["key"].to_pylist()
    assert keys == sorted(keys)
    probe_sql = f"SELECT bloom_filter_excludes FROM parquet_bloom_probe('{largest_file}', 'key', '{keys[5]}x')"
    assert duckdb.sql(probe_sql).fetchall() == [(True,)]

    scan_df = keyed._scan_with_pruning(
        large.current(),
        "state",
        make_versioned_rows(large, -1000, -950, 0).select("key"),
    )
    assert scan_df.collect() == []
    assert count_scanned_rows(scan_df) <= 3 * FILE_ROWS


def test_large_batch_of_recent_ids_skips_files_with_older_ids(session, tmp_path):
    def make_keys_df(start: int, stop: int):
        return session.range(start - 1, stop).selectExpr(
            f"nullif(id, {start - 1}) AS key"
        )

    with TableStore(session, str(tmp_path)).transaction() as txn:
        txn.replace_keyed("state", make_keys_df(0, 10_500), ["key"])
    scan_df = keyed._scan_with_pruning(txn, "state", make_keys_df(9_900, 11_000))
    assert {key for (key,) in scan_df.collect()} == {None, *range(9_900, 10_500)}
    assert count_scanned_rows(scan_df) <= 2 * FILE_ROWS


def test_scattered_updates_write_only_new_versions_and_full_export_removes_old_ones(
    store,
):
    merge_batch(store, 0, KEYS, version=1, how=merge_versions)
    changes, added, removed = merge_batch(
        store, 100, 150, version=2, how=merge_versions
    )
    assert (sum(added.values()), removed) == (50, {})
    assert values(changes.withdrawn) == values(make_versioned_rows(store, 100, 150, 1))
    assert merge_batch(store, 0, 150, version=1, how=merge_versions)[1:] == ({}, {})

    changes, added, removed = merge_batch(
        store, 100, 150, version=3, how=merge_versions
    )
    assert sum(added.values()) == sum(removed.values()) == 50
    assert values(changes.withdrawn) == values(make_versioned_rows(store, 100, 150, 2))
    merge_batch(store, 0, KEYS, version=4, how=merge_versions)
    assert values(store.read("state").groupBy("n").count()) == [(4, KEYS)]


def test_merge_versions_matches_reference_dict_across_compactions_and_rewrites(
    spark, store, monkeypatch
):
    monkeypatch.setattr(keyed, "_FOLDED_FILES", 3)
    rng = random.Random(1)
    keys = [None, *map(str, range(30))]
    latest = {}
    for batch_index, batch_size in enumerate([90, 5, 5, 5, 0, 40, 5]):
        batch = [
            (key, rng.randrange(batch_index, batch_index + 4))
            for key in rng.choices(keys, k=batch_size)
        ]
        previous = dict(latest)
        for key, version in batch:
            latest[key] = max(version, latest.get(key, version))
        with store.transaction() as txn:
            changes = merge_versions(
                txn, "state", ["key"], ["n"], make_df(spark, "key string, n int", batch)
            )
        expected = latest.items() - previous.items(), previous.items() - latest.items()
        assert [sorted(values(df), key=str) for df in changes] == [
            sorted(rows, key=str) for rows in expected
        ]


def test_compaction_limits_small_file_count(session, tmp_path, monkeypatch):
    monkeypatch.setattr(keyed, "_FOLDED_FILES", 3)
    store = TableStore(session, str(tmp_path))
    for i in range(7):
        merge_batch(store, i, i + 1, version=1)
        assert len(store.current().files("state")) <= 3
    assert values(store.read("state")) == values(make_versioned_rows(store, 0, 7, 1))


def test_totals_update_only_affected_partitions_and_are_deleted_at_zero(spark, store):
    def make_totals_df(*rows: str):
        return spark.sql(
            f"FROM VALUES {', '.join(rows)} AS t(day, n) SELECT date(day) AS day, bigint(n) AS n"
        )

    with store.transaction() as txn:
        initial_df = make_totals_df(
            "(NULL, 1)", "('+10000-01-01', 2)", "('2024-03-01', 4)"
        )
        replace_totals(txn, "totals", ["day"], initial_df, partition_by_month("day"))
        unchanged_paths = txn.folders("totals", ["202403"])
        add_to_totals(
            txn, "totals", ["day"], make_totals_df("(NULL, -1)", "('+10000-01-01', 5)")
        )
    assert values(store.read("totals").selectExpr("string(day)", "n")) == [
        ("+10000-01-01", 7),
        ("2024-03-01", 4),
    ]
    assert (
        len(unchanged_paths) == 1
        and txn.folders("totals", ["202403"]) == unchanged_paths
    )


def test_snapshot_merge_rewrites_only_affected_state_partition(spark, store):
    def merge_snapshots(*rows: dict) -> set[str]:
        history_merge.merge_snapshots(
            make_raw_tables(spark, raw_employees=list(rows))["raw_employees"], store
        )
        return set(store.current().folders(f"{history_merge.TABLE}__exports"))

    files_before = merge_snapshots(
        *(
            make_employee(name, report_date=f"{month}/28/2026")
            for name in "ab"
            for month in (1, 2, 3)
        )
    )
    files_after = merge_snapshots(
        make_employee(
            "a", report_date="2/28/2026", salary=1, loaded_at=datetime(2026, 5, 1)
        )
    )
    assert {Path(file).parent.name for file in files_before ^ files_after} == {
        "period=202602"
    }
    assert values(
        store.read(history_merge.TABLE), "employee_id", "version_no", "salary"
    ) == [
        ("a", 1, 100_000),
        ("a", 2, 1),
        ("a", 3, 100_000),
        ("b", 1, 100_000),
    ]
