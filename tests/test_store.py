"""Test that table store commits are atomic for readers."""

from datetime import date
from pathlib import Path

import duckdb
import pytest

from rosterlake.incremental.state import merge_latest
from rosterlake.operators.execution import (
    map_concurrently,
    materialize,
    create_scratch_dir,
    scratch_scope,
)
from rosterlake.sources.keyed import upsert
from rosterlake.sources.layouts import BY_MONTH, Partitioning
from tests.builders import make_df, values

BY_KEY = Partitioning("bucket", "pmod(xxhash64(key), 16)", gathers=True)


@pytest.fixture
def pairs(spark):
    return lambda *rows: make_df(spark, "key string, n int", list(rows))


def test_failed_transaction_leaves_tables_unchanged(store, pairs):
    store.publish("first", pairs(("a", 1)))
    with pytest.raises(KeyboardInterrupt), store.transaction() as txn:
        txn.replace("first", pairs(("a", 2)))
        txn.replace("second", pairs(("b", 2)))
        assert values(txn.read("first")) == [("a", 2)]
        assert values(store.read("first")) == [("a", 1)]
        raise KeyboardInterrupt
    assert values(store.read("first")) == [("a", 1)]
    with pytest.raises(LookupError):
        store.read("second")
    assert len(store.unused_folders()) == 2


def test_overwrite_replaces_all_rows_without_deleting_files(store, pairs):
    previous_df = store.publish("table", pairs(("a", 1), ("b", 1)))
    store.publish("table", pairs())
    assert values(store.read("table")) == []
    assert previous_df.count() == 2
    assert [Path(folder).is_dir() for folder in store.unused_folders()] == [True]


def test_conflicting_concurrent_commit_is_rejected(store, pairs):
    with pytest.raises(FileExistsError), store.transaction() as txn:
        txn.replace("table", pairs(("slow", 1)))
        store.publish("table", pairs(("quick", 1)))
    assert values(store.read("table")) == [("quick", 1)]


@pytest.mark.parametrize("partitioning", [None, BY_KEY])
def test_upsert_replaces_or_deletes_all_rows_for_key(store, pairs, partitioning):
    store.publish(
        "table", pairs(("a", 1), ("a", 2), ("b", 1), ("c", 1), (None, 1)), partitioning
    )
    with store.transaction() as txn:
        upsert(
            txn,
            "table",
            ["key"],
            pairs(("a", 3), (None, 3), (None, 3)),
            removed=pairs(("a", 0), ("b", 0)),
        )
    assert values(store.read("table")) == [(None, 3), (None, 3), ("a", 3), ("c", 1)]
    with store.transaction() as txn:
        upsert(txn, "table", ["key"], pairs(("b", 4)), removed=pairs((None, 0)))
    assert values(store.read("table")) == [("a", 3), ("b", 4), ("c", 1)]
    with pytest.raises(ValueError, match="has the columns"), store.transaction() as txn:
        upsert(txn, "table", ["key"], pairs().drop("n"))


def test_replace_partitions_rejects_rows_outside_target_partitions(store, pairs):
    store.publish("table", pairs(("a", 1), ("b", 1)), BY_KEY)
    with pytest.raises(ValueError, match="to be kept"), store.transaction() as txn:
        txn.replace_partitions(
            "table", txn.partitions_of("table", pairs(("a", 0))), pairs(("b", 2))
        )


def test_table_reads_as_single_parquet_scan_after_many_merges(store, pairs, capsys):
    for n in range(11):
        with store.transaction() as txn:
            merge_latest(
                txn, "state", ["key"], ["n"], pairs(("last", n), (f"k{n:02}", n))
            )
    expected = [*((f"k{n:02}", n) for n in range(11)), ("last", 10)]
    assert values(store.read("state")) == expected
    store.read("state").explain()
    plan = capsys.readouterr().out
    assert plan.count("FileScan") == 1 and "Join" not in plan and "Exchange" not in plan
    paths = store.current().folders("state")
    assert (
        duckdb.sql(f"SELECT key, n FROM read_parquet({paths}) ORDER BY key").fetchall()
        == expected
    )


def test_month_partitioned_table_round_trips_and_prunes_partitions(
    spark, store, capsys
):
    rows = [(None, 0), (date(2024, 1, 1), 1), (date(2024, 2, 1), 2)]
    store.publish("table", make_df(spark, "report_month date, n int", rows), BY_MONTH)
    assert values(store.read("table")) == rows
    store.read("table").filter("report_month = '2024-02-01'").explain()
    assert "= 2024-02-01)], PushedFilters" in capsys.readouterr().out
    assert values(store.publish("table", store.read("table").limit(0), BY_MONTH)) == []


def test_scratch_scope_cleans_up_files_from_concurrent_jobs(spark, pairs):
    with scratch_scope(spark):
        materialized_dfs = map_concurrently(
            spark, materialize, [pairs(("a", 1)), pairs(("b", 2))]
        )
        files = [
            Path(file.removeprefix("file://"))
            for df in materialized_dfs
            for file in df.inputFiles()
        ]
        assert all(file.exists() for file in files)
    assert files and not any(file.exists() for file in files)


def test_local_scratch_dir_is_rejected_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(
        type(spark.conf),
        "get",
        {"spark.sql.warehouse.dir": "file:/jobs/spark-warehouse"}.get,
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        create_scratch_dir(spark)
