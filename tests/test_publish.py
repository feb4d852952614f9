"""Test published warehouse tables from a session that shares only the catalog with the writer."""

from datetime import date

import pytest
from rosterlake.sources import catalog_tables
from rosterlake.sources.layouts import BY_MONTH
from rosterlake.sources.store import TableStore
from tests.builders import make_df, values

JANUARY = date(2024, 1, 1)
FEBRUARY = date(2024, 2, 1)


@pytest.fixture
def monthly(spark):
    return lambda *rows: make_df(spark, "report_month date, n int", list(rows))


def test_catalog_partitions_are_synced_on_each_commit(spark, tmp_path, monthly):
    store = TableStore(spark, str(tmp_path / "the team's warehouse"))
    with store.transaction() as txn:
        txn.replace("mart", monthly((None, 0), (JANUARY, 1), (FEBRUARY, 1)), BY_MONTH)
        txn.show_in_catalog({"mart": "following.mart"})
    with store.transaction() as txn:
        txn.replace_partitions(
            "mart", ["2024-01-01", "2024-02-01"], monthly((FEBRUARY, 2))
        )
        assert spark.newSession().table("following.mart").count() == 3
    assert values(spark.newSession().table("following.mart"), "report_month", "n") == [
        (None, 0),
        (FEBRUARY, 2),
    ]
    store.publish("mart", monthly(), BY_MONTH)
    assert spark.newSession().table("following.mart").count() == 0
    assert txn.read("mart").count() == 2


def test_unpartitioned_table_keeps_catalog_entry_until_schema_changes(
    spark, tmp_path, monthly
):
    def read_rows_and_comment() -> tuple[list, str | None]:
        reader_session = spark.newSession()
        return (
            values(reader_session.table("moving.mart")),
            reader_session.catalog.getTable("moving.mart").description,
        )

    store = TableStore(spark, str(tmp_path / "the team's warehouse"))
    with store.transaction() as txn:
        txn.replace("mart", monthly((JANUARY, 1)))
        txn.show_in_catalog({"mart": "moving.mart"})
    spark.sql(
        "ALTER TABLE moving.mart SET TBLPROPERTIES ('comment' = 'a note by a reader')"
    )
    store.publish("mart", monthly((FEBRUARY, 2)))
    assert read_rows_and_comment() == ([(FEBRUARY, 2)], "a note by a reader")
    store.publish("mart", monthly((FEBRUARY, 3)).select("n"))
    assert read_rows_and_comment() == ([(3,)], None)


def test_interrupted_publish_keeps_previous_table_and_recovers_on_next_commit(
    spark, store, monthly, monkeypatch
):
    def create_then_interrupt(table, spark, name):
        original_create(table, spark, name)
        raise KeyboardInterrupt

    original_create = catalog_tables.ExternalTable.create
    with store.transaction() as txn:
        txn.replace("mart", monthly((JANUARY, 1)), BY_MONTH)
        txn.show_in_catalog({"mart": "stopping.mart"})
    with monkeypatch.context() as patcher, pytest.raises(KeyboardInterrupt):
        patcher.setattr(catalog_tables.ExternalTable, "create", create_then_interrupt)
        store.publish("mart", monthly((JANUARY, 2)), BY_MONTH)
    assert values(spark.newSession().table("stopping.mart"), "n") == [(1,)]
    store.publish("other", monthly())
    assert values(spark.newSession().table("stopping.mart"), "n") == [(2,)]
    assert values(
        spark.sql("SHOW TABLES IN stopping").filter("NOT isTemporary"), "tableName"
    ) == [("mart",)]
