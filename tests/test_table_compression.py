"""Test that every table layout uses the same compression codec."""

import pytest

from rosterlake.sources.layouts import Bucketing, Partitioning
from rosterlake.sources.store import TableStore


@pytest.mark.parametrize("chosen", [None, "snappy"])
def test_tables_use_zstd_unless_session_sets_codec(spark, tmp_path, chosen):
    session = spark.newSession()
    if chosen:
        session.conf.set("spark.sql.parquet.compression.codec", chosen)
    df = session.range(10)
    with TableStore(session, str(tmp_path)).transaction() as txn:
        txn.replace("plain", df)
        txn.replace("parted", df, Partitioning("half", "id % 2"))
        txn.replace_keyed("keyed", df, ["id"])
        txn.replace_bucketed("bucketed", df, Bucketing("id", 2))
    assert {file.suffixes[-2] for file in tmp_path.rglob("part-*.parquet")} == {
        f".{chosen or 'zstd'}"
    }
