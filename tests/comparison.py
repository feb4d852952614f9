"""Helpers for comparing a Spark result with its reference SQL or another Spark result."""

from pathlib import Path
from threading import Lock

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rosterlake import plain_sql
from rosterlake.sources.raw import get_parquet_path
from rosterlake.sources.schemas import RAW_SCHEMAS


class ReferenceSqlRunner:
    """Runs reference SQL in DuckDB over a directory of raw tables, materializing each statement at most once."""

    def __init__(self, data_dir: str) -> None:
        self._database = duckdb.connect()
        self._one_at_a_time = Lock()
        for table in RAW_SCHEMAS:
            path = Path(get_parquet_path(data_dir, table))
            pattern = path / "*.parquet" if path.is_dir() else path
            self._database.execute(
                f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{pattern}')"
            )

    def __getitem__(self, name: str) -> pa.Table:
        return self.query(f"SELECT * FROM {name}", name)

    def query(self, sql: str, *statements: str) -> pa.Table:
        """Run ``sql``, which may select from the raw tables and the named ``statements``."""
        with self._one_at_a_time:
            for statement in statements:
                for table, table_sql in plain_sql.parts(statement).items():
                    self._database.execute(
                        f"CREATE TABLE IF NOT EXISTS {table} AS {table_sql}"
                    )
            return self._database.sql(sql).to_arrow_table()


def _sort_table(table: pa.Table) -> pa.Table:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert matching column names, types and order, and matching rows in any order, including duplicates."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    actual, expected = _sort_table(actual), _sort_table(expected)
    for field in actual.schema:
        actual_col, expected_col = actual[field.name], expected[field.name]
        if actual_col.equals(expected_col):
            continue
        if pa.types.is_floating(field.type):
            matches = np.isclose(
                actual_col.to_numpy(), expected_col.to_numpy(), rtol=1e-9, atol=1e-12
            )
            matches |= (
                actual_col.is_null().to_numpy() & expected_col.is_null().to_numpy()
            )
        else:
            matches = np.array(
                [
                    a == b
                    for a, b in zip(actual_col.to_pylist(), expected_col.to_pylist())
                ]
            )
        mismatch_idx = int(np.argmin(matches))
        assert matches.all(), (
            f"{field.name} differs in {(~matches).sum()} rows, first in\n"
            f"{actual.slice(mismatch_idx, 1).to_pylist()}\n{expected.slice(mismatch_idx, 1).to_pylist()}"
        )
