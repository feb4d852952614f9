"""Test reading and writing source files. The edge-case and malformed inputs are synthetic."""

import pyarrow.parquet as pq
import pytest

from rosterlake.quality.monitoring import profile_columns
from rosterlake.sources.raw import RawTables
from rosterlake.sources.schemas import RAW_SCHEMAS, SchemaMismatchError
from tests.builders import LOADED_AT, make_arrow_table, make_employee, make_df, values

BAND_HEADER = ",".join(RAW_SCHEMAS["raw_comp_bands"].names)


def test_profile_columns_counts_rows_nulls_distinct_values_and_characters(spark):
    df = make_df(
        spark, "name string, n int", [("é😀", 1), ("é😀", None), (" é😀", 1), (None, 2)]
    )
    assert values(profile_columns({"full": df, "none": df.limit(0)})) == [
        ("full", "n", 4, 1, 2, None),
        ("full", "name", 4, 1, 2, 7),
        ("none", "n", 0, 0, 0, None),
        ("none", "name", 0, 0, 0, 0),
    ]


def test_parquet_files_are_validated_against_declared_schema(spark, tmp_path):
    table = make_arrow_table("raw_employees", [make_employee("ann")]).drop_columns(
        "gender"
    )
    table = table.set_column(
        table.schema.get_field_index("salary"), "salary", [["high"]]
    )
    pq.write_table(table, tmp_path / "raw_employees.parquet")
    with pytest.raises(
        SchemaMismatchError,
        match="gender .* missing; salary should be bigint but is string",
    ):
        RawTables.from_parquet(spark, str(tmp_path), check=["raw_employees"])


def _make_raw_lines(*lines: str | None) -> list[dict]:
    return [
        {
            "line_id": n,
            "file_name": "week.csv",
            "line_no": n + 1,
            "line_text": line,
            "loaded_at": LOADED_AT,
        }
        for n, line in enumerate(lines)
    ]
