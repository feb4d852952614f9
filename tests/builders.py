"""Builders for small raw test tables. All people, IDs and figures are synthetic."""

from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rosterlake.sources.raw import RawTables
from rosterlake.sources.schemas import RAW_SCHEMAS

LOADED_AT = datetime(2026, 4, 2, 3)


def make_employee(work_email: str | None, **fields) -> dict:
    """Build a full-time employee's HR record, with ``fields`` overriding the defaults."""
    defaults = {
        "report_date": "03/31/2026",
        "hire_date": "01/15/2020",
        "employment_status": "Active",
        "employment_type": "Full Time",
        "department": "Build",
        "job_level": "P2",
        "job_title": "Maker",
        "pay_zone": "ZONE A",
        "salary": 100_000,
        "loaded_at": LOADED_AT,
    }
    return {"work_email": work_email, **defaults, **fields}


def make_application(candidate_id: str, requisition_id: str | None, **fields) -> dict:
    defaults = {
        "outcome": "Archived",
        "job": "Maker",
        "origin": "applied",
        "loaded_at": LOADED_AT,
    }
    return {
        "candidate_id": candidate_id,
        "requisition_id": requisition_id,
        **defaults,
        **fields,
    }


def band(title: str, job_code: str, midpoint: str, **fields) -> dict:
    return {
        "title": title,
        "job_code": job_code,
        "zone_a_mid_salary": midpoint,
        **fields,
    }


def make_arrow_table(table: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(RAW_SCHEMAS[table]))


def make_raw_tables(spark: SparkSession, **rows: list[dict]) -> RawTables:
    """Build in-memory raw tables. Unspecified tables are empty."""
    return RawTables(
        spark,
        lambda name: spark.createDataFrame(
            make_arrow_table(name, rows.get(name, [])), RAW_SCHEMAS[name]
        ),
    )


def write_raw_tables(folder: Path, **rows: list[dict]) -> str:
    """Write all raw tables to ``folder``. Unspecified tables are empty."""
    folder.mkdir(exist_ok=True)
    for name in RAW_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, rows.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def make_df(spark: SparkSession, schema_ddl: str, rows: list[tuple]) -> DataFrame:
    """Build a DataFrame from tuples and a DDL schema string."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def values(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first."""
    selected_df = rows.select(*columns) if columns else rows
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(v is not None, v) for v in row],
    )
