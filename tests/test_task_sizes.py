"""Test that write tasks stay small as a monthly table grows, measured by row counts in each task's output files."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlake.incremental.roster_refresh import refresh_roster
from rosterlake.models import recruiting
from rosterlake.models.catalog import PARTITIONING, Models
from rosterlake.operators import spells
from rosterlake.periods import DEFAULT_CALENDAR
from rosterlake.sources.raw import RawTables
from tests.builders import make_employee, make_raw_tables

PEOPLE, MOST = 100, 1000


@pytest.fixture
def company(spark, monkeypatch) -> RawTables:
    """Build raw tables with one segment per employee in all 63 months, and lower the per-task row limits."""
    monkeypatch.setattr(spells, "_TASK_MONTHS", MOST)
    monkeypatch.setattr(recruiting, "_TASK_ROWS", MOST)
    employees = [
        make_employee(str(n), sub_department=str(n), hire_date="01/01/2020")
        for n in range(PEOPLE)
    ]
    return make_raw_tables(spark, raw_employees=employees)


def assert_written_by_small_tasks(stored_df: DataFrame) -> None:
    task_id = F.regexp_extract(F.input_file_name(), r"/part-(\d+)", 1).alias("task")
    rows_per_task = [
        row_count
        for _, row_count in stored_df.select(task_id).groupBy("task").count().collect()
    ]
    assert sum(rows_per_task) == PEOPLE * 63 and max(rows_per_task) < 1.25 * MOST


def test_refresh_writes_roster_in_small_tasks(company, store):
    refresh_roster(company, store, DEFAULT_CALENDAR)
    assert_written_by_small_tasks(store.read("roster_mart"))


@pytest.mark.parametrize(
    "name", ["recruiting_mart", "roster_mart", "workforce_detail_wide"]
)
def test_standalone_publish_writes_table_in_small_tasks(company, store, name):
    assert_written_by_small_tasks(
        store.publish(name, getattr(Models(company), name), PARTITIONING[name])
    )
