"""Test that rows are clustered by team, limiting teams and managers repeated across files as the roster grows."""

import pytest
from pyspark.sql import functions as F

from rosterlake.models.catalog import PARTITIONING, Models
from rosterlake.operators import spells
from rosterlake.periods import DEFAULT_CALENDAR
from tests.builders import make_employee, make_raw_tables


@pytest.mark.parametrize("name", ["roster_mart", "workforce_detail_wide"])
def test_month_partition_files_are_clustered_by_team(spark, store, monkeypatch, name):
    monkeypatch.setattr(spells, "_TASK_MONTHS", 50)
    employees = [make_employee(str(n), team=str(n % 20)) for n in range(200)]
    models = Models(
        make_raw_tables(spark, raw_employees=employees), DEFAULT_CALENDAR.last(1)
    )
    stored_df = store.publish(name, getattr(models, name), PARTITIONING[name])
    num_team_file_pairs = (
        stored_df.select("team", F.input_file_name()).distinct().count()
    )
    assert (
        stored_df.count() == 200
        and len(stored_df.inputFiles()) == 4
        and num_team_file_pairs < 20 + 4
    )
