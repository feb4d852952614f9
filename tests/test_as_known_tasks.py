"""Tests that the bitemporal history build scales its task count with the number of snapshots."""

from rosterlake.history import as_known, queries
from tests.builders import make_employee, values, write_raw_tables


def test_task_count_scales_with_snapshots_without_changing_results(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(as_known, "_TASK_SNAPSHOTS", 20)
    raw_dir = write_raw_tables(
        tmp_path, raw_employees=[make_employee(str(n), salary=n) for n in range(120)]
    )
    facts = queries.employee_history_as_known(spark, raw_dir)
    assert len(facts.inputFiles()) == 6
    assert values(facts, "salary", "employee_id") == [(n, str(n)) for n in range(120)]
