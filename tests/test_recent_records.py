"""Test that the roster filters to each employee's latest report date before ranking, with the same result."""

from datetime import datetime

from rosterlake.models import employees
from rosterlake.models.catalog import Models
from tests.builders import make_employee, make_raw_tables, values


def test_older_snapshots_are_filtered_out_before_ranking(spark, monkeypatch):
    ranked_counts = []
    original_fn = employees.latest_snapshots
    monkeypatch.setattr(
        employees,
        "latest_snapshots",
        lambda df: ranked_counts.append(df.count()) or original_fn(df),
    )
    later_load_time = datetime(2026, 5, 1)
    records = [
        make_employee("a", report_date=f"{month:02d}/28/2025", salary=month)
        for month in range(1, 10)
    ]
    records += [
        make_employee(
            "a", report_date="9/28/2025", salary=20, loaded_at=later_load_time
        ),
        # Synthetic unparseable dates rank lowest, so they are used only if an employee has no valid date.
        make_employee(
            "a", report_date="soon", salary=30, loaded_at=datetime(2026, 6, 1)
        ),
        make_employee("b", report_date=None, salary=40),
        make_employee("b", report_date="soon", salary=50, loaded_at=later_load_time),
    ]
    profiles_df = Models(make_raw_tables(spark, raw_employees=records)).profiles
    assert values(profiles_df, "employee_id", "salary") == [
        ("a", 20),
        ("b", 50),
    ] and ranked_counts == [4]
