"""Test that daily snapshots are generated in month order, so no sort is needed before writing."""

from datetime import date

from rosterlake.history import daily
from rosterlake.models.catalog import Models
from rosterlake.periods import ReportingCalendar
from tests.builders import make_employee, make_raw_tables


def test_snapshots_are_ordered_by_month_within_each_partition(spark):
    calendar = ReportingCalendar(date(2025, 1, 1), date(2026, 3, 1))
    employees = [make_employee(name, hire_date="01/15/2025") for name in "abc"]
    models = Models(make_raw_tables(spark, raw_employees=employees), calendar)
    versions_df = daily.build_job_versions(
        models.latest_employee_snapshot, models.job_events, calendar
    )
    snapshots_df = daily.build_daily_snapshots(versions_df, calendar)
    partition_months = snapshots_df.selectExpr(
        "spark_partition_id()", "trunc(snapshot_date, 'month')"
    ).collect()
    assert len(partition_months) == 3 * 441 and partition_months == sorted(
        partition_months
    )
