"""Workforce and compensation marts restated with point-in-time employee attributes.

Each restated employee month is treated as a single-month spell, so the standard mart definitions apply.
Histories are joined at one row per employee, before expanding to months, so only aggregates are shuffled afterwards.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlake.functions.columns import alias_columns
from rosterlake.functions.labels import has_manager_level, level_group, rating_label
from rosterlake.history.point_in_time import (
    build_job_states,
    with_point_in_time_pay,
    with_pay_histories,
)
from rosterlake.models import compensation, workforce
from rosterlake.models.catalog import Models
from rosterlake.operators.execution import materialize


def _build_single_month_spells(employees: DataFrame, models: Models) -> DataFrame:
    month = F.col("report_month")
    return build_job_states(employees, models.job_events, models.calendar).withColumns(
        {
            "level_group": level_group("job_level"),
            "first_month": month,
            "last_month": month,
        }
    )


def workforce_mart(models: Models) -> DataFrame:
    """Build the workforce mart from point-in-time jobs, with team sizes from each month's reporting lines."""
    employees = materialize(models.people)
    team_sizes = (
        build_job_states(employees, models.job_events, models.calendar)
        .filter("manager_id != employee_id")
        .groupBy("manager_id", "report_month")
        .count()
        .groupBy(F.col("manager_id").alias("employee_id"))
        .agg(
            *alias_columns(
                team_sizes="map_from_entries(collect_list(struct(report_month, count)))"
            )
        )
    )
    direct_report_count = F.expr(
        "coalesce(try_element_at(team_sizes, report_month), 0)"
    )
    spells = _build_single_month_spells(
        employees.join(team_sizes, "employee_id", "left"), models
    ).withColumns(
        {
            "no_direct_reports": direct_report_count,
            "manager_status": (direct_report_count > 0)
            | has_manager_level("job_level"),
        }
    )
    return workforce.mart_of(spells, models.calendar)


def compensation_mart(models: Models) -> DataFrame:
    """Build the compensation mart from the job, salary, band and rating as of each month end."""
    employees = with_pay_histories(
        models.people, models.snapshots, models.ratings, models.calendar
    )
    spells = with_point_in_time_pay(
        _build_single_month_spells(employees, models), models.title_bands
    )
    return compensation.build_mart(
        spells.withColumn("latest_perf_rating", rating_label("rating")), models.calendar
    )
