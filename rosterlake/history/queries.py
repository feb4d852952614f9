"""Change-tracking and point-in-time queries over a directory of raw Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from rosterlake.history import (
    as_known,
    daily,
    movement,
    point_in_time,
    restated_marts,
    versions,
)
from rosterlake.models.catalog import Models
from rosterlake.models.roster import employee_months
from rosterlake.operators.execution import scratch_scope
from rosterlake.sources.layouts import BY_MONTH
from rosterlake.sources.store import TableStore


def _build_model_job_states(models: Models) -> DataFrame:
    return point_in_time.build_job_states(
        models.people, models.job_events, models.calendar
    )


def employee_change_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish an SCD Type 2 history of job, manager, pay and status changes to ``output``."""
    snapshots = versions.deduplicate_snapshots(Models.open(spark, data_dir).snapshots)
    return TableStore(spark, output).publish(
        "employee_change_history", versions.versions(snapshots)
    )


def employee_history_as_known(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the bitemporal employee history (valid time and system time) to ``output``."""
    snapshots = Models.open(spark, data_dir).snapshots
    history = as_known.build_bitemporal_history(
        snapshots, as_known.estimate_num_partitions(snapshots)
    )
    return TableStore(spark, output).publish(as_known.TABLE, history)


def headcount_revisions(
    spark: SparkSession, data_dir: str, closing_days: int = 10
) -> DataFrame:
    """Return each department's month-end headcount as first reported and as revised by late-arriving rows."""
    models = Models.open(spark, data_dir)
    return as_known.compute_headcount_revisions(
        as_known.build_bitemporal_history(models.snapshots),
        models.calendar,
        closing_days,
    )


def job_events_from_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive job events from consecutive HR snapshots, for use when there is no job history feed."""
    return versions.job_events(
        versions.deduplicate_snapshots(Models.open(spark, data_dir).snapshots)
    )


def job_state_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the point-in-time department, job and manager for each employee month."""
    return _build_model_job_states(Models.open(spark, data_dir)).select(
        point_in_time.JOB_STATE_COLUMNS
    )


def pay_and_rating_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the salary, compa-ratio and rating as of month end for each employee month."""
    models = Models.open(spark, data_dir)
    employees = point_in_time.with_pay_histories(
        models.people, models.snapshots, models.ratings, models.calendar
    )
    monthly_pay = point_in_time.with_point_in_time_pay(
        employee_months(employees, models.calendar), models.title_bands
    )
    return monthly_pay.select(point_in_time.PAY_COLUMNS)


def daily_employee_snapshots(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish daily snapshots of each employee's job, and the job versions table, to ``output``."""
    models = Models.open(spark, data_dir)
    job_versions = daily.build_job_versions(
        models.latest_employee_snapshot, models.job_events, models.calendar
    )
    return daily.publish_snapshots(
        job_versions, TableStore(spark, output), models.calendar
    )


def point_in_time_workforce(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the workforce mart to ``output``, using each month's point-in-time job attributes."""
    models = Models.open(spark, data_dir)
    store = TableStore(spark, output)
    with scratch_scope(spark):
        return store.publish(
            "point_in_time_workforce", restated_marts.workforce_mart(models), BY_MONTH
        )


def point_in_time_compensation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the compensation mart to ``output``, using each month's point-in-time job, pay and rating."""
    models = Models.open(spark, data_dir)
    store = TableStore(spark, output)
    with scratch_scope(spark):
        return store.publish(
            "point_in_time_compensation",
            restated_marts.compensation_mart(models),
            BY_MONTH,
        )


def point_in_time_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return department attrition, attributing employees to their point-in-time department."""
    models = Models.open(spark, data_dir)
    return movement.compute_restated_attrition(
        _build_model_job_states(models), models.calendar
    )


def headcount_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each department's monthly headcount change into hires, transfers and terminations."""
    models = Models.open(spark, data_dir)
    return movement.build_headcount_bridge(
        _build_model_job_states(models), models.calendar
    )
