"""Reporting-line queries over a directory of raw Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from rosterlake.history.point_in_time import build_job_states
from rosterlake.models.catalog import Models
from rosterlake.org import membership, reporting_lines
from rosterlake.sources.store import TableStore


def monthly_direct_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each employee's direct reports per month from point-in-time reporting lines."""
    models = Models.open(spark, data_dir)
    job_states = build_job_states(models.people, models.job_events, models.calendar)
    return reporting_lines.count_monthly_direct_reports(job_states)


def org_total_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each employee's direct and indirect reports at any depth."""
    return reporting_lines.total_reports(
        Models.open(spark, data_dir).latest_employee_snapshot
    )


def report_count_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active employees whose manually maintained report counts do not match the reporting lines."""
    return reporting_lines.audit_report_counts(
        Models.open(spark, data_dir).latest_employee_snapshot
    )


def org_chain_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each employee's hierarchy depth and whether their reporting chain is orphaned or cyclic."""
    return reporting_lines.audit_reporting_chains(
        Models.open(spark, data_dir).latest_employee_snapshot
    )


def leader_org_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up headcount and trailing-twelve-month attrition to each leader in the hierarchy."""
    models = Models.open(spark, data_dir)
    return reporting_lines.compute_leader_attrition(models.spells, models.calendar)


def org_membership_index(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish an index to ``output`` for looking up a leader's subordinates with one range predicate."""
    return membership.publish_index(
        Models.open(spark, data_dir).latest_employee_snapshot, TableStore(spark, output)
    )
