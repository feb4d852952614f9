"""Data quality checks exposed as queries over a directory of raw Parquet tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rosterlake.history.versions import deduplicate_snapshots
from rosterlake.models import employees, roster
from rosterlake.models.catalog import Models
from rosterlake.operators.relational import union_all
from rosterlake.quality import anomalies, integrity, monitoring, reconciliation
from rosterlake.sources.raw import RawTables


def grain_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate keys that violate the declared grain of each staged source."""
    return integrity.find_duplicate_keys(
        Models.open(spark, data_dir).get(*integrity.GRAINS)
    )


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return manager, requisition, job title and employee references with no matching record."""
    models = Models.open(spark, data_dir)
    return integrity.find_orphan_references(models.raw, models.latest_employee_snapshot)


def salary_band_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return employees whose salary is outside their pay band, or whose salary or band is missing."""
    return integrity.find_band_violations(
        Models.open(spark, data_dir).employee_current_pay
    )


def census_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return post-load control totals: employees by status, layoffs and unknown managers."""
    return integrity.summarize_census(
        Models.open(spark, data_dir).latest_employee_snapshot
    )


def mart_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the monthly totals of the reporting marts against their sources."""
    models = Models.open(spark, data_dir, shared=True)
    return reconciliation.reconcile(
        models.get(*reconciliation.RECONCILED_MODELS), models.calendar
    )


def grid_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each reporting mart covers every month for every segment of its grid."""
    models = Models.open(spark, data_dir, shared=True)
    domains = ("attrition", "workforce", "compensation", "recruiting")
    marts = models.get(*(f"{domain}_mart" for domain in domains))
    return union_all(
        reconciliation.check_completeness(
            name, mart, getattr(models, f"{domain}_segments"), models.calendar
        )
        for domain, (name, mart) in zip(domains, marts.items())
    )


def metric_bounds_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count out-of-range attrition rates and compa-ratios by month, and flag incomplete rolling windows."""
    models = Models.open(spark, data_dir)
    employee_months = roster.employee_months(
        employees.with_pay_band(models.people, models.title_bands), models.calendar
    )
    return reconciliation.check_metric_bounds(
        models.attrition_mart, employee_months, models.calendar
    )


def metric_anomaly_monitor(
    spark: SparkSession, data_dir: str, max_deviations: float = 3
) -> DataFrame:
    """Flag monthly department metrics that deviate sharply from their trailing 12-month baseline."""
    marts = Models.open(spark, data_dir, shared=True).get(*anomalies.METRICS)
    return anomalies.detect_metric_anomalies(marts, max_deviations)


def recruiting_dropped_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hires and offers dropped from the recruiting mart because they match no row of its grid."""
    models = Models.open(spark, data_dir)
    return reconciliation.find_dropped_activity(
        models.applications,
        models.staffing,
        models.title_bands,
        models.recruiting_segments,
        models.calendar,
    )


def source_freshness(
    spark: SparkSession, data_dir: str, max_age_days: int = 45
) -> DataFrame:
    """Report each feed's row count, load dates and staleness."""
    return monitoring.check_freshness(
        RawTables.from_parquet(spark, data_dir), max_age_days
    )


def snapshot_drift_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare consecutive HR snapshots: size, missing employees and shift in department mix."""
    return monitoring.compute_snapshot_drift(
        deduplicate_snapshots(Models.open(spark, data_dir).snapshots)
    )


def unreadable_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dates, amounts and scores that staging silently parses to null."""
    return monitoring.find_unparseable_values(RawTables.from_parquet(spark, data_dir))
