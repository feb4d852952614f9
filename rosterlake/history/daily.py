"""Daily snapshots with change tracking, so that mid-month job changes appear on their exact dates.

Versions are computed only from the few dates on which a change can occur. Daily rows are
generated from the versions as the last step, and are never shuffled or sorted.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rosterlake.functions.columns import alias_columns
from rosterlake.history.point_in_time import build_job_timelines
from rosterlake.history.versions import JOB_ATTRIBUTES
from rosterlake.operators.asof import event_as_of
from rosterlake.operators.execution import session_settings
from rosterlake.operators.spells import expand_months_for_write
from rosterlake.periods import ReportingCalendar
from rosterlake.sources.layouts import Partitioning
from rosterlake.sources.store import TableStore

SNAPSHOTS_TABLE = "daily_employee_snapshots"
VERSIONS_TABLE = "daily_employee_versions"

_TRACKED_COLUMNS = ["employment_status", *JOB_ATTRIBUTES]
_SNAPSHOT_MONTH_PARTITIONING = Partitioning(
    "snapshot_month", "trunc(snapshot_date, 'month')"
)


def build_job_versions(
    latest_snapshots: DataFrame, job_events: DataFrame, calendar: ReportingCalendar
) -> DataFrame:
    """Build SCD Type 2 versions: one row per employee and date range with the same job and status.

    ``last_date`` is the version's last day, and ``valid_to`` is the next version's first day.
    Attributes missing from the job history fall back to their current values.
    """
    employees = (
        latest_snapshots.filter("hire_date IS NOT NULL")
        .select(
            "employee_id",
            "termination_date",
            *JOB_ATTRIBUTES,
            *alias_columns(
                first_date=F.greatest("hire_date", F.lit(calendar.first_month)),
                last_date=F.least("termination_date", F.lit(calendar.last_day)),
            ),
        )
        .join(build_job_timelines(job_events, calendar), "employee_id", "left")
    )
    change_dates_sql = "explode(array_union(array(first_date, termination_date), coalesce(jobs.since, array())))"
    employee_window = Window.partitionBy("employee_id").orderBy("valid_from")
    state = F.struct(*_TRACKED_COLUMNS)
    valid_to = F.lead("valid_from").over(employee_window)
    return (
        employees.withColumn("valid_from", F.expr(change_dates_sql))
        .filter("valid_from BETWEEN first_date AND last_date")
        .withColumn("job", event_as_of("jobs", "valid_from"))
        .withColumns(
            {name: F.coalesce(f"job.new_{name}", name) for name in JOB_ATTRIBUTES}
        )
        .withColumn(
            "employment_status",
            F.expr("if(valid_from = termination_date, 'Terminated', 'Active')"),
        )
        .withColumn(
            "is_unchanged", state.eqNullSafe(F.lag(state).over(employee_window))
        )
        .filter("NOT is_unchanged")
        .select(
            "employee_id",
            *_TRACKED_COLUMNS,
            *alias_columns(
                version_no=F.row_number().over(employee_window).cast("bigint"),
                valid_from="valid_from",
                valid_to=valid_to,
                last_date=F.coalesce(F.date_sub(valid_to, 1), "last_date"),
            ),
        )
    )


def build_daily_snapshots(
    versions: DataFrame, calendar: ReportingCalendar
) -> DataFrame:
    """Explode each version into one row per day. Each partition holds a few months, ordered by month."""
    spells = versions.selectExpr(
        "*",
        "trunc(valid_from, 'month') AS first_month",
        "trunc(last_date, 'month') AS last_month",
    )
    start_date = "greatest(valid_from, report_month)"
    end_date = "least(last_date, last_day(report_month))"
    return (
        expand_months_for_write(spells, calendar)
        .sortWithinPartitions("report_month")
        .withColumn(
            "day",
            F.expr(
                f"explode(sequence(unix_date({start_date}), unix_date({end_date})))"
            ),
        )
        .withColumn("snapshot_date", F.date_from_unix_date("day"))
        .select(
            "employee_id",
            "snapshot_date",
            *_TRACKED_COLUMNS,
            "version_no",
            "valid_from",
            "valid_to",
        )
    )


def publish_snapshots(
    versions: DataFrame, store: TableStore, calendar: ReportingCalendar
) -> DataFrame:
    """Overwrite the versions and daily snapshots tables in one transaction, and return the snapshots."""
    with store.transaction() as tables:
        stored_versions = tables.replace(VERSIONS_TABLE, versions)
        # Rows are already ordered by month, but Spark can't infer that. Concurrent file writers avoid a redundant sort.
        with session_settings(
            store.spark,
            {"spark.sql.maxConcurrentOutputFileWriters": len(calendar.months) + 1},
        ):
            return tables.replace(
                SNAPSHOTS_TABLE,
                build_daily_snapshots(stored_versions, calendar),
                _SNAPSHOT_MONTH_PARTITIONING,
            )
