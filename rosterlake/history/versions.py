"""Change tracking: derive SCD Type 2 versions and job events from the monthly HR snapshots."""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from rosterlake.functions.columns import alias_columns, explode_rows
from rosterlake.functions.labels import level_rank
from rosterlake.operators.execution import prevent_filter_pushdown
from rosterlake.operators.relational import latest_per_key

SNAPSHOT_KEY = ["employee_id", "report_date"]

# A change in any of these columns starts a new version.
TRACKED_COLUMNS = "department sub_department job_title job_level manager_id salary employment_status".split()
JOB_ATTRIBUTES = "department sub_department job_level job_title manager_id".split()


def _employee_history_window() -> WindowSpec:
    return Window.partitionBy("employee_id").orderBy("report_date")


def deduplicate_snapshots(snapshots: DataFrame) -> DataFrame:
    """Keep the last loaded snapshot per employee and report date, so corrections replace earlier rows.

    This limits each employee to one row per export, however many duplicates the source has, so
    windows partitioned by employee are safe from skew.
    """
    valid_snapshots = prevent_filter_pushdown(snapshots, "report_date").dropna(
        subset=SNAPSHOT_KEY
    )
    return latest_per_key(valid_snapshots, SNAPSHOT_KEY, ["loaded_at"])


def versions(snapshots: DataFrame) -> DataFrame:
    """Collapse each employee's consecutive unchanged snapshots into SCD Type 2 rows; ``valid_to`` is exclusive."""
    history_window = _employee_history_window()
    tracked_values = F.struct(*TRACKED_COLUMNS)
    valid_to = F.lead("report_date").over(history_window)
    return (
        snapshots.withColumn(
            "is_unchanged",
            tracked_values.eqNullSafe(F.lag(tracked_values).over(history_window)),
        )
        .filter("NOT is_unchanged")
        .select(
            "employee_id",
            *alias_columns(
                valid_from="report_date",
                valid_to=valid_to,
                version_no=F.row_number().over(history_window).cast("bigint"),
                is_current=valid_to.isNull(),
            ),
            *TRACKED_COLUMNS,
        )
    )


def job_events(snapshots: DataFrame) -> DataFrame:
    """Derive hires, transfers, manager changes, promotions and demotions from consecutive snapshots."""
    job_changes = (
        snapshots.withColumn("new", F.struct(*JOB_ATTRIBUTES))
        .withColumn("old", F.lag("new").over(_employee_history_window()))
        .filter("NOT old <=> new")
        .withColumn("rise", level_rank("new.job_level") - level_rank("old.job_level"))
    )
    change_conditions = {
        "Hire": "old IS NULL",
        "Transfer": """old IS NOT NULL AND NOT
            (old.department <=> new.department AND old.sub_department <=> new.sub_department)""",
        "Manager Change": "old IS NOT NULL AND NOT old.manager_id <=> new.manager_id",
        "Promotion": "rise > 0",
        "Demotion": "rise < 0",
    }
    events = explode_rows(
        *(
            {"change_type": f"'{name}'", "applies": condition}
            for name, condition in change_conditions.items()
        )
    )
    return (
        job_changes.select("employee_id", "report_date", "old", "new", events)
        .filter("applies")
        .selectExpr(
            "employee_id",
            "report_date",
            "change_type",
            *(
                f"{prefix}.{name} AS {prefix}_{name}"
                for name in JOB_ATTRIBUTES
                for prefix in ("old", "new")
            ),
        )
    )
