"""Incremental merge into the SCD Type 2 employee history, including late-arriving snapshots and corrections."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlake.history.versions import (
    SNAPSHOT_KEY,
    TRACKED_COLUMNS,
    deduplicate_snapshots,
    versions,
)
from rosterlake.incremental.state import materialize_distinct_values, merge_versions
from rosterlake.models import staging
from rosterlake.operators.execution import scratch_scope
from rosterlake.operators.relational import latest_per_key
from rosterlake.sources.keyed import lookup_rows_partitioned_by_key, lookup_rows, upsert
from rosterlake.sources.layouts import partition_by_month
from rosterlake.sources.store import TableStore

TABLE = "employee_change_history"

# Snapshots are retained because a late arrival splits a version, and only later snapshots show where it resumes.
_EXPORTS_TABLE = f"{TABLE}__exports"


def _find_conflicting_snapshots(
    snapshots: DataFrame, stored_versions: DataFrame
) -> DataFrame:
    """Return snapshots that differ from the stored version for their date, or predate all versions."""
    join_condition = " AND ".join(
        [
            "snapshot.employee_id = version.employee_id",
            "report_date >= valid_from AND (report_date < valid_to OR is_current)",
            *(f"snapshot.{name} <=> version.{name}" for name in TRACKED_COLUMNS),
        ]
    )
    return snapshots.alias("snapshot").join(
        stored_versions.alias("version"), F.expr(join_condition), "left_anti"
    )


def merge_snapshots(raw_employees: DataFrame, store: TableStore) -> None:
    """Merge a batch of HR rows, rebuilding history only for employees with conflicting snapshots."""
    batch = deduplicate_snapshots(staging.snapshots(raw_employees)).select(
        *SNAPSHOT_KEY, *TRACKED_COLUMNS, "loaded_at"
    )
    with scratch_scope(store.spark), store.transaction() as tables:
        new_snapshots = merge_versions(
            tables,
            _EXPORTS_TABLE,
            SNAPSHOT_KEY,
            ["loaded_at"],
            batch,
            partition_by_month("report_date"),
        ).added
        if _EXPORTS_TABLE in tables.before:
            stored_versions = lookup_rows(
                tables, TABLE, new_snapshots.select("employee_id")
            )
            affected_ids = materialize_distinct_values(
                "employee_id",
                _find_conflicting_snapshots(new_snapshots, stored_versions),
            )
            snapshots = latest_per_key(
                lookup_rows_partitioned_by_key(tables, _EXPORTS_TABLE, affected_ids),
                SNAPSHOT_KEY,
                ["loaded_at"],
            )
            upsert(tables, TABLE, ["employee_id"], versions(snapshots))
        else:
            tables.replace_keyed(TABLE, versions(new_snapshots), ["employee_id"])
