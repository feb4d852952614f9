"""An interval index for filtering any report to a leader's subordinates with one range predicate.

A closure table of leader-subordinate pairs would need a row per employee for every level above them. This
index stores one row per employee instead: their position and the position range of their organisation.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlake.operators.execution import scratch_scope
from rosterlake.operators.hierarchy import assign_interval_labels
from rosterlake.org.reporting_lines import build_manager_edges
from rosterlake.sources.store import TableStore

TABLE = "org_membership_index"


def build_membership_index(employees: DataFrame) -> DataFrame:
    """Assign each employee a 1-based ``org_position`` and their organisation's ``range_start`` and ``range_end``.

    A leader's inclusive range contains exactly their own position and those of their direct and indirect
    reports. A null or unknown manager ends a chain, and members of a cycle share one range. The
    numbering depends only on the reporting lines.
    """
    return assign_interval_labels(build_manager_edges(employees)).selectExpr(
        "node AS employee_id",
        "manager_id",
        "position AS org_position",
        "range_start",
        "range_end",
        "range_end - range_start + 1 AS org_size",
    )


def publish_index(employees: DataFrame, store: TableStore) -> DataFrame:
    """Overwrite the stored index, sorted by position so that range queries can skip unrelated files."""
    with scratch_scope(store.spark):
        return store.publish(
            TABLE, build_membership_index(employees).orderBy("org_position")
        )


def get_subordinates(index: DataFrame, leader_id: str) -> DataFrame:
    """Return the index rows of all a leader's subordinates, excluding the leader; empty for an unknown ID."""
    is_leader = F.col("employee_id") == leader_id
    start, end = index.filter(is_leader).select("range_start", "range_end").first() or (
        1,
        0,
    )
    return index.filter(F.col("org_position").between(start, end) & ~is_leader)


def filter_to_leader_org(
    report: DataFrame, index: DataFrame, leader_id: str
) -> DataFrame:
    """Filter ``report`` to rows whose ``employee_id`` is a direct or indirect report of the leader."""
    return report.join(
        get_subordinates(index, leader_id), "employee_id", "left_semi"
    ).select(report.columns)
