"""Rollups and audits for reporting hierarchies of any depth, tolerating orphans and cycles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlake.functions.columns import Expression, alias_columns, explode_rows
from rosterlake.functions.dates import month_boundaries
from rosterlake.functions.labels import has_manager_level
from rosterlake.operators.execution import materialize
from rosterlake.operators.hierarchy import aggregate_descendants, trace_ancestor_chains
from rosterlake.operators.relational import skewed_join
from rosterlake.periods import ReportingCalendar


def build_manager_edges(employees: DataFrame, **columns: Expression) -> DataFrame:
    """Build an employee-to-manager edge list with ``columns``; ``parent`` is null if the manager is unknown."""
    nodes = materialize(
        employees.select(
            *alias_columns(node="employee_id", manager_id="manager_id", **columns)
        )
    )
    managers = nodes.selectExpr("node AS manager_id", "node AS parent")
    return materialize(skewed_join(nodes, managers, "manager_id"))


def count_monthly_direct_reports(job_states: DataFrame) -> DataFrame:
    """Count direct reports for each employee and month.

    Each input row emits one row for the employee and one that increments their manager's count.
    Counts are partially aggregated before the shuffle, so very large teams do not cause skew.
    """
    employee_row = {
        "employee_id": "employee_id",
        "is_own": "true",
        "reports": "0",
        "has_rank": "has_rank",
    }
    manager_row = {
        "employee_id": "nullif(manager_id, employee_id)",
        "is_own": "false",
        "reports": "1",
        "has_rank": "false",
    }
    return (
        job_states.withColumn("has_rank", has_manager_level("job_level"))
        .select("report_month", explode_rows(employee_row, manager_row))
        .groupBy("employee_id", "report_month")
        .agg(
            *alias_columns(
                no_direct_reports="sum(reports)",
                manager_status="sum(reports) > 0 OR count_if(has_rank) > 0",
                is_employed="bool_or(is_own)",
            )
        )
        .filter("is_employed")
        .drop("is_employed")
    )


def total_reports(employees: DataFrame) -> DataFrame:
    """Count each employee's direct and indirect reports and the hierarchy levels below them."""
    edges = build_manager_edges(employees, people="1L")
    direct_counts = (
        edges.filter("parent != node").groupBy(F.col("parent").alias("node")).count()
    )
    return (
        aggregate_descendants(edges, ["people"])
        .join(direct_counts, "node", "left")
        .selectExpr(
            "node AS employee_id",
            "coalesce(count, 0) AS direct_reports",
            "people - coalesce(count, 0) AS indirect_reports",
            "people AS total_reports",
            "height AS layers_below",
        )
    )


def audit_report_counts(employees: DataFrame) -> DataFrame:
    """Return active employees whose manually maintained report counts, used for span of control, are wrong.

    Only active employees count as reports, but chains still pass through terminated managers.
    """
    edges = build_manager_edges(
        employees,
        active="bigint(employment_status <=> 'Active')",
        kept_direct_reports="no_direct_reports",
        kept_indirect_reports="no_indirect_reports",
    )
    direct_counts = (
        edges.filter("parent != node AND active = 1")
        .groupBy(F.col("parent").alias("node"))
        .count()
    )
    return (
        edges.filter("active = 1")
        .join(
            aggregate_descendants(edges, ["active"]).selectExpr(
                "node", "active AS below"
            ),
            "node",
        )
        .join(direct_counts, "node", "left")
        .selectExpr(
            "node AS employee_id",
            "kept_direct_reports",
            "coalesce(count, 0) AS direct_reports",
            "kept_indirect_reports",
            "below - coalesce(count, 0) AS indirect_reports",
        )
        .filter(
            "NOT (kept_direct_reports <=> direct_reports AND kept_indirect_reports <=> indirect_reports)"
        )
    )


def audit_reporting_chains(employees: DataFrame) -> DataFrame:
    """Classify each reporting chain as ending at a root, at an unknown manager, or in a cycle."""
    edges = build_manager_edges(employees)
    terminal_nodes = edges.filter("parent IS NULL").selectExpr(
        "node AS last_node", "if(manager_id IS NULL, 'top', 'orphan') AS chain_end"
    )
    return skewed_join(
        trace_ancestor_chains(edges), terminal_nodes, "last_node"
    ).selectExpr(
        "node AS employee_id",
        "depth",
        "last_node AS last_id",
        "if(is_endless, 'loop', chain_end) AS chain_end",
        "on_loop AS in_loop",
    )


def compute_leader_attrition(
    spells: DataFrame, calendar: ReportingCalendar
) -> DataFrame:
    """Compute full-time headcount and trailing-twelve-month attrition for each leader's whole organisation.

    ``spells`` must include off-roster employees, since reporting lines still pass through them.
    """
    ttm_calendar = calendar.last(12)
    start = f"DATE '{ttm_calendar.first_month}'"
    end = f"DATE '{ttm_calendar.last_month}'"
    is_eligible = f"is_full_time AND first_month <= {end}"
    is_leaver = f"{is_eligible} AND last_month BETWEEN {start} AND {end} AND NOT is_excluded_termination"
    active_span = month_boundaries(
        f"greatest(first_month, {start})", f"least(add_months(last_month, -1), {end})"
    )
    measures = {
        "headcount": f"if({is_eligible} AND coalesce(last_month > {end}, true), 1L, 0L)",
        "active_months": F.greatest(
            F.when(F.expr(is_eligible), active_span + 1), F.lit(0)
        ),
        "leavers": f"if({is_leaver}, 1L, 0L)",
        "voluntary_leavers": f"if({is_leaver} AND termination_type = 'Voluntary', 1L, 0L)",
    }
    mean_headcount = f"active_months / {len(ttm_calendar.months)}"
    return (
        aggregate_descendants(build_manager_edges(spells, **measures), list(measures))
        .filter("height > 0")
        .selectExpr(
            "node AS leader_id",
            "headcount",
            f"{mean_headcount} AS ttm_avg_headcount",
            "leavers AS ttm_terminations",
            "voluntary_leavers AS ttm_voluntary_terminations",
            f"try_divide(leavers, {mean_headcount}) AS ttm_attrition_rate",
        )
    )
