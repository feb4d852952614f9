"""Headcount and attrition by point-in-time department."""

from pyspark.sql import DataFrame

from rosterlake.functions.columns import alias_columns, explode_rows, sum_columns
from rosterlake.models import attrition
from rosterlake.operators.execution import materialize
from rosterlake.operators.relational import null_safe_join
from rosterlake.operators.scaffold import fill_missing_months
from rosterlake.operators.windows import previous_value
from rosterlake.periods import ReportingCalendar

_GROUP_KEYS = ["report_month", "department"]


def compute_restated_attrition(
    job_states: DataFrame, calendar: ReportingCalendar
) -> DataFrame:
    """Compute trailing 12-month attrition by point-in-time department, alongside the rate by current department."""
    measures = {
        "on_roster": "count(*)",
        "end_month_headcount": "count_if(NOT is_terminated_this_month)",
        "total_terminations": "count_if(is_attrition_eligible_term)",
    }
    counts = materialize(
        job_states.filter("is_full_time")
        .groupBy(*_GROUP_KEYS, "current_department")
        .agg(*alias_columns(**measures))
    )
    point_in_time_counts = fill_missing_months(
        counts.groupBy(*_GROUP_KEYS).agg(*sum_columns(measures)),
        ["department"],
        calendar,
    )
    by_current_department = counts.groupBy(
        "report_month", *alias_columns(department="current_department")
    )
    restated_rates = attrition.with_trailing_rates(
        point_in_time_counts.fillna(0), ["department"]
    ).selectExpr(
        *_GROUP_KEYS,
        "end_month_headcount",
        "total_terminations",
        "ttm_overall_attrition_rate AS ttm_attrition_rate",
    )
    static_rates = attrition.compute_department_trend(
        by_current_department.agg(*sum_columns(measures))
    ).selectExpr(
        *_GROUP_KEYS, "dept_ttm_overall_attrition_rate AS static_ttm_attrition_rate"
    )
    return null_safe_join(restated_rates, static_rates, _GROUP_KEYS, "left")


def build_headcount_bridge(
    job_states: DataFrame, calendar: ReportingCalendar
) -> DataFrame:
    """Reconcile each department's monthly opening and closing headcount, starting from the second month."""
    is_transfer = "tenure_months > 0 AND NOT department <=> prior_department"
    measures = {
        "hires": "count_if(tenure_months = 0)",
        "transfers_in": f"count_if({is_transfer})",
        "transfers_out": "0L",
        "terminations": "count_if(is_terminated_this_month)",
        "closing": "count_if(NOT is_terminated_this_month)",
    }
    flows = (
        job_states.filter("is_full_time")
        .groupBy(*_GROUP_KEYS, "prior_department")
        .agg(*alias_columns(**measures))
    )
    department_row = {
        "department": "department",
        **{name: name for name in measures},
        "counts": "true",
    }
    transfer_out_row = {
        "department": "prior_department",
        **dict.fromkeys(measures, "0L"),
        "transfers_out": "transfers_in",
        "counts": f"transfers_in > 0 AND report_month > DATE '{calendar.first_month}'",
    }
    monthly_totals = (
        flows.select("report_month", explode_rows(department_row, transfer_out_row))
        .filter("counts")
        .groupBy(*_GROUP_KEYS)
        .agg(*sum_columns(measures))
    )
    return (
        fill_missing_months(monthly_totals, ["department"], calendar)
        .fillna(0)
        .withColumn(
            "opening", previous_value("closing", ["department"], "report_month")
        )
        .filter("opening IS NOT NULL")
        .selectExpr(
            *_GROUP_KEYS,
            "opening",
            *measures,
            "try_divide(closing - opening, opening) AS growth_rate",
        )
    )
