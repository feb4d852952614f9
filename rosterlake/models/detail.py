"""Denormalized employee-month table for dashboards that don't support joins."""

from pyspark.sql import DataFrame

from rosterlake.functions.columns import alias_columns
from rosterlake.models import attrition
from rosterlake.models.benchmarks import SCOPE_KEYS, aggregate_by_scope, with_benchmarks
from rosterlake.models.roster import employee_months
from rosterlake.periods import ReportingCalendar

_BENCHMARK_COLUMNS = (
    """orgwide_headcount orgwide_avg_compa_ratio dept_headcount dept_avg_compa_ratio
    orgwide_ttm_overall_attrition_rate dept_ttm_overall_attrition_rate""".split()
)


def benchmarks(spells_with_pay: DataFrame, calendar: ReportingCalendar) -> DataFrame:
    """Compute full-time headcount, pay and attrition for each scope and month with any employees."""
    in_headcount = "is_full_time AND NOT is_terminated_this_month"
    measures = {
        "on_roster": "int(is_full_time)",
        "end_month_headcount": f"int({in_headcount})",
        "total_terminations": "int(is_full_time AND is_attrition_eligible_term)",
        "ratio_sum": f"if({in_headcount}, compa_ratio, NULL)",
        "ratios": f"int({in_headcount} AND compa_ratio IS NOT NULL)",
    }
    monthly_measures = employee_months(spells_with_pay, calendar).select(
        "report_month", "department", *alias_columns(**measures)
    )
    totals = aggregate_by_scope(monthly_measures, list(measures)).selectExpr(
        "*", "on_roster > 0 AS is_staffed"
    )
    # As in the attrition trends, trailing windows skip months with no full-time employees.
    return attrition.with_trailing_rates(
        totals, [*SCOPE_KEYS, "is_staffed"]
    ).selectExpr(
        "report_month",
        *SCOPE_KEYS,
        "end_month_headcount AS headcount",
        "try_divide(ratio_sum, ratios) AS avg_compa_ratio",
        "ttm_overall_attrition_rate",
    )


def build_wide_roster(roster_mart: DataFrame, scope_metrics: DataFrame) -> DataFrame:
    """Join monthly company and department benchmarks to the roster mart."""
    metric_columns = ["headcount", "avg_compa_ratio", "ttm_overall_attrition_rate"]
    enriched = with_benchmarks(
        roster_mart, scope_metrics, company=metric_columns, department=metric_columns
    )
    return enriched.select(*roster_mart.columns, *_BENCHMARK_COLUMNS)
