"""Retention analyses: attrition by segment, tenure survival, termination reasons and top-performer loss."""

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rosterlake.functions.columns import alias_columns, sum_columns
from rosterlake.functions.dates import month_boundaries, month_of
from rosterlake.models import attrition, roster
from rosterlake.operators.execution import repartition_for_fanout
from rosterlake.operators.scaffold import get_measure_columns
from rosterlake.operators.windows import change
from rosterlake.periods import ReportingCalendar

SLICE_DIMENSIONS = ["department", "level_group", "tenure_bucket", "top_performer_flag"]


def compute_attrition_cube(
    rated_spells: DataFrame, calendar: ReportingCalendar
) -> DataFrame:
    """Compute trailing attrition for every subset of the slice dimensions.

    Rates can't be averaged, so each slice is computed from counts. The cube is aggregated over the
    sparse deltas, before missing months are filled in.
    """
    deltas = attrition.compute_segment_deltas(rated_spells, SLICE_DIMENSIONS)
    sliced_by = F.concat_ws(
        ",", *(F.when(F.grouping(name) == 0, name) for name in SLICE_DIMENSIONS)
    )
    grouping_sets = [
        ["report_month", *subset]
        for size in range(len(SLICE_DIMENSIONS) + 1)
        for subset in combinations(SLICE_DIMENSIONS, size)
    ]
    cubed_deltas = deltas.groupingSets(
        grouping_sets, "report_month", *SLICE_DIMENSIONS
    ).agg(
        sliced_by.alias("sliced_by"),
        *sum_columns(get_measure_columns(deltas, SLICE_DIMENSIONS)),
    )
    series_keys = ["sliced_by", *SLICE_DIMENSIONS]
    company_rate = """max(if(sliced_by = '', ttm_overall_attrition_rate, NULL))
        OVER (PARTITION BY report_month)"""
    monthly_counts = attrition.compute_monthly_counts(
        repartition_for_fanout(cubed_deltas, *series_keys), series_keys, calendar
    )
    return attrition.with_trailing_rates(monthly_counts, series_keys).selectExpr(
        "report_month",
        "if(sliced_by = '', 'company', sliced_by) AS sliced_by",
        *SLICE_DIMENSIONS,
        "end_month_headcount",
        "total_terminations",
        "ttm_total_terminations AS ttm_terminations",
        "ttm_avg_headcount",
        "ttm_overall_attrition_rate AS ttm_attrition_rate",
        f"try_divide(ttm_overall_attrition_rate, {company_rate}) AS ratio_to_company",
    )


def compute_survival_curve(employee_months: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier survival estimate by department and month of tenure.

    Existing employees enter the risk set at their tenure when the calendar starts (left truncation).
    Current employees and structural terminations are right-censored and do not count as exits.
    """
    cumulative_window = Window.partitionBy("department").orderBy("tenure_months")
    return (
        employee_months.filter("employment_type = 'Full Time'")
        .groupBy("department", "tenure_months")
        .agg(
            *alias_columns(
                at_risk="count(*)", exits="count_if(is_attrition_eligible_term)"
            )
        )
        .withColumn("hazard", F.expr("exits / at_risk"))
        .withColumn("survival", F.product(F.expr("1 - hazard")).over(cumulative_window))
    )


def compute_termination_reason_mix(
    rated_spells: DataFrame, calendar: ReportingCalendar
) -> DataFrame:
    """Count attrition-eligible terminations by year, department and reason, with each reason's share."""
    return (
        rated_spells.filter("is_full_time AND NOT is_excluded_termination")
        .filter(calendar.covers("last_month"))
        .groupBy(
            *alias_columns(leaving_year="bigint(year(last_month))"),
            "department",
            "termination_reason",
        )
        .agg(
            *alias_columns(
                leavers="count(*)",
                top_performers="count_if(top_performer_flag = 'Y')",
                avg_tenure_months=F.avg(month_boundaries("hire_date", "last_month")),
            )
        )
        .selectExpr(
            "*",
            "leavers / sum(leavers) OVER (PARTITION BY leaving_year, department) AS share",
            """sum(leavers) OVER (PARTITION BY leaving_year, termination_reason)
               / sum(leavers) OVER (PARTITION BY leaving_year) AS company_share""",
        )
    )


def compute_attrition_after_manager_change(
    spells: DataFrame,
    job_events: DataFrame,
    calendar: ReportingCalendar,
    window_months: int = 12,
) -> DataFrame:
    """Compare resignation rates in the ``window_months`` after a manager change with all other months.

    Rates are per full-time employee-year, by department. A manager change is any job event whose old and
    new manager IDs are non-null and differ. The window excludes the month of the change, since a
    resignation in that month may have come first. A month covered by several windows counts once.
    """
    lookback_start = F.add_months(F.lit(calendar.first_month), -window_months)
    manager_changes = (
        job_events.filter("old_manager_id != new_manager_id")
        .withColumn("changed", month_of("effective_date"))
        .filter(F.col("changed").between(lookback_start, calendar.last_month))
        .groupBy("employee_id")
        .agg(F.collect_set("changed").alias("changes"))
    )
    is_after_change = f"exists(changes, changed -> months_between(report_month, changed) BETWEEN 1 AND {window_months}) IS TRUE"
    is_resignation = "is_attrition_eligible_term AND termination_type = 'Voluntary'"
    return (
        roster.employee_months(
            spells.filter("is_full_time").join(manager_changes, "employee_id", "left"),
            calendar,
        )
        .select(
            "department",
            *alias_columns(follows=is_after_change, resigns=is_resignation),
        )
        .groupBy("department")
        .agg(
            *alias_columns(
                months_after_change="count_if(follows)",
                resignations_after_change="count_if(follows AND resigns)",
                other_months="count_if(NOT follows)",
                other_resignations="count_if(NOT follows AND resigns)",
            )
        )
        .selectExpr(
            "*",
            "try_divide(12 * resignations_after_change, months_after_change) AS rate_after_change",
            "try_divide(12 * other_resignations, other_months) AS other_rate",
        )
        .withColumn("rate_ratio", F.try_divide("rate_after_change", "other_rate"))
    )


def compute_top_performer_loss(
    rated_employee_months: DataFrame, responses: DataFrame
) -> DataFrame:
    """Join each department's half-year engagement score to its top-performer attrition in the same period."""
    join_keys = ["survey_cycle", "department"]
    engagement_scores = (
        responses.filter(
            F.col("ees_cycle").rlike(r"^[0-9]{4} H[12] Engagement Survey\z")
        )
        .filter("department IS NOT NULL AND response_likert IS NOT NULL")
        .groupBy(F.col("ees_cycle").alias("survey_cycle"), "department")
        .agg(F.avg("response_likert").alias("avg_score"))
        .withColumn("score_delta", change("avg_score", ["department"], "survey_cycle"))
    )
    cycle_expr = "concat(year(report_month), if(month(report_month) <= 6, ' H1', ' H2'), ' Engagement Survey')"
    top_performer_counts = (
        rated_employee_months.filter("is_full_time AND top_performer_flag = 'Y'")
        .groupBy(F.expr(f"{cycle_expr} AS survey_cycle"), "department")
        .agg(
            *alias_columns(
                top_active_months="count_if(NOT is_terminated_this_month)",
                top_terminations="count_if(is_attrition_eligible_term)",
            )
        )
    )
    return (
        engagement_scores.join(top_performer_counts, join_keys, "left")
        .fillna(0, ["top_active_months", "top_terminations"])
        .selectExpr(
            "*",
            "try_divide(12 * top_terminations, top_active_months) AS top_attrition_annualized",
            "(score_delta < 0 AND top_terminations > 0) IS TRUE AS is_warning",
        )
    )
