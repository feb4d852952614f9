"""Compensation: salary, compa-ratio and band position of full-time employees.

Compa-ratios have two decimal places, so a segment of any size reduces to a small histogram. Bin counts
change only when employees join or leave, so employees are never exploded into monthly rows. The
histogram provides both the exact median and the benchmarks.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rosterlake.functions.columns import alias_columns, explode_rows
from rosterlake.functions.pay import BAND_CEILING, BAND_FLOOR
from rosterlake.models.benchmarks import SCOPE_KEYS, aggregate_by_scope, with_benchmarks
from rosterlake.models.roster import ENDS_IN_TERMINATION
from rosterlake.operators.execution import materialize, repartition_for_fanout
from rosterlake.operators.scaffold import fill_missing_months, with_period_columns
from rosterlake.operators.spells import (
    compute_monthly_totals,
    compute_sparse_monthly_totals,
    compute_spell_deltas,
)
from rosterlake.periods import ReportingCalendar

DIMENSIONS = """department sub_department job_level level_group gender race_ethnicity
    latest_perf_rating""".split()
HISTOGRAM_KEYS = ["employment_status", "compa_ratio"]

_GRAIN_COLUMNS = [*DIMENSIONS, "report_month", "employment_status"]
_MART_COLUMNS = """report_month department sub_department job_level level_group gender
    race_ethnicity employment_status latest_perf_rating employee_count avg_salary avg_compa_ratio
    avg_band_position count_below_band count_above_band median_compa_ratio orgwide_avg_compa_ratio
    orgwide_avg_salary dept_avg_compa_ratio""".split()


def compute_pay_deltas(spells_with_pay: DataFrame) -> DataFrame:
    """Compute headcount and pay deltas by segment, status, compa-ratio and month.

    Amounts are decimals so that an employee's entry and exit deltas cancel exactly.
    Employees who aren't full-time only ensure that their segment appears in the grid.
    """
    band_position = "try_divide(salary - comp_band_min, comp_band_max - comp_band_min)"
    active_spell = {
        "employment_status": "'Active'",
        "first_month": "first_month",
        "last_month": f"if({ENDS_IN_TERMINATION}, add_months(last_month, -1), last_month)",
    }
    terminated_spell = {
        "employment_status": "'Terminated'",
        "first_month": f"if({ENDS_IN_TERMINATION}, last_month, NULL)",
        "last_month": "last_month",
    }
    spells_by_status = spells_with_pay.select(
        *DIMENSIONS,
        "is_full_time",
        *alias_columns(
            compa_ratio="if(is_full_time, compa_ratio, NULL)",
            salary="if(is_full_time, CAST(salary AS DECIMAL(38, 0)), NULL)",
            position=f"if(is_full_time, try_cast({band_position} AS DECIMAL(38, 15)), NULL)",
        ),
        explode_rows(active_spell, terminated_spell),
    )
    return compute_spell_deltas(
        spells_by_status.filter("first_month <= coalesce(last_month, first_month)"),
        [*DIMENSIONS, *HISTOGRAM_KEYS],
        levels={
            "people": "is_full_time",
            "salaries": "salary IS NOT NULL",
            "salary_sum": "salary",
            "positions": "position IS NOT NULL",
            "position_sum": "position",
            "on_grid": "1",
        },
    )


def compute_segment_metrics(
    deltas: DataFrame, calendar: ReportingCalendar
) -> DataFrame:
    """Compute pay metrics by segment, month and employment status. Empty segment-months get one placeholder row."""
    histogram = compute_sparse_monthly_totals(
        repartition_for_fanout(deltas, *DIMENSIONS),
        [*DIMENSIONS, *HISTOGRAM_KEYS],
        calendar,
        by="people",
    )
    cumulative_window = Window.partitionBy(*_GRAIN_COLUMNS).orderBy("compa_ratio")
    full_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    metrics = (
        histogram.withColumn("ratios", F.expr("if(compa_ratio IS NULL, 0, people)"))
        .withColumn(
            "is_past_half",
            2 * F.sum("ratios").over(cumulative_window)
            >= F.sum("ratios").over(full_window),
        )
        .groupBy(*_GRAIN_COLUMNS)
        .agg(
            *alias_columns(
                employee_count="sum(people)",
                avg_salary="try_divide(sum(salary_sum), sum(salaries))",
                avg_compa_ratio="try_divide(sum(compa_ratio * ratios), sum(ratios))",
                avg_band_position="try_divide(sum(position_sum), sum(positions))",
                count_below_band=f"sum(people) FILTER (WHERE compa_ratio < {BAND_FLOOR})",
                count_above_band=f"sum(people) FILTER (WHERE compa_ratio > {BAND_CEILING})",
                median_compa_ratio="min(compa_ratio) FILTER (WHERE is_past_half)",
            )
        )
    )
    count_columns = ["employee_count", "count_below_band", "count_above_band"]
    return fill_missing_months(metrics, DIMENSIONS, calendar).fillna(0, count_columns)


def compute_benchmarks(deltas: DataFrame, calendar: ReportingCalendar) -> DataFrame:
    """Compute the average salary and compa-ratio of active employees by scope and month."""
    measures = {
        "people_change": "people_change",
        "salaries_change": "salaries_change",
        "salary_sum_change": "salary_sum_change",
        "ratios_change": "if(compa_ratio IS NULL, 0, people_change)",
        "ratio_sum_change": "try_cast(compa_ratio AS DECIMAL(30, 2)) * people_change",
    }
    active_deltas = deltas.filter("employment_status = 'Active'").select(
        "report_month", "department", *alias_columns(**measures)
    )
    return (
        compute_monthly_totals(
            aggregate_by_scope(active_deltas, list(measures)), SCOPE_KEYS, calendar
        )
        .filter("people > 0")
        .selectExpr(
            "report_month",
            *SCOPE_KEYS,
            "try_divide(double(ratio_sum), ratios) AS avg_compa_ratio",
            "try_divide(double(salary_sum), salaries) AS avg_salary",
        )
    )


def mart(
    segment_metrics: DataFrame, scope_metrics: DataFrame, calendar: ReportingCalendar
) -> DataFrame:
    """Join company and department pay averages to the segment metrics."""
    enriched = with_benchmarks(
        segment_metrics,
        scope_metrics,
        company=["avg_compa_ratio", "avg_salary"],
        department=["avg_compa_ratio"],
    )
    return with_period_columns(enriched.select(_MART_COLUMNS), calendar)


def build_mart(spells_with_pay: DataFrame, calendar: ReportingCalendar) -> DataFrame:
    """Build the full mart, materializing the deltas and benchmarks because each is used twice."""
    deltas = materialize(compute_pay_deltas(spells_with_pay))
    return mart(
        compute_segment_metrics(deltas, calendar),
        materialize(compute_benchmarks(deltas, calendar)),
        calendar,
    )
