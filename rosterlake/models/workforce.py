"""Workforce composition: full-time headcount, hires, terminations, span of control and tenure."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlake.functions.columns import alias_columns
from rosterlake.functions.dates import month_number
from rosterlake.models.benchmarks import SCOPE_KEYS, aggregate_by_scope, with_benchmarks
from rosterlake.models.roster import ENDS_IN_TERMINATION
from rosterlake.operators.execution import materialize, repartition_for_fanout
from rosterlake.operators.scaffold import get_measure_columns, with_period_columns
from rosterlake.operators.spells import compute_monthly_totals, compute_spell_deltas
from rosterlake.periods import ReportingCalendar

DIMENSIONS = """department sub_department job_level level_group gender race_ethnicity
    manager_status""".split()

_COUNT_COLUMNS = ["headcount", "hires", "terminations"]


def compute_segment_deltas(spells: DataFrame) -> DataFrame:
    """Aggregate spell starts and ends into deltas by segment and month.

    Average tenure is derived from the sum of hire months of employees on the roster, which is also additive.
    """
    is_manager = "is_full_time AND manager_status AND no_direct_reports IS NOT NULL"
    return compute_spell_deltas(
        spells,
        DIMENSIONS,
        levels={
            "on_roster": "is_full_time",
            "hire_months": F.when(F.col("is_full_time"), month_number("hire_date")),
            "managers": is_manager,
            "direct_reports": f"if({is_manager}, no_direct_reports, 0)",
        },
        # Count entries for all employment types so that every segment appears in the grid.
        at_start={"entries": "1", "hires": "is_full_time AND hire_date >= first_month"},
        at_end={"terminations": f"is_full_time AND {ENDS_IN_TERMINATION}"},
    )


def _compute_monthly_metrics(
    deltas: DataFrame, dimensions: Sequence[str], calendar: ReportingCalendar
) -> DataFrame:
    return compute_monthly_totals(deltas, dimensions, calendar).selectExpr(
        "*",
        "on_roster - terminations AS headcount",
        "try_divide(direct_reports, managers) AS avg_span_of_control",
    )


def compute_benchmarks(deltas: DataFrame, calendar: ReportingCalendar) -> DataFrame:
    """Compute headcount and span of control for each scope and month with full-time employees."""
    scope_deltas = aggregate_by_scope(deltas, get_measure_columns(deltas, DIMENSIONS))
    return _compute_monthly_metrics(scope_deltas, SCOPE_KEYS, calendar).filter(
        "on_roster > 0"
    )


def compute_segment_metrics(
    deltas: DataFrame, calendar: ReportingCalendar
) -> DataFrame:
    """Compute metrics for every segment and month. Terminations count in that month's averages, not its headcount."""
    total_tenure_months = month_number("report_month") * F.col("on_roster") - F.col(
        "hire_months"
    )
    return _compute_monthly_metrics(
        repartition_for_fanout(deltas, *DIMENSIONS), DIMENSIONS, calendar
    ).select(
        "report_month",
        *DIMENSIONS,
        *_COUNT_COLUMNS,
        "avg_span_of_control",
        *alias_columns(
            avg_tenure_months=F.try_divide(total_tenure_months, "on_roster")
        ),
    )


def mart(
    segment_metrics: DataFrame, benchmarks: DataFrame, calendar: ReportingCalendar
) -> DataFrame:
    """Add company and department headcount shares and company-wide benchmarks to the segment metrics."""
    benchmarked = with_benchmarks(
        segment_metrics,
        benchmarks,
        company=["headcount", "avg_span_of_control"],
        department=["headcount"],
    )
    result = benchmarked.select(
        "report_month",
        *DIMENSIONS,
        *_COUNT_COLUMNS,
        *alias_columns(
            net_change="hires - terminations",
            pct_of_total_headcount="try_divide(headcount, orgwide_headcount)",
            # A segment has one gender and one ethnicity, so the same share can be summed by either.
            gender_representation_rate="try_divide(headcount, dept_headcount)",
            race_representation_rate="try_divide(headcount, dept_headcount)",
        ),
        "avg_span_of_control",
        "avg_tenure_months",
        "orgwide_headcount",
        "orgwide_avg_span_of_control",
    )
    return with_period_columns(result, calendar)


def mart_of(spells: DataFrame, calendar: ReportingCalendar) -> DataFrame:
    """Build the workforce mart from spells. Deltas and benchmarks are materialized because each is read twice."""
    deltas = materialize(compute_segment_deltas(spells))
    return mart(
        compute_segment_metrics(deltas, calendar),
        materialize(compute_benchmarks(deltas, calendar)),
        calendar,
    )
