"""Attrition: terminations over a trailing window divided by the average headcount in that window.

Only full-time employees are counted. Employees are excluded from headcount in their termination month,
and structural terminations (layoffs, ends of fixed-term contracts, etc.) do not count as attrition.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlake.functions.columns import alias_columns, explode_rows
from rosterlake.functions.labels import (
    LAYOFF_REASON,
    LONGEST_TENURE_BUCKET,
    TENURE_BUCKETS,
)
from rosterlake.models.benchmarks import SCOPE_KEYS, aggregate_by_scope, with_benchmarks
from rosterlake.operators.execution import repartition_for_fanout
from rosterlake.operators.scaffold import with_period_columns
from rosterlake.operators.spells import compute_monthly_totals, compute_spell_deltas
from rosterlake.operators.windows import trailing_window
from rosterlake.periods import TRAILING_WINDOWS, ReportingCalendar

DIMENSIONS = (
    """department sub_department job_level level_group tenure_bucket top_performer_flag
    gender race_ethnicity""".split()
)

# SQL predicate for each ``<kind>_terminations`` column.
_TERMINATION_FILTERS = {
    "total": "NOT is_excluded_termination",
    "voluntary": "NOT is_excluded_termination AND termination_type = 'Voluntary'",
    "involuntary": "NOT is_excluded_termination AND termination_type = 'Involuntary'",
    "top_performer": "NOT is_excluded_termination AND top_performer_flag = 'Y'",
    "regrettable": "NOT is_excluded_termination AND is_regrettable_termination = 'Regrettable'",
    "rif": f"termination_reason = '{LAYOFF_REASON}'",
}
_SEGMENT_RATES = ("total", "voluntary", "top_performer", "regrettable")
_COMPANY_RATES = ("total", "voluntary")


def _rate_column_name(window_name: str, kind: str) -> str:
    suffix = "" if TRAILING_WINDOWS[window_name] == 12 else "_annualized"
    return (
        f"{window_name}_{'overall' if kind == 'total' else kind}_attrition_rate{suffix}"
    )


# Maps each segment rate column in the mart to its window length in months.
SEGMENT_RATE_WINDOWS = {
    _rate_column_name(window_name, kind): months
    for window_name, months in TRAILING_WINDOWS.items()
    for kind in _SEGMENT_RATES
}


def _split_by_tenure(spells: DataFrame) -> DataFrame:
    """Split each employment spell into one spell per tenure bucket that it overlaps."""
    end_offsets = [*TENURE_BUCKETS, "NULL"]
    start_offsets = [0, *(end + 1 for end in TENURE_BUCKETS)]
    labels = [*TENURE_BUCKETS.values(), LONGEST_TENURE_BUCKET]
    bucket_rows = [
        {
            "tenure_bucket": f"'{label}'",
            "first_month": f"greatest(first_month, add_months(hire_month, {start}))",
            "last_month": f"least(last_month, add_months(hire_month, {end}))",
        }
        for start, end, label in zip(start_offsets, end_offsets, labels)
    ]
    attribute_columns = spells.drop("first_month", "last_month").columns
    return (
        spells.withColumn("hire_month", F.trunc("hire_date", "month"))
        .select(
            *attribute_columns,
            *alias_columns(leaving_month="last_month"),
            explode_rows(*bucket_rows),
        )
        .filter("last_month IS NULL OR first_month <= last_month")
    )


def _compute_deltas(
    spells: DataFrame,
    dimensions: Sequence[str],
    kinds: Sequence[str],
    exit_condition: str,
) -> DataFrame:
    terminations = {
        f"{kind}_terminations": f"{exit_condition} AND {_TERMINATION_FILTERS[kind]}"
        for kind in kinds
    }
    return compute_spell_deltas(
        spells,
        dimensions,
        levels={"on_roster": "is_full_time"},
        # Include a segment in the grid even if it has no full-time employees.
        at_start={"entries": "1"},
        at_end={"leavers": exit_condition, **terminations},
    )


def compute_segment_deltas(
    rated_spells: DataFrame, dimensions: Sequence[str] = DIMENSIONS
) -> DataFrame:
    """Compute entries and exits by segment and month, from which all attrition metrics are derived."""
    exit_condition = "is_full_time AND last_month = leaving_month"
    return _compute_deltas(
        _split_by_tenure(rated_spells),
        dimensions,
        list(_TERMINATION_FILTERS),
        exit_condition,
    )


def compute_company_deltas(spells: DataFrame) -> DataFrame:
    """Compute deltas for the company trend only, which needs neither tenure nor ratings."""
    return _compute_deltas(spells, [], _COMPANY_RATES, "is_full_time")


def compute_department_deltas(spells: DataFrame) -> DataFrame:
    """Compute deltas for the department trend only."""
    return _compute_deltas(spells, ["department"], ["total"], "is_full_time")


def segments(rated_spells: DataFrame, calendar: ReportingCalendar) -> DataFrame:
    """Return the distinct dimension combinations that have an employee in any reporting month."""
    spells_in_range = _split_by_tenure(rated_spells).filter(
        calendar.covers("first_month")
    )
    return spells_in_range.select(*DIMENSIONS).distinct()


def compute_monthly_counts(
    deltas: DataFrame, dimensions: Sequence[str], calendar: ReportingCalendar
) -> DataFrame:
    """Compute headcount and terminations for every segment and month, including zero counts."""
    return compute_monthly_totals(deltas, dimensions, calendar).withColumn(
        "end_month_headcount", F.expr("on_roster - leavers")
    )


def compute_grid_counts(deltas: DataFrame, calendar: ReportingCalendar) -> DataFrame:
    """Compute headcount and terminations by kind for each row of the attrition grid."""
    return compute_monthly_counts(
        repartition_for_fanout(deltas, *DIMENSIONS), DIMENSIONS, calendar
    ).selectExpr(
        "report_month",
        *DIMENSIONS,
        "end_month_headcount",
        *(f"{kind}_terminations" for kind in _TERMINATION_FILTERS),
        "total_terminations + rif_terminations AS total_terminations_plus_rif",
    )


def with_trailing_rates(
    counts: DataFrame,
    partition_keys: Sequence[str],
    kinds: Sequence[str] = ("total",),
    prefix: str = "",
) -> DataFrame:
    """Add termination totals, average headcount and annualized rates for each trailing window."""
    window_aggs, select_exprs = {}, []
    for window_name, months in TRAILING_WINDOWS.items():
        window = trailing_window(partition_keys, months)
        headcount_column = f"{prefix}{window_name}_avg_headcount"
        termination_columns = {
            kind: f"{prefix}{window_name}_{kind}_terminations" for kind in kinds
        }
        window_aggs |= {
            name: F.sum(f"{kind}_terminations").over(window)
            for kind, name in termination_columns.items()
        }
        window_aggs[headcount_column] = F.avg("end_month_headcount").over(window)
        rate_exprs = [
            f"try_divide({name}, {headcount_column}) * {12 // months} AS {prefix}{_rate_column_name(window_name, kind)}"
            for kind, name in termination_columns.items()
        ]
        select_exprs += [*termination_columns.values(), headcount_column, *rate_exprs]
    return counts.withColumns(window_aggs).selectExpr(*counts.columns, *select_exprs)


def compute_company_trend(counts: DataFrame) -> DataFrame:
    """Compute company-wide attrition from monthly counts, skipping months with no employees."""
    staffed_months = counts.filter("on_roster > 0").select(
        "report_month",
        "end_month_headcount",
        "total_terminations",
        "voluntary_terminations",
    )
    return with_trailing_rates(staffed_months, [], _COMPANY_RATES, "orgwide_")


def compute_department_trend(counts: DataFrame) -> DataFrame:
    """Compute each department's attrition from monthly counts, skipping months with no employees."""
    staffed_months = counts.filter("on_roster > 0").select(
        "report_month", "department", "end_month_headcount", "total_terminations"
    )
    rate_columns = [
        f"dept_{_rate_column_name(window_name, 'total')}"
        for window_name in TRAILING_WINDOWS
    ]
    return with_trailing_rates(staffed_months, ["department"], prefix="dept_").select(
        *staffed_months.columns, *rate_columns
    )


def compute_benchmarks(deltas: DataFrame, calendar: ReportingCalendar) -> DataFrame:
    """Compute company and department trends as one table keyed by scope and month."""
    measures = [
        "on_roster_change",
        "leavers",
        *(f"{kind}_terminations" for kind in _COMPANY_RATES),
    ]
    staffed_months = compute_monthly_counts(
        aggregate_by_scope(deltas, measures), SCOPE_KEYS, calendar
    ).filter("on_roster > 0")
    return with_trailing_rates(staffed_months, SCOPE_KEYS, _COMPANY_RATES)


def compute_segment_metrics(
    deltas: DataFrame, calendar: ReportingCalendar
) -> DataFrame:
    """Compute monthly counts and trailing rates for each segment."""
    return with_trailing_rates(
        compute_grid_counts(deltas, calendar), DIMENSIONS, _SEGMENT_RATES
    )


def mart(
    segment_metrics: DataFrame, scope_metrics: DataFrame, calendar: ReportingCalendar
) -> DataFrame:
    """Build the mart by joining trailing company metrics and department rates to the segment metrics."""
    enriched = with_benchmarks(
        segment_metrics,
        scope_metrics,
        company=[
            name
            for name in scope_metrics.columns
            if name.startswith(tuple(TRAILING_WINDOWS))
        ],
        department=[
            _rate_column_name(window_name, "total") for window_name in TRAILING_WINDOWS
        ],
    )
    return with_period_columns(enriched, calendar)
