"""Checks on the built marts: source reconciliation, completeness and metric bounds."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlake.functions.columns import (
    map_lookup,
    alias_columns,
    explode_rows,
    sum_columns,
)
from rosterlake.functions.dates import month_boundaries, month_number
from rosterlake.functions.pay import VALID_COMPA_RATIO_RANGE
from rosterlake.models import recruiting
from rosterlake.models.attrition import SEGMENT_RATE_WINDOWS
from rosterlake.operators.relational import (
    null_safe_join,
    union_all,
    pad_missing_values,
)
from rosterlake.operators.scaffold import fill_missing_months
from rosterlake.periods import ReportingCalendar

_FULL_TIME = "employment_type = 'Full Time'"

# The expressions summed on each side of the reconciliation, keyed by model and check name.
_MART_TOTALS = {
    "attrition_mart": {
        "attrition_headcount": "end_month_headcount",
        "attrition_terminations": "total_terminations",
    },
    "workforce_mart": {"workforce_headcount": "headcount"},
    "compensation_mart": {"compensation_employees": "employee_count"},
    "recruiting_mart": {
        "recruiting_hires": "total_hires",
        "recruiting_offers": "total_offers_extended",
    },
}
_SOURCE_TOTALS = {
    "employee_months": {
        "attrition_headcount": f"{_FULL_TIME} AND employment_status = 'Active'",
        "attrition_terminations": f"{_FULL_TIME} AND is_attrition_eligible_term",
        "workforce_headcount": f"{_FULL_TIME} AND employment_status = 'Active'",
        "compensation_employees": _FULL_TIME,
    },
    "recruiting_activity": {
        "recruiting_hires": "hires",
        "recruiting_offers": "offers_extended",
    },
}
RECONCILED_MODELS = (*_MART_TOTALS, *_SOURCE_TOTALS)


def reconcile(
    models: Mapping[str, DataFrame], calendar: ReportingCalendar
) -> DataFrame:
    """Compare the mart total across segments with the source total for each month and check."""
    sides = {"mart_total": _MART_TOTALS, "source_total": _SOURCE_TOTALS}
    monthly_totals = union_all(
        models[model]
        .groupBy("report_month")
        .agg(
            *alias_columns(
                **{check: f"sum(bigint({expr}))" for check, expr in checks.items()}
            )
        )
        .unpivot("report_month", list(checks), "check_name", side)
        for side, totals in sides.items()
        for model, checks in totals.items()
    )
    combined_totals = monthly_totals.groupBy("report_month", "check_name").agg(
        *sum_columns(sides)
    )
    check_names = [check for checks in _MART_TOTALS.values() for check in checks]
    return (
        fill_missing_months(
            pad_missing_values(combined_totals, "check_name", check_names),
            ["check_name"],
            calendar,
        )
        .fillna(0)
        .withColumn("difference", F.expr("mart_total - source_total"))
        .withColumn("is_balanced", F.expr("difference = 0"))
    )


def _count_cells_and_rows(mart: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Return partial counts that sum to a mart's distinct segment-month ``cells`` and total ``rows``.

    Months are encoded in a bitmap, so each segment needs one group per 64 months instead of one per month.
    """
    month = F.coalesce(month_number("report_month"), F.lit(0))
    return (
        mart.select(
            *dimensions,
            *alias_columns(
                day="day(report_month)",
                word=F.shiftright(month, 6),
                bit=F.pmod(month, 64),
            ),
        )
        .groupBy(*dimensions, "day", "word")
        .agg(
            *alias_columns(
                cells="bit_count(bit_or(shiftleft(1L, int(bit))))", rows="count(*)"
            )
        )
        .select("cells", "rows")
    )


def check_completeness(
    name: str, mart: DataFrame, segments: DataFrame, calendar: ReportingCalendar
) -> DataFrame:
    """Return one row comparing a mart's segment-month cell count with the count expected from ``segments``."""
    dimensions = segments.columns
    has_null = " OR ".join(f"{dimension} IS NULL" for dimension in dimensions)
    expected = segments.selectExpr("1 AS segments", f"int({has_null}) AS with_null")
    expected_cells = f"count(segments) * {len(calendar.months)}"
    present_cells = "coalesce(sum(cells), 0)"
    return union_all([expected, _count_cells_and_rows(mart, dimensions)]).agg(
        *alias_columns(
            table_name=F.lit(name),
            segments="count(segments)",
            segments_with_null="coalesce(sum(with_null), 0)",
            expected_cells=expected_cells,
            present_cells=present_cells,
            missing_cells=f"{expected_cells} - {present_cells}",
            mart_rows="coalesce(sum(rows), 0)",
        )
    )


def check_metric_bounds(
    attrition_mart: DataFrame, roster: DataFrame, calendar: ReportingCalendar
) -> DataFrame:
    """Count the out-of-range segment attrition rates and compa-ratios in each month."""

    def count_out_of_bounds(
        df: DataFrame, metrics: list[str], lower_bound: float, upper_bound: float
    ) -> DataFrame:
        aggregations = [
            {
                "metric": f"'{metric}'",
                "checked_rows": f"count({metric})",
                "null_rows": f"count_if({metric} IS NULL)",
                "too_low": f"count_if({metric} < {lower_bound})",
                "too_high": f"count_if({metric} > {upper_bound})",
                "max_value": f"max({metric})",
            }
            for metric in metrics
        ]
        return df.groupBy("report_month").agg(explode_rows(*aggregations))

    counts = union_all(
        [
            count_out_of_bounds(attrition_mart, list(SEGMENT_RATE_WINDOWS), 0, 1),
            count_out_of_bounds(roster, ["compa_ratio"], *VALID_COMPA_RATIO_RANGE),
        ]
    )
    history_months = month_boundaries(F.lit(calendar.first_month), "report_month") + 1
    metrics = [*SEGMENT_RATE_WINDOWS, "compa_ratio"]
    return (
        fill_missing_months(
            pad_missing_values(counts, "metric", metrics), ["metric"], calendar
        )
        .fillna(0, ["checked_rows", "null_rows", "too_low", "too_high"])
        .withColumn(
            "is_short_span",
            (history_months < map_lookup("metric", SEGMENT_RATE_WINDOWS)).eqNullSafe(
                True
            ),
        )
    )


def find_dropped_activity(
    applications: DataFrame,
    staffing: recruiting.StaffingTables,
    bands_by_title: DataFrame,
    segments: DataFrame,
    calendar: ReportingCalendar,
) -> DataFrame:
    """Return the hires and offers dropped from the mart because they match no row of its grid."""
    events = recruiting.build_application_events(applications).filter(
        "is_hire OR is_offer_extended OR is_offer_accepted"
    )
    activity_counts = (
        recruiting.with_attribution_weights(events, staffing, bands_by_title)
        .groupBy(
            "candidate_id", "requisition_id", "report_month", *recruiting.DIMENSIONS
        )
        .agg(
            *alias_columns(
                dropped_rows="sum(weight)",
                dropped_hires="sum(if(is_hire, weight, 0))",
                dropped_offers="sum(if(is_offer_extended, weight, 0))",
            )
        )
    )
    reason = (
        F.when(F.isnull("report_month"), "no_month")
        .when(~calendar.covers(), "outside_calendar")
        .when(F.isnull("is_listed"), "no_segment")
    )
    return (
        null_safe_join(
            activity_counts,
            segments.withColumn("is_listed", F.lit(True)),
            recruiting.DIMENSIONS,
            "left",
        )
        .withColumn("reason", reason)
        .filter("reason IS NOT NULL")
        .groupBy("candidate_id", "reason", "requisition_id", "report_month")
        .agg(*sum_columns(["dropped_rows", "dropped_hires", "dropped_offers"]))
    )
