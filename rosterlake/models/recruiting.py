"""Recruiting metrics: hires, offers, acceptance rate and time to fill by org unit.

The applicant tracking system has no department data. An application takes its org unit from the
hired employee, falling back to its job title's pay band and its requisition's holders (the
employees hired on that requisition).
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rosterlake.functions.columns import alias_columns, explode_rows, sum_columns
from rosterlake.models.employees import HIRE_SOURCE_COLUMNS
from rosterlake.operators.execution import repartition_for_fanout, compute_task_count
from rosterlake.operators.relational import skewed_join, union_all
from rosterlake.operators.scaffold import (
    fill_missing_months_for_write,
    with_period_columns,
)
from rosterlake.operators.windows import compute_sparse_trailing_sums, trailing_window
from rosterlake.periods import TRAILING_WINDOWS, ReportingCalendar

ORG_DIMENSIONS = ["department", "sub_department", "job_level"]
DIMENSIONS = [*ORG_DIMENSIONS, *HIRE_SOURCE_COLUMNS]

ATTRIBUTION_COLUMNS = [
    *"candidate_id requisition_id employee_id report_month".split(),
    *DIMENSIONS,
    *"""time_to_fill_days is_hire is_external_hire is_offer_extended is_offer_accepted
        is_offer_declined""".split(),
]

# Number of mart rows a task can sort in memory when writing output files.
_TASK_ROWS = 800_000
# Sort order within those files. Person columns come first, as only their cardinality grows with the company.
_PERSON_COLUMNS = ["candidate_hiring_manager", "candidate_recruiter"]
_FILE_SORT_COLUMNS = [
    *_PERSON_COLUMNS,
    *(name for name in DIMENSIONS if name not in _PERSON_COLUMNS),
]

# Additive measures per attributed application. Internal moves are excluded from time to fill.
_ACTIVITY_MEASURES = {
    "hires": "bigint(is_hire)",
    "offers_extended": "bigint(is_offer_extended)",
    "offers_accepted": "bigint(is_offer_accepted)",
    "offers_declined": "bigint(is_offer_declined)",
    "external_hires": "bigint(is_external_hire)",
    "timed_hires": "bigint(is_external_hire AND time_to_fill_days IS NOT NULL)",
    "days_to_fill": "if(is_external_hire, coalesce(time_to_fill_days, 0), 0L)",
}

# Monthly and trailing-window mart columns, mapped to the activity measures they sum.
_MONTHLY_SUMS = {
    "total_hires": "hires",
    "total_offers_extended": "offers_extended",
    "total_offers_accepted": "offers_accepted",
    "total_offers_declined": "offers_declined",
    "sum_time_to_fill": "days_to_fill",
}
_TRAILING_SUMS = {
    "total_hires": "hires",
    "offers_extended": "offers_extended",
    "offers_accepted": "offers_accepted",
    "sum_time_to_fill": "days_to_fill",
    "external_hires_for_ttf": "external_hires",
}


class StaffingTables(NamedTuple):
    """Attribution inputs: each requisition's latest ``hires`` and ``holders``, and the roster's ``people``."""

    hires: DataFrame
    holders: DataFrame
    people: DataFrame


def _resolve_holder_org_units(staffing: StaffingTables) -> tuple[DataFrame, DataFrame]:
    """Return each requisition's holders with their org unit (``place``), and the sub-departments it was filled in."""
    org_units = staffing.people.select(
        "employee_id", F.struct(*ORG_DIMENSIONS).alias("place")
    )
    holder_org_units = skewed_join(staffing.holders, org_units, "employee_id")
    sub_departments = (
        holder_org_units.filter("place IS NOT NULL")
        .selectExpr("requisition_id", "place.sub_department AS opening_sub_department")
        .distinct()
        .join(staffing.hires, "requisition_id", "left_semi")
    )
    return holder_org_units, sub_departments


def build_application_events(applications: DataFrame) -> DataFrame:
    """Derive each application's report month, source and hire/offer flags, before org attribution."""
    return applications.select(
        "candidate_id",
        "requisition_id",
        "job_title",
        "time_to_fill_days",
        *alias_columns(
            follows_holder="outcome <=> 'Hired'",
            report_month="trunc(coalesce(start_date, offer_extended_date), 'month')",
            **HIRE_SOURCE_COLUMNS,
            is_hire="offer_accepted <=> true",
            is_external_hire="(offer_accepted AND origin != 'internal') <=> true",
            is_offer_extended="offer_extended_date IS NOT NULL",
            is_offer_accepted="offer_accept_date IS NOT NULL",
            is_offer_declined="offer_extended_date IS NOT NULL AND offer_accept_date IS NULL",
        ),
    )


def _with_org_dimensions(rows: DataFrame, bands_by_title: DataFrame) -> DataFrame:
    """Add org dimensions from the holder's ``place``, falling back to the job opening's values."""
    fallback_columns = ["band.department", "opening_sub_department", "band.job_level"]
    return rows.join(bands_by_title, "job_title", "left").withColumns(
        {
            name: F.coalesce(f"place.{name}", fallback)
            for name, fallback in zip(ORG_DIMENSIONS, fallback_columns)
        }
    )


def attribute_applications(
    applications: DataFrame, staffing: StaffingTables, bands_by_title: DataFrame
) -> DataFrame:
    """Attribute each application to org units, with one row per holder and sub-department of its requisition.

    Employee attributes are resolved per requisition first, so applications need only one shuffle
    join, where adaptive query execution can split skewed requisitions. This also avoids joining
    applications on ``employee_id``, which is null for most of them.
    """
    requisition_org_units = skewed_join(
        *_resolve_holder_org_units(staffing), "requisition_id"
    )
    joined = skewed_join(
        build_application_events(applications), requisition_org_units, "requisition_id"
    ).withColumns(
        {
            name: F.when(F.col("follows_holder"), F.col(name))
            for name in ("employee_id", "place")
        }
    )
    return _with_org_dimensions(joined, bands_by_title).select(ATTRIBUTION_COLUMNS)


def with_attribution_weights(
    rows: DataFrame, staffing: StaffingTables, bands_by_title: DataFrame
) -> DataFrame:
    """Expand application events, or their aggregates, to one weighted row per attributed org unit.

    ``weight`` is the number of rows ``attribute_applications`` would produce for that event and org
    unit. Holders are counted before the join, so the cost of a requisition with thousands of holders
    depends only on its number of org units.
    """
    holder_org_units, sub_departments = _resolve_holder_org_units(staffing)
    opening_fields = {
        "follows_holder": "false",
        "place": "NULL",
        "opening_sub_department": "opening_sub_department",
    }
    holder_fields = {
        "follows_holder": "true",
        "place": "place",
        "opening_sub_department": "coalesce(place.sub_department, opening_sub_department)",
    }
    join_key = F.struct("requisition_id", "follows_holder").alias("link")
    weights = (
        skewed_join(
            holder_org_units.groupBy("requisition_id", "place").count(),
            sub_departments,
            "requisition_id",
        )
        .select("requisition_id", "count", explode_rows(opening_fields, holder_fields))
        .groupBy("requisition_id", "follows_holder", "place", "opening_sub_department")
        .agg(*alias_columns(weight="sum(count)"))
        .select(join_key, "place", "opening_sub_department", "weight")
    )
    weighted = skewed_join(rows.select("*", join_key), weights, "link").fillna(
        {"weight": 1}
    )
    return _with_org_dimensions(weighted, bands_by_title)


def compute_activity(
    applications: DataFrame, staffing: StaffingTables, bands_by_title: DataFrame
) -> DataFrame:
    """Compute weighted application measures for each segment and month.

    Rows with a null month are placeholders that add a job opening's segment to the grid.
    """
    placeholder_fields = {
        "follows_holder": "false",
        "report_month": "date(NULL)",
        **dict.fromkeys(_ACTIVITY_MEASURES, "0L"),
    }
    event_fields = {
        "follows_holder": "follows_holder",
        "report_month": "report_month",
        **_ACTIVITY_MEASURES,
    }
    opening_keys = ["requisition_id", "job_title", *HIRE_SOURCE_COLUMNS]
    totals = (
        build_application_events(applications)
        .select(
            *opening_keys,
            explode_rows(
                {"is_listing": "true", **placeholder_fields},
                {"is_listing": "false", **event_fields},
            ),
        )
        .filter("is_listing OR report_month IS NOT NULL")
        .groupBy(*opening_keys, "follows_holder", "report_month")
        .agg(*alias_columns(mentions="count(*)"), *sum_columns(_ACTIVITY_MEASURES))
    )
    measures = {name: f"{name} * weight" for name in ("mentions", *_ACTIVITY_MEASURES)}
    return with_attribution_weights(totals, staffing, bands_by_title).select(
        "report_month", *DIMENSIONS, *alias_columns(**measures)
    )


def cells(
    applications: DataFrame,
    staffing: StaffingTables,
    bands_by_title: DataFrame,
    employees_with_source: DataFrame,
) -> DataFrame:
    """Aggregate additive measures by segment and month as the base for the mart.

    Rows with a null month define the grid's segments, covering every employee and every
    application's job opening. ``mentions`` is the number of source rows in each group.
    """
    employee_segments = employees_with_source.select(
        *DIMENSIONS,
        *alias_columns(mentions="1L", **dict.fromkeys(_ACTIVITY_MEASURES, "0L")),
    )
    return (
        union_all(
            [
                compute_activity(applications, staffing, bands_by_title),
                employee_segments,
            ]
        )
        .groupBy("report_month", *DIMENSIONS)
        .agg(*sum_columns(["mentions", *_ACTIVITY_MEASURES]))
    )


def segments(recruiting_cells: DataFrame) -> DataFrame:
    """Return the dimension combinations included in the grid."""
    return recruiting_cells.filter("report_month IS NULL").select(*DIMENSIONS)


def company_trend(activity: DataFrame) -> DataFrame:
    """Compute company-wide trailing offer acceptance rate and time to fill.

    Covers every month with activity, including months outside the reporting calendar.
    """
    monthly_totals = (
        activity.filter("report_month IS NOT NULL")
        .groupBy("report_month")
        .agg(
            *sum_columns(["offers_extended", "offers_accepted", "external_hires"]),
            *alias_columns(
                sum_time_to_fill="sum(days_to_fill) FILTER (WHERE timed_hires > 0)"
            ),
        )
    )
    ratios = {
        "offer_acceptance_rate": ("offers_accepted", "offers_extended"),
        "avg_time_to_fill": ("sum_time_to_fill", "external_hires"),
    }
    windows = {
        window_name: trailing_window([], months)
        for window_name, months in TRAILING_WINDOWS.items()
    }
    return monthly_totals.withColumns(
        {
            f"orgwide_{window_name}_{name}": F.try_divide(
                F.sum(numerator).over(window), F.sum(denominator).over(window)
            )
            for window_name, window in windows.items()
            for name, (numerator, denominator) in ratios.items()
        }
    )


def benchmarks(recruiting_cells: DataFrame, calendar: ReportingCalendar) -> DataFrame:
    """Return company-wide trailing ratios for months within the reporting calendar."""
    trend = company_trend(recruiting_cells).filter(calendar.covers())
    return trend.select(
        "report_month", *(name for name in trend.columns if name.startswith("orgwide_"))
    )


def segment_figures(
    recruiting_cells: DataFrame, calendar: ReportingCalendar
) -> DataFrame:
    """Compute monthly and trailing metrics for each segment in the grid.

    The recruiter and hiring manager dimensions make the grid grow with the company, so the result
    is already laid out for a write partitioned by month.
    """
    sum_specs = {name: (measure, 1) for name, measure in _MONTHLY_SUMS.items()}
    sum_specs["total_external_hires"] = ("external_hires", 1)
    metric_exprs = [
        *_MONTHLY_SUMS,
        "try_divide(sum_time_to_fill, total_external_hires) AS avg_time_to_fill",
    ]
    for window_name, months in TRAILING_WINDOWS.items():
        sum_specs |= {
            f"{window_name}_{name}": (measure, months)
            for name, measure in _TRAILING_SUMS.items()
        }
        metric_exprs += [
            *(f"{window_name}_{name}" for name in _TRAILING_SUMS),
            f"try_divide({window_name}_offers_accepted, {window_name}_offers_extended) AS {window_name}_offer_acceptance_rate",
            f"try_divide({window_name}_sum_time_to_fill, {window_name}_external_hires_for_ttf) AS {window_name}_avg_time_to_fill",
        ]
    is_in_grid = F.max(F.isnull("report_month")).over(Window.partitionBy(*DIMENSIONS))
    grid_cells = (
        repartition_for_fanout(recruiting_cells, *DIMENSIONS)
        .withColumn("is_listed", is_in_grid)
        .filter(F.col("is_listed") & (F.isnull("report_month") | calendar.covers()))
    )
    num_tasks = compute_task_count(
        grid_cells.sparkSession,
        segments(recruiting_cells).count() * len(calendar.months),
        _TASK_ROWS,
    )
    return (
        fill_missing_months_for_write(
            compute_sparse_trailing_sums(grid_cells, DIMENSIONS, sum_specs),
            _FILE_SORT_COLUMNS,
            calendar,
            num_tasks,
        )
        .fillna(0, list(sum_specs))
        .selectExpr("report_month", *DIMENSIONS, *metric_exprs)
    )


def mart(
    segment_metrics: DataFrame,
    monthly_benchmarks: DataFrame,
    calendar: ReportingCalendar,
) -> DataFrame:
    """Build the recruiting mart by joining company benchmarks to the segment metrics."""
    # Benchmarks have at most one row per calendar month, so they are always small enough to broadcast.
    return with_period_columns(
        segment_metrics.join(F.broadcast(monthly_benchmarks), "report_month", "left"),
        calendar,
    )
