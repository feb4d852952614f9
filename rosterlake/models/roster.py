"""Monthly roster: one row per employee and month employed.

All attributes use their latest known values, so they are joined at the employee grain to form a
single *profile* row. Profiles are expanded into months last, after all shuffles.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterlake.functions.columns import bucket, build_select_exprs, alias_columns
from rosterlake.functions.dates import month_boundaries, month_of, quarter_label
from rosterlake.functions.labels import (
    EXCLUDED_REASONS,
    LAYOFF_REASON,
    NEW_HIRE_MONTHS,
    level_group,
    tenure_bucket,
    top_performer_flag,
)
from rosterlake.functions.pay import band_position_label
from rosterlake.models.employees import HIRE_SOURCE_COLUMNS, with_pay_band
from rosterlake.operators.execution import repartition_for_fanout
from rosterlake.operators.spells import expand_months, expand_months_for_write
from rosterlake.periods import ReportingCalendar

EMPLOYEE_MONTH_COLUMNS = (
    """employee_id report_month department employment_type employment_status
    tenure_months termination_type is_terminated_this_month is_excluded_termination
    is_attrition_eligible_term is_rif_termination""".split()
)

ROSTER_COLUMNS = """employee_id report_month report_quarter full_name email department
    sub_department team job_title job_level level_group employee_zone manager_id hire_date
    termination_date termination_type termination_reason is_regrettable_termination
    employment_status tenure_months tenure_bucket new_hire_flag gender race_ethnicity location_state
    location_country is_critical_talent employment_type salary comp_band_min comp_band_mid
    comp_band_max compa_ratio latest_perf_rating latest_perf_rating_numeric top_performer_flag
    candidate_source candidate_origin candidate_recruiter candidate_hiring_manager no_direct_reports
    manager_status flag_latest_report is_terminated_this_month is_excluded_termination
    is_attrition_eligible_term is_rif_termination""".split()

RATING_COLUMNS = [
    "latest_perf_rating",
    "latest_perf_rating_numeric",
    "top_performer_flag",
]

# Whether a spell ends in the termination month. It may not if an employment was split into several spells.
ENDS_IN_TERMINATION = "termination_date <= last_day(last_month)"

_SNAPSHOT_ATTRIBUTES = (
    """employee_id full_name department sub_department team job_title job_level
    employee_zone manager_id hire_date termination_date termination_reason gender employment_type
    salary no_direct_reports manager_status""".split()
)

# Employees on the same team share many values, so sorting them together improves compression.
_FILE_SORT_COLUMNS = ["department", "sub_department", "team", "manager_id"]


def build_employment_spells(
    snapshots: DataFrame, start_month: date, keep: Sequence[str] = ()
) -> DataFrame:
    """Convert each snapshot to an employment spell with roster attributes and the ``keep`` columns.

    A spell runs from the later of the hire month and ``start_month`` through the termination month,
    inclusive. ``first_month`` is null for anyone not employed in or after ``start_month``.
    """
    spells = snapshots.select(
        *_SNAPSHOT_ATTRIBUTES,
        *keep,
        *alias_columns(
            email="work_email",
            level_group=level_group("job_level"),
            race_ethnicity="race",
            location_state="work_state",
            location_country="work_country",
            is_critical_talent="critical_talent",
            is_full_time="employment_type <=> 'Full Time'",
            is_regrettable_termination="termination_regrettable",
            is_excluded_termination=F.col("termination_reason")
            .isin(*EXCLUDED_REASONS)
            .eqNullSafe(True),
            termination_type="""CASE termination_voluntary WHEN true THEN 'Voluntary'
                                                           WHEN false THEN 'Involuntary' END""",
            last_month=month_of("termination_date"),
        ),
    )
    spell_start = f"greatest(trunc(hire_date, 'month'), DATE '{start_month}')"
    return spells.selectExpr(
        "*",
        f"if(hire_date IS NULL OR last_month < {spell_start}, NULL, {spell_start}) AS first_month",
    )


def on_roster(spells: DataFrame, calendar: ReportingCalendar) -> DataFrame:
    """Filter to spells that overlap the reporting calendar, giving one row per employee on the roster."""
    return spells.filter(f"first_month <= DATE '{calendar.last_month}'")


def current_staff(spells: DataFrame, calendar: ReportingCalendar) -> DataFrame:
    """Filter to full-time employees still active at the end of the calendar's last month."""
    return spells.filter(
        f"is_full_time AND (last_month IS NULL OR last_month > DATE '{calendar.last_month}')"
    )


def with_rating(
    employees: DataFrame,
    latest_ratings: DataFrame,
    critical_talent_col: str = "is_critical_talent",
) -> DataFrame:
    """Add ``RATING_COLUMNS``. Employees flagged as critical talent are top performers regardless of rating."""
    ratings = latest_ratings.select(
        "employee_id", "latest_perf_rating", "latest_perf_rating_numeric"
    )
    return employees.join(ratings, "employee_id", "left").withColumn(
        "top_performer_flag",
        top_performer_flag("latest_perf_rating_numeric", critical_talent_col),
    )


def with_hire_source(spells: DataFrame, hire_sources: DataFrame) -> DataFrame:
    """Add each employee's application channel, origin, recruiter and hiring manager."""
    return spells.join(
        hire_sources.select("employee_id", *HIRE_SOURCE_COLUMNS), "employee_id", "left"
    )


def profiles(
    rated_spells: DataFrame, hire_sources: DataFrame, bands_by_title: DataFrame
) -> DataFrame:
    """Build employee profiles by adding hire source and pay band attributes to rated spells."""
    return with_pay_band(with_hire_source(rated_spells, hire_sources), bands_by_title)


def _with_monthly_attributes(monthly_df: DataFrame) -> DataFrame:
    is_termination_month = "(report_month <=> last_month)"
    return monthly_df.select(
        "*",
        *alias_columns(
            employment_status=f"if({is_termination_month}, 'Terminated', 'Active')",
            tenure_months=month_boundaries("hire_date", "report_month"),
            is_terminated_this_month=is_termination_month,
            is_attrition_eligible_term=f"{is_termination_month} AND NOT is_excluded_termination",
            is_rif_termination=f"{is_termination_month} AND termination_reason = '{LAYOFF_REASON}'",
        ),
    )


def employee_months(spells: DataFrame, calendar: ReportingCalendar) -> DataFrame:
    """Expand spells into monthly rows with tenure and termination flags."""
    return _with_monthly_attributes(
        expand_months(repartition_for_fanout(spells), calendar)
    )


def latest_month(spells: DataFrame, calendar: ReportingCalendar) -> DataFrame:
    """Return the last calendar month in which anyone was employed, as a single-value DataFrame."""
    return spells.agg(F.max(F.least("last_month", F.lit(calendar.last_month))))


def monthly_roster(
    employee_profiles: DataFrame,
    calendar: ReportingCalendar,
    latest_report_month: date | Column | None,
) -> DataFrame:
    """Expand profiles into the monthly roster, setting ``flag_latest_report`` for ``latest_report_month``."""
    return _with_monthly_attributes(
        expand_months_for_write(employee_profiles, calendar, _FILE_SORT_COLUMNS)
    ).select(
        build_select_exprs(
            ROSTER_COLUMNS,
            report_quarter=quarter_label("report_month"),
            tenure_bucket=tenure_bucket("tenure_months"),
            new_hire_flag=bucket(
                "tenure_months", {NEW_HIRE_MONTHS: "New Hire"}, "Tenured"
            ),
            flag_latest_report=F.when(
                F.col("report_month") == latest_report_month, "X"
            ),
        )
    )


def mart(roster: DataFrame) -> DataFrame:
    """Build the drill-through table by adding an active flag and pay band position to the roster."""
    return roster.select(
        "*",
        *alias_columns(
            is_active="employment_status = 'Active'",
            band_position_label=band_position_label("compa_ratio"),
        ),
    )
