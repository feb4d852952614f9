"""Size and age of the open requisition backlog, which time-to-fill metrics do not capture."""

from pyspark.sql import DataFrame

from rosterlake.functions.columns import alias_columns
from rosterlake.operators.spells import (
    compute_monthly_totals,
    rebase_deltas,
    compute_spell_deltas,
)
from rosterlake.periods import ReportingCalendar

_DATE_COLUMNS = """requisition_fill_start_date application_date stage_1_interview_date stage_2_interview_date
    offer_extended_date offer_accept_date start_date""".split()


def build_requisition_lifecycles(
    applications: DataFrame, bands_by_title: DataFrame
) -> DataFrame:
    """Return the department, open and end dates and ``is_filled`` flag of each requisition with an open date.

    A filled requisition ends on its first hire's start date. One that was cancelled, or filled without
    a start date, ends on the latest date recorded on any of its applications.
    """
    return (
        applications.filter("requisition_id IS NOT NULL")
        .groupBy("requisition_id")
        .agg(
            *alias_columns(
                job_title="min(job_title)",
                opened_on="min(requisition_fill_start_date)",
                is_filled="count_if(outcome = 'Hired') > 0",
                is_listed_open="count_if(job_status = 'open') > 0",
                first_start="min(start_date) FILTER (WHERE outcome = 'Hired')",
                last_mention=f"max(greatest({', '.join(_DATE_COLUMNS)}))",
            )
        )
        .filter("opened_on IS NOT NULL")
        .join(bands_by_title, "job_title", "left")
        .selectExpr(
            "requisition_id",
            "band.department",
            "opened_on",
            "is_filled",
            """CASE WHEN is_filled OR NOT is_listed_open
                    THEN greatest(coalesce(first_start, last_mention), opened_on) END AS ended_on""",
        )
    )


def compute_monthly_backlog(
    lifecycles: DataFrame, calendar: ReportingCalendar
) -> DataFrame:
    """Count opened, filled, cancelled and open requisitions by department and month, with the average backlog age."""
    # Requisitions opened after the calendar ends are not counted, but their departments still appear in the output.
    opened_by_calendar_end = f"opened_on <= DATE '{calendar.last_day}'"
    spells = lifecycles.selectExpr(
        "*",
        f"least(trunc(opened_on, 'month'), DATE '{calendar.last_month}') AS first_month",
        "trunc(ended_on, 'month') AS last_month",
        f"if({opened_by_calendar_end}, unix_date(opened_on), 0) AS opening_day",
    )
    deltas = compute_spell_deltas(
        spells,
        ["department"],
        levels={"live": opened_by_calendar_end, "live_days": "opening_day"},
        at_start={"opened": opened_by_calendar_end},
        at_end={
            "filled": "is_filled",
            "cancelled": "NOT is_filled",
            "ended_days": "opening_day",
        },
    )
    rebased_deltas = rebase_deltas(deltas, ["department"], calendar.first_month)
    return compute_monthly_totals(rebased_deltas, ["department"], calendar).selectExpr(
        "report_month",
        "department",
        "opened",
        "filled",
        "cancelled",
        "live - filled - cancelled AS still_open",
        """try_divide(still_open * unix_date(last_day(report_month)) - (live_days - ended_days), still_open)
           AS avg_age_days""",
    )
