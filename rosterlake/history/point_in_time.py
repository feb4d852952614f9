"""Point-in-time job, pay and rating attributes for each employee month."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterlake.history.versions import JOB_ATTRIBUTES
from rosterlake.models.employees import SNAPSHOT_ORDER, with_pay_band
from rosterlake.models.roster import employee_months
from rosterlake.operators.asof import event_as_of, build_timelines
from rosterlake.periods import ReportingCalendar

JOB_STATE_COLUMNS = ["employee_id", "report_month", "effective_date", *JOB_ATTRIBUTES]
PAY_COLUMNS = "employee_id report_month snapshot_date salary compa_ratio review_cycle rating".split()

# End date (MM-DD) of each regular review cycle.
_CYCLE_END_DATES = {"Mid-Year Review Cycle": "06-30", "Year-End Review Cycle": "12-31"}


def build_job_timelines(
    job_events: DataFrame, calendar: ReportingCalendar
) -> DataFrame:
    """Collect each employee's job events into a ``jobs`` array, keeping the last loaded event per day."""
    new_value_columns = [f"new_{name}" for name in JOB_ATTRIBUTES]
    return build_timelines(
        job_events,
        "employee_id",
        name="jobs",
        since="effective_date",
        order=["effective_date", "loaded_at", *new_value_columns],
        values=["effective_date", *new_value_columns],
        calendar=calendar,
    )


def build_job_states(
    spells: DataFrame, job_events: DataFrame, calendar: ReportingCalendar
) -> DataFrame:
    """Return employee months with job attributes as of month end, or the termination date if earlier.

    Attributes missing from the job history fall back to their current values. ``current_department``
    holds the current department, and ``prior_department`` the department as of the previous month end.
    """
    job_timelines = build_job_timelines(job_events, calendar)
    monthly_df = employee_months(
        spells.join(job_timelines, "employee_id", "left"), calendar
    ).withColumns(
        {
            "job": event_as_of(
                "jobs", "least(last_day(report_month), termination_date)"
            ),
            "prior_job": event_as_of("jobs", "date_sub(report_month, 1)"),
        }
    )
    return monthly_df.withColumns(
        {
            "effective_date": F.col("job.effective_date"),
            "current_department": F.col("department"),
            "prior_department": F.coalesce("prior_job.new_department", "department"),
            **{name: F.coalesce(f"job.new_{name}", name) for name in JOB_ATTRIBUTES},
        }
    ).drop("jobs", "job", "prior_job")


def _cycle_end_date(cycle_column: str) -> Column:
    cycle_name = F.col(cycle_column)
    end_dates = [
        F.when(
            cycle_name.rlike(rf"^[0-9]{{4}} {cycle}\z"),
            F.concat(cycle_name.substr(1, 4), F.lit(f"-{month_day}")),
        )
        for cycle, month_day in _CYCLE_END_DATES.items()
    ]
    return F.coalesce(*end_dates).try_cast("date")


def build_rating_timelines(
    ratings: DataFrame, calendar: ReportingCalendar
) -> DataFrame:
    """Collect each employee's non-null ratings into a ``reviews`` array, effective from the cycle end date."""
    return build_timelines(
        ratings.filter("overall_rating_numeric IS NOT NULL"),
        "employee_id",
        name="reviews",
        since=_cycle_end_date("cycle_name"),
        order=["cycle_name", "loaded_at", "overall_rating_numeric"],
        values=["cycle_name", "overall_rating_numeric"],
        calendar=calendar,
    )


def with_pay_histories(
    spells: DataFrame,
    snapshots: DataFrame,
    ratings: DataFrame,
    calendar: ReportingCalendar,
) -> DataFrame:
    """Add each employee's ``pay`` and ``reviews`` timelines for as-of lookups in ``with_point_in_time_pay``."""
    pay_timelines = build_timelines(
        snapshots,
        "employee_id",
        name="pay",
        # Lookups are always as of month end, so keep only the last daily snapshot of each month.
        since="last_day(report_date)",
        order=SNAPSHOT_ORDER,
        values=["report_date", "salary", "job_title", "employee_zone"],
        calendar=calendar,
    )
    return spells.join(pay_timelines, "employee_id", "left").join(
        build_rating_timelines(ratings, calendar), "employee_id", "left"
    )


def with_point_in_time_pay(
    monthly_df: DataFrame, bands_by_title: DataFrame
) -> DataFrame:
    """Add the salary, band, compa-ratio and ``rating`` as of month end to each employee month."""
    month_end = "last_day(report_month)"
    as_of_df = monthly_df.withColumns(
        {
            "pay": event_as_of("pay", month_end),
            "review": event_as_of("reviews", month_end),
        }
    )
    field_paths = {
        "snapshot_date": "pay.report_date",
        **{name: f"pay.{name}" for name in ("salary", "job_title", "employee_zone")},
        "review_cycle": "review.cycle_name",
        "rating": "review.overall_rating_numeric",
    }
    return with_pay_band(
        as_of_df.withColumns({name: F.col(path) for name, path in field_paths.items()}),
        bands_by_title,
    )
