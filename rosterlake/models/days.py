"""The daily date spine."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlake.functions.columns import alias_columns
from rosterlake.functions.dates import month_of, quarter_label
from rosterlake.periods import ReportingCalendar


def last_load_date(raw_table: DataFrame) -> Column:
    """Return a table's latest load date. Unlike the system clock, this gives a reproducible run date."""
    return raw_table.agg(F.max("loaded_at").cast("date")).scalar()


def calendar_days(
    spark: SparkSession, calendar: ReportingCalendar, run_date: date | Column
) -> DataFrame:
    """Return one row per day. ``flag_latest_month`` marks the last month that ended before ``run_date``."""
    day_count = (calendar.last_day - calendar.first_month).days + 1
    days = spark.range(day_count, numPartitions=1).selectExpr(
        f"date_add(DATE '{calendar.first_month}', int(id)) AS calendar_date"
    )
    last_closed_month = F.add_months(month_of(F.lit(run_date)), -1)
    return days.select(
        "calendar_date",
        *alias_columns(
            report_month=month_of("calendar_date"),
            report_quarter=quarter_label("calendar_date"),
            report_year="bigint(year(calendar_date))",
            is_month_end="calendar_date = last_day(calendar_date)",
            is_quarter_end="calendar_date = last_day(calendar_date) AND month(calendar_date) % 3 = 0",
            flag_latest_month=month_of("calendar_date").eqNullSafe(last_closed_month),
        ),
    )
