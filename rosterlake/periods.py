"""The warehouse's monthly reporting calendar."""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Maps column prefix to window length in months: trailing twelve months and rolling three months.
TRAILING_WINDOWS = {"ttm": 12, "r3m": 3}


def shift_month(day: date, months: int) -> date:
    """Add ``months`` to ``day`` and return the first day of the resulting month."""
    year, month = divmod(day.year * 12 + day.month - 1 + months, 12)
    return date(year, month + 1, 1)


@dataclass(frozen=True)
class ReportingCalendar:
    """A contiguous, inclusive range of months, each represented by its first day."""

    first_month: date
    last_month: date

    def __post_init__(self) -> None:
        if self.first_month.day != 1 or self.last_month.day != 1:
            raise ValueError("a reporting month is named by its first day")
        if self.first_month > self.last_month:
            raise ValueError("the calendar ends before it starts")

    def __str__(self) -> str:
        return f"{self.first_month} to {self.last_month}"

    @classmethod
    def parse(cls, text: str) -> "ReportingCalendar":
        """Parse a calendar from its ``str`` representation."""
        return cls(*map(date.fromisoformat, text.split(" to ")))

    @property
    def months(self) -> list[date]:
        """All months in chronological order."""
        first, last = self.first_month, self.last_month
        num_months = (last.year - first.year) * 12 + last.month - first.month + 1
        return [shift_month(first, offset) for offset in range(num_months)]

    @property
    def last_day(self) -> date:
        """The last day of the last month."""
        return shift_month(self.last_month, 1) - timedelta(days=1)

    def since(self, month: date) -> "ReportingCalendar":
        """Return the part of this calendar from ``month`` onwards."""
        return ReportingCalendar(max(month, self.first_month), self.last_month)

    def last(self, months: int) -> "ReportingCalendar":
        """Return the last ``months`` months of this calendar, or the whole calendar if it is shorter."""
        return self.since(shift_month(self.last_month, 1 - months))

    def month_array(self) -> Column:
        """Return all months as a constant array of dates."""
        return F.expr(
            f"sequence(DATE '{self.first_month}', DATE '{self.last_month}', INTERVAL 1 MONTH)"
        )

    def covers(self, month_column: str = "report_month") -> Column:
        """Return a predicate that checks whether ``month_column`` falls within the calendar."""
        return F.col(month_column).between(self.first_month, self.last_month)


DEFAULT_CALENDAR = ReportingCalendar(date(2021, 1, 1), date(2026, 3, 1))
CALENDAR_CONF_KEY = "spark.rosterlake.calendar"


def get_session_calendar(spark: SparkSession) -> ReportingCalendar:
    """Return the calendar from the session config, e.g. '2022-01-01 to 2026-09-01', or the default if unset."""
    return ReportingCalendar.parse(
        spark.conf.get(CALENDAR_CONF_KEY, str(DEFAULT_CALENDAR))
    )
