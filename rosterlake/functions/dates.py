"""Month arithmetic on date columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from rosterlake.functions.columns import Expression, as_column


def month_of(date_col: Expression) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(as_column(date_col), "month")


def month_number(date_col: Expression) -> Column:
    """Return a sequential month index for a date: ``year * 12 + month``."""
    date_col = as_column(date_col)
    return (F.year(date_col) * 12 + F.month(date_col)).cast("bigint")


def month_boundaries(start: Expression, end: Expression) -> Column:
    """Count the month boundaries crossed from ``start`` to ``end``: 31 January to 1 February is 1."""
    return month_number(end) - month_number(start)


def quarter_label(date_col: Expression) -> Column:
    """Format a date as a quarter label, such as ``2024 Q3``."""
    date_col = as_column(date_col)
    return F.concat(F.year(date_col), F.lit(" Q"), F.quarter(date_col))
