"""Point-in-time (as-of) lookups of the event in effect for a key on a given date.

Each key's events are collected into a small array and joined to the key's single row. That row can
then be exploded into months and the array searched in place, so the monthly rows are never shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterlake.functions.columns import Expression, as_column
from rosterlake.operators.execution import prevent_filter_pushdown
from rosterlake.operators.relational import latest_per_key
from rosterlake.periods import ReportingCalendar


def build_timelines(
    events: DataFrame,
    key: str,
    *,
    name: str,
    since: Expression,
    order: Sequence[Expression],
    values: Sequence[str],
    calendar: ReportingCalendar,
) -> DataFrame:
    """Return one row per key, with its events' ``values`` sorted by date in the array column ``name``.

    ``since`` is the effective date. Events are deduplicated per date, keeping the greatest by
    ``order``. Dates before the calendar are clamped to its first day and events after it are
    dropped, so each array holds at most one event per calendar day.
    """
    effective_events = (
        prevent_filter_pushdown(events.withColumn("since", as_column(since)), "since")
        .filter(f"since <= DATE '{calendar.last_day}'")
        .withColumn("since", F.greatest("since", F.lit(calendar.first_month)))
    )
    return (
        latest_per_key(effective_events, [key, "since"], order)
        .groupBy(key)
        .agg(F.sort_array(F.collect_list(F.struct("since", *values))).alias(name))
    )


def event_as_of(timeline_col: str, as_of_date: Expression) -> Column:
    """Return the latest event in ``timeline_col`` effective on or before ``as_of_date``, or null if there is none."""
    as_of_date = as_column(as_of_date)
    return F.try_element_at(
        F.filter(timeline_col, lambda event: event["since"] <= as_of_date), F.lit(-1)
    )
