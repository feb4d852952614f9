"""Monthly metrics from spells: rows that are valid from ``first_month`` to ``last_month``.

Both bounds are inclusive, and a null ``last_month`` marks an open-ended spell. Additive measures
never need a row per spell and month: each spell emits a *delta* when it starts and when it ends, and
a running sum over the aggregated deltas gives the level in every month between.
"""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rosterlake.functions.columns import (
    Expression,
    alias_columns,
    explode_rows,
    sum_columns,
)
from rosterlake.functions.dates import month_boundaries
from rosterlake.operators.execution import compute_task_count
from rosterlake.operators.scaffold import (
    repartition_month_chunks,
    fill_missing_months,
    explode_month_chunks,
    get_measure_columns,
)
from rosterlake.periods import ReportingCalendar

_LEVEL_DELTA_SUFFIX = "_change"
# Number of wide monthly rows that a task can sort in memory when writing its output files.
_TASK_MONTHS = 500_000
_NO_MEASURES: Mapping[str, Expression] = {}


def _generate_months(spans: DataFrame, keep_all: bool = False) -> DataFrame:
    explode = F.explode_outer if keep_all else F.explode
    offsets = F.sequence(F.lit(0), month_boundaries("_from", "_to").cast("int"))
    return (
        spans.withColumn("_offset", explode(F.when(F.expr("_from <= _to"), offsets)))
        .withColumn("report_month", F.add_months("_from", "_offset"))
        .drop("_from", "_to", "_offset")
    )


def _clip_month_bounds(first: date, last: date) -> dict[str, str]:
    return {
        "_from": f"greatest(first_month, DATE '{first}')",
        "_to": f"least(last_month, DATE '{last}')",
    }


def expand_months(
    spells: DataFrame, calendar: ReportingCalendar, keep_all: bool = False
) -> DataFrame:
    """Explode each spell into one row per ``report_month`` that it overlaps in the calendar.

    With ``keep_all``, a spell with no overlap is kept as a single row with a null month.
    """
    bounds = alias_columns(
        **_clip_month_bounds(calendar.first_month, calendar.last_month)
    )
    return _generate_months(spells.select("*", *bounds), keep_all)


def expand_months_for_write(
    spells: DataFrame, calendar: ReportingCalendar, order: Sequence[str] = ()
) -> DataFrame:
    """Expand spells like ``expand_months``, limiting each task to a bounded row count and a few months.

    The file count of a month-partitioned table then scales with data size rather than cluster size.
    Only one row per spell and month chunk is shuffled, never the exploded monthly rows.
    This triggers a count, so materialize ``spells`` first. Rows are distributed by ``order``, then by
    their first column, such as an ID.
    """
    num_tasks = compute_task_count(
        spells.sparkSession, spells.count() * len(calendar.months), _TASK_MONTHS
    )
    start = F.greatest("first_month", "_from")
    end = F.least("last_month", "_to")
    chunks = repartition_month_chunks(
        explode_month_chunks(spells, calendar).filter(start <= end),
        [*order, spells.columns[0]],
        num_tasks,
    )
    return _generate_months(chunks.withColumns({"_from": start, "_to": end}))


def compute_spell_deltas(
    spells: DataFrame,
    dimensions: Sequence[str],
    *,
    levels: Mapping[str, Expression],
    at_start: Mapping[str, Expression] = _NO_MEASURES,
    at_end: Mapping[str, Expression] = _NO_MEASURES,
) -> DataFrame:
    """Aggregate spells into monthly deltas for each segment. Measures are integers or decimals.

    ``levels`` apply to every month of a spell and are returned as ``<name>_change``; ``at_start`` and
    ``at_end`` apply only to its first and last month. Deltas are additive, so those of updated
    spells can later be retracted and reapplied.
    """
    zero_measures = dict.fromkeys(
        [*(name + _LEVEL_DELTA_SUFFIX for name in levels), *at_start, *at_end], "0L"
    )
    deltas_by_month = {
        "first_month": {name + _LEVEL_DELTA_SUFFIX: name for name in levels}
        | {name: name for name in at_start},
        "last_month": {name: name for name in at_end},
        "add_months(last_month, 1)": {
            name + _LEVEL_DELTA_SUFFIX: f"-{name}" for name in levels
        },
    }
    delta_rows = explode_rows(
        *(
            {"report_month": month, **zero_measures, **deltas}
            for month, deltas in deltas_by_month.items()
            if deltas
        )
    )
    spell_columns = (*dimensions, "first_month", "last_month")
    spell_measures = spells.select(
        *spell_columns, *alias_columns(**levels, **at_start, **at_end)
    )
    cast_exprs = {
        name: name if "decimal" in dtype else f"bigint({name})"
        for name, dtype in spell_measures.drop(*spell_columns).dtypes
    }
    return (
        spell_measures.select(
            *spell_columns,
            *alias_columns(
                **{name: f"coalesce({expr}, 0)" for name, expr in cast_exprs.items()}
            ),
        )
        .select(*dimensions, delta_rows)
        .filter("report_month IS NOT NULL")
        .groupBy("report_month", *dimensions)
        .agg(*sum_columns(zero_measures))
    )


def rebase_deltas(
    deltas: DataFrame, dimensions: Sequence[str], month: date
) -> DataFrame:
    """Rebase deltas to start at ``month``, rolling earlier level changes into its opening balance."""
    measures = {
        name: (
            f"sum({name})"
            if name.endswith(_LEVEL_DELTA_SUFFIX)
            else f"sum(if(report_month < DATE '{month}', 0, {name}))"
        )
        for name in get_measure_columns(deltas, dimensions)
    }
    rebased_month = F.greatest("report_month", F.lit(month)).alias("report_month")
    return deltas.groupBy(rebased_month, *dimensions).agg(*alias_columns(**measures))


def compute_monthly_totals(
    deltas: DataFrame, dimensions: Sequence[str], calendar: ReportingCalendar
) -> DataFrame:
    """Compute totals from ``deltas`` for every month and every segment seen by the calendar's end.

    Deltas must not predate the calendar: clip spells to its first month beforehand.
    """
    measures = get_measure_columns(deltas, dimensions)
    cumulative_window = (
        Window.partitionBy(*dimensions)
        .orderBy("report_month")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    total_exprs = [
        (
            F.sum(name)
            .over(cumulative_window)
            .alias(name.removesuffix(_LEVEL_DELTA_SUFFIX))
            if name.endswith(_LEVEL_DELTA_SUFFIX)
            else name
        )
        for name in measures
    ]
    return (
        fill_missing_months(deltas.filter(calendar.covers()), dimensions, calendar)
        .fillna(0, measures)
        .select("report_month", *dimensions, *total_exprs)
    )


def compute_sparse_monthly_totals(
    deltas: DataFrame, dimensions: Sequence[str], calendar: ReportingCalendar, by: str
) -> DataFrame:
    """Compute levels from ``deltas`` only for months in which the level ``by`` is positive.

    Use this when segment cardinality is too high for a dense monthly grid. A segment seen by the
    calendar's end but never positive gets rows with a null month. Decimal levels are cast to double.
    """
    month_window = Window.partitionBy(*dimensions).orderBy("report_month")
    cumulative_window = month_window.rowsBetween(Window.unboundedPreceding, 0)
    levels = {
        name.removesuffix(_LEVEL_DELTA_SUFFIX): F.sum(name)
        .over(cumulative_window)
        .cast("double" if "decimal" in dtype else dtype)
        for name, dtype in deltas.dtypes
        if name.endswith(_LEVEL_DELTA_SUFFIX)
    }
    exclusive_end = F.when(
        levels[by] > 0, F.lead("report_month").over(month_window)
    ).otherwise(F.col("report_month"))
    level_intervals = deltas.filter(
        F.col("report_month") <= calendar.last_month
    ).select(
        *dimensions,
        *alias_columns(
            **levels,
            first_month="report_month",
            last_month=F.add_months(exclusive_end, -1),
        ),
    )
    return expand_months(level_intervals, calendar, keep_all=True).drop(
        "first_month", "last_month"
    )
