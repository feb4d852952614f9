"""Trailing and period-over-period metrics for series that are already aggregated by period.

Each series is processed by a single task, which is safe because it has at most one row per period.
Empty ``series_keys`` treat the whole table as one series, such as company-wide totals.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from rosterlake.functions.columns import alias_columns


def trailing_window(series_keys: Sequence[str], length: int) -> WindowSpec:
    """Return a window over the current row and up to ``length - 1`` preceding rows; missing months are skipped."""
    return (
        Window.partitionBy(*series_keys)
        .orderBy("report_month")
        .rowsBetween(1 - length, 0)
    )


def previous_value(column: str, series_keys: Sequence[str], period: str) -> Column:
    """Return ``column`` from the previous row of the series; a null period sorts first."""
    return F.lag(column).over(Window.partitionBy(*series_keys).orderBy(period))


def change(column: str, series_keys: Sequence[str], period: str) -> Column:
    """Return the change in ``column`` since the previous row of the series."""
    return F.col(column) - previous_value(column, series_keys, period)


def explode_trailing_months(df: DataFrame, months: int) -> DataFrame:
    """Replicate each row into every month whose trailing window of ``months`` includes it.

    ``months_ago`` is the offset from the row's original month to its new ``report_month``. Rows
    with a null month are kept once.
    """
    offsets = F.expr(f"explode(sequence(0, if(report_month IS NULL, 0, {months - 1})))")
    return df.withColumn("months_ago", offsets).withColumn(
        "report_month", F.add_months("report_month", "months_ago")
    )


def compute_sparse_trailing_sums(
    df: DataFrame, series_keys: Sequence[str], sum_specs: Mapping[str, tuple[str, int]]
) -> DataFrame:
    """Compute trailing sums for series that have no data in most months.

    ``sum_specs`` maps each output column to its source column and window length in months. Only months
    whose longest window contains an input row are returned, so cost scales with activity, not calendar length.
    """
    max_months = max(months for _, months in sum_specs.values())
    measures = {
        name: f"sum(if(months_ago < {months}, {column}, 0))"
        for name, (column, months) in sum_specs.items()
    }
    return (
        explode_trailing_months(df, max_months)
        .groupBy("report_month", *series_keys)
        .agg(*alias_columns(**measures))
    )
