"""Dense segment-by-month grids, so that trend lines and trailing windows have no gaps.

A grid is much larger than its sparse input, so it is generated in place from one row per
segment and is never joined or shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterlake.functions.columns import alias_columns, explode_rows
from rosterlake.functions.dates import month_boundaries, quarter_label
from rosterlake.operators.execution import materialize, repartition_for_fanout
from rosterlake.periods import ReportingCalendar

PERIOD_COLUMNS = (
    "report_month",
    "report_quarter",
    "flag_end_of_quarter",
    "flag_latest_report",
)

_MONTHS_PER_CHUNK = 12


def get_measure_columns(df: DataFrame, dimensions: Sequence[str]) -> list[str]:
    """Return the columns of ``df`` other than ``report_month`` and the dimensions."""
    return [name for name in df.columns if name not in ("report_month", *dimensions)]


def explode_month_chunks(df: DataFrame, calendar: ReportingCalendar) -> DataFrame:
    """Repeat each row for every chunk of calendar months, with inclusive bounds ``_from`` and ``_to``."""
    months = calendar.months
    chunks = [
        months[start : start + _MONTHS_PER_CHUNK]
        for start in range(0, len(months), _MONTHS_PER_CHUNK)
    ]
    return df.select(
        "*",
        explode_rows(
            *(
                {"_from": f"DATE '{chunk[0]}'", "_to": f"DATE '{chunk[-1]}'"}
                for chunk in chunks
            )
        ),
    )


def _chunk_offset_and_length(calendar: ReportingCalendar) -> tuple[Column, Column]:
    """Return a chunk's offset from the start of the calendar and its length, both in months."""
    return (
        month_boundaries(F.lit(calendar.first_month), "_from"),
        month_boundaries("_from", "_to") + 1,
    )


def repartition_month_chunks(
    chunks: DataFrame, keys: Sequence[str], tasks: int
) -> DataFrame:
    """Range-partition the output of ``explode_month_chunks`` evenly by chunk and ``keys``.

    Each task gets a few chunks or a key range within one, so it writes few files regardless of the task count.
    Sorting clusters rows by their leading keys, so a file stores those values once, whatever their cardinality.
    """
    return chunks.repartitionByRange(tasks, "_from", *keys).sortWithinPartitions(*keys)


def build_month_grid(segments: DataFrame, calendar: ReportingCalendar) -> DataFrame:
    """Return one row per segment and calendar month. ``segments`` must be distinct."""
    dimensions = segments.columns
    return (
        repartition_for_fanout(segments)
        .withColumn("report_month", F.explode(calendar.month_array()))
        .select(
            "report_month",
            *alias_columns(report_quarter=quarter_label("report_month")),
            *dimensions,
        )
    )


def _collect_cells_by_segment(
    cells: DataFrame, dimensions: Sequence[str], calendar: ReportingCalendar
) -> DataFrame:
    cell = F.when(
        calendar.covers(),
        F.struct("report_month", *get_measure_columns(cells, dimensions)),
    )
    return cells.groupBy(*dimensions).agg(F.collect_list(cell).alias("cell"))


def _densify_segments(
    segments: DataFrame,
    dimensions: Sequence[str],
    measures: Sequence[str],
    expected_months: Column,
) -> DataFrame:
    existing_months = F.col("cell.report_month")
    months = F.concat(existing_months, F.array_except(expected_months, existing_months))
    # Missing months come last, where arrays_zip pads the shorter cell array with nulls.
    exploded = segments.select(
        *dimensions, F.inline(F.arrays_zip(months.alias("report_month"), "cell"))
    )
    return exploded.select(
        "report_month", *dimensions, *(f"cell.{name}" for name in measures)
    )


def fill_missing_months(
    cells: DataFrame, dimensions: Sequence[str], calendar: ReportingCalendar
) -> DataFrame:
    """Add a row with null measures for every calendar month missing from a segment.

    ``cells`` must be aggregated by segment and month, so that each segment's array is bounded by the
    calendar length. Rows whose month is null or outside the calendar are dropped, but their segments
    still appear in the grid. For a large grid, call ``repartition_for_fanout`` on the dimensions first.
    """
    segments = _collect_cells_by_segment(cells, dimensions, calendar)
    return _densify_segments(
        segments,
        dimensions,
        get_measure_columns(cells, dimensions),
        calendar.month_array(),
    )


def fill_missing_months_for_write(
    cells: DataFrame, dimensions: Sequence[str], calendar: ReportingCalendar, tasks: int
) -> DataFrame:
    """Fill gaps like ``fill_missing_months``, in ``tasks`` partitions that each generate only a few months.

    Only one row per segment and month chunk is shuffled, never the monthly rows. Segments are
    range-partitioned in ``dimensions`` order, so list the highest-cardinality dimensions first.
    """
    # Materialize because range partitioning samples its input in a separate pass.
    segments = materialize(_collect_cells_by_segment(cells, dimensions, calendar))
    chunk_cells = F.filter(
        "cell", lambda cell: cell["report_month"].between(F.col("_from"), F.col("_to"))
    )
    chunks = explode_month_chunks(segments, calendar).withColumn("cell", chunk_cells)
    offset, length = _chunk_offset_and_length(calendar)
    months = F.slice(
        calendar.month_array(), (offset + 1).cast("int"), length.cast("int")
    )
    return _densify_segments(
        repartition_month_chunks(chunks, dimensions, tasks),
        dimensions,
        get_measure_columns(cells, dimensions),
        months,
    )


def with_period_columns(df: DataFrame, calendar: ReportingCalendar) -> DataFrame:
    """Add the quarter label and the two dashboard filter flags after ``report_month``."""
    is_latest = f"report_month = DATE '{calendar.last_month}'"
    return df.select(
        "report_month",
        *alias_columns(
            report_quarter=quarter_label("report_month"),
            flag_end_of_quarter=f"month(report_month) % 3 = 0 OR {is_latest}",
            flag_latest_report=is_latest,
        ),
        *(name for name in df.columns if name not in PERIOD_COLUMNS),
    )
