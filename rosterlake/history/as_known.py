"""Bitemporal employee history: when each version was valid, and when it was known to the warehouse.

A *fact* is a version's validity dates and tracked values. Snapshots can arrive late or be corrected, so a fact
is known for a range of days and may reappear later. Rebuilding the history for every day would process
snapshots x loads rows. Instead, the majority of snapshots, which are unchanged from the previous one, are
dropped first. The history is then rebuilt from the remaining snapshots, and only for their load dates. After
deduplication there is a single shuffle, by employee.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterlake.functions.columns import alias_columns, explode_rows
from rosterlake.history.versions import SNAPSHOT_KEY, TRACKED_COLUMNS
from rosterlake.operators.execution import prevent_filter_pushdown, compute_task_count
from rosterlake.operators.relational import latest_per_key
from rosterlake.operators.spells import compute_monthly_totals, compute_spell_deltas
from rosterlake.periods import ReportingCalendar

TABLE = "employee_history_as_known"

# Target snapshots per task. Each task sorts its rows several times and holds all the sort buffers at once.
_TASK_SNAPSHOTS = 250_000


def _drop_rows_where(rows: DataFrame, condition: Column) -> DataFrame:
    return (
        rows.withColumn("is_idle", condition)
        .filter("is_idle IS NOT TRUE")
        .drop("is_idle")
    )


def _get_version_candidates(snapshots: DataFrame, tasks: int | None) -> DataFrame:
    """Return the snapshots that may start a version, each known from its load date until a correction supersedes it."""
    valid_snapshots = prevent_filter_pushdown(snapshots, "report_date").dropna(
        subset=SNAPSHOT_KEY
    )
    loads = valid_snapshots.select(
        *SNAPSHOT_KEY,
        "loaded_at",
        *alias_columns(known_from="date(loaded_at)", state=F.struct(*TRACKED_COLUMNS)),
    )
    latest_daily_loads = latest_per_key(
        loads, [*SNAPSHOT_KEY, "known_from"], ["loaded_at"]
    ).drop("loaded_at")
    if tasks:
        latest_daily_loads = latest_daily_loads.repartition(tasks, "employee_id")

    employee_window = Window.partitionBy("employee_id").orderBy(
        "report_date", "known_from"
    )
    is_unchanged = F.lag("state").over(employee_window) == F.col("state")
    is_correction = F.lag("report_date").over(employee_window) == F.col("report_date")
    is_superseded = F.lead("report_date").over(employee_window) == F.col("report_date")
    known_intervals = _drop_rows_where(
        latest_daily_loads, is_unchanged & is_correction
    ).withColumn(
        "known_to", F.when(is_superseded, F.lead("known_from").over(employee_window))
    )
    # If rows arrived in order, the previous report date's latest row is known on every day that this row is,
    # so an unchanged row is safe to drop.
    arrived_in_order = ~is_correction & (
        F.lag("known_from").over(employee_window) <= F.col("known_from")
    )
    return _drop_rows_where(known_intervals, is_unchanged & arrived_in_order)


def _build_facts_by_load_date(candidates: DataFrame) -> DataFrame:
    """Return each employee's facts as of each of their load dates (``day``), which apply until ``next_day``."""
    load_dates = F.sort_array(
        F.collect_set("known_from").over(Window.partitionBy("employee_id"))
    )
    known_snapshots = (
        candidates.withColumn("days", load_dates)
        .select("*", F.posexplode("days").alias("day_no", "day"))
        .filter("day >= known_from AND (day < known_to OR known_to IS NULL)")
        .selectExpr(
            *SNAPSHOT_KEY, "state", "day_no", "day", "get(days, day_no + 1) AS next_day"
        )
    )
    history_window = Window.partitionBy("employee_id", "day_no").orderBy("report_date")
    version_starts = _drop_rows_where(
        known_snapshots, F.lag("state").over(history_window) == F.col("state")
    )
    return version_starts.withColumns(
        {
            "valid_from": F.col("report_date"),
            "valid_to": F.lead("report_date").over(history_window),
        }
    )


def estimate_num_partitions(snapshots: DataFrame) -> int:
    """Return a partition count that keeps per-task memory bounded as ``snapshots`` grows."""
    return compute_task_count(
        snapshots.sparkSession, snapshots.count(), _TASK_SNAPSHOTS
    )


def build_bitemporal_history(
    snapshots: DataFrame, tasks: int | None = None
) -> DataFrame:
    """Return one row per fact and contiguous date range in which the data loaded so far implied that fact.

    ``known_from`` is inclusive, and ``known_to`` is exclusive, or null if the fact is still known. Facts
    superseded on the day they were loaded are omitted, and duplicate rows have no effect. Set ``tasks`` (the
    partition count) unless ``snapshots`` is small or bucketed by employee.
    """
    fact_columns = ["employee_id", "valid_from", "valid_to", "state"]
    island_id = F.col("day_no") - F.row_number().over(
        Window.partitionBy(*fact_columns).orderBy("day_no")
    )
    return (
        _build_facts_by_load_date(_get_version_candidates(snapshots, tasks))
        .withColumn("run", island_id)
        .groupBy(*fact_columns, "run")
        .agg(*alias_columns(known_from="min(day)", known_to="max_by(next_day, day)"))
        .select(*fact_columns[:-1], "known_from", "known_to", "state.*")
    )


def get_history_as_of(bitemporal_history: DataFrame, day: date) -> DataFrame:
    """Return the change history as of ``day``, equivalent to a rebuild from the rows loaded by the end of that day."""
    version_no = (
        F.row_number()
        .over(Window.partitionBy("employee_id").orderBy("valid_from"))
        .cast("bigint")
    )
    return bitemporal_history.filter(
        (F.col("known_from") <= day)
        & (F.isnull("known_to") | (F.col("known_to") > day))
    ).select(
        "employee_id",
        "valid_from",
        "valid_to",
        *alias_columns(version_no=version_no, is_current="valid_to IS NULL"),
        *TRACKED_COLUMNS,
    )


def compute_headcount_revisions(
    bitemporal_history: DataFrame, calendar: ReportingCalendar, closing_days: int
) -> DataFrame:
    """Compare each department's month-end active headcount as known ``closing_days`` later and as known now.

    The revision indicates how reliable a month's first report is. In either view a fact covers a contiguous
    range of months, so it contributes two deltas to the running totals and is never exploded into months.
    """
    close_month_template = f"trunc(date_sub({{}}, {closing_days}), 'month')"
    valid_range = {
        "first_month": "trunc(valid_from, 'month')",
        "end_month": "trunc(valid_to, 'month')",
    }
    reported_range = {
        "first_month": f"greatest({valid_range['first_month']}, {close_month_template.format('known_from')})",
        "end_month": f"least({valid_range['end_month']}, {close_month_template.format('known_to')})",
    }
    exploded_ranges = explode_rows(
        reported_range | {"first_reported": "true", "known_now": "false"},
        valid_range | {"first_reported": "false", "known_now": "known_to IS NULL"},
    )
    spells = (
        bitemporal_history.filter("employment_status = 'Active'")
        .select("department", exploded_ranges)
        .withColumn(
            "first_month", F.greatest("first_month", F.lit(calendar.first_month))
        )
        .withColumn("last_month", F.add_months("end_month", -1))
        .filter("last_month IS NULL OR first_month <= last_month")
    )
    deltas = compute_spell_deltas(
        spells,
        ["department"],
        levels={name: name for name in ("first_reported", "known_now")},
    )
    return (
        compute_monthly_totals(deltas, ["department"], calendar)
        .filter("first_reported > 0 OR known_now > 0")
        .selectExpr("*", "known_now - first_reported AS revision")
    )
