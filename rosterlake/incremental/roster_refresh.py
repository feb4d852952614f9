"""Incremental refresh of the roster mart: add new months for all employees and restate changed employees.

Only the affected month partitions are rewritten. Within them, rows for unchanged employees are copied
to the new files without a shuffle.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlake.incremental.refresh import Refresh, State, refreshing
from rosterlake.incremental.state import differing, materialize_distinct_values, only
from rosterlake.models import employees, roster
from rosterlake.models.catalog import PARTITIONING
from rosterlake.operators.execution import (
    materialize,
    session_settings,
    run_concurrently,
)
from rosterlake.operators.relational import union_all
from rosterlake.operators.screen import KeyBloomFilter
from rosterlake.operators.spells import expand_months
from rosterlake.periods import ReportingCalendar
from rosterlake.sources.keyed import upsert
from rosterlake.sources.raw import RawTables
from rosterlake.sources.store import TableStore

# Keep input splits small: each task sorts the copied rows on write, where they take ten times their on-disk size.
_SMALL_SPLIT_CONF = {"spark.sql.files.maxPartitionBytes": "16m"}


def _merge_batch(refresh: Refresh) -> DataFrame | None:
    """Merge the batch and return the IDs of employees whose profile may have changed, or None for a full refresh."""
    merge_tasks = (
        refresh.merge_spells,
        refresh.merge_ratings,
        refresh.merge_holders,
        refresh.merge_hires,
        refresh.merge_bands,
    )
    spells, ratings, holders, hires, titles = run_concurrently(
        refresh.batch.spark, *merge_tasks
    )
    if refresh.before is None:
        return None
    return materialize_distinct_values(
        "employee_id",
        spells,
        ratings,
        holders,
        only(refresh.now.read("holders"), hires, "requisition_id"),
        only(refresh.now.read("spells"), titles, "job_title"),
        refresh.joiners(),
    )


def _build_profiles(state: State, employee_ids: DataFrame | None) -> DataFrame:
    roster_spells = roster.on_roster(
        state.read("spells", employee_ids).drop(*employees.SNAPSHOT_ORDER),
        state.calendar,
    )
    rated_spells = roster.with_rating(
        roster_spells, employees.get_latest_ratings(state.read("ratings", employee_ids))
    )
    return roster.profiles(
        rated_spells, state.hire_sources(employee_ids), state.read("bands")
    )


def _record_latest_month(refresh: Refresh) -> date:
    calendar = refresh.now.calendar
    latest_month = (
        roster.latest_month(refresh.now.read("profiles"), calendar).first()[0]
        or calendar.last_month
    )
    refresh.notes["latest_month"] = str(latest_month)
    return latest_month


def _overwrite_mart(refresh: Refresh) -> None:
    profiles = refresh.tables.replace_keyed(
        refresh.now.name("profiles"),
        _build_profiles(refresh.now, None),
        ["employee_id"],
    )
    roster_df = roster.monthly_roster(
        profiles, refresh.now.calendar, _record_latest_month(refresh)
    )
    refresh.tables.replace(
        refresh.table, roster.mart(roster_df), PARTITIONING[refresh.table]
    )


def _restate_changed_employees(refresh: Refresh, affected_ids: DataFrame) -> None:
    calendar = refresh.now.calendar
    previous_latest_month = date.fromisoformat(refresh.notes["latest_month"])
    profiles_table = refresh.now.name("profiles")
    profiles = upsert(
        refresh.tables,
        profiles_table,
        ["employee_id"],
        _build_profiles(refresh.now, affected_ids),
        removed=affected_ids,
    )
    latest_month = _record_latest_month(refresh)
    profile_diff = differing(profiles, refresh.before.read("profiles", affected_ids))
    changed_spells = materialize(
        profile_diff.select("employee_id", "first_month", "last_month")
    )
    restated_months = {
        month
        for (month,) in expand_months(changed_spells, calendar)
        .select("report_month")
        .distinct()
        .collect()
    }
    # Bloom filter false positives are harmless: their stored profiles reproduce their existing rows.
    bloom_filter = KeyBloomFilter(changed_spells.select("employee_id"))
    all_profiles = refresh.now.read("profiles")
    recomputed_dfs = [
        roster.monthly_roster(
            bloom_filter.passed(all_profiles, "employee_id"), calendar, latest_month
        )
    ]
    reflagged_months = set()
    if latest_month != previous_latest_month:
        # Unchanged employees only need the new months added and the latest-month flag updated.
        recent_calendar = calendar.since(min(latest_month, previous_latest_month))
        recomputed_dfs.append(
            roster.monthly_roster(
                bloom_filter.stopped(all_profiles, "employee_id"),
                recent_calendar,
                latest_month,
            )
        )
        reflagged_months = set(recent_calendar.months)
    affected_months = sorted(restated_months | reflagged_months)
    unchanged_df = bloom_filter.stopped(
        refresh.stored_months(restated_months - reflagged_months), "employee_id"
    )
    updated_df = roster.mart(union_all(recomputed_dfs)).filter(
        F.col("report_month").isin(affected_months)
    )
    with session_settings(refresh.batch.spark, _SMALL_SPLIT_CONF):
        refresh.replace_months(affected_months, unchanged_df.unionByName(updated_df))


def refresh_roster(
    batch: RawTables, store: TableStore, calendar: ReportingCalendar
) -> None:
    """Apply a batch of newly loaded rows to the stored roster mart, and extend it to cover ``calendar``."""
    with refreshing(store, "roster_mart", batch, calendar) as refresh:
        affected_ids = _merge_batch(refresh)
        if affected_ids is None:
            _overwrite_mart(refresh)
        else:
            _restate_changed_employees(refresh, affected_ids)
