"""Scheduled runs of the incremental jobs, each processing the rows loaded since its last watermark."""

from collections.abc import Callable
from datetime import date

from rosterlake.incremental import candidate_merge, history_merge, segment_marts
from rosterlake.incremental.roster_refresh import refresh_roster
from rosterlake.periods import ReportingCalendar
from rosterlake.sources.raw import RawTables
from rosterlake.sources.store import TableStore


def _merge_history(
    batch: RawTables, store: TableStore, _calendar: ReportingCalendar
) -> None:
    history_merge.merge_snapshots(batch["raw_employees"], store)


def _merge_applications(
    batch: RawTables, store: TableStore, _calendar: ReportingCalendar
) -> None:
    candidate_merge.merge_export(batch["raw_offers_hires"], store)
    candidate_merge.merge_change_files(batch["raw_ats_lines"], store)


# Maps each table name to the job that maintains it.
JOBS: dict[str, Callable[[RawTables, TableStore, ReportingCalendar], None]] = {
    "roster_mart": refresh_roster,
    "attrition_mart": segment_marts.refresh_attrition,
    "workforce_mart": segment_marts.refresh_workforce,
    "compensation_mart": segment_marts.refresh_compensation,
    "recruiting_mart": segment_marts.refresh_recruiting,
    history_merge.TABLE: _merge_history,
    candidate_merge.TABLE: _merge_applications,
}


def run_incremental_refresh(
    table: str,
    raw_tables: RawTables,
    store: TableStore,
    calendar: ReportingCalendar,
    loaded_before: date,
) -> None:
    """Refresh ``table`` with the rows loaded from its last watermark up to ``loaded_before`` (exclusive).

    The new watermark and the location of ``raw_tables`` are committed after the job. If the run fails
    in between, the next run replays the batch, which is safe because the jobs are idempotent.
    """
    watermark_key = f"{table}__loaded_before"
    watermark = store.current().notes.get(watermark_key)
    JOBS[table](
        raw_tables.loaded(
            date.fromisoformat(watermark) if watermark else None, loaded_before
        ),
        store,
        calendar,
    )
    with store.transaction() as tables:
        tables.notes[watermark_key] = str(loaded_before)
        raw_tables.record_in(tables)
