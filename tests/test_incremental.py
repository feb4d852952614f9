"""Test that incremental jobs match a full build regardless of how the input is batched."""

from collections.abc import Callable
from datetime import date, datetime

import pytest
from rosterlake.incremental import history_merge
from rosterlake.incremental.schedule import JOBS
from rosterlake.models.catalog import Models
from rosterlake.operators.execution import map_concurrently
from rosterlake.periods import DEFAULT_CALENDAR, ReportingCalendar
from rosterlake.sources.raw import RawTables
from rosterlake.sources.store import TableStore
from tests.builders import (
    make_application,
    band,
    make_employee,
    make_raw_tables,
    values,
)
from tests.comparison import assert_same_rows

MARTS = [
    "roster_mart",
    "attrition_mart",
    "workforce_mart",
    "compensation_mart",
    "recruiting_mart",
]
APRIL = date(2026, 4, 1)


def _make_calendar_until(year: int, month: int) -> ReportingCalendar:
    return ReportingCalendar(DEFAULT_CALENDAR.first_month, date(year, month, 1))


@pytest.fixture
def for_each_mart(spark, tmp_path):
    """Return a helper that runs a check on all five marts concurrently, each with its own store."""

    def run(check: Callable[[str, TableStore], None]) -> None:
        map_concurrently(
            spark,
            lambda table: check(table, TableStore(spark, str(tmp_path / table))),
            MARTS,
        )

    return run


@pytest.fixture(scope="module")
def quiet_company(spark):
    """Return raw tables whose second batch has one transfer, one unchanged re-export and a new month."""
    first_batch = {"report_date": "2/28/2026", "loaded_at": datetime(2026, 3, 2)}
    hired = {
        "outcome": "Hired",
        "loaded_at": datetime(2026, 3, 2),
        "candidate_offer_accept_date": "5/1/2025",
    }
    return make_raw_tables(
        spark,
        raw_employees=[
            make_employee(
                "same", requisition_id="R1", sub_department="Still", **first_batch
            ),
            make_employee("same", requisition_id="R1", sub_department="Still"),
            make_employee(
                "mover", requisition_id="R2", sub_department="Old", **first_batch
            ),
            make_employee("mover", requisition_id="R2", sub_department="New"),
            make_employee(
                "leaver",
                sub_department="Still",
                termination_date="6/1/2025",
                **first_batch,
            ),
            make_employee(
                "joiner",
                requisition_id="R3",
                sub_department="Next",
                hire_date="3/2/2026",
                **first_batch,
            ),
        ],
        raw_offers_hires=[
            make_application("C1", "R1", candidate_start_date="6/1/2025", **hired),
            make_application("C2", "R2", candidate_start_date="6/1/2025", **hired),
            make_application("C3", "R3", candidate_start_date="3/2/2026", **hired),
        ],
        raw_comp_bands=[band("Maker", "B1", "$100,000")],
    )


def test_refresh_writes_only_changed_partitions_and_is_idempotent(
    spark, quiet_company, for_each_mart
):
    termination = {"termination_date": "1/20/2026", "loaded_at": datetime(2026, 5, 1)}
    late_record = make_employee(
        "same", requisition_id="R1", sub_department="Still", **termination
    )
    correction = make_raw_tables(
        spark,
        raw_employees=[late_record],
        raw_comp_bands=[band("Maker", "B1", "$100,000")],
    )
    all_employees_df = quiet_company["raw_employees"].union(correction["raw_employees"])
    full_build = Models(
        quiet_company.replacing("raw_employees", all_employees_df), shared=True
    )

    def check(table: str, store: TableStore) -> None:
        def refresh_and_get_written_months(batch: RawTables) -> list[str]:
            old_partitions = store.current().folders(table)
            JOBS[table](batch, store, DEFAULT_CALENDAR)
            return [
                path[-10:-3]
                for path in store.current().folders(table)
                if path not in old_partitions
            ]

        def get_cell_paths_before_2026() -> list[str]:
            periods = {
                f"{month:%Y%m}" for month in _make_calendar_until(2025, 12).months
            }
            return (
                []
                if table == "roster_mart"
                else store.current().folders(f"{table}__cells", periods)
            )

        JOBS[table](
            quiet_company.loaded(before=APRIL), store, _make_calendar_until(2026, 2)
        )
        assert (
            len(refresh_and_get_written_months(quiet_company.loaded(since=APRIL))) == 63
        )
        expected_months = (
            [] if table == "recruiting_mart" else ["2026-01", "2026-02", "2026-03"]
        )
        old_cell_paths = get_cell_paths_before_2026()
        # Every roster row for an employee includes the termination date, so earlier months are rewritten too.
        assert (
            refresh_and_get_written_months(correction)[
                -3 if table == "roster_mart" else 0 :
            ]
            == expected_months
        )
        assert get_cell_paths_before_2026() == old_cell_paths and (
            old_cell_paths or table == "roster_mart"
        )
        assert refresh_and_get_written_months(correction) == []
        assert_same_rows(store.read(table), getattr(full_build, table))

    for_each_mart(check)


def test_table_overwritten_by_another_job_is_rebuilt_from_state(
    quiet_company, for_each_mart
):
    def check(table: str, store: TableStore) -> None:
        JOBS[table](quiet_company.loaded(before=APRIL), store, DEFAULT_CALENDAR)
        store.publish(table, store.read(table).limit(1))
        JOBS[table](quiet_company.loaded(since=APRIL), store, DEFAULT_CALENDAR)
        assert_same_rows(store.read(table), getattr(Models(quiet_company), table))
        with pytest.raises(ValueError, match="only add later months"):
            JOBS[table](quiet_company, store, _make_calendar_until(2025, 1))

    for_each_mart(check)


def test_late_arriving_snapshot_splits_version_and_correction_merges_it_back(
    spark, store
):
    def merge(*rows):
        history_merge.merge_snapshots(
            make_raw_tables(spark, raw_employees=list(rows))["raw_employees"], store
        )
        return values(
            store.read(history_merge.TABLE), "version_no", "valid_from", "salary"
        )

    january = date(2026, 1, 31)
    february = date(2026, 2, 28)
    march = date(2026, 3, 31)
    merge(
        make_employee("ann", report_date="1/31/2026", loaded_at=datetime(2026, 2, 2)),
        make_employee("ann"),
    )
    late_snapshot = make_employee(
        "ann", report_date="2/28/2026", salary=5, loaded_at=datetime(2026, 5, 1)
    )
    assert merge(late_snapshot) == [
        (1, january, 100_000),
        (2, february, 5),
        (3, march, 100_000),
    ]
    assert merge(
        {**late_snapshot, "salary": 100_000, "loaded_at": datetime(2026, 6, 1)}
    ) == [(1, january, 100_000)]
