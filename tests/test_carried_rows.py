"""Test that a roster refresh reuses stored rows without a shuffle and is correct even with a saturated Bloom filter."""

from datetime import date, datetime

import pytest
from rosterlake.incremental.roster_refresh import refresh_roster
from rosterlake.models.catalog import Models
from rosterlake.periods import ReportingCalendar
from rosterlake.sources.store import TableStore
from tests.builders import make_employee, make_raw_tables
from tests.comparison import assert_same_rows

CALENDAR = ReportingCalendar(date(2025, 10, 1), date(2026, 3, 1))
CUTOFF_DATE = date(2026, 5, 1)


@pytest.fixture
def company(spark):
    """Return synthetic raw tables where 2026 hires later change department, with auto-broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    transfer = {"department": "Sell", "loaded_at": datetime(2026, 5, 2)}
    employees = [make_employee(f"old {n}") for n in range(50)]
    employees += [
        make_employee(f"new {n}", hire_date="1/5/2026", **overrides)
        for n in range(20)
        for overrides in ({}, transfer)
    ]
    return make_raw_tables(session, raw_employees=employees)


def test_bloom_filter_false_positives_keep_their_rows(company, tmp_path, monkeypatch):
    monkeypatch.setattr("rosterlake.operators.screen._WORDS", 1)
    store = TableStore(company.spark, str(tmp_path))
    refresh_roster(
        company.loaded(before=CUTOFF_DATE),
        store,
        ReportingCalendar(CALENDAR.first_month, date(2026, 2, 1)),
    )
    partitions_2025 = store.current().folders("roster_mart")[:3]
    refresh_roster(company.loaded(since=CUTOFF_DATE), store, CALENDAR)
    assert_same_rows(store.read("roster_mart"), Models(company, CALENDAR).roster_mart)
    assert store.current().folders("roster_mart")[:3] == partitions_2025
