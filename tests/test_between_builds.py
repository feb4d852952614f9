"""Tests for the recurring dashboard job and the data quality checks that compare builds."""

from datetime import date

import pytest

from rosterlake.models.catalog import MARTS
from rosterlake.periods import ReportingCalendar
from rosterlake.quality import builds
from rosterlake.sources.store import TableStore
from tests.builders import make_df, values

JANUARY, FEBRUARY, MARCH, APRIL = (date(2026, month, 1) for month in (1, 2, 3, 4))


def _set_stored_calendar(store: TableStore, last_month: date) -> None:
    with store.transaction() as txn:
        txn.notes["calendar"] = str(ReportingCalendar(JANUARY, last_month))


def test_row_count_check_fails_for_halved_mart_and_passes_at_threshold(spark, store):
    def publish_and_check(row_counts: list[int]) -> list[tuple]:
        with store.transaction() as txn:
            for name, row_count in zip(sorted(MARTS), row_counts):
                txn.replace(name, spark.range(row_count, numPartitions=1))
        return [row[1:] for row in values(builds.assert_row_counts(store))]

    assert [row[-1] for row in publish_and_check([100] * 6 + [0, 0])] == [
        "pass"
    ] * 6 + ["empty"] * 2
    expected = [
        (100, 50, -50, -0.5, "shrank"),
        (100, 95, -5, -0.05, "pass"),
        (100, 105, 5, 0.05, "pass"),
        (100, 106, 6, 0.06, "grew"),
        (100, 100, 0, 0.0, "pass"),
        (100, 0, -100, -1.0, "empty"),
        (0, 1, 1, None, "grew"),
        (0, 0, 0, None, "empty"),
    ]
    assert publish_and_check([50, 95, 105, 106, 100, 0, 1, 0]) == expected
    assert publish_and_check([]) == expected
    assert store.read(builds.ROW_COUNT_ASSERTIONS).count() == 16


def test_restated_rows_are_counted_by_month_and_listed(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(builds, "COMPARED_MARTS", {"mart": ["team"]})
    published, candidate, output = (
        TableStore(spark, str(tmp_path / name)) for name in "abc"
    )
    schema = "report_month date, team string, size long, rate double, flag_latest_report boolean"
    before = [
        (JANUARY, None, 1, 0.5),
        (JANUARY, "a", 1, None),
        (JANUARY, "b", 1, 1.0),
        (JANUARY, "gone", 1, 1.0),
    ]
    after = [
        (JANUARY, None, 1, 0.5 + 1e-12),
        (JANUARY, "a", 2, 0.0),
        (JANUARY, "b", 1, 1.0),
        (MARCH, "a", 1, 1.0),
    ]
    published.publish("mart", make_df(spark, schema, [(*row, True) for row in before]))
    candidate.publish("mart", make_df(spark, schema, [(*row, False) for row in after]))
    _set_stored_calendar(published, JANUARY)
    _set_stored_calendar(candidate, MARCH)
    original_manifest = candidate.current().manifest

    assert values(builds.compare_builds(published, candidate, output)) == [
        ("mart", JANUARY, 0, 1, 1, 2, "rate"),
        ("mart", FEBRUARY, 0, 0, 0, 0, None),
        ("mart", MARCH, 1, 0, 0, 0, None),
    ]
    assert values(
        output.read(builds.RESTATED_ROWS), "change", "row_key", "columns"
    ) == [
        ("added", '{"report_month":"2026-03-01","team":"a"}', []),
        ("changed", '{"report_month":"2026-01-01","team":"a"}', ["size", "rate"]),
        ("removed", '{"report_month":"2026-01-01","team":"gone"}', []),
    ]
    assert candidate.current().manifest == original_manifest
