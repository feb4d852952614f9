"""Tests that the bitemporal history matches a rebuild from the rows loaded as of each day."""

import random
from datetime import date, datetime, timedelta

from rosterlake.cli import main
from rosterlake.history import as_known, queries, versions
from rosterlake.models import staging
from rosterlake.operators.execution import map_concurrently
from rosterlake.sources.raw import RawTables
from tests.builders import make_employee, make_raw_tables, values, write_raw_tables
from tests.comparison import ReferenceSqlRunner, assert_same_rows

JANUARY = date(2026, 1, 28)
FEBRUARY = date(2026, 2, 28)
MARCH = date(2026, 3, 28)


def may(day: int, hour: int = 0) -> datetime:
    return datetime(2026, 5, day, hour)


def test_fact_is_closed_when_split_and_reinserted_when_restored(spark):
    loads = [
        (1, 10, may(1)),
        (3, 10, may(2)),
        (2, 99, may(3)),
        (2, 20, may(3, 9)),
        (2, 20, may(4)),
        (2, 10, may(5)),
    ]
    rows = [
        make_employee(
            "ann", report_date=f"{month}/28/2026", salary=salary, loaded_at=loaded_at
        )
        for month, salary, loaded_at in loads
    ]
    snapshots = staging.snapshots(
        make_raw_tables(spark, raw_employees=rows * 2)["raw_employees"]
    )
    facts = as_known.build_bitemporal_history(snapshots)
    assert values(
        facts.selectExpr(
            "day(known_from)", "day(known_to)", "valid_from", "valid_to", "salary"
        )
    ) == [
        (1, 3, JANUARY, None, 10),
        (3, 5, JANUARY, FEBRUARY, 10),
        (3, 5, FEBRUARY, MARCH, 20),
        (3, 5, MARCH, None, 10),
        (5, None, JANUARY, None, 10),
    ]


def test_history_as_of_each_day_matches_full_rebuild(spark, store, tmp_path, capsys):
    rng = random.Random(3)
    rows = [
        make_employee(
            f"p{employee_index}",
            report_date=f"{rng.randint(1, 5)}/28/2026",
            salary=rng.choice([1, 1, 1, 2, None]),
            loaded_at=may(1) + timedelta(hours=hours),
        )
        for employee_index in range(150)
        for hours in rng.sample(range(0, 7 * 24, 8), rng.randint(1, 12))
    ]
    raw_dir = write_raw_tables(tmp_path / "raw", raw_employees=rows)
    facts = queries.employee_history_as_known(spark, raw_dir, store.root)
    assert_same_rows(facts, ReferenceSqlRunner(raw_dir)["employee_history_as_known"])

    def assert_matches_rebuild(as_of_date: date) -> None:
        raw_employees = RawTables.from_parquet(spark, raw_dir).loaded(
            before=as_of_date + timedelta(days=1)
        )["raw_employees"]
        rebuilt = versions.versions(
            versions.deduplicate_snapshots(staging.snapshots(raw_employees))
        )
        assert_same_rows(as_known.get_history_as_of(facts, as_of_date), rebuilt)

    map_concurrently(
        spark,
        assert_matches_rebuild,
        [date(2026, 4, 30) + timedelta(days=days) for days in range(9)],
    )
    main(["known", "2026-05-01", "--warehouse", store.root])
    assert "is_current" in capsys.readouterr().out
