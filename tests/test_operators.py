"""Test the generic operators against brute-force Python implementations."""

import random
from collections import Counter
from datetime import date, timedelta
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from rosterlake.operators import (
    asof,
    execution,
    ranks,
    relational,
    scaffold,
    spells,
    windows,
)
from rosterlake.periods import ReportingCalendar, shift_month
from tests.builders import make_df, values

CALENDAR = ReportingCalendar(date(2024, 1, 1), date(2024, 6, 1))
JANUARY, FEBRUARY, MARCH, APRIL, MAY, JUNE = CALENDAR.months


def test_latest_per_key_ranks_nulls_lowest_and_keeps_null_key(spark):
    rows = [
        ("a", None, 9),
        ("a", 1, 1),
        ("a", 1, 2),
        ("a", 1, 2),
        ("b", None, None),
        (None, 5, 5),
    ]
    latest_df = relational.latest_per_key(
        make_df(spark, "key string, x int, y int", rows), ["key"], ["x", "y"]
    )
    assert values(latest_df) == [(None, 5, 5), ("a", 1, 2), ("b", None, None)]


def test_null_safe_join_distinguishes_null_from_empty_string(spark):
    left_df = make_df(spark, "key string", [(None,), ("",), ("a",)])
    right_df = make_df(spark, "key string, found int", [(None, 1), ("a", 2)])
    joined_df = relational.null_safe_join(left_df, right_df, ["key"], "left")
    assert values(joined_df) == [(None, 1), ("", None), ("a", 2)]


def test_add_totals_drops_rows_that_net_to_zero(spark):
    added_df = make_df(
        spark, "key string, x long, y long", [("a", 1, 2), (None, 1, 1), (None, 1, 1)]
    )
    retracted_df = make_df(
        spark, "key string, x long, y long", [("a", 1, 2), (None, 2, 1)]
    )
    assert values(relational.add_totals([added_df], [retracted_df], ["key"])) == [
        (None, 0, 1)
    ]


def test_fill_missing_months_covers_every_segment_and_keeps_duplicate_keys(spark):
    rows = [(MAY, "a", 1), (MAY, "a", 2), (None, None, 3), (date(2020, 1, 1), "old", 4)]
    filled_df = scaffold.fill_missing_months(
        make_df(spark, "report_month date, segment string, n int", rows),
        ["segment"],
        CALENDAR.last(2),
    )
    assert values(filled_df, "segment", "report_month", "n") == [
        (None, MAY, None),
        (None, JUNE, None),
        ("a", MAY, 1),
        ("a", MAY, 2),
        ("a", JUNE, None),
        ("old", MAY, None),
        ("old", JUNE, None),
    ]


@pytest.mark.parametrize("since", [JANUARY, APRIL])
def test_spell_delta_totals_match_monthly_expansion(spark, since):
    rng = random.Random(1)
    rows = []
    for _ in range(60):
        first_month = shift_month(JANUARY, rng.randint(0, 8))
        last_month = rng.choice(
            [None, first_month, shift_month(first_month, 2), date(9999, 12, 1)]
        )
        rows.append(
            (rng.choice(["a", None]), rng.randint(1, 9), first_month, last_month)
        )
    spells_df = make_df(
        spark, "segment string, weight int, first_month date, last_month date", rows
    )
    calendar = CALENDAR.since(since)
    expected = Counter()
    for segment, weight, first_month, last_month in rows:
        for month in calendar.months:
            expected[month, segment] += weight * (
                first_month <= month <= (last_month or month)
            )

    keys = ["segment"]
    deltas_df = spells.compute_spell_deltas(
        spells_df, keys, levels={"level": "weight"}, at_start={}, at_end={"ends": "1"}
    )
    totals = spells.compute_monthly_totals(
        spells.rebase_deltas(deltas_df, keys, since), keys, calendar
    ).collect()
    expanded_df = (
        spells.expand_months(spells_df, calendar)
        .groupBy("report_month", "segment")
        .sum("weight")
    )

    assert {row[:2]: row.level for row in totals} == expected
    assert {row[:2]: row[2] for row in expanded_df.collect()} == expected
    assert sum(row.ends for row in totals) == sum(
        last_month in calendar.months for *_, last_month in rows
    )


def test_sparse_trailing_sums_cover_full_window(spark):
    monthly_df = make_df(
        spark, "report_month date, n long", [(JANUARY, 1), (MARCH, 10)]
    )
    sums_df = windows.compute_sparse_trailing_sums(
        monthly_df, [], {"own": ("n", 1), "quarter": ("n", 3)}
    )
    assert values(sums_df) == [
        (JANUARY, 1, 1),
        (FEBRUARY, 0, 1),
        (MARCH, 10, 11),
        (APRIL, 0, 10),
        (MAY, 0, 10),
    ]


def test_timelines_are_bounded_and_as_of_lookup_returns_latest_event(spark):
    rng = random.Random(2)
    events = [
        ("hot", JANUARY + timedelta(rng.randint(-3000, 400)), serial)
        for serial in range(3000)
    ]
    events += [("late", MARCH, 1), ("late", None, 2)]
    timelines_df = asof.build_timelines(
        make_df(spark, "key string, day date, serial int", events),
        "key",
        name="line",
        since="day",
        order=["day", "serial"],
        values=["serial"],
        calendar=CALENDAR,
    )
    as_of_df = timelines_df.withColumn("day", F.explode(CALENDAR.month_array())).select(
        "key", "day", asof.event_as_of("line", "day")["serial"], F.size("line")
    )
    rows = as_of_df.collect()
    assert len(rows) == 12
    for key, day, serial, length in rows:
        prior_events = [
            event[1:]
            for event in events
            if event[0] == key and event[1] and event[1] <= day
        ]
        assert serial == max(prior_events, default=(None, None))[1]
        assert length <= (CALENDAR.last_day - JANUARY).days + 1


def test_order_statistics_are_exact_across_blocks(spark):
    rng = random.Random(3)
    groups = {
        "wide": [rng.randint(-50_000, 50_000) for _ in range(501)],
        None: [7] * 300 + [8, 10**12],
        "single": [3],
    }
    counts = [
        (key, value, n)
        for key, samples in groups.items()
        for value, n in Counter(samples).items()
    ]
    histogram_df = make_df(spark, "key string, value long, frequency long", counts)
    rank_exprs = {
        "least": "1",
        "median": "(group_size + 1) div 2",
        "most": "group_size",
    }
    actual = ranks.compute_order_statistics(
        histogram_df, ["key"], "value", rank_exprs
    ).collect()
    assert {key: stats for key, *stats in actual} == {
        key: [
            len(samples),
            min(samples),
            sorted(samples)[(len(samples) - 1) // 2],
            max(samples),
        ]
        for key, samples in groups.items()
    }


def test_materialize_evaluates_once_and_writes_to_shared_dir(spark):
    materialized_df = execution.materialize(
        spark.range(5).selectExpr("reflect('java.util.UUID', 'randomUUID') AS id")
    )
    assert values(materialized_df) == values(materialized_df.filter("id IS NOT NULL"))
    assert all(
        spark.conf.get("spark.checkpoint.dir", "rosterlake-") in file
        for file in materialized_df.inputFiles()
    )


def test_scratch_scope_deletes_only_its_own_files(spark):
    def materialize_to_files(df):
        return [
            Path(urlparse(file).path) for file in execution.materialize(df).inputFiles()
        ]

    unscoped_files = materialize_to_files(spark.range(1))
    with execution.scratch_scope(spark):
        scoped_files = materialize_to_files(spark.range(1))
        assert all(file.exists() for file in scoped_files)
    assert all(file.exists() for file in unscoped_files) and not any(
        file.exists() for file in scoped_files
    )


@pytest.mark.parametrize("master", ["local[2]", "yarn"])
def test_scratch_root_falls_back_to_sql_warehouse_without_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    session = SimpleNamespace(
        conf={"spark.sql.warehouse.dir": "hdfs:///warehouse"}, sparkContext=context
    )
    assert execution._get_scratch_root(session) == "hdfs:///warehouse/_scratch"
