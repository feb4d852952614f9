"""Test that the completeness check counts mart cells exactly without creating one group per cell."""

from datetime import date

from rosterlake.periods import DEFAULT_CALENDAR
from rosterlake.quality import reconciliation
from tests.builders import make_df, values


def test_counts_distinct_segment_months_with_few_groups(spark):
    edge_case_months = [
        None,
        None,
        date(2021, 1, 2),
        date(1900, 1, 1),
        date(2026, 5, 1),
        date(2021, 1, 1),
    ]
    rows = [(month, None) for month in [*DEFAULT_CALENDAR.months, *edge_case_months]]
    mart_df = make_df(spark, "report_month date, team string", rows)
    assert reconciliation._count_cells_and_rows(mart_df, ["team"]).count() == 5
    report_df = reconciliation.check_completeness(
        "mart", mart_df, mart_df.select("team").distinct(), DEFAULT_CALENDAR
    )
    assert values(report_df, "present_cells", "mart_rows") == [
        (len(set(rows)), len(rows))
    ]
