"""Test the column functions on hand-picked values. Malformed inputs are synthetic."""

from datetime import date

import pytest

from rosterlake.functions import dates, labels, parsing, pay
from rosterlake.periods import DEFAULT_CALENDAR, ReportingCalendar, shift_month
from tests.builders import make_df


@pytest.fixture
def check(spark):
    """Return a helper that asserts a column function maps each input in ``cases`` to its expected value."""

    def assert_cases(column_fn, types: str, cases: dict) -> None:
        columns = [f"argument_{i}" for i in range(len(types.split()))]
        schema = ", ".join(
            f"{name} {data_type}" for name, data_type in zip(columns, types.split())
        )
        df = make_df(
            spark, schema, [case if len(columns) > 1 else (case,) for case in cases]
        )
        assert (
            dict(
                zip(cases, (row[0] for row in df.select(column_fn(*columns)).collect()))
            )
            == cases
        )

    return assert_cases


def test_parse_date_accepts_only_month_day_year(check):
    invalid_inputs = [
        "02/30/2024",
        "2/29/2023",
        "13/1/2020",
        "2023-07-14",
        "4/5/23",
        "1/2/0000",
        "001/2/2020",
    ]
    invalid_inputs += [
        "1/2/+12020",
        "1/2/2020 x",
        "1/2/2020\n",
        "\t1/2/2020",
        "١/2/2020",
        "",
        None,
    ]
    valid_cases = {
        "1/2/2020": date(2020, 1, 2),
        " 01/02/2020  ": date(2020, 1, 2),
        "2/29/2024": date(2024, 2, 29),
        "1/1/0001": date(1, 1, 1),
        "12/31/9999": date(9999, 12, 31),
    }
    check(parsing.parse_date, "string", valid_cases | dict.fromkeys(invalid_inputs))


def test_parse_money_accepts_any_finite_decimal(check):
    valid_cases = {
        "$91,500": 91500,
        " $ 91,500.00 ": 91500,
        "$0": 0,
        "-.5": -0.5,
        "9.15e4": 91500,
    }
    invalid_inputs = [
        "n/a",
        "95k",
        "95d",
        "NaN",
        "Infinity",
        "1e999",
        "0x10",
        "9 1",
        "$",
        "",
        None,
    ]
    check(parsing.parse_money, "string", valid_cases | dict.fromkeys(invalid_inputs))


def test_parse_rating_inverts_scale(check):
    invalid_cases = dict.fromkeys([" --", "3.0", "0", "6", "-1", "three", "", None])
    check(parsing.parse_rating, "string", {"1": 5, " 2 ": 4, "5": 1} | invalid_cases)


def test_month_boundaries_ignore_the_day(check):
    cases = {
        (date(2024, 1, 31), date(2024, 2, 1)): 1,
        (date(2024, 1, 1), date(2024, 1, 31)): 0,
        (date(2024, 3, 1), date(2023, 12, 31)): -3,
        (None, date(2024, 1, 1)): None,
    }
    check(dates.month_boundaries, "date date", cases)


def test_tenure_buckets_include_their_upper_bound(check):
    yearly_cases = {
        0: "0-1 Years",
        12: "0-1 Years",
        13: "1-2 Years",
        60: "4-5 Years",
        61: "5+ Years",
        None: None,
    }
    check(labels.tenure_bucket, "bigint", yearly_cases)
    check(
        labels.hr_tenure_bucket,
        "bigint",
        {-2: "0-6 Months", 7: "6-12 Months", 37: "3-5 Years"},
    )


def test_job_level_lookup_requires_exact_match(check):
    check(
        labels.level_group,
        "string",
        {"P3": "Junior IC", "M3": "Director", "p3": None, "P7": None},
    )
    check(labels.level_rank, "string", {"P1": 1, "M1": 7, "E6": 16, None: None})


def test_top_performers_are_highly_rated_or_critical(check):
    cases = {
        (4, False): "Y",
        (3, True): "Y",
        (None, True): "Y",
        (3, None): "N",
        (None, None): "N",
    }
    check(labels.top_performer_flag, "bigint boolean", cases)


def test_compa_ratio_rounds_the_exact_quotient_half_away_from_zero(check):
    cases = {
        (100_500, 100_000.0): 1.01,
        (-100_500, 100_000.0): -1.01,
        (100_499, 100_000.0): 1.0,
        # Exactly 1.875, but 1.8749999999999998 in floating point.
        (33, 17.6): 1.88,
        (10**18, 2e18): 0.5,
        (100, 0.0): None,
        (None, 5.0): None,
    }
    check(pay.compa_ratio, "bigint double", cases)


def test_band_bounds_are_inclusive(check):
    cases = {
        0.89: "Below Band",
        0.9: "Within Band",
        1.1: "Within Band",
        1.11: "Above Band",
        None: None,
    }
    check(pay.band_position_label, "double", cases)


def test_calendar_months():
    assert len(DEFAULT_CALENDAR.months) == 63
    assert DEFAULT_CALENDAR.last_day == date(2026, 3, 31)
    assert DEFAULT_CALENDAR.last(12).first_month == date(2025, 4, 1)
    assert DEFAULT_CALENDAR.last(100) == DEFAULT_CALENDAR
    assert shift_month(date(2024, 1, 31), -1) == date(2023, 12, 1)


@pytest.mark.parametrize("first_month", [date(2024, 1, 2), date(2024, 3, 1)])
def test_calendar_rejects_invalid_bounds(first_month):
    with pytest.raises(ValueError):
        ReportingCalendar(first_month, date(2024, 2, 1))
