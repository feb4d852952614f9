"""Test error-prone metric definitions against hand-calculated results."""

from datetime import date, datetime

import pytest

from rosterlake.models.catalog import (
    INTERMEDIATE,
    MARTS,
    STAGING,
    Models,
    get_downstream_models,
)
from rosterlake.periods import ReportingCalendar
from rosterlake.sources.raw import RawTables
from tests.builders import (
    make_application,
    band,
    make_employee,
    make_raw_tables,
    values,
)

CALENDAR = ReportingCalendar(date(2024, 1, 1), date(2024, 4, 1))
JANUARY, FEBRUARY, MARCH, APRIL = CALENDAR.months


@pytest.fixture
def models(spark):
    def build_models(*employees: dict, **other_tables: list[dict]) -> Models:
        return Models(
            make_raw_tables(spark, raw_employees=list(employees), **other_tables),
            CALENDAR,
        )

    return build_models


def test_latest_snapshot_is_selected_by_report_date_then_load_time(models):
    latest_df = models(
        make_employee("ann", report_date="9/30/2025", team="earlier as a date"),
        make_employee(
            "ann",
            report_date="10/31/2025",
            team="corrected",
            loaded_at=datetime(2025, 11, 2),
        ),
        make_employee(
            "ann", report_date="10/31/2025", team=None, loaded_at=datetime(2025, 11, 3)
        ),
        make_employee(
            "ann", report_date="pending", team="undated", loaded_at=datetime(2030, 1, 1)
        ),
        make_employee(None),
    ).latest_employee_snapshot
    assert values(latest_df, "employee_id", "report_date", "team") == [
        ("ann", date(2025, 10, 31), None)
    ]


def test_roster_includes_hire_and_termination_months(models):
    employee_months_df = models(
        make_employee("edges", hire_date="1/31/2024", termination_date="2/1/2024"),
        make_employee(
            "backwards in one month",
            hire_date="3/20/2024",
            termination_date="3/10/2024",
        ),
        make_employee("backwards", hire_date="3/20/2024", termination_date="2/10/2024"),
        make_employee("gone", termination_date="12/31/2023"),
        make_employee("not yet", hire_date="5/1/2024"),
        make_employee("undated", hire_date=None),
    ).employee_months
    assert values(
        employee_months_df,
        "employee_id",
        "report_month",
        "tenure_months",
        "employment_status",
    ) == [
        ("backwards in one month", MARCH, 0, "Terminated"),
        ("edges", JANUARY, 0, "Active"),
        ("edges", FEBRUARY, 1, "Terminated"),
    ]


def test_latest_report_flag_uses_last_roster_month_not_calendar_end(models):
    roster_df = models(make_employee("ann", termination_date="2/1/2024")).monthly_roster
    assert values(roster_df, "report_month", "flag_latest_report") == [
        (JANUARY, None),
        (FEBRUARY, "X"),
    ]


def test_attrition_excludes_structural_terminations_and_other_employment_types(models):
    resignation = {"termination_date": "2/9/2024", "termination_voluntary": True}
    trend_df = models(
        make_employee("stays"),
        make_employee("resigns", **resignation),
        make_employee("moves", **resignation, termination_reason="Relocation"),
        make_employee("temp", **resignation, employment_type="Part Time"),
    ).attrition_company_trend
    rate_columns = [
        "orgwide_ttm_voluntary_attrition_rate",
        "orgwide_r3m_overall_attrition_rate_annualized",
    ]
    assert values(trend_df, "report_month", "end_month_headcount", *rate_columns) == [
        (JANUARY, 3, 0, 0),
        (FEBRUARY, 1, 1 / 2, 4 / 2),
        (MARCH, 1, pytest.approx(3 / 5), pytest.approx(12 / 5)),
        (APRIL, 1, pytest.approx(4 / 6), 4),
    ]


def test_segment_rate_includes_empty_months_but_benchmark_excludes_them(models):
    mart_df = models(
        make_employee("first", hire_date="1/1/2024", termination_date="1/20/2024"),
        make_employee("second", hire_date="4/1/2024"),
    ).attrition_mart
    rate_columns = [
        "r3m_overall_attrition_rate_annualized",
        "dept_r3m_overall_attrition_rate_annualized",
    ]
    assert values(mart_df, "report_month", "flag_end_of_quarter", *rate_columns) == [
        (JANUARY, False, None, None),
        (FEBRUARY, False, None, None),
        (MARCH, True, None, None),
        (APRIL, True, 0, 4 / 0.5),
    ]


def test_compensation_cell_has_separate_active_and_terminated_rows(models):
    mart_df = models(
        make_employee("stays", hire_date="3/1/2024", salary=120_000),
        make_employee(
            "leaves", hire_date="3/1/2024", termination_date="3/31/2024", salary=80_000
        ),
        raw_comp_bands=[band("Maker", "B2", "$1"), band("Maker", "B1", "$100,000")],
    ).compensation_mart
    columns = "report_month employment_status employee_count median_compa_ratio orgwide_avg_salary".split()
    assert values(
        mart_df.filter("report_month BETWEEN '2024-02-01' AND '2024-03-01'"), *columns
    ) == [
        (FEBRUARY, None, 0, None, None),
        (MARCH, "Active", 1, 1.2, 120_000),
        (MARCH, "Terminated", 1, 0.8, 120_000),
    ]


def test_applications_are_attributed_by_employee_then_by_title_and_requisition(models):
    attribution_df = models(
        make_employee(
            "ann", requisition_id="filled", sub_department="Core", job_level=None
        ),
        raw_offers_hires=[
            make_application("hired", "filled", outcome="Hired"),
            make_application("passed over", "filled"),
            make_application("waiting", "open", job="Unbanded"),
        ],
        raw_comp_bands=[band("Maker", "B1", "$1", department="Banded", job_level="P5")],
    ).candidate_org_attribution
    assert values(
        attribution_df,
        "candidate_id",
        "employee_id",
        "department",
        "sub_department",
        "job_level",
    ) == [
        ("hired", "ann", "Build", "Core", "P5"),
        ("passed over", None, "Banded", "Core", "P5"),
        ("waiting", None, None, None, None),
    ]


def test_null_source_can_be_top_source(models):
    funnel_df = models(
        raw_offers_hires=[
            make_application("a", "R", furthest_stage_reached="Offer"),
            make_application("b", "R", furthest_stage_reached="Lunch"),
            make_application(
                "c",
                "R",
                furthest_stage_reached="Hired",
                outcome="Hired",
                source_name="Site",
            ),
        ]
    ).requisition_funnel_mart
    columns = [
        "total_applicants",
        "total_offered",
        "total_declined",
        "offer_acceptance_rate",
        "top_source",
    ]
    assert values(funnel_df, *columns) == [(3, 2, 1, 0.5, None)]


@pytest.mark.parametrize("name", [*STAGING, *INTERMEDIATE, *MARTS])
def test_model_is_declared_downstream_of_every_source_it_reads(spark, name):
    empty_tables = make_raw_tables(spark)
    sources_read = set()
    getattr(
        Models(
            RawTables(
                spark, lambda table: sources_read.add(table) or empty_tables[table]
            )
        ),
        name,
    )
    assert sources_read and all(
        name in get_downstream_models(source) for source in sources_read
    )
