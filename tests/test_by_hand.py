"""Test analyses and quality checks against hand-calculated results for a six-employee company."""

from datetime import date

import pytest

from rosterlake.insights import narrative, pay, retention
from rosterlake.models.catalog import Models
from rosterlake.periods import CALENDAR_CONF_KEY, DEFAULT_CALENDAR, ReportingCalendar
from rosterlake.quality import anomalies, reconciliation
from rosterlake.registry import get_all_queries
from tests.builders import (
    band,
    make_employee,
    make_df,
    make_raw_tables,
    values,
    write_raw_tables,
)
from tests.small_company import AUTUMN, CALENDAR, SPRING, TABLES

JULY, AUGUST, SEPTEMBER, OCTOBER, NOVEMBER, DECEMBER = CALENDAR.months


@pytest.fixture(scope="module")
def session(spark):
    isolated_session = spark.newSession()
    isolated_session.conf.set(CALENDAR_CONF_KEY, str(CALENDAR))
    return isolated_session


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    return write_raw_tables(tmp_path_factory.mktemp("small"), **TABLES)


@pytest.fixture(scope="module")
def models(session, folder) -> Models:
    return Models.open(session, folder, shared=True)


def test_report_uses_latest_survey_cycle_completed_by_report_month(models):
    marts = models.get(*narrative.SOURCE_MARTS)

    def get_engagement_summaries(month: date) -> list[tuple]:
        reports_df = narrative.build_department_reports(
            marts, ReportingCalendar(JULY, month)
        )
        return values(
            reports_df.filter("topic = 'engagement'"), "needs_attention", "summary"
        )

    assert get_engagement_summaries(NOVEMBER) == [
        (
            False,
            f"The mean answer in the {SPRING} was 4.00 out of 5. The weakest theme is Pay, at 3.00.",
        )
    ]
    autumn_summary = f"The mean answer in the {AUTUMN} was 2.50 out of 5. The weakest theme is Pay, at 2.00."
    assert get_engagement_summaries(DECEMBER) == [
        (True, f"{autumn_summary} Growth fell most, by 1.50.")
    ]


def test_reconciliation_and_completeness_detect_missing_mart_rows(models):
    incomplete_df = models.workforce_mart.filter(
        "NOT (department = 'Sell' AND month(report_month) = 8)"
    )
    totals_df = reconciliation.reconcile(
        models.get(*reconciliation.RECONCILED_MODELS)
        | {"workforce_mart": incomplete_df},
        CALENDAR,
    )
    assert values(totals_df.filter("NOT is_balanced")) == [
        (AUGUST, "workforce_headcount", 3, 4, -1, False)
    ]
    report_df = reconciliation.check_completeness(
        "workforce_mart", incomplete_df, models.workforce_segments, CALENDAR
    )
    assert values(report_df, "segments", "expected_cells", "missing_cells") == [
        (4, 24, 1)
    ]


def test_compa_ratio_at_threshold_is_not_an_outlier(spark, tmp_path):
    salaries = [84, 85, 100, 100, 100, 100, 110, 110, 110, 110, 125, 126]
    employees = [
        make_employee(f"{i:02}", salary=salary * 1000)
        for i, salary in enumerate(salaries)
    ]
    folder = write_raw_tables(
        tmp_path,
        raw_employees=employees,
        raw_comp_bands=[band("Maker", "B1", "100000")],
    )
    outliers_df = get_all_queries()["compa_ratio_outliers"](spark, folder).filter(
        "direction != 'within'"
    )
    assert values(
        outliers_df, "compa_ratio", "lower_quartile", "upper_quartile", "direction"
    ) == [
        (0.84, 1.0, 1.1, "low"),
        (1.26, 1.0, 1.1, "high"),
    ]


def test_anomaly_requires_more_than_three_standard_deviations(spark, monkeypatch):
    monkeypatch.setattr(anomalies, "METRICS", {"mart": ["hires"]})
    baseline = [13, 7, 13, 7, 12, 8, 10, 10, 10, 10, 10, 10]
    series = {
        "at the limit": [*baseline, 16],
        "beyond": [*baseline, 3],
        "flat": [5] * 12 + [6],
        None: [0] * 13,
    }
    rows = [
        (month, name, hires)
        for name in series
        for month, hires in zip(DEFAULT_CALENDAR.months, series[name])
    ]
    result_df = anomalies.detect_metric_anomalies(
        {
            "mart": make_df(
                spark, "report_month date, department string, hires long", rows
            )
        }
    )
    assert values(
        result_df.filter("is_anomaly OR baseline_mean IS NOT NULL").drop(
            "metric", "report_month"
        )
    ) == [
        (None, 0, 0, 0, None, False),
        ("at the limit", 16, 10, 2, 3, False),
        ("beyond", 3, 10, 2, -3.5, True),
        ("flat", 6, 5, 0, None, True),
    ]


def test_pay_compression_counts_tenured_employees_below_recent_hire_median(spark):
    employees = [
        make_employee("new", hire_date="1/1/2025", salary=110_000),
        make_employee("newer", hire_date="12/31/2025", salary=130_000),
        make_employee("just too early", hire_date="12/31/2024"),
        make_employee("below"),
        make_employee("level", salary=120_000),
        make_employee("unpaid", salary=0),
        make_employee("alone", pay_zone="ZONE B", hire_date="6/1/2025"),
    ]
    staff_df = Models(
        make_raw_tables(spark, raw_employees=employees), CALENDAR
    ).current_staff
    assert values(pay.compression(staff_df, CALENDAR)) == [
        ("Maker", "ZONE A", 2, 120_000, 3, 100_000, 2, 40_000, 1.2)
    ]


def test_months_within_a_year_after_manager_change_are_counted_once(spark):
    resignation = {"termination_date": "10/20/2025", "termination_voluntary": True}
    employees = [
        make_employee("twice", **resignation),
        make_employee("long ago"),
        make_employee("never", **resignation),
    ]
    events = [
        {
            "employee_id": name,
            "effective_date": day,
            "old_manager_id": "boss",
            "new_manager_id": manager,
        }
        for name, day, manager in [
            ("twice", "8/1/2025", "other"),
            ("twice", "9/9/2025", "third"),
            ("long ago", "8/31/2024", "other"),
            ("never", "7/1/2025", "boss"),
            ("never", "7/1/2025", None),
        ]
    ]
    models = Models(
        make_raw_tables(spark, raw_employees=employees, raw_job_history=events),
        CALENDAR,
    )
    rates_df = retention.compute_attrition_after_manager_change(
        models.people, models.job_events, CALENDAR
    )
    assert values(rates_df) == [("Build", 4, 1, 10, 1, 3, 1.2, 2.5)]
