"""A synthetic six-employee dataset, small enough to compute every expected value by hand.

Covers July to December 2025: Eve is laid off in August, Dan resigns in September, Ann is promoted from
Build to Sell in mid-October, and Cat is hired in November.
"""

from datetime import date, datetime

from rosterlake.periods import ReportingCalendar
from tests.builders import LOADED_AT, make_application, band, make_employee

CALENDAR = ReportingCalendar(date(2025, 7, 1), date(2025, 12, 1))
MID_YEAR = "2025 Mid-Year Review Cycle"
YEAR_END = "2025 Year-End Review Cycle"
SPRING = "2025 H1 Engagement Survey"
AUTUMN = "2025 H2 Engagement Survey"

_TERMINATED = {"employment_status": "Terminated"}
_EMPLOYEES = {
    "boss": {"job_level": "M1", "salary": 150_000, "manager_email": None}
    | {"no_direct_reports": 1, "no_indirect_reports": 1},
    "ann": {"salary": 90_000},
    "bob": {"gender": "Men", "requisition_id": "R0"},
    "cat": {
        "salary": 80_000,
        "hire_date": "11/3/2025",
        "manager_email": "ghost",
        "requisition_id": "R2",
    },
    "dan": {
        "gender": "Men",
        "hire_date": "3/1/2025",
        "critical_talent": True,
        "requisition_id": "R1",
    }
    | {
        **_TERMINATED,
        "termination_date": "9/10/2025",
        "termination_reason": "Pay",
        "termination_voluntary": True,
    },
    "eve": {"job_title": "Unlisted"}
    | {
        **_TERMINATED,
        "termination_date": "8/20/2025",
        "termination_reason": "Reduction in Force",
    },
}
_SEPTEMBER_EXPORT = {"report_date": "9/30/2025", "loaded_at": datetime(2025, 10, 2)}
_DECEMBER_EXPORT = {"report_date": "12/31/2025", "loaded_at": datetime(2026, 1, 2)}


def _make_employee_record(name: str, export_metadata: dict, **overrides) -> dict:
    defaults = {
        "gender": "Women",
        "manager_email": "boss",
        "no_direct_reports": 0,
        "no_indirect_reports": 0,
    }
    return make_employee(
        name, **(defaults | _EMPLOYEES[name] | export_metadata | overrides)
    )


def _make_rows(columns: str, *rows: tuple, **shared) -> list[dict]:
    return [
        {"loaded_at": LOADED_AT, **shared, **dict(zip(columns.split(), row))}
        for row in rows
    ]


_APPLICATION_COLUMNS = """candidate_id requisition_id outcome furthest_stage_reached requisition_fill_start_date
    candidate_application_date"""
_SURVEY_RESPONSE_COLUMNS = "anonymized_user_id team ees_theme_name response_likert"

TABLES = {
    "raw_employees": [
        *(
            _make_employee_record(name, _SEPTEMBER_EXPORT)
            for name in ("boss", "ann", "bob", "dan", "eve")
        ),
        *(
            _make_employee_record(name, _DECEMBER_EXPORT)
            for name in ("boss", "bob", "bob", "cat")
        ),
        _make_employee_record(
            "ann",
            _DECEMBER_EXPORT,
            department="Sell",
            job_level="P3",
            manager_email="bob",
            salary=110_000,
        ),
    ],
    "raw_job_history": _make_rows(
        "change_type effective_date new_department new_job_level new_manager_id",
        ("Hire", "1/15/2020", "Build", "P2", "boss"),
        ("Promotion", "10/15/2025", "Sell", "P3", "bob"),
        employee_id="ann",
    ),
    "raw_performance": _make_rows(
        "reviewee_email cycle_name score calibrated_score response_type",
        ("ann", MID_YEAR, "3", None),
        ("ann", YEAR_END, "2", "1"),
        ("bob", MID_YEAR, "2", "3"),
        ("bob", YEAR_END, "4", " --"),
        ("boss", YEAR_END, "three", "1"),
        ("nobody", YEAR_END, "1", "1", "self"),
        response_type="manager",
        question="Performance Category",
    ),
    "raw_offers_hires": [
        *_make_rows(
            f"{_APPLICATION_COLUMNS} candidate_start_date candidate_offer_stage_entered_date candidate_offer_accept_date",
            ("C0", "R0", "Hired", None, None, None, "1/15/2020"),
            (
                "C1",
                "R1",
                "Hired",
                "Hired",
                "1/1/2025",
                "1/10/2025",
                "3/1/2025",
                "2/1/2025",
                "2/5/2025",
            ),
            (
                "C2",
                "R2",
                "Hired",
                "Hired",
                "8/20/2025",
                "9/1/2025",
                "11/3/2025",
                "10/1/2025",
                "10/5/2025",
            ),
            **make_application("", None, source_name="Board"),
        ),
        *_make_rows(
            f"{_APPLICATION_COLUMNS} archive_reason job_status",
            ("C3", "R2", "Archived", "Phone Screen", "8/20/2025", "9/2/2025", "Skills"),
            ("C4", "R3", None, "Applied", "10/1/2025", "10/2/2025", None, "open"),
            ("C5", "R4", "Archived", "Applied", "7/1/2025", "8/15/2025", "Late"),
            **make_application("", None),
        ),
    ],
    "raw_ees_responses": [
        *_make_rows(
            _SURVEY_RESPONSE_COLUMNS,
            *[
                ("u1", "T1", "Growth", 5),
                ("u1", "T1", "Pay", 3),
                ("u2", "T2", "Growth", 4),
            ],
            department="Build",
            ees_cycle=SPRING,
            ees_submission_date="5/15/2025",
        ),
        *_make_rows(
            _SURVEY_RESPONSE_COLUMNS,
            *[
                ("u1", "T1", "Growth", 4),
                ("u1", "T1", "Pay", 1),
                ("u2", "T2", "Growth", 2),
                ("u2", "T2", "Pay", 3),
            ],
            department="Build",
            ees_cycle=AUTUMN,
            ees_submission_date="11/15/2025",
        ),
        *_make_rows(
            "enps enps_category",
            *[
                (9, "Promoter"),
                (6, "Passive"),
                (8, "Passive"),
                (10, None),
                (11, "Promoter"),
            ],
            ees_cycle=AUTUMN,
        ),
    ],
    "raw_comp_bands": [
        band("Maker", "B1", "$100,000", department="Build", zone_b_mid_salary="n/a")
        | {"zone_a_min_salary": "85000", "zone_a_max_salary": "120000"}
    ],
    "quality_rules": _make_rows(
        "rule_id layer_name model_name tested_column test_kind",
        (1, "staging", "stage_employees", "employee_id", "unique"),
    ),
}
