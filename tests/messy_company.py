"""A small company dataset with dirty exports, for comparing jobs against their reference SQL.

All values are synthetic, and many are deliberately malformed. They are sampled from low-cardinality
pools so that ties, duplicates, nulls, cycles and boundary dates all occur frequently.
"""

import csv
import io
import random
from datetime import datetime, timedelta

from rosterlake.functions.labels import RATING_LABELS
from rosterlake.models.staging import BAND_AMOUNT_COLUMNS

EMPLOYEE_EMAILS = [f"p{i}@staff.example" for i in range(140)] + [
    "P1@STAFF.EXAMPLE",
    "",
    "zoë@staff.example",
]
REQUISITIONS = [f"R{i}" for i in range(160)]
DEPARTMENTS = ["Build"] * 6 + ["Build ", "Care, Études", "", None]
SUB_DEPARTMENTS = ["Core", "Core", 'The "Edge"', None]
LEVELS = ["P1", "P1", "P1", "P3", "P4", "M2", "M3", "E6", "p1", "P7", None]
TITLES = ["Maker"] * 6 + ["Lead", "Lead", "Flat", "Free", "Unbanded", None]
FLAGS = [True, False, None]
LOAD_TIMESTAMPS = [
    datetime(2021, 2, 2),
    datetime(2024, 1, 1),
    datetime(2025, 4, 2),
    datetime(2026, 1, 31, 23),
]
LOAD_TIMESTAMPS += [datetime(2026, 2, 1), datetime(2026, 4, 2, 3, 0, 0, 123456)]
BAD_DATES = [None, "", "02/30/2024", "2023-07-14", "4/5/23", "1/2/0000"]
BAD_DATES += ["001/2/2020", "1/2/2020\n", "١/2/2020"]
EXPORT_DATES = [
    "1/31/2021",
    "03/31/2023",
    "3/31/2024",
    " 3/31/2025 ",
    "03/31/2025",
    "12/15/2025",
]
EXPORT_DATES += ["12/31/2025", "3/31/2026", "12/31/2020", "4/30/2026"]


class _RandomDataGenerator(random.Random):
    def row(self, **choices: list) -> dict:
        return {column: self.choice(options) for column, options in choices.items()}

    def date(self, min_year: int = 2019) -> str | None:
        if self.random() < 0.1:
            return self.choice([*BAD_DATES, "12/31/9999", "1/1/1900"])
        day = self.choice([1, 1, 15, 28, 30, 31])
        return f"{self.choice([1, 2, 3, 3, 4, 7, 12])}/{day}/{self.randint(min_year, 2026)}"

    def with_repeats(self, rows: list[dict]) -> list[dict]:
        rows_with_duplicates = rows + self.choices(rows, k=len(rows) // 8)
        return self.sample(rows_with_duplicates, len(rows_with_duplicates))


def _make_employee_snapshot(rng: _RandomDataGenerator) -> dict:
    return rng.row(
        requisition_id=[*REQUISITIONS, *[None] * 20],
        employment_status=["Active"] * 4 + ["Terminated", "active", None],
        full_name=[" Ann \\ O'Nym ", 'Line\r\nBreak "Jr", 😀', None],
        hire_date=[rng.date(2015)],
        termination_date=[None, None, None, rng.date(2020), rng.date(2025)],
        termination_reason=[
            "Reduction in Force",
            "Relocation",
            "Workload",
            "reduction in force",
            None,
        ],
        termination_regrettable=["Regrettable", "Nonregrettable", None],
        termination_voluntary=FLAGS,
        pay_zone=["ZONE A"] * 5 + ["ZONE B", "zone a", None],
        gender=["Men", "Men", "Women", "Women", "Non-Binary", None],
        race=["Group A", "Group B", None],
        manager_email=[*EMPLOYEE_EMAILS[:14], "gone@staff.example", None],
        department=DEPARTMENTS,
        sub_department=SUB_DEPARTMENTS,
        job_title=TITLES,
        job_level=LEVELS,
        employment_type=["Full Time"] * 9 + ["Contractor", None],
        no_direct_reports=[0, 0, 3, 8, None],
        no_indirect_reports=[0, 0, 5, None],
        manager_status=FLAGS,
        critical_talent=FLAGS,
        salary=[
            *[89_499, 89_500, 100_500, 110_499, 110_500] * 3,
            0,
            45,
            1_000_000,
            None,
        ],
    )


def _make_employees(rng: _RandomDataGenerator) -> list[dict]:
    rows = []
    for email in [*EMPLOYEE_EMAILS, None]:
        record = _make_employee_snapshot(rng)
        for loaded_at in sorted(
            rng.sample(LOAD_TIMESTAMPS, rng.randint(1, len(LOAD_TIMESTAMPS)))
        ):
            changes = {
                key: value
                for key, value in _make_employee_snapshot(rng).items()
                if rng.random() < 0.12
            }
            record = {**record, **changes}
            report_date = rng.choice([*EXPORT_DATES, rng.choice(BAD_DATES)])
            rows.append(
                {
                    **record,
                    "work_email": email,
                    "report_date": report_date,
                    "loaded_at": loaded_at,
                }
            )
    return rows


def _make_job_event(rng: _RandomDataGenerator) -> dict:
    return rng.row(
        employee_id=[*EMPLOYEE_EMAILS[:50], "gone@staff.example", None],
        effective_date=[rng.date(), rng.date(), "12/2/2023", "12/01/2023"],
        change_type=["Hire", "Promotion", "Promotion", "Transfer", "promotion", None],
        new_department=[*DEPARTMENTS, "Attic"],
        new_sub_department=SUB_DEPARTMENTS,
        new_job_level=LEVELS,
        new_job_title=TITLES,
        new_manager_id=[*EMPLOYEE_EMAILS[:8], None],
        loaded_at=LOAD_TIMESTAMPS[1:3],
    )


def _make_review(rng: _RandomDataGenerator) -> dict:
    cycle_types = ["Mid-Year Review Cycle", "Year-End Review Cycle"]
    cycles = [
        f"{year} {cycle_type}"
        for year in (2019, 2020, 2025)
        for cycle_type in cycle_types
    ]
    return rng.row(
        question_id=["Q1"],
        reviewee_email=[*EMPLOYEE_EMAILS[70:], "gone@staff.example", None],
        cycle_name=[
            *cycles,
            "2025 Off-Cycle Check",
            "2025 Year-End Review Cycle ",
            None,
        ],
        question=["Performance Category"] * 7 + ["Performance Category "],
        response_type=["manager"] * 7 + ["self", None],
        score=["1", "2", "3", "4", "5", " 2 ", "3.0", "6", " --", "", None],
        score_description=[*RATING_LABELS, " --", None],
        response_text=['#1\n\\n\r\t"so" far\\', "NULL", " ", None],
        loaded_at=LOAD_TIMESTAMPS[3:],
    )


def _make_survey_response(rng: _RandomDataGenerator) -> dict:
    cycles = [
        f"{year} H{half} Engagement Survey" for year in (2024, 2025) for half in (1, 2)
    ]
    return rng.row(
        anonymized_user_id=[*(f"U{i}" for i in range(25)), *["kiosk"] * 12, "", None],
        ees_cycle=[*cycles * 3, "Pulse", None],
        ees_submission_date=[rng.date(2021), rng.date(2025)],
        ees_theme_name=["Pace", "Pace", "Reward", "Voice '${x}'", None],
        ees_question=["A", "B", "C", None],
        enps=[None] * 12 + [0, 6, 7, 8, 9, 10, 11, -1],
        enps_category=["Promoter", "Passive", "Detractor", None],
        response_likert=[1, 2, 3, 4, 5, 5, 0, 7, None],
        department=DEPARTMENTS,
        sub_department=SUB_DEPARTMENTS,
        team=["Red", "Blue", "Green", None],
        radford_level=LEVELS,
        is_a_manager=FLAGS,
        loaded_at=[
            LOAD_TIMESTAMPS[1],
            LOAD_TIMESTAMPS[2],
            LOAD_TIMESTAMPS[2] + timedelta(days=3),
        ],
    )


def _make_comp_bands() -> list[dict]:
    entries = [
        (
            "Maker",
            "B2",
            "Build",
            "P1",
            ["$80,000", "100000", " $120,000.00 ", "70010", "9.5e4", "n/a"],
        ),
        ("Maker", "B3", "Care, Études", "P4", ["$1", "$2", "$3", "$4", "$5", "$6"]),
        (
            "Lead",
            "B1",
            None,
            "M2",
            ["$90,030", "$100,000.10", "$90,010", None, "95k", "1e999"],
        ),
        ("Flat", "B4", "Build", None, ["$100,500"] * 6),
        ("Free", "B5", "", "P1", ["", "$0", "NaN", "-5", "+.5", "5."]),
        (None, "B0", "Build", "P1", ["$9"] * 6),
    ]
    columns = ["title", "job_code", "department", "job_level", *BAND_AMOUNT_COLUMNS]
    return [
        dict(zip(columns, [*entry[:4], *entry[4]])) for entry in [*entries, entries[0]]
    ]


def _rules() -> list[dict]:
    entries = [
        ("staging", "stage_employees", "report_date", "not_null", None),
        ("staging", "stage_employees", "gender", "accepted_values", ["Men", None]),
        ("staging", "stage_employees", "gender", "not_null", None),
        ("staging", "stage_employees", "GENDER", "not_null", None),
        ("staging", "stage_employees", "loaded_at", "not_null", None),
        (
            "staging",
            "stage_performance",
            "overall_rating_numeric",
            "accepted_values",
            list("1234"),
        ),
        ("staging", "stage_recruiting", "candidate_id", "unique", None),
        ("staging", "stage_recruiting", "candidate_id", "not_null", None),
        ("staging", "stage_comp_bands", "job_title", "positive", None),
        ("staging", "roster_mart", "employee_id", "not_null", None),
        ("intermediate", "stage_employees", "gender", "not_null", None),
        ("intermediate", "calendar_days", "calendar_date", "unique", None),
        ("intermediate", "employee_tenure", "hire_date", "not_null", None),
        (
            "intermediate",
            "monthly_roster",
            "employment_status",
            "accepted_values",
            None,
        ),
        ("intermediate", "attrition_grid", "department", "not_null", None),
        ("intermediate", "requisition_funnel_mart", "requisition_id", "unique", None),
        ("marts", "requisition_funnel_mart", "requisition_id", "not_null", None),
        ("marts", "attrition_mart", "level_group", "accepted_values", ["Junior IC"]),
        ("marts", "performance_mart", "overall_rating_numeric", "not_null", None),
        ("marts", "engagement_mart", "no_such_column", "not_null", None),
        ("marts", "no_such_mart", "department", "not_null", None),
    ]
    columns = [
        "rule_id",
        "layer_name",
        "model_name",
        "tested_column",
        "test_kind",
        "accepted_values",
    ]
    return [
        dict(zip(columns, [rule_id, *entry])) for rule_id, entry in enumerate(entries)
    ]
