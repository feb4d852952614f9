"""Test unique key and foreign key rules against injected violations."""

import json

import pytest

from rosterlake.cli import main
from rosterlake.quality.constraints import (
    IntegrityRule,
    find_rule_violations,
    run_integrity_rules,
)
from tests.builders import make_employee, make_df, values, write_raw_tables

UNIQUE_KEY_RULE = IntegrityRule("grain", "key", "roster_mart", ["person", "month"])
FOREIGN_KEY_RULE = IntegrityRule(
    "boss",
    "reference",
    "roster_mart",
    ["boss", "month"],
    "roster_mart",
    ["person", "month"],
)
VALID_ROWS = [
    ("ann", 1, None),
    ("bob", 1, "ann"),
    ("ann", 2, None),
    (None, 1, None),
    ("cy", None, "nobody"),
]
VIOLATING_ROWS = [
    (None, 1, None),
    ("bob", 3, "ann"),
    ("bob", 3, "ann"),
    ("bob", 3, "Ann"),
]


def make_roster_lookup(spark, rows):
    return {
        "roster_mart": make_df(spark, "person string, month int, boss string", rows)
    }.get


def test_valid_rows_pass_and_violations_are_counted_and_listed(spark):
    def run_rules(rows):
        return [
            row[3:]
            for row in values(
                run_integrity_rules(
                    spark,
                    [UNIQUE_KEY_RULE, FOREIGN_KEY_RULE],
                    make_roster_lookup(spark, rows),
                )
            )
        ]

    assert run_rules([]) == [("pass", 0, 0, 0)] * 2
    assert run_rules(VALID_ROWS) == [("pass", 5, 0, 0)] * 2
    assert run_rules(VALID_ROWS + VIOLATING_ROWS) == [
        ("fail", 9, 2, 3),
        ("fail", 9, 2, 5),
    ]
    violations_df = find_rule_violations(
        spark,
        [UNIQUE_KEY_RULE, FOREIGN_KEY_RULE],
        make_roster_lookup(spark, VALID_ROWS + VIOLATING_ROWS),
    )
    assert values(
        violations_df.selectExpr(
            "rule_name", "array_join(value, '/', '-')", "row_count"
        )
    ) == [
        ("boss", "Ann/3", 1),
        ("boss", "ann/3", 2),
        ("grain", "-/1", 2),
        ("grain", "bob/3", 3),
    ]


def test_invalid_rule_reports_error_without_blocking_other_rules(spark):
    invalid_rules = [
        UNIQUE_KEY_RULE._replace(test_kind="sorted"),
        UNIQUE_KEY_RULE._replace(model_name="raw"),
        UNIQUE_KEY_RULE._replace(model_name=None),
        UNIQUE_KEY_RULE._replace(columns=["person", "Month"]),
        UNIQUE_KEY_RULE._replace(columns=[]),
        FOREIGN_KEY_RULE._replace(target_model="nowhere"),
        FOREIGN_KEY_RULE._replace(target_columns=None),
        FOREIGN_KEY_RULE._replace(target_columns=["person"]),
        FOREIGN_KEY_RULE._replace(target_columns=["month", "person"]),
    ]
    results_df = run_integrity_rules(
        spark, [*invalid_rules, UNIQUE_KEY_RULE], make_roster_lookup(spark, VALID_ROWS)
    )
    assert values(results_df, "status", "checked_rows", "failures") == [
        *[("error", None, None)] * 9,
        ("pass", 5, 0),
    ]
    assert values(
        find_rule_violations(
            spark,
            [invalid_rules[0], UNIQUE_KEY_RULE],
            make_roster_lookup(spark, VALID_ROWS),
        ),
        "value",
    ) == [(None,)]


def test_cli_loads_rules_from_file(spark, tmp_path, capsys):
    input_dir = write_raw_tables(
        tmp_path / "raw",
        raw_employees=[
            make_employee("ann"),
            make_employee("ann", report_date="1/31/2026"),
        ],
    )
    for columns, exit_code in (
        (["employee_id", "report_date"], 0),
        (["employee_id"], 1),
    ):
        rules_path = tmp_path / f"{exit_code}.jsonl"
        rules_path.write_text(
            json.dumps(
                UNIQUE_KEY_RULE._replace(
                    model_name="stage_employees", columns=columns
                )._asdict()
            )
            + "\n\n"
        )
        assert (
            main(["integrity", "--input", input_dir, "--integrity", str(rules_path)])
            == exit_code
        )
    assert "[ann]" in capsys.readouterr().out
