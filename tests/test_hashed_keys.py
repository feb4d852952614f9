"""Test that uniqueness checks on monthly models prefilter keys by hash and confirm duplicates by value."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from rosterlake.quality import constraints
from tests.builders import make_df, values

MONTH = date(2024, 1, 1)
UNIQUE_KEY_RULE = constraints.IntegrityRule(
    "cell", "key", "workforce_mart", ["report_month", "department", "gender"]
)


@pytest.fixture
def mart(spark):
    # Spark's hash skips nulls, so ("a", None) and (None, "a") collide.
    keys = [
        ("a", None),
        (None, "a"),
        ("b", "c"),
        ("b", "c"),
        *[(None, None)] * 3,
        *((str(n), "c") for n in range(50)),
    ]
    return make_df(
        spark,
        "report_month date, department string, gender string",
        [(MONTH, *key) for key in keys],
    )


def test_only_keys_with_duplicate_hashes_are_counted_individually(mart):
    evaluated_df = constraints._evaluate_rule(UNIQUE_KEY_RULE, {"workforce_mart": mart})
    assert values(evaluated_df.agg(F.count("part_0"), F.sum("row_count"))) == [(4, 57)]


def test_hash_collisions_are_not_reported_as_duplicates(spark, mart):
    results_df = constraints.run_integrity_rules(
        spark, [UNIQUE_KEY_RULE], lambda _: mart
    )
    assert values(results_df, "status", "checked_rows", "failures", "failing_rows") == [
        ("fail", 57, 2, 5)
    ]
    violations_df = constraints.find_rule_violations(
        spark, [UNIQUE_KEY_RULE], lambda _: mart
    )
    assert values(violations_df, "row_count", "value") == [
        (2, ["2024-01-01", "b", "c"]),
        (3, ["2024-01-01", None, None]),
    ]
