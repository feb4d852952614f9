"""Test declarative data quality rules on a hand-built model."""

import pytest
from rosterlake.quality.standard_rules import build_standard_rules
from rosterlake.sources.raw import RawTables
from tests.builders import make_df, values

INPUT_SCHEMA = "job_title string, job_level long"


@pytest.fixture
def model(spark):
    return make_df(
        spark,
        INPUT_SCHEMA,
        [("a", 1), ("a", 1), ("a", 7), ("A", 7), (None, None), (None, 2)],
    )


def test_standard_rules_match_sample_dataset_rules(spark, data_root):
    sample_rules_df = RawTables.from_parquet(spark, str(data_root / "sf0.001"))[
        "quality_rules"
    ]
    rule_cols = ["model_name", "tested_column", "test_kind", "accepted_values"]
    assert values(build_standard_rules(spark), *rule_cols) == values(
        sample_rules_df.select(rule_cols).distinct()
    )
