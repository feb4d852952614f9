"""Test that the scorecard computes both time-to-fill metrics from a single scan of the recruiting mart."""

from datetime import date

from rosterlake.insights import scorecard
from tests.builders import make_df, values

MONTH = date(2024, 1, 1)


def test_both_time_to_fill_metrics_use_materialized_mart_totals(spark, store):
    schema = """report_month date, department string, ttm_sum_time_to_fill long, ttm_external_hires_for_ttf long,
        orgwide_ttm_avg_time_to_fill double"""
    rows = [
        (MONTH, "a", 10, 1, 8.0),
        (MONTH, "a", 20, 2, 8.0),
        (MONTH, None, 2, 1, 8.0),
    ]
    mart_df = store.publish("recruiting_mart", make_df(spark, schema, rows))
    departments_df = make_df(
        spark,
        "report_month date, department string",
        [(MONTH, name) for name in (None, "a", "b")],
    )
    result_df = scorecard._with_time_to_fill(departments_df, mart_df)
    assert values(result_df.drop("report_month")) == [
        (None, 2.0, 8.0),
        ("a", 10.0, 8.0),
        ("b", None, 8.0),
    ]
    assert set(result_df.inputFiles()).isdisjoint(mart_df.inputFiles())
