"""Tests that sketch-based queries match the exact results within their error bounds."""

from bisect import bisect_left, bisect_right
from datetime import date

import pytest

from rosterlake.insights import hiring, queries, sentiment
from rosterlake.periods import DEFAULT_CALENDAR


def _assert_percentile(
    value: int, observations: list[int], quantile: float, rank_error: float
) -> None:
    observations = sorted(observations)
    num_below = bisect_left(observations, value)
    num_at_or_below = bisect_right(observations, value)
    assert num_below < num_at_or_below
    assert num_below <= (quantile + rank_error) * len(observations)
    assert num_at_or_below >= (quantile - rank_error) * len(observations)


def test_time_to_fill_percentiles_stay_accurate_beyond_sketch_capacity(spark):
    applications = spark.range(300_000).selectExpr(
        "id AS candidate_id",
        "true AS offer_accepted",
        "'applied' AS origin",
        "add_months(DATE '2025-04-09', int(id div 25000)) AS start_date",
        "id AS time_to_fill_days",
    )
    trend = hiring.compute_time_to_fill_trend(
        applications, DEFAULT_CALENDAR.since(date(2026, 3, 1))
    ).first()
    assert trend.hires == 300_000
    assert (trend.p50_days, trend.p90_days) == pytest.approx(
        (150_000, 270_000), abs=6_000
    )


def test_distinct_respondent_counts_stay_accurate_at_high_cardinality(spark):
    responses = spark.range(400_000).selectExpr(
        "string(id % 300000) AS anonymized_user_id",
        "string(id div 200000) AS ees_cycle",
        "'Build' AS department",
    )
    totals = (
        sentiment.reach(responses).filter("is_total").orderBy("survey_cycle").collect()
    )
    assert [row.respondents for row in totals] == pytest.approx(
        [200_000, 200_000], rel=0.05
    )
    assert [row.respondents_to_date for row in totals] == pytest.approx(
        [200_000, 300_000], rel=0.05
    )
