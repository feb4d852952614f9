"""Test regressions against closed-form solutions and backtest predictions against actual outcomes."""

from datetime import date, datetime
from functools import cache

import numpy as np
import pandas as pd
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from rosterlake.predictive import offers, queries, ridge
from tests.builders import (
    make_application,
    band,
    make_employee,
    values,
    write_raw_tables,
)
from tests.comparison import ReferenceSqlRunner, assert_same_rows

get_reference_sql_runner = cache(ReferenceSqlRunner)


@pytest.fixture(scope="module")
def large(data_root):
    return str(data_root / "sf0.1")


def _fit_ridge(features: pd.DataFrame, target: pd.Series, penalty: float) -> pd.Series:
    """Fit ridge regression by least squares on centred data augmented with L2 penalty rows."""
    design_matrix = np.vstack(
        [features - features.mean(), np.sqrt(penalty) * np.eye(features.shape[1])]
    )
    augmented_target = np.concatenate(
        [target - target.mean(), np.zeros(features.shape[1])]
    )
    return pd.Series(
        np.linalg.lstsq(design_matrix, augmented_target)[0], features.columns
    )


def _compute_roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    num_positives = labels.sum()
    return (scores.rank()[labels].sum() - num_positives * (num_positives + 1) / 2) / (
        num_positives * (~labels).sum()
    )


def test_regressions_handle_empty_input_and_missing_reference_group(spark, tmp_path):
    empty_dir = write_raw_tables(tmp_path / "empty")
    assert queries.pay_equity_regression(spark, empty_dir).count() == 0
    assert queries.engagement_driver_regression(spark, empty_dir).count() == 0
    women_only_dir = write_raw_tables(
        tmp_path / "alone",
        raw_employees=[make_employee("ann", gender="Women")],
        raw_comp_bands=[band("Maker", "B1", "100000")],
    )
    assert values(queries.pay_equity_regression(spark, women_only_dir)) == [
        ("Women", 1, None, pytest.approx(1))
    ]


def test_ridge_matches_closed_form_with_thousands_of_features(spark):
    terms_expr = "map('own ' || id % 2100, 1d, 'shared ' || id % 11, 1d, 'slope', id % 13 / 3) AS terms"
    training_df = spark.range(5000).selectExpr(
        terms_expr, "sin(id) + id % 11 AS target"
    )
    coefficients = ridge.fit_ridge(training_df, 0.1)
    rows = training_df.collect()
    design_matrix = np.array(
        [
            [*(dict.fromkeys(coefficients, 0.0) | row.terms).values(), 1.0]
            for row in rows
        ]
    )
    penalties = np.diag([0.1] * len(coefficients) + [0])
    expected = np.linalg.solve(
        design_matrix.T @ design_matrix + penalties,
        design_matrix.T @ [row.target for row in rows],
    )
    assert len(coefficients) == 2112 and np.allclose(
        list(coefficients.values()), expected[:-1], rtol=0, atol=1e-10
    )


def test_attrition_risk_auc_and_calibration_on_holdout_year(spark, large):
    predictions = queries.attrition_risk_model(spark, large).toPandas()
    assert predictions.employee_id.is_unique and predictions.risk.between(0, 1).all()
    assert _compute_roc_auc(predictions.risk, predictions.resigned) >= 0.60
    assert 0.5 < predictions.risk.mean() / predictions.resigned.mean() < 2


def test_offer_acceptance_auc_and_calibration_on_holdout_offers(spark, large):
    predictions = queries.offer_acceptance_model(spark, large)
    expected_sql = """SELECT DISTINCT candidate_id, offer_extended_date AS offer_date,
        offer_accept_date IS NOT NULL AS accepted FROM stage_recruiting WHERE offer_date >= '2025-01-01'"""
    assert_same_rows(
        predictions.drop("probability"),
        get_reference_sql_runner(large).query(expected_sql, "stage_recruiting"),
    )
    predictions = predictions.toPandas()
    assert _compute_roc_auc(predictions.probability, predictions.accepted) >= 0.70
    assert predictions.probability.mean() == pytest.approx(
        predictions.accepted.mean(), abs=0.05
    )


def test_classifiers_score_without_training_data(spark, tmp_path):
    data_dir = write_raw_tables(
        tmp_path,
        raw_employees=[
            make_employee(
                "ann",
                report_date="3/31/2025",
                salary=None,
                loaded_at=datetime(2025, 4, 2),
            )
        ],
        raw_offers_hires=[
            make_application("C1", None, candidate_offer_stage_entered_date="2/3/2026")
        ],
    )
    assert values(queries.attrition_risk_model(spark, data_dir), "risk") == [(0.5,)]
    assert values(queries.offer_acceptance_model(spark, data_dir), "probability") == [
        (0.5,)
    ]


def test_headcount_forecast_beats_naive_baseline(spark, large):
    trend = get_reference_sql_runner(large)["attrition_department_trend"].to_pylist()
    headcount = {
        (row["report_month"], row["department"]): row["end_month_headcount"]
        for row in trend
    }
    rows = queries.headcount_forecast(spark, large).collect()
    origins = [
        key
        for key, n in headcount.items()
        if n and key[0] in (date(2025, 3, 1), date(2026, 3, 1))
    ]
    assert len({row[:3] for row in rows}) == len(rows) == 12 * len(origins)
    assert all(row.forecast >= 0 for row in rows)

    backtest_rows = [row for row in rows if row.origin_month == date(2025, 3, 1)]
    assert all(
        row.actual == headcount.get((row.report_month, row.department), 0)
        for row in backtest_rows
    )
    assert all(row.actual is None for row in rows if row not in backtest_rows)
    total_abs_error = sum(abs(row.forecast - row.actual) for row in backtest_rows)
    assert total_abs_error < sum(
        abs(headcount[row[:2]] - row.actual) for row in backtest_rows
    )


def test_backtest_does_not_leak_holdout_data(spark, tmp_path):
    employees = [
        make_employee("ann"),
        *(make_employee(f"new{n}", hire_date="4/1/2025") for n in range(5)),
    ]
    forecast_df = queries.headcount_forecast(
        spark, write_raw_tables(tmp_path, raw_employees=employees)
    )
    assert (
        values(forecast_df.where("origin_month = '2025-03-01'"), "forecast", "actual")
        == [(1, 6)] * 12
    )
