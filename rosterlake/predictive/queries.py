"""Statistical model queries over a directory of raw Parquet tables.

Both classifiers are trained on an earlier period, saved to ``output`` (a scratch directory by
default) and applied to a later period. Each score is returned with the actual outcome.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlake.models import employees
from rosterlake.models.catalog import Models
from rosterlake.periods import ReportingCalendar, shift_month
from rosterlake.predictive import explanations, forecast, offers, resignation
from rosterlake.sources.store import TableStore

# Upper bound on the ingestion delay of a month-end export.
_LOAD_DELAY = timedelta(days=5)


def attrition_risk_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of: date = date(2025, 3, 31),
) -> DataFrame:
    """Predict each employee's risk of resigning within a year, using point-in-time data for ``as_of``."""
    models = Models.open(spark, data_dir)
    store = TableStore(spark, output)
    as_of_calendar = ReportingCalendar(
        models.calendar.first_month, as_of.replace(day=1)
    )
    as_of_models = Models(models.raw.loaded(before=as_of + _LOAD_DELAY), as_of_calendar)
    cohorts = resignation.build_cohorts(as_of_models, as_of)
    resignation.train(cohorts, store)
    return resignation.with_outcome(
        resignation.score(cohorts, store), models.latest_employee_snapshot
    )


def offer_acceptance_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    score_from: date = date(2025, 1, 1),
) -> DataFrame:
    """Predict acceptance probability for offers on or after ``score_from``, training on earlier offers."""
    store = TableStore(spark, output)
    offer_features = offers.build_offer_features(
        Models.open(spark, data_dir).applications
    )
    is_holdout = F.col("offer_date") >= score_from
    offers.train(offer_features.filter(~is_holdout), store)
    scored = offers.score(offer_features.filter(is_holdout), store)
    return scored.select("candidate_id", "offer_date", "probability", "accepted")


def pay_equity_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the gender pay gap, controlling for level, department, pay zone and tenure."""
    models = Models.open(spark, data_dir)
    employee_pay = employees.with_pay_band(models.current_staff, models.title_bands)
    return explanations.compute_adjusted_pay_gap(employee_pay, models.calendar)


def engagement_driver_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the association between each engagement theme and eNPS ratings."""
    return explanations.estimate_theme_effects(
        Models.open(spark, data_dir).stage_engagement
    )


def headcount_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each department's headcount twelve months ahead, with a backtest over the last year."""
    models = Models.open(spark, data_dir)
    latest_month = models.calendar.last_month
    flows = forecast.compute_department_flows(models.people, models.calendar)
    return forecast.forecast(
        flows, [shift_month(latest_month, -forecast.HORIZON_MONTHS), latest_month]
    )
