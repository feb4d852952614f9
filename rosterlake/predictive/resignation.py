"""Attrition risk model: the probability that an employee resigns within a year.

The model is trained on every snapshot with a complete twelve-month outcome window. Features cover pay
position, rating, tenure, job and recent promotions. Gender, ethnicity and names are never used.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterlake.functions.columns import alias_columns
from rosterlake.functions.dates import month_boundaries
from rosterlake.functions.labels import level_group, tenure_bucket
from rosterlake.functions.pay import VALID_COMPA_RATIO_RANGE
from rosterlake.history.point_in_time import build_rating_timelines
from rosterlake.history.versions import deduplicate_snapshots
from rosterlake.models.catalog import Models
from rosterlake.models.employees import with_pay_band
from rosterlake.operators.asof import event_as_of, build_timelines
from rosterlake.operators.execution import materialize
from rosterlake.predictive import classifier
from rosterlake.sources.store import TableStore

MODEL_NAME = "attrition_risk_model"
FEATURES = """pay_position rating department level_group tenure_bucket employment_type
    critical_talent recent_promotion""".split()

# Clip deviations from the pay band midpoint at this limit; larger ones add no predictive signal.
_PAY_POSITION_LIMIT = 0.3
_MIDDLE_RATING = 3


def _with_features(snapshots: DataFrame, as_of_models: Models) -> DataFrame:
    """Compute each snapshot's features as of its report date. Numeric features are centred, so nulls are neutral."""
    promotions = build_timelines(
        as_of_models.job_events.filter("change_type = 'Promotion'"),
        "employee_id",
        name="promotions",
        since="effective_date",
        order=["effective_date"],
        values=["effective_date"],
        calendar=as_of_models.calendar,
    )
    enriched_snapshots = (
        with_pay_band(snapshots, as_of_models.title_bands)
        .join(
            build_rating_timelines(as_of_models.ratings, as_of_models.calendar),
            "employee_id",
            "left",
        )
        .join(promotions, "employee_id", "left")
    )
    pay_position = F.expr(
        f"greatest(least(compa_ratio - 1, {_PAY_POSITION_LIMIT}), -{_PAY_POSITION_LIMIT})"
    )
    last_promotion_date = event_as_of("promotions", "report_date")["effective_date"]
    return enriched_snapshots.select(
        "employee_id",
        "report_date",
        "department",
        "employment_type",
        "critical_talent",
        *alias_columns(
            pay_position=F.when(
                F.col("compa_ratio").between(*VALID_COMPA_RATIO_RANGE), pay_position
            ),
            rating=event_as_of("reviews", "report_date")["overall_rating_numeric"]
            - _MIDDLE_RATING,
            level_group=level_group("job_level"),
            tenure_bucket=tenure_bucket(month_boundaries("hire_date", "report_date")),
            recent_promotion=(
                month_boundaries(last_promotion_date, "report_date") < 12
            ).eqNullSafe(True),
        ),
    )


def _resigned_within_year() -> Column:
    """Check whether the employee's ``latest`` record shows a resignation in the year after ``report_date``."""
    return F.expr(
        """(latest.termination_voluntary AND latest.termination_date > report_date
            AND latest.termination_date <= add_months(report_date, 12)) IS TRUE"""
    )


def _with_latest_snapshot(df: DataFrame, latest_snapshots: DataFrame) -> DataFrame:
    latest = F.struct("report_date", "termination_date", "termination_voluntary").alias(
        "latest"
    )
    return df.join(
        latest_snapshots.select("employee_id", latest), "employee_id", "left"
    )


def build_cohorts(as_of_models: Models, as_of: date) -> DataFrame:
    """Build features for active employees in the ``as_of`` snapshot and all snapshots at least a year older."""
    months_before = month_boundaries("report_date", F.lit(as_of))
    snapshots = deduplicate_snapshots(as_of_models.snapshots).filter(
        F.col("report_date").between(as_of_models.calendar.first_month, as_of)
        & ~months_before.between(1, 11)
    )
    employee_features = _with_features(
        snapshots.filter("employment_status = 'Active'"), as_of_models
    )
    return materialize(
        _with_latest_snapshot(
            employee_features, as_of_models.latest_employee_snapshot
        ).select(
            *employee_features.columns,
            *alias_columns(
                label=F.when(months_before > 0, _resigned_within_year()),
                is_current=f"report_date = DATE '{as_of}' AND latest.report_date = report_date",
            ),
        )
    )


def train(cohorts: DataFrame, store: TableStore) -> None:
    """Train the model on cohorts with a complete one-year outcome window and save it to the store."""
    classifier.train(store, MODEL_NAME, cohorts.filter("label IS NOT NULL"), FEATURES)


def score(cohorts: DataFrame, store: TableStore) -> DataFrame:
    """Predict ``risk`` with the stored model for employees in the latest cohort who have no later record."""
    scored = classifier.score(store, MODEL_NAME, cohorts.filter("is_current"), "risk")
    return scored.select("employee_id", "report_date", "risk")


def with_outcome(risk_scores: DataFrame, latest_snapshots: DataFrame) -> DataFrame:
    """Join each risk score to the actual ``resigned`` outcome for backtesting."""
    outcome = _resigned_within_year().alias("resigned")
    return _with_latest_snapshot(risk_scores, latest_snapshots).select(
        "employee_id", "risk", outcome
    )
