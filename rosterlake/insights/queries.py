"""Query entry points that run each analysis on a directory of raw Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from rosterlake.insights import (
    backlog,
    hiring,
    narrative,
    pay,
    ratings,
    representation,
    retention,
    sentiment,
)
from rosterlake.insights.stage_durations import compute_stage_durations
from rosterlake.models import employees, roster
from rosterlake.models.catalog import Models
from rosterlake.sources.store import TableStore


def attrition_any_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare trailing attrition for every combination of four dimensions with the company-wide rate."""
    models = Models.open(spark, data_dir)
    return retention.compute_attrition_cube(models.rated_people, models.calendar)


def tenure_survival_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each department's tenure survival curve, treating current employees as censored."""
    return retention.compute_survival_curve(
        Models.open(spark, data_dir).employee_months
    )


def top_performer_loss_vs_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag departments that are losing top performers while their engagement declines."""
    models = Models.open(spark, data_dir)
    rated_employee_months = roster.employee_months(models.rated_people, models.calendar)
    return retention.compute_top_performer_loss(
        rated_employee_months, models.stage_engagement
    )


def leaving_reason_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each department's yearly termination reason mix with the company-wide mix."""
    models = Models.open(spark, data_dir)
    return retention.compute_termination_reason_mix(
        models.rated_people, models.calendar
    )


def manager_change_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the resignation rate in the year after a manager change with the rate in all other months."""
    models = Models.open(spark, data_dir)
    return retention.compute_attrition_after_manager_change(
        models.people, models.job_events, models.calendar
    )


def pay_compression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the pay of recent hires with that of longer-serving peers in the same job title and zone."""
    models = Models.open(spark, data_dir)
    return pay.compression(models.current_staff, models.calendar)


def pay_equity_peer_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the pay of each gender and ethnic group with peers in the same department, level and zone."""
    return pay.compute_peer_pay_gaps(Models.open(spark, data_dir).current_staff)


def compa_ratio_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag current employees whose compa-ratio is an outlier among their peers."""
    models = Models.open(spark, data_dir)
    return pay.compa_ratio_outliers(
        employees.with_pay_band(models.current_staff, models.title_bands)
    )


def approx_salary_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate salary percentiles by month, department and level group."""
    models = Models.open(spark, data_dir)
    return pay.compute_salary_percentiles(
        roster.employee_months(models.people, models.calendar)
    )


def representation_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly gender and ethnic representation by department and level group."""
    models = Models.open(spark, data_dir)
    return representation.compute_representation_by_level(
        models.people, models.calendar
    )


def promotion_rate_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the promotion rate of each gender and ethnic group with the company-wide rate."""
    models = Models.open(spark, data_dir)
    return representation.compute_promotion_rates(
        models.people, models.job_events, models.calendar
    )


def hire_quality_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure quality of hire by recruiting channel, using first-year retention and later ratings."""
    models = Models.open(spark, data_dir)
    return hiring.compute_hire_quality(
        models.employee_hire_source,
        models.latest_employee_snapshot,
        models.employee_latest_rating,
        models.calendar,
    )


def funnel_stage_dropoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute candidate drop-off and its most common reason by funnel stage, application year and origin."""
    return hiring.compute_stage_dropoff(Models.open(spark, data_dir).applications)


def hiring_stage_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the days between hiring milestones by quarter and department."""
    models = Models.open(spark, data_dir)
    return compute_stage_durations(models.applications, models.title_bands)


def open_requisition_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and age of open requisitions by department at each month end."""
    models = Models.open(spark, data_dir)
    return backlog.compute_monthly_backlog(
        backlog.build_requisition_lifecycles(models.applications, models.title_bands),
        models.calendar,
    )


def approx_time_to_fill_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate typical and upper-percentile time to fill over the trailing twelve months, by origin."""
    models = Models.open(spark, data_dir)
    return hiring.compute_time_to_fill_trend(models.applications, models.calendar)


def pseudonymous_survey_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a pseudonymized roster for the engagement platform, with stable keys instead of names and emails."""
    return sentiment.build_survey_roster(
        Models.open(spark, data_dir).latest_employee_snapshot
    )


def enps_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the employee net promoter score by sub-department, level, tenure and manager status."""
    return sentiment.compute_enps_by_segment(
        Models.open(spark, data_dir).stage_engagement
    )


def team_engagement_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's engagement score, trend and weakest theme relative to the company."""
    return sentiment.compute_team_engagement_gaps(
        Models.open(spark, data_dir).stage_engagement
    )


def layoff_engagement_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare engagement before and after the largest layoff, by department and theme."""
    models = Models.open(spark, data_dir)
    return sentiment.compute_layoff_engagement_shift(
        models.people, models.raw["raw_ees_responses"], models.calendar
    )


def approx_survey_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per-cycle and cumulative distinct respondents to the engagement survey."""
    return sentiment.reach(Models.open(spark, data_dir).stage_engagement)


def rating_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each employee's rating as improving, declining or stable between review cycles."""
    return ratings.compute_rating_trend(Models.open(spark, data_dir).ratings)


def rating_mix_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rating inflation and top-performer share by cycle, department and level group."""
    return ratings.compute_rating_distribution(
        Models.open(spark, data_dir).performance_mart
    )


def rating_calibration_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much calibration changes manager ratings, by cycle and department."""
    models = Models.open(spark, data_dir)
    return ratings.compute_calibration_shift(
        models.raw["raw_performance"], models.latest_employee_snapshot
    )


def narrative_insight_reports(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish this month's attrition, engagement and pay summaries for each department to ``output``."""
    models = Models.open(spark, data_dir, shared=True)
    marts = models.get(*narrative.SOURCE_MARTS)
    return narrative.publish_reports(marts, TableStore(spark, output), models.calendar)
