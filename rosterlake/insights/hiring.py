"""Hiring effectiveness metrics: quality of hire by source, funnel drop-off and time-to-fill trends."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rosterlake.functions.columns import alias_columns
from rosterlake.functions.dates import month_of
from rosterlake.functions.labels import FUNNEL_STAGES, HIGH_RATING, stage_rank
from rosterlake.operators.windows import explode_trailing_months
from rosterlake.periods import TRAILING_WINDOWS, ReportingCalendar

_FIRST_YEAR_DAYS = 365
# A KLL sketch of this size has a rank error of about 0.15%.
_SKETCH_SIZE = 2000


def compute_hire_quality(
    hire_sources: DataFrame,
    latest_snapshots: DataFrame,
    latest_ratings: DataFrame,
    calendar: ReportingCalendar,
) -> DataFrame:
    """Compute first-year retention and latest-rating metrics by candidate origin and source.

    Retention includes only employees hired at least a year before the calendar ends.
    """
    is_matured = f"hire_date <= add_months(DATE '{calendar.last_day}', -12)"
    is_retained = f"{is_matured} AND (datediff(termination_date, hire_date) < {_FIRST_YEAR_DAYS}) IS NOT TRUE"
    return (
        hire_sources.join(latest_snapshots, "employee_id", "left")
        .join(latest_ratings, "employee_id", "left")
        .groupBy("candidate_origin", "candidate_source")
        .agg(
            *alias_columns(
                hires="count(*)",
                matured_hires=f"count_if({is_matured})",
                retained_hires=f"count_if({is_retained})",
                first_year_retention=f"try_divide(count_if({is_retained}), count_if({is_matured}))",
                rated_hires="count(latest_perf_rating_numeric)",
                avg_rating="avg(latest_perf_rating_numeric)",
                top_rated_share=f"avg(int(latest_perf_rating_numeric >= {HIGH_RATING}))",
            )
        )
    )


def compute_stage_dropoff(applications: DataFrame) -> DataFrame:
    """Count candidates reaching and dropping out at each stage, with the top reason, by application year and origin."""
    cohort_keys = ["application_year", "origin"]
    candidates = applications.select(
        "candidate_id",
        "origin",
        *alias_columns(
            application_year="bigint(year(application_date))",
            furthest=stage_rank("furthest_stage_reached"),
            is_dropped="outcome = 'Archived'",
            reason="if(outcome = 'Archived', archive_reason, NULL)",
        ),
    )
    furthest_stage_counts = (
        candidates.filter("furthest IS NOT NULL")
        .distinct()
        .groupBy(*cohort_keys, "furthest", "reason")
        .agg(*alias_columns(ended="count(*)", dropped="count_if(is_dropped)"))
    )
    stages = F.posexplode(F.lit(list(FUNNEL_STAGES))).alias("index", "stage_name")
    next_stage_reached = F.lead("reached").over(
        Window.partitionBy(*cohort_keys).orderBy("stage_no")
    )
    is_furthest_stage = "furthest = index + 1"
    return (
        furthest_stage_counts.select("*", stages)
        .groupBy(*cohort_keys, F.expr("index + 1L AS stage_no"), "stage_name")
        .agg(
            *alias_columns(
                reached="sum(if(furthest > index, ended, 0))",
                dropped=f"sum(if({is_furthest_stage}, dropped, 0))",
                top_reason=f"""min_by(reason, struct(-dropped, reason))
                    FILTER (WHERE {is_furthest_stage} AND reason IS NOT NULL)""",
            )
        )
        .withColumn("pass_rate", F.try_divide(next_stage_reached, "reached"))
        .select(
            *cohort_keys,
            "stage_no",
            "stage_name",
            "reached",
            "dropped",
            "pass_rate",
            "top_reason",
        )
    )


def compute_time_to_fill_trend(
    applications: DataFrame, calendar: ReportingCalendar
) -> DataFrame:
    """Estimate the trailing-twelve-month median and 90th percentile of time to fill for external hires.

    Hires are pre-aggregated into monthly KLL sketches, which are then merged for each trailing window.
    """
    monthly_sketches = (
        applications.filter("offer_accepted AND origin != 'internal'")
        .select("candidate_id", "origin", "start_date", "time_to_fill_days")
        .filter("time_to_fill_days IS NOT NULL")
        .distinct()
        .groupBy(month_of("start_date").alias("report_month"), "origin")
        .agg(
            *alias_columns(
                hires="count(*)",
                sketch=f"kll_sketch_agg_bigint(time_to_fill_days, {_SKETCH_SIZE})",
            )
        )
    )
    return (
        explode_trailing_months(monthly_sketches, TRAILING_WINDOWS["ttm"])
        .filter(calendar.covers())
        .groupBy("report_month", "origin")
        .agg(
            *alias_columns(
                hires="sum(hires)",
                sketch=f"kll_merge_agg_bigint(sketch, {_SKETCH_SIZE})",
            )
        )
        .selectExpr(
            "report_month",
            "origin",
            "hires",
            "kll_sketch_get_quantile_bigint(sketch, 0.5) AS p50_days",
            "kll_sketch_get_quantile_bigint(sketch, 0.9) AS p90_days",
        )
    )
