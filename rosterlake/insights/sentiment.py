"""Engagement survey analyses: eNPS by segment, team gaps, layoff impact and respondent counts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterlake.functions.columns import alias_columns, explode_rows, sum_columns
from rosterlake.functions.dates import month_boundaries
from rosterlake.functions.labels import (
    LAYOFF_REASON,
    enps_class,
    hr_tenure_bucket,
    pseudonymize_id,
)
from rosterlake.functions.parsing import parse_date
from rosterlake.operators.execution import materialize
from rosterlake.operators.windows import change
from rosterlake.periods import ReportingCalendar

ENPS_DIMENSIONS = ("sub_department", "job_level", "tenure_bucket", "is_a_manager")
LAYOFF_WINDOW_MONTHS = 6

# 2**14 HyperLogLog registers give a standard error of about 0.8%.
_SKETCH_PRECISION = 14


def build_survey_roster(latest_snapshots: DataFrame) -> DataFrame:
    """Build the engagement platform's roster with stable pseudonymous keys, bucketed tenure and no names or dates."""
    tenure_months = month_boundaries(
        "hire_date", "coalesce(termination_date, report_date)"
    )
    return latest_snapshots.select(
        pseudonymize_id("employee_id").alias("respondent_key"),
        "department",
        "sub_department",
        "team",
        "job_level",
        *alias_columns(
            tenure_bucket=hr_tenure_bucket(tenure_months),
            is_a_manager="manager_status",
            is_top_performer="critical_talent",
        ),
    )


def compute_enps_by_segment(responses: DataFrame) -> DataFrame:
    """Compute eNPS for each of four dimensions, classifying responses by score rather than the platform's label."""
    segments = [
        {"dimension": f"'{name}'", "segment": f"string({name})"}
        for name in ENPS_DIMENSIONS
    ]
    promoters = "count_if(class = 'Promoter')"
    detractors = "count_if(class = 'Detractor')"
    return (
        responses.filter("ees_cycle IS NOT NULL AND enps BETWEEN 0 AND 10")
        .withColumn("class", enps_class("enps"))
        .select(
            F.col("ees_cycle").alias("survey_cycle"),
            "class",
            "enps_category",
            explode_rows(*segments),
        )
        .groupBy("survey_cycle", "dimension", "segment")
        .agg(
            *alias_columns(
                responses="count(*)",
                promoters=promoters,
                passives="count_if(class = 'Passive')",
                detractors=detractors,
                enps_score=f"100 * ({promoters} - {detractors}) / count(*)",
                mislabeled="count_if(NOT enps_category <=> class)",
            )
        )
    )


def compute_team_engagement_gaps(responses: DataFrame) -> DataFrame:
    """Compare each team's score with the company's and find its weakest theme relative to the company."""
    team_keys = ["survey_cycle", "team"]
    valid_responses = responses.withColumnsRenamed(
        {"ees_cycle": "survey_cycle", "ees_theme_name": "theme"}
    ).filter(
        "survey_cycle IS NOT NULL AND theme IS NOT NULL AND response_likert IS NOT NULL"
    )
    team_theme_totals = materialize(
        valid_responses.groupBy(*team_keys, "theme").agg(
            *alias_columns(total="sum(double(response_likert))", answers="count(*)")
        )
    )
    company_totals = (
        team_theme_totals.groupBy("survey_cycle", "theme")
        .agg(
            *alias_columns(
                company_total="sum(total)", company_answers="sum(double(answers))"
            )
        )
        .selectExpr(
            "*",
            """sum(company_total) OVER (PARTITION BY survey_cycle)
               / sum(company_answers) OVER (PARTITION BY survey_cycle) AS company_score""",
        )
    )
    # Use a single division instead of subtracting two means, so floating-point error doesn't break ties.
    gap_expr = "(total * company_answers - company_total * answers) / (answers * company_answers)"
    team_scores = (
        team_theme_totals.filter("team IS NOT NULL")
        .join(company_totals, ["survey_cycle", "theme"])
        .groupBy(*team_keys)
        .agg(
            *alias_columns(
                response_count="sum(answers)",
                avg_score="sum(total) / sum(answers)",
                company_gap="sum(total) / sum(answers) - max(company_score)",
                weakest=f"min(struct({gap_expr} AS gap, theme))",
            )
        )
    )
    respondent_counts = valid_responses.groupBy(*team_keys).agg(
        *alias_columns(respondents="count(DISTINCT anonymized_user_id)")
    )
    return team_scores.join(respondent_counts, team_keys).select(
        *team_keys,
        "respondents",
        "response_count",
        "avg_score",
        "company_gap",
        *alias_columns(
            score_delta=change("avg_score", ["team"], "survey_cycle"),
            weakest_theme="weakest.theme",
            weakest_theme_gap="weakest.gap",
        ),
    )


def _aggregate_scores_before_after(
    raw_responses: DataFrame, event_month: Column
) -> DataFrame:
    """Compute response counts and mean scores by department and theme, before and after ``event_month``."""
    period_filters = {
        "before": f"FILTER (WHERE distance BETWEEN -{LAYOFF_WINDOW_MONTHS} AND -1)",
        "after": f"FILTER (WHERE distance BETWEEN 1 AND {LAYOFF_WINDOW_MONTHS})",
    }
    counts = {
        f"{period}_count": f"coalesce(sum(answers) {clause}, 0)"
        for period, clause in period_filters.items()
    }
    means = {
        f"{period}_avg": f"sum(total) {clause} / sum(answers) {clause}"
        for period, clause in period_filters.items()
    }
    return (
        raw_responses.dropna(subset=["department", "ees_theme_name", "response_likert"])
        # Pre-aggregate by the raw date string so each date is parsed once per group rather than per response.
        .groupBy(
            "department", F.col("ees_theme_name").alias("theme"), "ees_submission_date"
        )
        .agg(*alias_columns(total="sum(double(response_likert))", answers="count(*)"))
        .withColumn(
            "distance", month_boundaries(event_month, parse_date("ees_submission_date"))
        )
        .groupBy("department", "theme")
        .agg(*alias_columns(**counts, **means))
        .filter("before_count + after_count > 0")
    )


def compute_layoff_engagement_shift(
    spells: DataFrame, raw_responses: DataFrame, calendar: ReportingCalendar
) -> DataFrame:
    """Compare theme scores by department in the six months before and after the month with the most layoffs."""
    layoffs = materialize(
        spells.filter(
            (F.col("termination_reason") == LAYOFF_REASON)
            & calendar.covers("last_month")
        )
        .groupBy(F.col("last_month").alias("layoff_month"), "department")
        .count()
    )
    monthly_layoffs = layoffs.groupBy("layoff_month").agg(*sum_columns(["count"]))
    peak_month = monthly_layoffs.agg(
        F.expr("min_by(layoff_month, struct(-count, layoff_month))")
    ).first()[0]
    layoff_month = F.lit(peak_month).cast("date")
    scores = _aggregate_scores_before_after(raw_responses, layoff_month).withColumn(
        "layoff_month", layoff_month
    )
    return scores.join(layoffs, ["department", "layoff_month"], "left").selectExpr(
        "department",
        "theme",
        "layoff_month",
        "coalesce(count, 0) AS laid_off",
        "before_count",
        "after_count",
        "before_avg",
        "after_avg",
        "after_avg - before_avg AS score_shift",
    )


def reach(responses: DataFrame) -> DataFrame:
    """Estimate per-cycle and cumulative distinct respondents, by department and in total.

    Responses are scanned once to build an HLL sketch per cycle and department. Totals and cumulative
    estimates are computed by merging those sketches.
    """
    # Hash IDs first so the empty string is counted; the sketch would otherwise skip it.
    sketch_expr = f"hll_sketch_agg(xxhash64(anonymized_user_id), {_SKETCH_PRECISION})"
    sketches = (
        responses.filter("anonymized_user_id IS NOT NULL AND ees_cycle IS NOT NULL")
        .groupBy(F.col("ees_cycle").alias("survey_cycle"), "department")
        .agg(*alias_columns(rows="count(*)", ids=sketch_expr))
    )
    rollup_levels = explode_rows(
        {"is_total": "false", "department": "department"},
        {"is_total": "true", "department": "NULL"},
    )
    cumulative_window = Window.partitionBy("is_total", "department").orderBy(
        "survey_cycle"
    )
    return (
        sketches.select("survey_cycle", "rows", "ids", rollup_levels)
        .groupBy("survey_cycle", "is_total", "department")
        .agg(*alias_columns(answer_rows="sum(rows)", ids="hll_union_agg(ids)"))
        .withColumns(
            {
                "respondents": F.hll_sketch_estimate("ids"),
                "respondents_to_date": F.hll_sketch_estimate(
                    F.hll_union_agg("ids").over(cumulative_window)
                ),
            }
        )
        .drop("ids")
    )
