"""Engagement survey metrics: theme scores and employee net promoter score (eNPS) per cycle.

Responses are scanned once and aggregated into sums and counts, which drops respondent IDs.
Company-wide metrics are computed from these totals rather than by averaging department means.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlake.functions.columns import alias_columns
from rosterlake.functions.labels import MIN_FAVORABLE_SCORE
from rosterlake.operators.windows import change, previous_value

# Additive aggregates for responses on the 1-5 Likert scale.
LIKERT_AGGREGATES = {
    "response_count": "count(response_likert)",
    "score_sum": "sum(response_likert)",
    "favorable": f"count_if(response_likert >= {MIN_FAVORABLE_SCORE})",
}


def cells(responses: DataFrame) -> DataFrame:
    """Aggregate Likert and eNPS responses by cycle, department and theme."""
    return responses.groupBy(
        *alias_columns(
            survey_cycle="ees_cycle", department="department", theme="ees_theme_name"
        )
    ).agg(
        *alias_columns(
            **LIKERT_AGGREGATES,
            enps_answers="count(enps)",
            promoters="count(enps) FILTER (WHERE enps_category = 'Promoter')",
            detractors="count(enps) FILTER (WHERE enps_category = 'Detractor')",
        )
    )


def compute_theme_scores(totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute mean score, response count and favorable rate by ``keys``, for groups with Likert responses."""
    return (
        totals.filter("response_count > 0")
        .groupBy(*keys)
        .agg(
            *alias_columns(
                theme_avg_score="sum(score_sum) / sum(response_count)",
                response_count="sum(response_count)",
                favorable_pct="sum(favorable) / sum(response_count)",
            )
        )
    )


def _compute_enps(totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    score = F.expr(
        "100 * sum(promoters - detractors) / sum(enps_answers) AS enps_score"
    )
    return totals.filter("enps_answers > 0").groupBy(*keys).agg(score)


def build_theme_rollup(totals: DataFrame) -> DataFrame:
    """Roll up scores by cycle, department and theme, with eNPS and deltas from the previous cycle."""
    partition_keys = ["department", "theme"]
    theme_scores = compute_theme_scores(totals, ["survey_cycle", *partition_keys])
    enps = _compute_enps(totals, ["survey_cycle", "department"])
    return theme_scores.join(enps, ["survey_cycle", "department"], "left").select(
        *theme_scores.columns,
        "enps_score",
        *alias_columns(
            prior_cycle_theme_avg_score=previous_value(
                "theme_avg_score", partition_keys, "survey_cycle"
            ),
            theme_avg_score_delta=change(
                "theme_avg_score", partition_keys, "survey_cycle"
            ),
            prior_cycle_favorable_pct=previous_value(
                "favorable_pct", partition_keys, "survey_cycle"
            ),
            favorable_pct_delta=change("favorable_pct", partition_keys, "survey_cycle"),
        ),
    )


def mart(totals: DataFrame) -> DataFrame:
    """Build the engagement mart by joining company-wide scores and deltas to the theme rollup."""
    rollup = build_theme_rollup(totals)
    company_themes = compute_theme_scores(totals, ["survey_cycle", "theme"]).select(
        "survey_cycle",
        "theme",
        *alias_columns(
            orgwide_theme_avg_score="theme_avg_score",
            orgwide_response_count="response_count",
            orgwide_favorable_pct="favorable_pct",
            orgwide_theme_avg_score_delta=change(
                "theme_avg_score", ["theme"], "survey_cycle"
            ),
            orgwide_favorable_pct_delta=change(
                "favorable_pct", ["theme"], "survey_cycle"
            ),
        ),
    )
    company_enps = _compute_enps(totals, ["survey_cycle"]).select(
        "survey_cycle",
        *alias_columns(
            orgwide_enps_score="enps_score",
            orgwide_enps_score_delta=change("enps_score", [], "survey_cycle"),
        ),
    )
    joined = rollup.join(company_themes, ["survey_cycle", "theme"], "left").join(
        company_enps, "survey_cycle", "left"
    )
    return joined.select(
        *rollup.columns,
        *(name for name in joined.columns if name.startswith("orgwide_")),
    )
