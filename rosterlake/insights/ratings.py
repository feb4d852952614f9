"""Performance rating analyses: per-employee trends, rating inflation and calibration shifts."""

from pyspark.sql import DataFrame

from rosterlake.functions.columns import alias_columns
from rosterlake.functions.labels import HIGH_RATING
from rosterlake.functions.parsing import parse_rating
from rosterlake.models.staging import IS_OFFICIAL_RATING
from rosterlake.operators.relational import latest_per_key, skewed_join
from rosterlake.operators.windows import previous_value


def compute_rating_trend(ratings: DataFrame) -> DataFrame:
    """Compare each employee's rating in each cycle with their previous rating, even across skipped cycles."""
    valid_ratings = ratings.selectExpr(
        "employee_id",
        "cycle_name AS review_cycle",
        "overall_rating_numeric AS rating",
        "loaded_at",
    ).dropna()
    return (
        latest_per_key(
            valid_ratings, ["employee_id", "review_cycle"], ["loaded_at", "rating"]
        )
        .drop("loaded_at")
        .withColumns(
            {
                "prior_cycle": previous_value(
                    "review_cycle", ["employee_id"], "review_cycle"
                ),
                "prior_rating": previous_value(
                    "rating", ["employee_id"], "review_cycle"
                ),
            }
        )
        .selectExpr(
            "*",
            "rating - prior_rating AS rating_change",
            """CASE WHEN rating > prior_rating THEN 'improving'
                    WHEN rating < prior_rating THEN 'declining'
                    WHEN rating = prior_rating THEN 'stable' END AS trend""",
        )
    )


def compute_rating_distribution(performance_mart: DataFrame) -> DataFrame:
    """Compute the rating distribution by cycle, department and level group, with a company-wide benchmark."""
    group_keys = ["review_cycle", "department", "level_group"]
    rating_counts = {
        f"rated_{n}": f"count_if(overall_rating_numeric = {n})" for n in range(1, 6)
    }
    over_cycle = "OVER (PARTITION BY review_cycle)"
    return (
        performance_mart.filter(
            "review_cycle IS NOT NULL AND overall_rating_numeric IS NOT NULL"
        )
        .groupBy(*group_keys)
        .agg(
            *alias_columns(
                reviews="count(*)",
                **rating_counts,
                avg_rating="avg(overall_rating_numeric)",
                high=f"count_if(overall_rating_numeric >= {HIGH_RATING})",
                top="count_if(is_top_performer = 'Y')",
            )
        )
        .selectExpr(
            *group_keys,
            "reviews",
            *rating_counts,
            "avg_rating",
            "high / reviews AS high_share",
            "top / reviews AS top_performer_share",
            f"sum(high) {over_cycle} / sum(reviews) {over_cycle} AS company_high_share",
        )
        .selectExpr(
            "*", "try_divide(high_share, company_high_share) AS inflation_index"
        )
    )


def compute_calibration_shift(
    raw_performance: DataFrame, latest_snapshots: DataFrame
) -> DataFrame:
    """Measure how much calibration changed manager ratings, by cycle and current department.

    Falls back to the manager's rating when the calibrated score is missing or unparseable.
    """
    reviews = (
        raw_performance.filter(IS_OFFICIAL_RATING)
        .select(
            *alias_columns(
                employee_id="reviewee_email",
                review_cycle="cycle_name",
                given=parse_rating("score"),
                calibrated=parse_rating("calibrated_score"),
            )
        )
        .dropna(subset=["review_cycle", "given"])
        .selectExpr("*", "coalesce(calibrated, given) AS final")
    )
    return (
        skewed_join(
            reviews, latest_snapshots.select("employee_id", "department"), "employee_id"
        )
        .groupBy("review_cycle", "department")
        .agg(
            *alias_columns(
                reviews="count(*)",
                calibrated="count(calibrated)",
                raised="count_if(final > given)",
                lowered="count_if(final < given)",
                moved_share="count_if(final != given) / count(*)",
                avg_manager_rating="avg(given)",
                avg_final_rating="avg(final)",
                avg_shift="avg(final - given)",
                avg_abs_shift="avg(abs(final - given))",
                manager_high_share=f"count_if(given >= {HIGH_RATING}) / count(*)",
                final_high_share=f"count_if(final >= {HIGH_RATING}) / count(*)",
            )
        )
    )
