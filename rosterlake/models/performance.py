"""Performance mart: official ratings enriched with org attributes."""

from pyspark.sql import DataFrame

from rosterlake.functions.columns import build_select_exprs
from rosterlake.functions.labels import level_group, top_performer_flag
from rosterlake.operators.relational import skewed_join

_MART_COLUMNS = """employee_id review_cycle full_name department sub_department job_title job_level
    level_group employment_status overall_rating overall_rating_numeric is_top_performer""".split()


def mart(ratings: DataFrame, latest_snapshots: DataFrame) -> DataFrame:
    """Return one row per rating with the employee's current org attributes, regardless of review cycle."""
    return skewed_join(ratings, latest_snapshots, "employee_id").select(
        build_select_exprs(
            _MART_COLUMNS,
            review_cycle="cycle_name",
            level_group=level_group("job_level"),
            is_top_performer=top_performer_flag(
                "overall_rating_numeric", "critical_talent"
            ),
        )
    )
