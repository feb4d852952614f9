"""Hiring stage durations: the number of days between milestones in the recruiting funnel."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rosterlake.functions.columns import alias_columns, explode_rows
from rosterlake.functions.dates import quarter_label

# Start and end date columns for each stage.
STAGE_INTERVALS = {
    "to_first_interview": ("application_date", "stage_1_interview_date"),
    "to_second_interview": ("stage_1_interview_date", "stage_2_interview_date"),
    "to_offer": ("stage_2_interview_date", "offer_extended_date"),
    "to_acceptance": ("offer_extended_date", "offer_accept_date"),
    "to_start": ("offer_accept_date", "start_date"),
    "time_to_hire": ("application_date", "start_date"),
}
_PERCENTILES = (50, 90)


def compute_stage_durations(
    applications: DataFrame, bands_by_title: DataFrame
) -> DataFrame:
    """Compute each stage's mean, median and p90 duration in days, by completion quarter and job department.

    Applications are deduplicated on candidate, job title and milestone dates. A stage is included only if both
    of its dates are non-null, and negative durations are kept. Percentiles are exact and computed from a
    histogram of days, which avoids shuffling all of a group's candidates to a single task.
    """
    group_keys = ["report_quarter", "department", "leg"]
    milestone_cols = sorted(
        {date_col for interval in STAGE_INTERVALS.values() for date_col in interval}
    )
    stage_rows = explode_rows(
        *(
            {"leg": f"'{stage}'", "ended": end, "days": f"datediff({end}, {start})"}
            for stage, (start, end) in STAGE_INTERVALS.items()
        )
    )
    histogram = (
        applications.select("candidate_id", "job_title", *milestone_cols)
        .distinct()
        .join(bands_by_title, "job_title", "left")
        .select("band.department", stage_rows)
        .filter("days IS NOT NULL")
        .groupBy(
            quarter_label("ended").alias("report_quarter"),
            "department",
            "leg",
            F.expr("bigint(days) AS days"),
        )
        .agg(*alias_columns(frequency="count(*)"))
    )
    group_window = Window.partitionBy(*group_keys)
    percentile_exprs = {
        f"p{percent}_days": f"min(days) FILTER (WHERE 100 * so_far >= {percent} * candidates)"
        for percent in _PERCENTILES
    }
    return (
        histogram.withColumn("candidates", F.sum("frequency").over(group_window))
        .withColumn("so_far", F.sum("frequency").over(group_window.orderBy("days")))
        .groupBy(*group_keys, "candidates")
        .agg(
            *alias_columns(
                avg_days="sum(days * frequency) / candidates", **percentile_exprs
            )
        )
    )
