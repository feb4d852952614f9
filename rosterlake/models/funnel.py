"""Hiring funnel metrics per requisition."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterlake.functions.columns import alias_columns, sum_columns
from rosterlake.functions.labels import FUNNEL_STAGES

_REQUISITION_ATTRIBUTES = (
    "job_title",
    "recruiter",
    "hiring_manager",
    "requisition_fill_start_date",
)


def stage_count_aggregates() -> dict[str, Column]:
    """Return aggregate expressions that count the applications reaching each funnel stage."""

    def count_reaching_stage(stage: str) -> Column:
        qualifying_stages = FUNNEL_STAGES[FUNNEL_STAGES.index(stage) :]
        return F.count_if(F.col("furthest_stage_reached").isin(*qualifying_stages))

    return {
        "total_applicants": F.count("*"),
        "total_screened": count_reaching_stage("Recruiter Screen"),
        "total_interviewed": count_reaching_stage("Phone Screen"),
        "total_offered": count_reaching_stage("Offer"),
        "total_hired": F.expr("count_if(outcome = 'Hired')"),
    }


def mart(applications: DataFrame, requisition_holders: DataFrame) -> DataFrame:
    """Compute stage counts, conversion rates, time to fill and top source for each requisition.

    As in staging, an application counts once per employee hired on its requisition. The multiplier
    is applied after aggregation, which avoids joining an evergreen requisition's many applications.
    """
    count_aggs = {
        **stage_count_aggregates(),
        "total_declined": "count_if(furthest_stage_reached = 'Offer' AND outcome != 'Hired')",
    }
    max_aggs = alias_columns(
        **{
            name: f"max({name})"
            for name in (*_REQUISITION_ATTRIBUTES, "time_to_fill_days")
        }
    )
    top_source = F.max_by(
        "application_channel", F.struct("total_applicants", "application_channel")
    )
    requisitions = (
        applications.groupBy("requisition_id", "application_channel")
        .agg(*alias_columns(**count_aggs), *max_aggs)
        .groupBy("requisition_id")
        .agg(*sum_columns(count_aggs), *max_aggs, top_source.alias("top_source"))
    )
    holder_counts = requisition_holders.groupBy("requisition_id").agg(
        *alias_columns(copies="count(*)")
    )
    return requisitions.join(holder_counts, "requisition_id", "left").selectExpr(
        "requisition_id",
        *_REQUISITION_ATTRIBUTES,
        *(f"{name} * coalesce(copies, 1) AS {name}" for name in count_aggs),
        "try_divide(total_screened, total_applicants) AS conversion_applicant_to_screen",
        "try_divide(total_interviewed, total_screened) AS conversion_screen_to_interview",
        "try_divide(total_offered, total_interviewed) AS conversion_interview_to_offer",
        "try_divide(total_hired, total_offered) AS conversion_offer_to_hire",
        "time_to_fill_days",
        "try_divide(total_hired, total_offered) AS offer_acceptance_rate",
        "top_source",
    )
