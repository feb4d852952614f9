"""Gender and ethnic representation in headcount and promotions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterlake.functions.columns import alias_columns, sum_columns
from rosterlake.functions.dates import month_of
from rosterlake.models.roster import employee_months
from rosterlake.operators.spells import compute_monthly_totals, compute_spell_deltas
from rosterlake.periods import ReportingCalendar

DEMOGRAPHIC_COLUMNS = ["gender", "race_ethnicity"]

_SEGMENT_KEYS = ["department", "level_group"]


def compute_representation_by_level(
    spells: DataFrame, calendar: ReportingCalendar
) -> DataFrame:
    """Compare each demographic group's monthly share of a department and level group with its company-wide share."""
    dimensions = [*_SEGMENT_KEYS, "attribute", "group_value"]
    unpivoted_spells = spells.filter("is_full_time").unpivot(
        [*_SEGMENT_KEYS, "first_month", "last_month"],
        DEMOGRAPHIC_COLUMNS,
        "attribute",
        "group_value",
    )
    deltas = compute_spell_deltas(
        unpivoted_spells,
        dimensions,
        levels={"on_roster": "1"},
        at_start={},
        at_end={"leavers": "1"},
    )

    def sum_headcount(*partition_keys: str) -> Column:
        return F.sum("headcount").over(
            Window.partitionBy("report_month", "attribute", *partition_keys)
        )

    return (
        compute_monthly_totals(deltas, dimensions, calendar)
        .selectExpr("report_month", *dimensions, "on_roster - leavers AS headcount")
        .filter("headcount > 0")
        # Apply the coarsest window first so the other two reuse its partitioning.
        .withColumn("company", sum_headcount())
        .withColumns(
            {
                "share": F.col("headcount") / sum_headcount(*_SEGMENT_KEYS),
                "company_share": sum_headcount("group_value") / F.col("company"),
            }
        )
        .withColumn("parity", F.expr("share / company_share"))
        .drop("company")
    )


def compute_promotion_rates(
    spells: DataFrame, job_events: DataFrame, calendar: ReportingCalendar
) -> DataFrame:
    """Compare each demographic group's promotions per full-time employee-year with the company rate, by year.

    Only promotions in months when the employee is on the roster are counted, at most one per employee-month.
    """
    promotion_months = (
        job_events.filter("change_type = 'Promotion'")
        .withColumn("report_month", month_of("effective_date"))
        .filter(calendar.covers())
        .groupBy("employee_id")
        .agg(F.collect_set("report_month").alias("promoted_in"))
    )
    measures = {
        "employee_months": "count(*)",
        "promotions": "count_if(array_contains(promoted_in, report_month))",
    }
    over_company = "OVER (PARTITION BY report_year, attribute)"
    return (
        employee_months(
            spells.filter("is_full_time").join(promotion_months, "employee_id", "left"),
            calendar,
        )
        .groupBy(
            *alias_columns(report_year="bigint(year(report_month))"),
            *DEMOGRAPHIC_COLUMNS,
        )
        .agg(*alias_columns(**measures))
        .unpivot(
            ["report_year", *measures], DEMOGRAPHIC_COLUMNS, "attribute", "group_value"
        )
        .groupBy("report_year", "attribute", "group_value")
        .agg(*sum_columns(measures))
        .selectExpr(
            "*",
            "12 * promotions / employee_months AS promotion_rate",
            f"12 * sum(promotions) {over_company} / sum(employee_months) {over_company} AS company_rate",
        )
        .withColumn("parity", F.try_divide("promotion_rate", "company_rate"))
    )
