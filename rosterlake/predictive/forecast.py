"""Department headcount forecasts based on recent hires and terminations.

The model holds monthly hires and the attrition rate constant at their recent averages. Headcount
therefore converges to the steady state where terminations equal hires, and is never negative.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rosterlake.functions.columns import alias_columns
from rosterlake.operators.spells import compute_monthly_totals, compute_spell_deltas
from rosterlake.operators.windows import trailing_window
from rosterlake.periods import ReportingCalendar

HORIZON_MONTHS = 12
_LOOKBACK_MONTHS = 12


def compute_department_flows(
    spells: DataFrame, calendar: ReportingCalendar
) -> DataFrame:
    """Compute monthly full-time headcount, hires and terminations for each department."""
    deltas = compute_spell_deltas(
        spells.filter("is_full_time"),
        ["department"],
        levels={"on_roster": "1"},
        at_start={"hires": "hire_date >= first_month"},
        at_end={"terminations": "1"},
    )
    return compute_monthly_totals(deltas, ["department"], calendar).selectExpr(
        "report_month",
        "department",
        "on_roster - terminations AS headcount",
        "hires",
        "terminations",
    )


def forecast(flows: DataFrame, origin_months: Sequence[date]) -> DataFrame:
    """Forecast headcount for the twelve months after each origin month, with actuals where available."""
    lookback_window = trailing_window(["department"], _LOOKBACK_MONTHS)
    horizon_window = (
        Window.partitionBy("department")
        .orderBy("report_month")
        .rowsBetween(1, HORIZON_MONTHS)
    )
    forecast_inputs = flows.select(
        "department",
        "headcount",
        *alias_columns(
            origin_month="report_month",
            monthly_hires=F.avg("hires").over(lookback_window),
            staying=F.try_divide(
                F.sum("headcount").over(lookback_window),
                F.sum(F.expr("headcount + terminations")).over(lookback_window),
            ),
            actuals=F.collect_list("headcount").over(horizon_window),
        ),
    )
    return (
        forecast_inputs.filter(
            F.col("origin_month").isin(*origin_months) & (F.col("headcount") > 0)
        )
        .withColumn("ahead", F.expr(f"explode(sequence(1, {HORIZON_MONTHS}))"))
        .selectExpr(
            "origin_month",
            "department",
            "add_months(origin_month, ahead) AS report_month",
            """aggregate(sequence(1, ahead), double(headcount),
                         (staff, month) -> (staff + monthly_hires) * staying) AS forecast""",
            "try_element_at(actuals, ahead) AS actual",
        )
    )
