"""Monthly department scorecard covering growth, attrition, hiring, pay, engagement and ratings.

Every metric comes from a published mart, so the scorecard is consistent with the dashboards. Each mart
is pre-aggregated to one row per period and department before it is joined.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlake.functions.columns import map_lookup, alias_columns, sum_columns
from rosterlake.functions.dates import month_number
from rosterlake.functions.labels import HIGH_RATING
from rosterlake.operators.execution import materialize, scratch_scope
from rosterlake.operators.relational import null_safe_join
from rosterlake.sources.store import TableStore

TABLE = "department_scorecard"
SOURCE_MARTS = (
    """workforce_mart attrition_mart recruiting_mart compensation_mart engagement_mart
    performance_mart""".split()
)

# Map each regular cycle's name suffix (the part after the year) to its end month.
_SURVEY_CYCLES = {" H1 Engagement Survey": 6, " H2 Engagement Survey": 12}
_REVIEW_CYCLES = {" Mid-Year Review Cycle": 6, " Year-End Review Cycle": 12}


def _with_latest_cycle(
    df: DataFrame, mart: DataFrame, cycle_col: str, end_months: Mapping[str, int]
) -> DataFrame:
    """Add the mart's latest completed regular cycle as of each row's month end. There are at most two per year."""
    year = F.regexp_substr(cycle_col, F.lit("^[0-9]{4}")).cast("bigint")
    last_month = year * 12 + map_lookup(f"substring({cycle_col}, 5)", end_months)
    regular_cycles = (
        mart.select(cycle_col)
        .distinct()
        .select(last_month.alias("last_month"), cycle_col)
        .dropna()
    )
    completed_cycles = F.filter(
        "cycles", lambda cycle: cycle["last_month"] <= month_number("report_month")
    )
    return (
        df.withColumn(
            "cycles",
            regular_cycles.agg(
                F.collect_list(F.struct("last_month", cycle_col))
            ).scalar(),
        )
        .withColumn(cycle_col, F.array_max(completed_cycles)[cycle_col])
        .drop("cycles")
    )


def _with_metric(
    df: DataFrame, period_col: str, dept_metrics: DataFrame, company_metrics: DataFrame
) -> DataFrame:
    with_dept_metrics = null_safe_join(
        df, dept_metrics.dropna(subset=period_col), [period_col, "department"], "left"
    )
    return null_safe_join(
        with_dept_metrics,
        company_metrics.dropna(subset=period_col),
        [period_col],
        "left",
    )


def _with_benchmark(df: DataFrame, mart: DataFrame, metric: str) -> DataFrame:
    """Add a precomputed metric that the mart repeats on every row of a month and department."""
    dept_col = f"dept_{metric}"
    company_col = f"orgwide_{metric}"
    metrics = mart.groupBy("report_month", "department").agg(
        *alias_columns(
            **{dept_col: f"max({dept_col})", company_col: f"max({company_col})"}
        )
    )
    company_metrics = metrics.groupBy("report_month").agg(
        F.max(company_col).alias(company_col)
    )
    return _with_metric(df, "report_month", metrics.drop(company_col), company_metrics)


def _with_time_to_fill(df: DataFrame, mart: DataFrame) -> DataFrame:
    avg_days = "try_divide(sum(ttm_sum_time_to_fill), sum(ttm_external_hires_for_ttf))"
    company_aggs = alias_columns(
        orgwide_ttm_avg_time_to_fill="max(orgwide_ttm_avg_time_to_fill)"
    )
    # Materialize so the largest mart is scanned only once.
    metrics = materialize(
        mart.groupBy("report_month", "department").agg(
            *alias_columns(dept_ttm_avg_time_to_fill=avg_days), *company_aggs
        )
    )
    company_metrics = metrics.groupBy("report_month").agg(*company_aggs)
    return _with_metric(
        df,
        "report_month",
        metrics.drop("orgwide_ttm_avg_time_to_fill"),
        company_metrics,
    )


def _with_cycle_ratio(
    df: DataFrame,
    mart: DataFrame,
    cycle_col: str,
    metric: str,
    numerator: str,
    denominator: str,
) -> DataFrame:
    """Add the ratio of two mart aggregates for each row's cycle, at department and company level."""
    totals = mart.groupBy(cycle_col, "department").agg(
        *alias_columns(part=numerator, whole=denominator)
    )
    dept_metrics = totals.selectExpr(
        cycle_col, "department", f"try_divide(part, whole) AS dept_{metric}"
    )
    company_metrics = totals.groupBy(cycle_col).agg(
        F.expr(f"try_divide(sum(part), sum(whole)) AS orgwide_{metric}")
    )
    return _with_metric(df, cycle_col, dept_metrics, company_metrics)


def build_scorecard(marts: Mapping[str, DataFrame]) -> DataFrame:
    """Build one row per month and department in the workforce mart, with department and company metrics.

    Engagement and ratings use the company's latest completed cycle as of month end, with no fallback to an
    older cycle for departments missing from it. A metric is null if it has no source rows or a zero denominator.
    """
    workforce, attrition, recruiting, compensation, engagement, performance = (
        marts[name] for name in SOURCE_MARTS
    )
    df = workforce.groupBy("report_month", "department").agg(
        *sum_columns(["headcount", "net_change"])
    )
    df = _with_benchmark(df, attrition, "ttm_overall_attrition_rate")
    df = _with_time_to_fill(df, recruiting)
    df = _with_benchmark(df, compensation, "avg_compa_ratio")
    df = _with_latest_cycle(df, engagement, "survey_cycle", _SURVEY_CYCLES)
    favorable_exprs = "sum(favorable_pct * response_count)", "sum(response_count)"
    df = _with_cycle_ratio(
        df, engagement, "survey_cycle", "favorable_pct", *favorable_exprs
    )
    df = _with_latest_cycle(df, performance, "review_cycle", _REVIEW_CYCLES)
    high_rating_exprs = (
        f"count_if(overall_rating_numeric >= {HIGH_RATING})",
        "count(overall_rating_numeric)",
    )
    return _with_cycle_ratio(
        df, performance, "review_cycle", "high_rating_share", *high_rating_exprs
    )


def publish_scorecard(store: TableStore) -> DataFrame:
    """Rebuild the scorecard from the stored marts, overwrite its table and return it."""
    with scratch_scope(store.spark), store.transaction() as txn:
        return txn.replace(
            TABLE, build_scorecard({name: txn.read(name) for name in SOURCE_MARTS})
        )
