"""Department and company metrics, denormalized onto every mart row so dashboards need only one query.

Both are computed in one pass as *scopes*: one per department and one for the whole company.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from rosterlake.functions.columns import explode_rows, sum_columns
from rosterlake.operators.relational import null_safe_join

SCOPE_KEYS = ["is_company", "department"]


def aggregate_by_scope(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Sum additive ``measures`` by month for each department and for the whole company."""
    scopes = explode_rows(
        {"is_company": "false", "department": "department"},
        {"is_company": "true", "department": "NULL"},
    )
    return (
        df.select("report_month", *measures, scopes)
        .groupBy("report_month", *SCOPE_KEYS)
        .agg(*sum_columns(measures))
    )


def with_benchmarks(
    df: DataFrame,
    scope_metrics: DataFrame,
    *,
    company: Sequence[str],
    department: Sequence[str],
) -> DataFrame:
    """Add monthly company metrics as ``orgwide_<name>`` and department metrics as ``dept_<name>``.

    ``scope_metrics`` should be materialized so that Spark knows its size and, when it is small
    enough, broadcasts it instead of shuffling ``df``.
    """
    company_metrics = scope_metrics.filter("is_company").selectExpr(
        "report_month", *(f"{name} AS orgwide_{name}" for name in company)
    )
    department_metrics = scope_metrics.filter("NOT is_company").selectExpr(
        "report_month", "department", *(f"{name} AS dept_{name}" for name in department)
    )
    with_company = df.join(company_metrics, "report_month", "left")
    return null_safe_join(
        with_company, department_metrics, ["report_month", "department"], "left"
    )
