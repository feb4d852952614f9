"""Anomaly detection for monthly department metrics against a trailing 12-month baseline."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rosterlake.functions.columns import sum_columns
from rosterlake.operators.relational import union_all

# The metric columns monitored in each mart.
METRICS = {
    "workforce_mart": ["headcount", "hires", "terminations"],
    "attrition_mart": ["voluntary_terminations"],
    "compensation_mart": ["count_below_band"],
    "recruiting_mart": ["total_offers_extended"],
}
BASELINE_MONTHS = 12


def detect_metric_anomalies(
    marts: Mapping[str, DataFrame], max_deviations: float = 3
) -> DataFrame:
    """Compute each metric's z-score by month and department against the previous 12 months, and flag outliers.

    The threshold check uses exact decimal arithmetic, so rounding never flags a value exactly at the limit.
    """
    metric_values = union_all(
        marts[name]
        .groupBy("report_month", "department")
        .agg(*sum_columns(metrics))
        .unpivot(["report_month", "department"], metrics, "metric", "metric_value")
        for name, metrics in METRICS.items()
    )
    n = BASELINE_MONTHS
    baseline_window = (
        Window.partitionBy("metric", "department")
        .orderBy("report_month")
        .rowsBetween(-n, -1)
    )
    has_baseline = F.count("*").over(baseline_window) == n
    value = F.col("metric_value").cast("decimal(14, 0)")
    total, sum_sq = (
        F.when(has_baseline, F.sum(term).over(baseline_window))
        for term in (value, value * value)
    )
    stats = metric_values.withColumns(
        {
            "total": total,
            "scatter": n * sum_sq - total * total,
            "gap": n * value - total,
        }
    )
    return stats.selectExpr(
        "metric",
        "report_month",
        "department",
        "metric_value",
        f"double(total) / {n} AS baseline_mean",
        f"sqrt(double(scatter) / {n * (n - 1)}) AS baseline_stddev",
        "try_divide(metric_value - baseline_mean, baseline_stddev) AS z_score",
        f"({n - 1} * gap * gap > {n} * {max_deviations}BD * {max_deviations}BD * scatter) IS TRUE AS is_anomaly",
    )
