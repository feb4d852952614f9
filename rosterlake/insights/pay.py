"""Pay equity analyses: peer pay gaps, pay compression, compa-ratio outliers and salary percentiles."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rosterlake.functions.columns import alias_columns
from rosterlake.functions.dates import month_boundaries
from rosterlake.operators.execution import materialize
from rosterlake.operators.ranks import compute_order_statistics
from rosterlake.operators.relational import null_safe_join
from rosterlake.periods import ReportingCalendar

PEER_COHORT_KEYS = ["department", "job_level", "employee_zone"]
PERCENTILES = (10, 25, 50, 75, 90)

# The relative rank error of percentile_approx is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 1000
# Tukey's rule: an outlier lies more than this many interquartile ranges outside the quartiles.
_IQR_MULTIPLIER = 1.5
_MEDIAN_POSITIONS = {"lower": "(group_size + 1) div 2", "upper": "group_size div 2 + 1"}


def compute_peer_pay_gaps(staff: DataFrame) -> DataFrame:
    """Compare the pay of each gender and ethnic group with the rest of its peer cohort."""
    group_keys = [*PEER_COHORT_KEYS, "attribute", "group_value"]
    salary_histogram = materialize(
        staff.filter("salary > 0")
        .unpivot(
            [*PEER_COHORT_KEYS, "salary"],
            ["gender", "race_ethnicity"],
            "attribute",
            "group_value",
        )
        .dropna()
        .groupBy(*group_keys, "salary")
        .agg(*alias_columns(frequency="count(*)"))
    )
    payroll = salary_histogram.groupBy(*group_keys).agg(
        *alias_columns(payroll="sum(double(salary) * frequency)")
    )
    cohort_window = Window.partitionBy(*PEER_COHORT_KEYS, "attribute")
    peer_columns = {
        f"peer_{name}": F.sum(name).over(cohort_window) - F.col(name)
        for name in ("group_size", "payroll")
    }
    return (
        compute_order_statistics(
            salary_histogram, group_keys, "salary", _MEDIAN_POSITIONS
        )
        .join(payroll, group_keys)
        .withColumns(peer_columns)
        .selectExpr(
            *group_keys,
            "group_size AS employees",
            "payroll / group_size AS avg_salary",
            "lower / 2 + upper / 2 AS median_salary",
            "peer_group_size AS peer_employees",
            "try_divide(peer_payroll, peer_group_size) AS peer_avg_salary",
        )
        .withColumn("pay_ratio", F.try_divide("avg_salary", "peer_avg_salary"))
    )


def compression(
    staff: DataFrame, calendar: ReportingCalendar, recent_months: int = 12
) -> DataFrame:
    """Compare the median salary of recent hires with that of longer-serving employees.

    Recent hires are those hired in the calendar's last ``recent_months``. Returns one row per job title
    and zone that has both groups. ``paid_below`` counts the longer-serving employees who earn less than
    the recent hires' median, and ``cost_to_match`` is the annual cost of raising them to that median.
    """
    role_keys = ["job_title", "employee_zone"]
    is_recent = (
        month_boundaries("hire_date", F.lit(calendar.last_month)) < recent_months
    )
    salary_histogram = materialize(
        staff.filter("salary > 0")
        .dropna(subset=role_keys)
        .groupBy(*role_keys, is_recent.alias("is_recent"), "salary")
        .agg(*alias_columns(frequency="count(*)"))
    )
    medians = materialize(
        compute_order_statistics(
            salary_histogram, [*role_keys, "is_recent"], "salary", _MEDIAN_POSITIONS
        )
        .withColumn("median", F.expr("lower / 2 + upper / 2"))
        .groupBy(*role_keys)
        .agg(
            *alias_columns(
                recent_hires="max(group_size) FILTER (WHERE is_recent)",
                recent_median_salary="max(median) FILTER (WHERE is_recent)",
                longer_serving="max(group_size) FILTER (WHERE NOT is_recent)",
                longer_serving_median_salary="max(median) FILTER (WHERE NOT is_recent)",
            )
        )
        .dropna()
    )
    return (
        salary_histogram.filter("NOT is_recent")
        .join(medians, role_keys)
        .groupBy(*medians.columns)
        .agg(
            *alias_columns(
                paid_below="sum(if(salary < recent_median_salary, frequency, 0))",
                cost_to_match="sum(greatest(recent_median_salary - salary, 0) * frequency)",
            )
        )
        .withColumn(
            "compression_ratio",
            F.expr("recent_median_salary / longer_serving_median_salary"),
        )
    )


def compa_ratio_outliers(staff_with_bands: DataFrame) -> DataFrame:
    """Flag compa-ratio outliers within each department and level group using the IQR rule.

    Ratios are compared as integer hundredths, so a value exactly on a bound is not an outlier.
    """
    cohort_keys = ["department", "level_group"]
    compa_ratios = materialize(
        staff_with_bands.filter("compa_ratio IS NOT NULL").selectExpr(
            "employee_id",
            *cohort_keys,
            "compa_ratio",
            "floor(compa_ratio * 100 + 0.5) AS hundredths",
        )
    )
    histogram = compa_ratios.groupBy(*cohort_keys, "hundredths").agg(
        *alias_columns(frequency="count(*)")
    )
    quartile_positions = {
        "lower": "(group_size + 3) div 4",
        "upper": "(3 * group_size + 3) div 4",
    }
    quartiles = materialize(
        compute_order_statistics(
            histogram, cohort_keys, "hundredths", quartile_positions
        )
    )
    iqr_margin = f"{_IQR_MULTIPLIER} * (double(upper) - lower)"
    return null_safe_join(compa_ratios, quartiles, cohort_keys, "left").selectExpr(
        "employee_id",
        *cohort_keys,
        "compa_ratio",
        "group_size AS cohort_size",
        "lower / 100 AS lower_quartile",
        "upper / 100 AS upper_quartile",
        f"""CASE WHEN hundredths < lower - {iqr_margin} THEN 'low'
                 WHEN hundredths > upper + {iqr_margin} THEN 'high' ELSE 'within' END AS direction""",
    )


def compute_salary_percentiles(employee_months: DataFrame) -> DataFrame:
    """Estimate salary percentiles by month, department and level group using bounded-size sketches."""
    group_keys = ["report_month", "department", "level_group"]
    percentiles = F.percentile_approx(
        "salary", [percent / 100 for percent in PERCENTILES], _PERCENTILE_ACCURACY
    )
    percentile_exprs = [
        f"points[{index}] AS p{percent}" for index, percent in enumerate(PERCENTILES)
    ]
    return (
        employee_months.filter(
            "is_full_time AND NOT is_terminated_this_month AND salary IS NOT NULL"
        )
        .groupBy(*group_keys)
        .agg(*alias_columns(employees="count(*)", points=percentiles))
        .selectExpr(*group_keys, "employees", *percentile_exprs)
    )
