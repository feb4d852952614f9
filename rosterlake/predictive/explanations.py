"""Explanatory regressions for the adjusted gender pay gap and the drivers of eNPS."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlake.functions.columns import alias_columns
from rosterlake.functions.dates import month_boundaries
from rosterlake.functions.pay import VALID_COMPA_RATIO_RANGE
from rosterlake.operators.execution import materialize
from rosterlake.periods import ReportingCalendar
from rosterlake.predictive.ridge import fit_ridge, compute_term_means, lookup_term_value

REFERENCE_GENDER = "Men"
PAY_CONTROLS = ("job_level", "department", "employee_zone")
PAY_PENALTY = 0.1
THEME_PENALTY = 1.0

# Coefficients below this magnitude are treated as floating-point noise.
_EPSILON = 1e-9


def compute_adjusted_pay_gap(
    employee_pay: DataFrame, calendar: ReportingCalendar
) -> DataFrame:
    """Compute each gender's pay relative to men's, both raw and adjusted for level, department, zone and tenure.

    The target is log salary, so exponentiated coefficients are pay ratios. Salaries with an implausible
    compa-ratio are excluded as data errors.
    """
    # One-hot encode the controls. Nulls get their own indicator, named without the equals sign.
    indicators = ", ".join(
        f"concat_ws('=', '{name}', {name}), 1d" for name in PAY_CONTROLS
    )
    observations = materialize(
        employee_pay.filter("gender IS NOT NULL AND salary > 0")
        .filter(F.col("compa_ratio").between(*VALID_COMPA_RATIO_RANGE))
        .withColumn(
            "years", month_boundaries("hire_date", F.lit(calendar.last_month)) / 12
        )
        .selectExpr(
            "gender",
            "ln(salary) AS target",
            f"""map('tenure', years, {indicators},
                    'gender=' || gender, double(gender != '{REFERENCE_GENDER}')) AS terms""",
        )
    )
    coefficients = fit_ridge(observations, PAY_PENALTY)
    is_reference = F.col("gender") == REFERENCE_GENDER
    reference_mean = observations.filter(is_reference).agg(F.avg("target")).scalar()
    return (
        observations.groupBy("gender")
        .agg(*alias_columns(employees="count(*)", mean="avg(target)"))
        .select(
            "gender",
            "employees",
            *alias_columns(
                raw_pay_ratio=F.when(is_reference, 1.0).otherwise(
                    F.exp(F.col("mean") - reference_mean)
                ),
                adjusted_pay_ratio=F.exp(
                    lookup_term_value("'gender=' || gender", coefficients)
                ),
            ),
        )
    )


def estimate_theme_effects(responses: DataFrame) -> DataFrame:
    """Estimate the change in a respondent's eNPS rating per one-point increase in each theme score.

    Each observation is one respondent in one survey cycle. Missing scores are imputed with the theme mean.
    """
    valid_enps_filter = "FILTER (WHERE enps BETWEEN 0 AND 10)"
    observations = materialize(
        responses.filter("anonymized_user_id IS NOT NULL AND ees_cycle IS NOT NULL")
        .groupBy("anonymized_user_id", "ees_cycle", "ees_theme_name")
        .agg(
            *alias_columns(
                enps_sum=f"sum(enps) {valid_enps_filter}",
                enps_count=f"count(enps) {valid_enps_filter}",
                score="avg(response_likert) FILTER (WHERE enps IS NULL AND response_likert BETWEEN 1 AND 5)",
            )
        )
        .groupBy("anonymized_user_id", "ees_cycle")
        .agg(
            *alias_columns(
                target="try_divide(sum(enps_sum), sum(enps_count))",
                terms="""map_from_entries(collect_list(struct(ees_theme_name, score))
                    FILTER (WHERE ees_theme_name IS NOT NULL AND score IS NOT NULL))""",
            )
        )
        .filter("target IS NOT NULL")
        .select("target", "terms")
    )
    theme_means = compute_term_means(observations)
    # Mean-centring affects only the intercept and implicitly imputes missing scores with the mean.
    centred_terms = F.transform_values(
        "terms", lambda theme, score: score - lookup_term_value(theme, theme_means)
    )
    raw_coefficients = fit_ridge(
        observations.withColumn("terms", centred_terms), THEME_PENALTY
    )
    coefficients = {
        theme: value if abs(value) >= _EPSILON else 0.0
        for theme, value in raw_coefficients.items()
    }
    return (
        observations.selectExpr("explode(terms) AS (theme, score)")
        .groupBy("theme")
        .agg(*alias_columns(observations="count(*)", mean_score="avg(score)"))
        .withColumn("coefficient", lookup_term_value("theme", coefficients))
    )
